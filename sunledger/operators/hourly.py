"""Counters read off at full hours, so that no energy falls between two periods.

A counter's value at a full hour lies on the straight line between the readings
around it.  Each reading is paired with the next one in windows of one site and
day; the first reading of the next reporting day comes from a table of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions import timefn as tf

HOUR = 3600 * tf.MICROS_PER_SECOND


def _with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``: a struct of ``columns`` of the site's next row by ``at``, NULL for its last."""
    here = F.struct(*columns)
    first = rows.groupBy("site_id", "day").agg(F.min_by(here, "at").alias("_first"))
    carry = first.select("site_id", "day", F.lead("_first").over(Window.partitionBy("site_id").orderBy("day")).alias("_carry"))
    within = rows.withColumn("_next", F.lead(here).over(Window.partitionBy("site_id", "day").orderBy("at")))
    return within.join(carry, ["site_id", "day"]).withColumn("next", F.coalesce("_next", "_carry")).drop("_next", "_carry")


def _on_line(counter: str, at: Column) -> Column:
    """The counter at a time between a row and its next, in whole thousandths; halves go away from zero."""
    wide = lambda c, digits: c.cast(f"decimal({digits},0)")
    start, end = wide(F.col(counter), 13), wide(F.col(f"next.{counter}"), 13)
    span = wide(F.col("next.at") - F.col("at"), 17)
    total = start * span + (end - start) * wide(at - F.col("at"), 17)
    size = F.call_function("div", F.abs(total) + F.abs(total) + span, span + span)
    return F.coalesce(F.when(total < 0, -size).otherwise(size), F.col(counter))


def hourly_changes(readings: DataFrame, counters: dict[str, Column]) -> DataFrame:
    """Per site and clock hour, the change of each counter, and ``seen``: whether a reading lies in the hour, ends included.

    Readings that lack one of the counters don't count.  A change is NULL where
    the hour starts before the first or ends after the last reading.
    """
    at = tf.epoch_micros("sample")
    thousandths = [(c * 1000).cast("long").alias(name) for name, c in counters.items()]
    rows = readings.select("site_id", F.to_date("sample").alias("day"), at.alias("at"), *thousandths).dropna(subset=list(counters))
    hour = lambda c: F.floor(c / F.lit(HOUR)).cast("long")
    d = _with_next(rows, ["at", *counters]).withColumn("own_hour", hour(F.col("at")))
    d = d.withColumn("hour", F.explode(F.sequence("own_hour", F.coalesce(hour(F.col("next.at")), "own_hour"))))
    sharp = F.col("hour") * HOUR
    # The value at a full hour comes from the last reading up to it.
    known = (sharp >= F.col("at")) & (F.col("next").isNull() | (sharp < F.col("next.at")))
    d = d.withColumns({f"{c}_at": F.when(known, _on_line(c, sharp)) for c in counters})
    starts = F.struct(F.col("hour"), (F.col("hour") == F.col("own_hour")).alias("seen"), *[F.col(f"{c}_at").alias(f"{c}_0") for c in counters],
                      *[F.lit(None).cast("long").alias(f"{c}_1") for c in counters])
    ends = F.struct((F.col("hour") - 1).alias("hour"), (sharp == F.col("at")).alias("seen"), *[F.lit(None).cast("long").alias(f"{c}_0") for c in counters],
                    *[F.col(f"{c}_at").alias(f"{c}_1") for c in counters])
    parts = d.select("site_id", F.inline(F.array(starts, ends)))
    change = lambda c: ((F.max(f"{c}_1") - F.max(f"{c}_0")).cast("decimal(21,0)") / 1000).cast("decimal(18,3)")
    out = parts.groupBy("site_id", "hour").agg(F.max("seen").alias("seen"), *[change(c).alias(c) for c in counters])
    return out.withColumn("hour", tf.from_epoch_micros(F.col("hour") * HOUR))


def hourly_energy(meter: DataFrame, inverter: DataFrame) -> DataFrame:
    """Per site and clock hour: energy imported, exported, generated and consumed.

    Hours without a meter reading are ``estimated`` from the readings around them.
    """
    used = hourly_changes(meter, {"kwh_in": F.col("kwh_in_1") + F.col("kwh_in_2"), "kwh_out": F.col("kwh_out_1") + F.col("kwh_out_2")})
    made = hourly_changes(inverter, {"generation": F.col("yield_total")}).select("site_id", "hour", "generation")
    consumption = F.col("kwh_in") - F.col("kwh_out") + F.col("generation")
    return used.filter("kwh_in is not null").join(made, ["site_id", "hour"], "left").select(
        "site_id", "hour", "kwh_in", "kwh_out", "generation", consumption.cast("decimal(18,3)").alias("consumption"), (~F.col("seen")).alias("estimated")
    )


# The counter at each full hour from the nearest readings on both sides, found by as-of joins.
HOURLY_ENERGY_SQL = """
WITH m AS (SELECT site_id, sample, epoch_us(sample)::HUGEINT AS t, ((kwh_in_1 + kwh_in_2) * 1000)::HUGEINT AS a, ((kwh_out_1 + kwh_out_2) * 1000)::HUGEINT AS b
           FROM meter WHERE kwh_in_1 + kwh_in_2 + kwh_out_1 + kwh_out_2 IS NOT NULL),
g AS (SELECT site_id, sample, epoch_us(sample)::HUGEINT AS t, (yield_total * 1000)::HUGEINT AS a FROM inverter WHERE yield_total IS NOT NULL),
r AS (SELECT site_id, date_trunc('hour', min(sample)) AS lo, max(sample) AS hi FROM m GROUP BY site_id),
h AS (SELECT site_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM r),
mv AS (SELECT h.site_id, h.hour, epoch_us(h.hour)::HUGEINT AS x, p.t AS t0, p.a AS a0, p.b AS b0, n.t AS t1, n.a AS a1, n.b AS b1
       FROM h ASOF JOIN m p ON h.site_id = p.site_id AND h.hour >= p.sample ASOF JOIN m n ON h.site_id = n.site_id AND h.hour <= n.sample),
gv AS (SELECT h.site_id, h.hour, epoch_us(h.hour)::HUGEINT AS x, p.t AS t0, p.a AS a0, n.t AS t1, n.a AS a1
       FROM h ASOF JOIN g p ON h.site_id = p.site_id AND h.hour >= p.sample ASOF JOIN g n ON h.site_id = n.site_id AND h.hour <= n.sample),
me AS (SELECT site_id, hour, CASE WHEN t1 = t0 THEN a0 ELSE (2 * (a0 * (t1 - t0) + (a1 - a0) * (x - t0)) + t1 - t0) // (2 * (t1 - t0)) END AS a,
              CASE WHEN t1 = t0 THEN b0 ELSE (2 * (b0 * (t1 - t0) + (b1 - b0) * (x - t0)) + t1 - t0) // (2 * (t1 - t0)) END AS b FROM mv),
ge AS (SELECT site_id, hour, CASE WHEN t1 = t0 THEN a0 ELSE (2 * (a0 * (t1 - t0) + (a1 - a0) * (x - t0)) + t1 - t0) // (2 * (t1 - t0)) END AS a FROM gv),
o AS (SELECT s.site_id, s.hour, (e.a - s.a)::DECIMAL(18,0) / 1000 AS kwh_in, (e.b - s.b)::DECIMAL(18,0) / 1000 AS kwh_out, (ye.a - ys.a)::DECIMAL(18,0) / 1000 AS generation
      FROM me s JOIN me e ON e.site_id = s.site_id AND e.hour = s.hour + INTERVAL 1 HOUR
      LEFT JOIN ge ys ON ys.site_id = s.site_id AND ys.hour = s.hour LEFT JOIN ge ye ON ye.site_id = s.site_id AND ye.hour = s.hour + INTERVAL 1 HOUR),
seen AS (SELECT site_id, date_trunc('hour', sample) AS hour FROM m UNION SELECT site_id, sample - INTERVAL 1 HOUR FROM m WHERE sample = date_trunc('hour', sample))
SELECT o.*, kwh_in - kwh_out + generation AS consumption, seen.hour IS NULL AS estimated FROM o LEFT JOIN seen USING (site_id, hour)
"""
