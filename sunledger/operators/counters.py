"""Counter repair and counter aggregations.

Usage is always a difference of lifetime counters, never a sum of readings.
The device's own daily yield can keep yesterday's value in the morning, so
it is rebuilt from the lifetime counter minus that day's lowest value.
Daily repairs always see whole days: callers cut inputs to whole days before
they repair, never to a time range inside a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions import timefn as tf
from sunledger.functions.period import DEFAULT_PATTERN, period_label
from sunledger.sources.schemas import INVERTER_COLUMNS, METER_COUNTERS

_SHORT = {"kwh_in_1": "in_1", "kwh_in_2": "in_2", "kwh_out_1": "out_1", "kwh_out_2": "out_2"}


def _site_day() -> Window:
    return Window.partitionBy("site_id", F.to_date("sample"))


def daily_floor(inverter: DataFrame) -> DataFrame:
    """Lowest lifetime yield counter per site and calendar day."""
    return inverter.groupBy("site_id", F.to_date("sample").alias("day")).agg(
        F.min("yield_total").alias("yield_total_min")
    )


def rebase_daily_yield(inverter: DataFrame) -> DataFrame:
    """Rebuild ``yield_today`` as ``yield_total`` minus the day's lowest ``yield_total``.

    The device's value is kept as ``yield_today_broken``.  One window over
    (site, day) replaces a join back to the daily floor; its partitions are one
    site-day each, so a large site does not make a large partition.
    """
    floor = F.min("yield_total").over(_site_day())
    return inverter.select(
        *[
            (F.col("yield_total") - floor).cast("decimal(10,1)").alias(c) if c == "yield_today" else F.col(c)
            for c in INVERTER_COLUMNS
        ],
        F.col("yield_today").alias("yield_today_broken"),
    )


def zero_stale_prefix(inverter: DataFrame) -> DataFrame:
    """Zero ``yield_today`` on readings earlier than the day's lowest-``yield_today`` reading.

    The anchor is the row with the smallest stored ``yield_today`` (ties: the
    earliest sample, NULLs never anchor).
    """
    anchor = F.min(
        F.when(F.col("yield_today").isNotNull(), F.struct("yield_today", "sample"))
    ).over(_site_day())
    return inverter.select(
        "site_id",
        "sample",
        F.when(F.col("sample") < anchor["sample"], F.lit(0).cast("decimal(5,1)"))
        .otherwise(F.col("yield_today"))
        .alias("yield_today"),
    )


def counter_deltas(meter: DataFrame, start_date=None, end_date=None, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Per site and period: first and last sample and ``max - min`` of each counter.

    One aggregation with map-side partial aggregation; only one row per site,
    period and task crosses the shuffle.
    """
    rows = meter.filter(tf.day_range_filter("sample", start_date, end_date))
    aggs = [F.min("sample").alias("first_sample"), F.max("sample").alias("last_sample")]
    aggs += [(F.max(c) - F.min(c)).alias(_SHORT[c]) for c in METER_COUNTERS]
    out = rows.groupBy("site_id", period_label("sample", pattern).alias("period")).agg(*aggs)
    return out.select(
        "site_id",
        "period",
        "first_sample",
        "last_sample",
        "in_1",
        "in_2",
        "out_1",
        "out_2",
        (F.col("in_1") + F.col("in_2")).alias("kwh_in"),
        (F.col("out_1") + F.col("out_2")).alias("kwh_out"),
    )


def prior_day_baseline(meter: DataFrame) -> DataFrame:
    """Each day's closing counters (daily maxima), labelled with the next date."""
    daily = meter.groupBy("site_id", F.to_date("sample").alias("d")).agg(
        *[F.max(c).alias(c) for c in METER_COUNTERS]
    )
    return daily.select(
        "site_id",
        F.date_add("d", 1).alias("day"),
        *METER_COUNTERS,
        (F.col("kwh_in_1") + F.col("kwh_in_2")).alias("kwh_in"),
        (F.col("kwh_out_1") + F.col("kwh_out_2")).alias("kwh_out"),
    )


def daily_generation(fixed: DataFrame) -> DataFrame:
    """Per site and day: largest repaired ``yield_today``, last sample, peak ``power_ac``."""
    return fixed.groupBy("site_id", F.to_date("sample").alias("day")).agg(
        F.max("yield_today").alias("yield_today"),
        F.max("sample").alias("last_sample"),
        F.max("power_ac").alias("peak_power_ac"),
    )


def repaired_daily_generation(inverter: DataFrame) -> DataFrame:
    """``daily_generation`` of the repaired readings, from stored ones.

    A day's largest repaired yield is its highest lifetime counter minus its
    lowest, so the readings combine before they are shuffled.
    """
    return inverter.groupBy("site_id", F.to_date("sample").alias("day")).agg(
        (F.max("yield_total") - F.min("yield_total")).cast("decimal(10,1)").alias("yield_today"),
        F.max("sample").alias("last_sample"),
        F.max("power_ac").alias("peak_power_ac"),
    )


def period_generation(inverter: DataFrame, start_date=None, end_date=None, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Sum of daily repaired maxima per site and period (period of each day's last sample).

    The date range selects whole days before the repair, which is the same
    as repairing everything and then keeping the days in range.
    """
    days = inverter.filter(tf.day_range_filter("sample", start_date, end_date))
    daily = repaired_daily_generation(days)
    return daily.groupBy("site_id", period_label("last_sample", pattern).alias("period")).agg(
        F.sum("yield_today").alias("generation")
    )


def period_yield(inverter: DataFrame, grain: str = "month") -> DataFrame:
    """``max - min`` of ``yield_total`` per site and month or year."""
    if grain not in ("month", "year"):
        raise ValueError("grain must be 'month' or 'year'")
    month = F.month("sample") if grain == "month" else F.lit(None).cast("int")
    out = inverter.groupBy("site_id", F.year("sample").alias("year"), month.alias("month")).agg(
        (F.max("yield_total") - F.min("yield_total")).alias("yield")
    )
    return out


def meter_today(meter: DataFrame, as_of) -> DataFrame:
    """Today's use per counter (``max - min``) and current totals (``max``), as of a time."""
    as_of = tf.as_datetime(as_of)
    rows = meter.filter(tf.day_range_filter("sample", as_of, as_of) & (F.col("sample") <= tf.ntz(as_of)))
    names = {"kwh_in_1": "in1", "kwh_in_2": "in2", "kwh_out_1": "out1", "kwh_out_2": "out2"}
    daily = [(F.max(c) - F.min(c)).alias(f"daily_{names[c]}") for c in METER_COUNTERS]
    total = [F.max(c).alias(f"total_{names[c]}") for c in METER_COUNTERS]
    return rows.groupBy("site_id").agg(*daily, *total)


def generation_today(inverter: DataFrame, sites: DataFrame, as_of) -> DataFrame:
    """Per site in ``sites``: today's raw daily yield (0 when none) and the last day's lifetime maximum.

    Both values come from one pass over ``(as_of - 1 day, as_of]``, which
    contains the whole of today up to ``as_of``.
    """
    as_of = tf.as_datetime(as_of)
    t = tf.ntz(as_of)
    rows = inverter.filter((F.col("sample") > t - F.expr("INTERVAL 1 DAY")) & (F.col("sample") <= t))
    today = tf.day_range_filter("sample", as_of, as_of)
    agg = rows.groupBy("site_id").agg(
        F.max(F.when(today, F.col("yield_today"))).alias("daily_generation"),
        F.max("yield_total").alias("total_generation"),
    )
    return sites.select("site_id").join(agg, "site_id", "left").select(
        "site_id",
        F.coalesce("daily_generation", F.lit(0).cast("decimal(5,1)")).alias("daily_generation"),
        "total_generation",
    )


def daily_yield_repairs(inverter: DataFrame) -> DataFrame:
    """Per site and day: readings, how many the repair changed and the largest change."""
    fixed = rebase_daily_yield(inverter)
    diff = F.abs(F.col("yield_today") - F.col("yield_today_broken"))
    changed = F.col("yield_today") != F.col("yield_today_broken")
    return fixed.groupBy("site_id", F.to_date("sample").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(changed, True)).alias("changed"),
        F.coalesce(F.max(F.when(changed, diff)), F.lit(0).cast("decimal(11,1)"))
        .cast("decimal(11,1)")
        .alias("max_abs_change"),
    )


DAILY_FLOOR_SQL = """
SELECT site_id, CAST(sample AS DATE) AS day, min(yield_total) AS yield_total_min
FROM inverter GROUP BY 1, 2
"""

REBASE_DAILY_YIELD_SQL = """
SELECT i.site_id, i.sample, current_dc_1, current_dc_2, voltage_dc_1, voltage_dc_2, power_dc_1, power_dc_2,
       current_ac_1, current_ac_2, current_ac_3, voltage_ac_1, voltage_ac_2, voltage_ac_3, power_ac,
       i.yield_total - f.m AS yield_today, yield_total, net_frequency_1, net_frequency_2, net_frequency_3,
       temperature, i.yield_today AS yield_today_broken
FROM inverter i
JOIN (SELECT site_id, CAST(sample AS DATE) AS d, min(yield_total) AS m FROM inverter GROUP BY 1, 2) f
  ON f.site_id = i.site_id AND f.d = CAST(i.sample AS DATE)
"""

ZERO_STALE_PREFIX_SQL = """
WITH anchor AS (
  SELECT site_id, d, sample AS anchor_sample FROM (
    SELECT site_id, CAST(sample AS DATE) AS d, sample,
           row_number() OVER (PARTITION BY site_id, CAST(sample AS DATE) ORDER BY yield_today ASC NULLS LAST, sample) AS rn,
           yield_today
    FROM inverter) WHERE rn = 1 AND yield_today IS NOT NULL)
SELECT i.site_id, i.sample,
       CASE WHEN i.sample < a.anchor_sample THEN CAST(0 AS DECIMAL(5,1)) ELSE i.yield_today END AS yield_today
FROM inverter i LEFT JOIN anchor a ON a.site_id = i.site_id AND a.d = CAST(i.sample AS DATE)
"""

COUNTER_DELTAS_SQL = """
SELECT site_id, strftime(sample, '%Y-%m') AS period, min(sample) AS first_sample, max(sample) AS last_sample,
       max(kwh_in_1) - min(kwh_in_1) AS in_1, max(kwh_in_2) - min(kwh_in_2) AS in_2,
       max(kwh_out_1) - min(kwh_out_1) AS out_1, max(kwh_out_2) - min(kwh_out_2) AS out_2,
       (max(kwh_in_1) - min(kwh_in_1)) + (max(kwh_in_2) - min(kwh_in_2)) AS kwh_in,
       (max(kwh_out_1) - min(kwh_out_1)) + (max(kwh_out_2) - min(kwh_out_2)) AS kwh_out
FROM meter GROUP BY 1, 2
"""

PRIOR_DAY_BASELINE_SQL = """
SELECT site_id, CAST(sample AS DATE) + 1 AS day,
       max(kwh_in_1) AS kwh_in_1, max(kwh_in_2) AS kwh_in_2, max(kwh_out_1) AS kwh_out_1, max(kwh_out_2) AS kwh_out_2,
       max(kwh_in_1) + max(kwh_in_2) AS kwh_in, max(kwh_out_1) + max(kwh_out_2) AS kwh_out
FROM meter GROUP BY site_id, CAST(sample AS DATE)
"""

_FIXED_CTE = """
fixed AS (
  SELECT i.*, i.yield_total - min(i.yield_total) OVER (PARTITION BY i.site_id, CAST(i.sample AS DATE)) AS fixed_yield
  FROM inverter i)
"""

DAILY_GENERATION_SQL = f"""
WITH {_FIXED_CTE}
SELECT site_id, CAST(sample AS DATE) AS day, max(fixed_yield) AS yield_today, max(sample) AS last_sample,
       max(power_ac) AS peak_power_ac
FROM fixed GROUP BY 1, 2
"""

PERIOD_GENERATION_SQL = f"""
WITH {_FIXED_CTE},
daily AS (SELECT site_id, max(fixed_yield) AS y, max(sample) AS last_sample FROM fixed GROUP BY site_id, CAST(sample AS DATE))
SELECT site_id, strftime(last_sample, '%Y-%m') AS period, sum(y) AS generation FROM daily GROUP BY 1, 2
"""

PERIOD_YIELD_SQL = """
SELECT site_id, CAST(year(sample) AS INTEGER) AS year, CAST(month(sample) AS INTEGER) AS month,
       max(yield_total) - min(yield_total) AS yield
FROM inverter GROUP BY 1, 2, 3
"""

METER_TODAY_SQL = """
WITH p AS (SELECT max(sample) AS as_of FROM meter)
SELECT site_id,
       max(kwh_in_1) - min(kwh_in_1) AS daily_in1, max(kwh_in_2) - min(kwh_in_2) AS daily_in2,
       max(kwh_out_1) - min(kwh_out_1) AS daily_out1, max(kwh_out_2) - min(kwh_out_2) AS daily_out2,
       max(kwh_in_1) AS total_in1, max(kwh_in_2) AS total_in2, max(kwh_out_1) AS total_out1, max(kwh_out_2) AS total_out2
FROM meter, p
WHERE CAST(sample AS DATE) = CAST(p.as_of AS DATE) AND sample <= p.as_of
GROUP BY site_id
"""

GENERATION_TODAY_SQL = """
WITH p AS (SELECT max(sample) AS as_of FROM meter)
SELECT s.site_id,
       coalesce((SELECT max(i.yield_today) FROM inverter i
                 WHERE i.site_id = s.site_id AND CAST(i.sample AS DATE) = CAST(p.as_of AS DATE) AND i.sample <= p.as_of),
                CAST(0 AS DECIMAL(5,1))) AS daily_generation,
       (SELECT max(i.yield_total) FROM inverter i
        WHERE i.site_id = s.site_id AND i.sample > p.as_of - INTERVAL 1 DAY AND i.sample <= p.as_of) AS total_generation
FROM sites s, p
"""

DAILY_YIELD_REPAIRS_SQL = f"""
WITH {_FIXED_CTE}
SELECT site_id, CAST(sample AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE fixed_yield <> yield_today) AS changed,
       coalesce(max(abs(fixed_yield - yield_today)) FILTER (WHERE fixed_yield <> yield_today), 0) AS max_abs_change
FROM fixed GROUP BY 1, 2
"""
