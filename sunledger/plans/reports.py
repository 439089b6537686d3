"""Daily output, year-over-year yield and the dashboard snapshot.

Every report aggregates each side to one row per key before joining, so a
day with many meter and inverter readings never pairs them row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions import timefn as tf
from sunledger.operators.align import STATUS_REPORT_SQL, with_consumption
from sunledger.operators.counters import (
    repaired_daily_generation,
    generation_today,
    meter_today,
    prior_day_baseline,
)
from sunledger.sources.schemas import METER_COUNTERS


def daily_output(meter: DataFrame, inverter: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Per site and day: generated, exported and consumed Wh and peak power.

    Export and import are measured against the previous day's close; a day
    without one is left out.  Consumption is NULL without inverter readings.
    """
    b_lo = None if start_date is None else tf.as_date(start_date) - dt.timedelta(days=1)
    b_hi = None if end_date is None else tf.as_date(end_date) - dt.timedelta(days=1)
    days = meter.filter(tf.day_range_filter("sample", start_date, end_date))
    mday = days.groupBy("site_id", F.to_date("sample").alias("day")).agg(*[F.max(c).alias(c) for c in METER_COUNTERS])
    base = prior_day_baseline(meter.filter(tf.day_range_filter("sample", b_lo, b_hi))).select(
        "site_id", "day", F.col("kwh_in").alias("b_in"), F.col("kwh_out").alias("b_out")
    )
    gen = repaired_daily_generation(inverter.filter(tf.day_range_filter("sample", start_date, end_date)))
    j = mday.join(base, ["site_id", "day"], "inner").join(
        gen.select("site_id", "day", F.col("yield_today").alias("gen"), "peak_power_ac"), ["site_id", "day"], "left"
    )
    g = (F.col("gen") * 1000).cast("decimal(18,3)")
    e = ((F.col("kwh_out_1") + F.col("kwh_out_2") - F.col("b_out")) * 1000).cast("decimal(18,3)")
    imported = (F.col("kwh_in_1") + F.col("kwh_in_2") - F.col("b_in")) * 1000
    return j.select(
        "site_id",
        "day",
        F.date_format("day", "yyyyMMdd").alias("d"),
        g.alias("g"),
        e.alias("e"),
        F.col("peak_power_ac").alias("pp"),
        (imported + g - e).cast("decimal(18,3)").alias("c"),
    )


def typical_day(status: DataFrame) -> DataFrame:
    """Per site and month, the average day hour by hour, from status rows: watts used, generated, imported and exported."""
    mean = lambda c, name: (F.sum(F.coalesce(c, F.lit(0))).cast("double") / F.count("*")).alias(name)
    return with_consumption(status).groupBy("site_id", F.year("slot").alias("year"), F.month("slot").alias("month"), F.hour("slot").alias("hour")).agg(
        F.count("*").alias("slots"),
        mean("power_w", "use_w"),
        mean("power_ac", "generation_w"),
        mean("power_in_w", "import_w"),
        mean("power_out_w", "export_w"),
    )


def _yield_text(y, cap, places: int):
    ratio = F.round(F.try_divide(y, cap), places).cast(f"decimal(20,{places})")
    return F.concat(y.cast("string"), F.lit("("), F.coalesce(ratio.cast("string"), F.lit("")), F.lit(")"))


def year_over_year(inverter: DataFrame, sites: DataFrame, base: int = 2021, other: int = 2022) -> DataFrame:
    """Per site, each base-year month's yield and yield per kWp beside the other year's, plus an annual row."""
    def in_year(y: int):
        return tf.day_range_filter("sample", dt.date(y, 1, 1), dt.date(y, 12, 31))

    def spread(y: int):
        return F.max(F.when(F.col("year") == y, F.col("high"))) - F.min(F.when(F.col("year") == y, F.col("low")))

    monthly = (
        inverter.filter(in_year(base) | in_year(other))
        .groupBy("site_id", F.year("sample").alias("year"), F.month("sample").alias("month"))
        .agg(F.min("yield_total").alias("low"), F.max("yield_total").alias("high"))
    )
    rows = monthly.groupingSets([["site_id", "month"], ["site_id"]], "site_id", "month").agg(
        (F.grouping("month") == 1).alias("annual"),
        F.count_if(F.col("year") == base).alias("in_base"),
        F.count_if(F.col("year") == other).alias("in_other"),
        spread(base).alias("by"),
        spread(other).alias("oy"),
    )
    rows = rows.filter("in_base > 0 and (not annual or in_other > 0)").join(sites.select("site_id", "capacity_kwp"), "site_id", "left")

    def text(c: str):
        y, cap = F.col(c), F.col("capacity_kwp")
        return F.when(F.col("annual"), _yield_text(y, cap, 2)).otherwise(_yield_text(y, cap, 1))

    return rows.select(
        "site_id",
        "month",
        text("by").alias("base_text"),
        F.when(~F.col("annual") & F.col("oy").isNull(), F.lit("()")).otherwise(text("oy")).alias("other_text"),
        F.col("by").alias("base_yield"),
        F.col("oy").alias("other_yield"),
    ).orderBy("site_id", F.col("month").asc_nulls_last())


def energy_snapshot(meter: DataFrame, inverter: DataFrame, sites: DataFrame, as_of) -> DataFrame:
    """Per site, the twelve live energy values of the home dashboard."""
    m = meter_today(meter, as_of)
    g = generation_today(inverter, sites, as_of)
    j = sites.select("site_id").join(m, "site_id", "left").join(g, "site_id", "left")
    daily = F.col("daily_in1") + F.col("daily_in2") + F.col("daily_generation") - F.col("daily_out1") - F.col("daily_out2")
    total = F.col("total_in1") + F.col("total_in2") + F.col("total_generation") - F.col("total_out1") - F.col("total_out2")
    return j.select(
        "site_id",
        "daily_in1", "daily_in2", "daily_out1", "daily_out2",
        "total_in1", "total_in2", "total_out1", "total_out2",
        "daily_generation", "total_generation",
        daily.cast("decimal(14,3)").alias("daily_consumption"),
        total.cast("decimal(14,3)").alias("total_consumption"),
    )


SENSOR_KINDS = ["generation", "consumption", "in1", "in2", "out1", "out2"]


def sensor_states(snapshot: DataFrame) -> DataFrame:
    """Twelve kWh sensor states per site; zero is shown as unknown (NULL)."""
    names = [f"{p}_{k}" for p in ("daily", "total") for k in SENSOR_KINDS]
    wide = snapshot.select("site_id", *[F.col(n).cast("decimal(14,3)").alias(n) for n in names])
    long = wide.unpivot("site_id", names, "name", "value")
    return long.select(
        "site_id",
        "name",
        F.when(F.col("value") != 0, F.col("value")).alias("value"),
        F.lit("kWh").alias("unit"),
        F.when(F.col("name").startswith("daily_"), "measurement").otherwise("total_increasing").alias("state_class"),
    )


DAILY_OUTPUT_SQL = """
WITH m AS (SELECT site_id, CAST(sample AS DATE) AS day, max(kwh_in_1) AS i1, max(kwh_in_2) AS i2,
                  max(kwh_out_1) AS o1, max(kwh_out_2) AS o2 FROM meter GROUP BY 1, 2),
b AS (SELECT site_id, day + 1 AS day, i1 + i2 AS b_in, o1 + o2 AS b_out FROM m),
fixed AS (SELECT site_id, sample, power_ac,
                 yield_total - min(yield_total) OVER (PARTITION BY site_id, CAST(sample AS DATE)) AS y FROM inverter),
g AS (SELECT site_id, CAST(sample AS DATE) AS day, max(y) AS gen, max(power_ac) AS pp FROM fixed GROUP BY 1, 2)
SELECT m.site_id, m.day, strftime(m.day, '%Y%m%d') AS d, g.gen * 1000 AS g,
       (m.o1 + m.o2 - b.b_out) * 1000 AS e, g.pp AS pp,
       (m.i1 + m.i2 - b.b_in) * 1000 + g.gen * 1000 - (m.o1 + m.o2 - b.b_out) * 1000 AS c
FROM m JOIN b ON b.site_id = m.site_id AND b.day = m.day
LEFT JOIN g ON g.site_id = m.site_id AND g.day = m.day
"""

YEAR_OVER_YEAR_SQL = """
WITH mon AS (SELECT site_id, year(sample) AS y, month(sample) AS m, max(yield_total) - min(yield_total) AS yld
             FROM inverter GROUP BY 1, 2, 3),
yr AS (SELECT site_id, year(sample) AS y, max(yield_total) - min(yield_total) AS yld FROM inverter GROUP BY 1, 2),
rows AS (
  SELECT b.site_id, CAST(b.m AS INTEGER) AS month,
         CAST(b.yld AS VARCHAR) || '(' || coalesce(CAST(CAST(round(b.yld / s.capacity_kwp, 1) AS DECIMAL(20,1)) AS VARCHAR), '') || ')' AS base_text,
         CASE WHEN o.yld IS NULL THEN '()' ELSE
           CAST(o.yld AS VARCHAR) || '(' || coalesce(CAST(CAST(round(o.yld / s.capacity_kwp, 1) AS DECIMAL(20,1)) AS VARCHAR), '') || ')' END AS other_text,
         b.yld AS base_yield, o.yld AS other_yield
  FROM mon b LEFT JOIN mon o ON o.site_id = b.site_id AND o.m = b.m AND o.y = 2022
  LEFT JOIN sites s ON s.site_id = b.site_id
  WHERE b.y = 2021
  UNION ALL
  SELECT b.site_id, NULL,
         CAST(b.yld AS VARCHAR) || '(' || coalesce(CAST(CAST(round(b.yld / s.capacity_kwp, 2) AS DECIMAL(20,2)) AS VARCHAR), '') || ')',
         CAST(o.yld AS VARCHAR) || '(' || coalesce(CAST(CAST(round(o.yld / s.capacity_kwp, 2) AS DECIMAL(20,2)) AS VARCHAR), '') || ')',
         b.yld, o.yld
  FROM yr b JOIN yr o ON o.site_id = b.site_id AND o.y = 2022
  LEFT JOIN sites s ON s.site_id = b.site_id
  WHERE b.y = 2021)
SELECT * FROM rows
"""

ENERGY_SNAPSHOT_SQL = """
WITH p AS (SELECT max(sample) AS as_of FROM meter),
mt AS (
  SELECT site_id,
         max(kwh_in_1) - min(kwh_in_1) AS daily_in1, max(kwh_in_2) - min(kwh_in_2) AS daily_in2,
         max(kwh_out_1) - min(kwh_out_1) AS daily_out1, max(kwh_out_2) - min(kwh_out_2) AS daily_out2,
         max(kwh_in_1) AS total_in1, max(kwh_in_2) AS total_in2, max(kwh_out_1) AS total_out1, max(kwh_out_2) AS total_out2
  FROM meter, p WHERE CAST(sample AS DATE) = CAST(p.as_of AS DATE) AND sample <= p.as_of GROUP BY site_id),
gt AS (
  SELECT s.site_id,
         coalesce((SELECT max(i.yield_today) FROM inverter i WHERE i.site_id = s.site_id
                   AND CAST(i.sample AS DATE) = CAST(p.as_of AS DATE) AND i.sample <= p.as_of), 0) AS daily_generation,
         (SELECT max(i.yield_total) FROM inverter i WHERE i.site_id = s.site_id
          AND i.sample > p.as_of - INTERVAL 1 DAY AND i.sample <= p.as_of) AS total_generation
  FROM sites s, p)
SELECT s.site_id, daily_in1, daily_in2, daily_out1, daily_out2, total_in1, total_in2, total_out1, total_out2,
       daily_generation, total_generation,
       daily_in1 + daily_in2 + daily_generation - daily_out1 - daily_out2 AS daily_consumption,
       total_in1 + total_in2 + total_generation - total_out1 - total_out2 AS total_consumption
FROM sites s LEFT JOIN mt ON mt.site_id = s.site_id LEFT JOIN gt ON gt.site_id = s.site_id
"""

SENSOR_STATES_SQL = f"""
WITH snap AS ({ENERGY_SNAPSHOT_SQL}),
long AS (
  UNPIVOT snap ON daily_generation, daily_consumption, daily_in1, daily_in2, daily_out1, daily_out2,
                  total_generation, total_consumption, total_in1, total_in2, total_out1, total_out2
  INTO NAME name VALUE value),
names AS (SELECT s.site_id, n.name FROM sites s, (VALUES ('daily_generation'), ('daily_consumption'), ('daily_in1'),
          ('daily_in2'), ('daily_out1'), ('daily_out2'), ('total_generation'), ('total_consumption'), ('total_in1'),
          ('total_in2'), ('total_out1'), ('total_out2')) n(name))
SELECT names.site_id, names.name, CASE WHEN long.value <> 0 THEN long.value END AS value, 'kWh' AS unit,
       CASE WHEN names.name LIKE 'daily_%' THEN 'measurement' ELSE 'total_increasing' END AS state_class
FROM names LEFT JOIN long ON long.site_id = names.site_id AND long.name = names.name
"""

FLEET_DAILY_ENERGY_SQL = f"""WITH d AS ({DAILY_OUTPUT_SQL})
SELECT day, count(*) AS sites, count(g) AS sites_with_generation, sum(g) AS g_wh, sum(e) AS e_wh, sum(c) AS c_wh
FROM d GROUP BY day"""

DAILY_FORMS_SQL = f"""WITH d AS ({DAILY_OUTPUT_SQL})
SELECT site_id, day,
       'd=' || d || '&g=' || coalesce(CAST(trunc(g) AS BIGINT), 0) || '&e=' || coalesce(CAST(trunc(e) AS BIGINT), 0)
       || '&pp=' || coalesce(CAST(pp AS BIGINT), 0) || '&c=' || coalesce(CAST(trunc(c) AS BIGINT), 0) AS body
FROM d"""

DAILY_OUTPUT_UPLOAD_SQL = f"""WITH f AS ({DAILY_FORMS_SQL}), p AS (SELECT CAST(max(sample) AS DATE) AS today FROM meter)
SELECT site_id, 'output' AS kind, CAST(strftime(day, '%Y%m%d') AS BIGINT) AS batch_no, body
FROM f, p WHERE day BETWEEN p.today - 1 AND p.today"""

SENSOR_REFRESH_SQL = SENSOR_STATES_SQL


TYPICAL_DAY_SQL = f"""
SELECT site_id, year(slot) AS year, month(slot) AS month, hour(slot) AS hour, count(*) AS slots,
       avg(coalesce(power_ac, 0) + coalesce(power_in_w, 0) - coalesce(power_out_w, 0)) AS use_w,
       avg(coalesce(power_ac, 0)) AS generation_w, avg(coalesce(power_in_w, 0)) AS import_w, avg(coalesce(power_out_w, 0)) AS export_w
FROM ({STATUS_REPORT_SQL}) GROUP BY ALL
"""
