"""The usage report: import, export, generation and consumption per period.

``usage_report`` joins two per-(site, period) aggregates, so both sides are
already reduced to one row per site and period before the join.  Ratios
join the ``sites`` dimension; the optimizer broadcasts it only when its
measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions import timefn as tf
from sunledger.functions.numeric import truncated_ratio
from sunledger.functions.period import DEFAULT_PATTERN
from sunledger.operators.counters import counter_deltas, period_generation


def usage_report(meter: DataFrame, inverter: DataFrame, start_date=None, end_date=None, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Per site and period: import, export, net use, generation, consumption and day count."""
    deltas = counter_deltas(meter, start_date, end_date, pattern)
    gen = period_generation(inverter, start_date, end_date, pattern)
    joined = deltas.join(gen, ["site_id", "period"], "left")
    return joined.select(
        "site_id",
        "period",
        F.col("first_sample").alias("start"),
        F.col("last_sample").alias("end"),
        "kwh_in",
        "kwh_out",
        (F.col("kwh_in") - F.col("kwh_out")).cast("decimal(12,3)").alias("net_usage"),
        F.col("generation").cast("decimal(20,1)").alias("generation"),
        (F.col("kwh_in") - F.col("kwh_out") + F.col("generation")).cast("decimal(22,3)").alias("consumption"),
        (tf.whole_days_between("first_sample", "last_sample") + 1).cast("int").alias("day_count"),
    ).orderBy("site_id", "start")


def _ratios(gen, out, consumption, day_count, capacity, truncate: bool):
    if truncate:
        own = truncated_ratio(F.lit(100) * (gen - out), gen, 2)
        suff = truncated_ratio(F.lit(100) * (gen - out), consumption, 2)
    else:
        own = F.when(gen != 0, F.lit(100.0) * (gen - out).cast("double") / gen.cast("double"))
        suff = F.when(consumption != 0, F.lit(100.0) * (gen - out).cast("double") / consumption.cast("double"))
    per_day = F.when(day_count != 0, gen.cast("double") / day_count.cast("double"))
    r_prod = F.when(capacity != 0, per_day / capacity.cast("double"))
    r_usage = F.when(day_count != 0, consumption.cast("double") / day_count.cast("double"))
    return [own.alias("own_usage"), suff.alias("self_suff"), r_prod.alias("r_prod"), r_usage.alias("r_usage")]


def usage_ratios(usage: DataFrame, sites: DataFrame) -> DataFrame:
    """Own use and self-sufficiency (truncated to 2 places), production per kWp and use per day."""
    return _with_ratios(usage, sites).select("site_id", "period", "own_usage", "self_suff", "r_prod", "r_usage")


def _with_ratios(usage: DataFrame, sites: DataFrame) -> DataFrame:
    ratios = _ratios(F.col("generation"), F.col("kwh_out"), F.col("consumption"), F.col("day_count"), F.col("capacity_kwp"), True)
    return usage.join(sites.select("site_id", "capacity_kwp"), "site_id", "left").select(*usage.columns, *ratios)


def daily_self_consumption(daily: DataFrame) -> DataFrame:
    """Per daily output row, the share of generation used on site and the share of consumption that it met."""
    g, e, c = F.col("g"), F.col("e"), F.col("c")
    return daily.select("site_id", "day", *_ratios(g, e, c, F.lit(1), F.lit(None).cast("decimal(8,3)"), True)[:2])


def _sum_all_or_null(c: str):
    return F.when(F.count_if(F.col(c).isNull()) == 0, F.sum(c))


def usage_totals(usage: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site, the report's total row: sums, and ratios recomputed from the sums untruncated."""
    sums = usage.groupBy("site_id").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *[_sum_all_or_null(c).alias(c) for c in ("kwh_in", "kwh_out", "net_usage", "generation", "consumption", "day_count")],
    )
    j = sums.join(sites.select("site_id", "capacity_kwp"), "site_id", "left")
    return j.select(
        "site_id",
        "start",
        "end",
        "kwh_in",
        "kwh_out",
        "net_usage",
        "generation",
        "consumption",
        F.col("day_count").cast("long").alias("day_count"),
        *_ratios(F.col("generation"), F.col("kwh_out"), F.col("consumption"), F.col("day_count"), F.col("capacity_kwp"), False),
    )


def usage_summary(meter: DataFrame, inverter: DataFrame, sites: DataFrame, start_date="2021-01-01", end_date=None, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Period rows with their ratios, closed per site by the total row (period NULL)."""
    usage = usage_report(meter, inverter, start_date, end_date, pattern)
    periods = _with_ratios(usage, sites).select(
        "site_id", "period", "start", "end", "kwh_in", "kwh_out", "net_usage", "generation", "consumption",
        F.col("day_count").cast("long").alias("day_count"), "own_usage", "self_suff", "r_prod", "r_usage",
    )
    totals = usage_totals(usage, sites).select(
        "site_id",
        F.lit(None).cast("string").alias("period"),
        "start",
        "end",
        F.col("kwh_in").try_cast("decimal(11,3)").alias("kwh_in"),
        F.col("kwh_out").try_cast("decimal(11,3)").alias("kwh_out"),
        F.col("net_usage").try_cast("decimal(12,3)").alias("net_usage"),
        F.col("generation").try_cast("decimal(20,1)").alias("generation"),
        F.col("consumption").try_cast("decimal(22,3)").alias("consumption"),
        "day_count",
        "own_usage",
        "self_suff",
        "r_prod",
        "r_usage",
    )
    return periods.unionByName(totals).orderBy("site_id", F.col("period").isNull(), "start")


USAGE_REPORT_SQL = """
WITH d AS (
  SELECT site_id, strftime(sample, '%Y-%m') AS period, min(sample) AS first_sample, max(sample) AS last_sample,
         (max(kwh_in_1) - min(kwh_in_1)) + (max(kwh_in_2) - min(kwh_in_2)) AS kwh_in,
         (max(kwh_out_1) - min(kwh_out_1)) + (max(kwh_out_2) - min(kwh_out_2)) AS kwh_out
  FROM meter GROUP BY 1, 2),
fixed AS (
  SELECT site_id, sample, yield_total - min(yield_total) OVER (PARTITION BY site_id, CAST(sample AS DATE)) AS y
  FROM inverter),
daily AS (SELECT site_id, max(y) AS y, max(sample) AS last_sample FROM fixed GROUP BY site_id, CAST(sample AS DATE)),
g AS (SELECT site_id, strftime(last_sample, '%Y-%m') AS period, sum(y) AS generation FROM daily GROUP BY 1, 2)
SELECT d.site_id, d.period, first_sample AS start, last_sample AS "end", kwh_in, kwh_out,
       kwh_in - kwh_out AS net_usage, g.generation, kwh_in - kwh_out + g.generation AS consumption,
       CAST(floor(epoch(last_sample - first_sample) / 86400) AS INTEGER) + 1 AS day_count
FROM d LEFT JOIN g ON g.site_id = d.site_id AND g.period = d.period
ORDER BY d.site_id, start
"""

_USAGE_CTE = USAGE_REPORT_SQL.strip().rsplit("ORDER BY", 1)[0]

USAGE_RATIOS_SQL = f"""
WITH u AS ({_USAGE_CTE})
SELECT u.site_id, u.period,
       CASE WHEN generation <> 0 THEN CAST(CAST(100 * (generation - kwh_out) * 1000 AS HUGEINT) * 100
            // CAST(generation * 1000 AS HUGEINT) AS DOUBLE) / 100 END AS own_usage,
       CASE WHEN consumption <> 0 THEN CAST(CAST(100 * (generation - kwh_out) * 1000 AS HUGEINT) * 100
            // CAST(consumption * 1000 AS HUGEINT) AS DOUBLE) / 100 END AS self_suff,
       CASE WHEN s.capacity_kwp <> 0 AND day_count <> 0 THEN CAST(generation AS DOUBLE) / day_count / CAST(s.capacity_kwp AS DOUBLE) END AS r_prod,
       CASE WHEN day_count <> 0 THEN CAST(consumption AS DOUBLE) / day_count END AS r_usage
FROM u LEFT JOIN sites s ON s.site_id = u.site_id
"""

USAGE_TOTALS_SQL = f"""
WITH u AS ({_USAGE_CTE}),
t AS (
  SELECT site_id, min(start) AS start, max("end") AS "end",
         CASE WHEN count(*) = count(kwh_in) THEN sum(kwh_in) END AS kwh_in,
         CASE WHEN count(*) = count(kwh_out) THEN sum(kwh_out) END AS kwh_out,
         CASE WHEN count(*) = count(net_usage) THEN sum(net_usage) END AS net_usage,
         CASE WHEN count(*) = count(generation) THEN sum(generation) END AS generation,
         CASE WHEN count(*) = count(consumption) THEN sum(consumption) END AS consumption,
         CAST(sum(day_count) AS BIGINT) AS day_count
  FROM u GROUP BY site_id)
SELECT t.*,
       CASE WHEN generation <> 0 THEN 100.0 * CAST(generation - kwh_out AS DOUBLE) / CAST(generation AS DOUBLE) END AS own_usage,
       CASE WHEN consumption <> 0 THEN 100.0 * CAST(generation - kwh_out AS DOUBLE) / CAST(consumption AS DOUBLE) END AS self_suff,
       CASE WHEN s.capacity_kwp <> 0 AND day_count <> 0 THEN CAST(generation AS DOUBLE) / day_count / CAST(s.capacity_kwp AS DOUBLE) END AS r_prod,
       CASE WHEN day_count <> 0 THEN CAST(consumption AS DOUBLE) / day_count END AS r_usage
FROM t LEFT JOIN sites s ON s.site_id = t.site_id
"""

USAGE_SUMMARY_SQL = f"""WITH u AS ({_USAGE_CTE}),
r AS ({USAGE_RATIOS_SQL}),
t AS ({USAGE_TOTALS_SQL})
SELECT u.site_id, u.period, u.start, u."end", u.kwh_in, u.kwh_out, u.net_usage, u.generation, u.consumption,
       CAST(u.day_count AS BIGINT) AS day_count, r.own_usage, r.self_suff, r.r_prod, r.r_usage
FROM u JOIN r ON r.site_id = u.site_id AND r.period = u.period
UNION ALL
SELECT site_id, NULL, start, "end", kwh_in, kwh_out, net_usage, generation, consumption, day_count,
       own_usage, self_suff, r_prod, r_usage
FROM t"""
