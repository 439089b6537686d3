"""Yields judged by the fleet: generation on days without readings, and lasting shifts.

Windows over a site run on one row for each of its days, never on its readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.operators.quality import YIELD_VS_FLEET_SQL, yield_vs_fleet


def gap_day_generation(inverter: DataFrame, sites: DataFrame) -> DataFrame:
    """Estimated generation on days without inverter readings.

    The lifetime counter's rise over a gap is shared among its days in
    proportion to the fleet's median yield.  A day without a median takes the mean
    of the gap's others; without any, or with medians of 0 only, shares are equal.
    """
    days = inverter.filter("yield_total is not null").groupBy("site_id", F.to_date("sample").alias("day")).agg(
        F.min("yield_total").alias("low"), F.max("yield_total").alias("high")
    )
    by_day = Window.partitionBy("site_id").orderBy("day")
    ends = days.select("site_id", "day", "low", F.lag("day").over(by_day).alias("before"), F.lag("high").over(by_day).alias("high"))
    gaps = ends.filter(F.datediff("day", "before") > 1).select(
        "site_id",
        "before",
        F.greatest(F.col("low") - F.col("high"), F.lit(0)).cast("decimal(10,1)").alias("gap_generation"),
        F.explode(F.sequence(F.date_add("before", 1), F.date_sub("day", 1), F.expr("INTERVAL 1 DAY"))).alias("day"),
    )
    medians = yield_vs_fleet(inverter, sites).groupBy("day").agg(F.max("fleet_median").alias("median"))
    gap = Window.partitionBy("site_id", "before")
    shares = gaps.join(medians, "day", "left").withColumn("weight", F.coalesce("median", F.avg("median").over(gap)))
    total, length = F.sum("weight").over(gap), F.count("*").over(gap)
    share = F.when(total > 0, F.col("weight") / total).otherwise(1 / length)
    return shares.select("site_id", "day", (F.col("gap_generation").cast("double") * share).alias("generation"), "gap_generation")


def yield_breaks(inverter: DataFrame, sites: DataFrame, min_days: int = 7) -> DataFrame:
    """Per site, the day that best splits its yield against the fleet into two levels.

    The split with the smallest squared error around the means of both parts wins,
    the earliest one among errors within 1e-9.  Each part has at least ``min_days`` days.
    """
    site = Window.partitionBy("site_id")
    by_day = site.orderBy("day")
    rows = yield_vs_fleet(inverter, sites).filter("ratio is not null and peers >= 2")
    # Ratios are centred first, so that sums of squares lose no digits.
    rows = rows.select("site_id", "day", F.avg("ratio").over(site).alias("mean"), F.count("*").over(site).alias("n"), "ratio")
    rows = rows.withColumn("x", F.col("ratio") - F.col("mean"))
    rows = rows.select(
        "site_id", "mean", "n",
        F.lead("day").over(by_day).alias("day"),
        F.row_number().over(by_day).cast("long").alias("before"),
        F.sum("x").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("sum_before"),
        F.sum("x").over(site).alias("sum_all"),
        F.sum(F.col("x") * F.col("x")).over(site).alias("uncut"),
    )
    rows = rows.withColumns({"after": F.col("n") - F.col("before"), "sum_after": F.col("sum_all") - F.col("sum_before")})
    rows = rows.filter((F.col("before") >= min_days) & (F.col("after") >= min_days))
    gain = F.pow("sum_before", F.lit(2)) / F.col("before") + F.pow("sum_after", F.lit(2)) / F.col("after")
    rows = rows.withColumn("error", F.greatest(F.col("uncut") - gain, F.lit(0.0)))
    best = rows.withColumn("least", F.min("error").over(site)).filter("error <= least + 1e-9")
    best = best.groupBy("site_id").agg(F.min_by(F.struct(*rows.columns), "before").alias("s")).select("s.*")
    return best.select(
        "site_id",
        "day",
        F.col("before").alias("days_before"),
        F.col("after").alias("days_after"),
        (F.col("mean") + F.col("sum_before") / F.col("before")).alias("mean_before"),
        (F.col("mean") + F.col("sum_after") / F.col("after")).alias("mean_after"),
        F.when(F.col("uncut") >= 1e-9, 1 - F.col("error") / F.col("uncut")).alias("explained"),
    )


GAP_DAY_GENERATION_SQL = f"""
WITH v AS ({YIELD_VS_FLEET_SQL}), f AS (SELECT DISTINCT day, fleet_median AS w FROM v),
d AS (SELECT site_id, CAST(sample AS DATE) AS day, min(yield_total) AS lo, max(yield_total) AS hi FROM inverter WHERE yield_total IS NOT NULL GROUP BY ALL),
c AS (SELECT site_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d GROUP BY site_id),
g AS (SELECT c.site_id, c.day, p.day AS since, CAST(greatest(n.lo - p.hi, 0) AS DECIMAL(10,1)) AS gap_generation, f.w
      FROM c ANTI JOIN d ON c.site_id = d.site_id AND c.day = d.day ASOF JOIN d p ON c.site_id = p.site_id AND c.day > p.day
      ASOF JOIN d n ON c.site_id = n.site_id AND c.day < n.day LEFT JOIN f ON f.day = c.day),
m AS (SELECT since, site_id, avg(w) AS mean, count(*) AS n FROM g GROUP BY ALL),
s AS (SELECT g.*, n, CASE WHEN coalesce(mean, 0) = 0 THEN 1 ELSE coalesce(w, mean) END AS weight FROM g JOIN m USING (site_id, since))
SELECT site_id, day, CAST(gap_generation AS DOUBLE) * weight / sum(weight) OVER (PARTITION BY site_id, since) AS generation, gap_generation FROM s
"""

# Every split's error from the variances of its two parts.
YIELD_BREAKS_SQL = f"""
WITH v AS ({YIELD_VS_FLEET_SQL}), r AS (SELECT site_id, day, ratio FROM v WHERE ratio IS NOT NULL AND peers >= 2),
e AS (SELECT c.site_id, c.day, count_if(r.day < c.day) AS days_before, count_if(r.day >= c.day) AS days_after,
             avg(r.ratio) FILTER (r.day < c.day) AS mean_before, avg(r.ratio) FILTER (r.day >= c.day) AS mean_after,
             var_pop(r.ratio) FILTER (r.day < c.day) * days_before + var_pop(r.ratio) FILTER (r.day >= c.day) * days_after AS error,
             var_pop(r.ratio) * count(*) AS uncut
      FROM r c JOIN r USING (site_id) GROUP BY c.site_id, c.day HAVING days_before >= 7 AND days_after >= 7),
b AS (SELECT * FROM e QUALIFY error <= min(error) OVER (PARTITION BY site_id) + 1e-9)
SELECT site_id, day, days_before, days_after, mean_before, mean_after, CASE WHEN uncut >= 1e-9 THEN 1 - error / uncut END AS explained
FROM b QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY day) = 1
"""
