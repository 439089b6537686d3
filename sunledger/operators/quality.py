"""Data-quality audits and fleet-wide views over readings and captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions import scan
from sunledger.functions.quantiles import exact_median, exact_median_of_doubles
from sunledger.operators import inverter as inv
from sunledger.operators.counters import period_yield, repaired_daily_generation
from sunledger.sources.schemas import INVERTER_MEASURES, METER_COUNTERS
from sunledger.session import scratch_path


def frame_reject_summary(frames: DataFrame) -> DataFrame:
    """Per site and outcome: distinct attempts and distinct polls with that outcome.

    Attempts are already partitioned by ``poll_id``, so the per-poll step
    needs no exchange; only one row per (site, outcome, poll) is shuffled.
    """
    a = inv.checked_attempts(frames)
    per_poll = a.groupBy("poll_id", "site_id", "outcome").agg(F.count(F.lit(1)).alias("n"))
    return per_poll.groupBy("site_id", "outcome").agg(
        F.sum("n").cast("long").alias("attempts"), F.count(F.lit(1)).alias("polls")
    )


def device_clock_drift(frames: DataFrame) -> DataFrame:
    """Per site: how far the inverter clock runs from the capture time, over accepted attempts.

    The median is exact (a distributed radix select), so a site with a very
    large number of attempts is never gathered into one task.
    """
    a = inv.checked_attempts(frames).filter(F.col("outcome") == "accepted")
    # The drift column is read by several passes; store it rather than decode the frames again.
    spark, path = frames.sparkSession, scratch_path(frames.sparkSession, "clock-drift")
    a.select("site_id", F.timestamp_diff("MICROSECOND", F.col("received_at"), F.col("device_time")).alias("drift_us")).write.parquet(path)
    d = spark.read.schema("site_id long, drift_us long").parquet(path)
    stats = d.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("readings"),
        (F.min("drift_us") / 1e6).alias("min_drift_s"),
        (F.max("drift_us") / 1e6).alias("max_drift_s"),
    )
    med = exact_median(d, ["site_id"], "drift_us").select("site_id", (F.col("median") / 1e6).alias("median_drift_s"))
    return stats.join(med, "site_id").select("site_id", "readings", "median_drift_s", "min_drift_s", "max_drift_s")


def poll_success_daily(frames: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Per site and day (of the poll's first receive time): polls, failed polls and success rate."""
    a = inv.checked_attempts(frames)
    within = F.col("attempt") <= max_attempts
    polls = a.groupBy("poll_id").agg(
        F.min("site_id").alias("site_id"),
        F.min("received_at").alias("first_at"),
        F.min(F.when(within & (F.col("outcome") == "accepted"), F.col("attempt"))).alias("chosen"),
    )
    out = polls.groupBy("site_id", F.to_date("first_at").alias("day")).agg(
        F.count(F.lit(1)).alias("polls"), F.count(F.when(F.col("chosen").isNull(), True)).alias("failed")
    )
    return out.withColumn("success_rate", (F.col("polls") - F.col("failed")) / F.col("polls"))


def meter_gap_days(meter: DataFrame) -> DataFrame:
    """Calendar days without any meter reading between a site's first and last reading day."""
    have = meter.select("site_id", F.to_date("sample").alias("day")).distinct()
    bounds = have.groupBy("site_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    spine = bounds.select("site_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return spine.join(have, ["site_id", "day"], "left_anti")


def inverter_gap_days(inverter: DataFrame) -> DataFrame:
    """Calendar days without any inverter reading between a site's first and last reading day."""
    return meter_gap_days(inverter)


def meter_capture_conflicts(chunks: DataFrame, meter: DataFrame, header: str = "/ISK") -> DataFrame:
    """Meter readings decoded from serial text whose key is already stored, and whether all measures agree.

    Of telegrams giving the same key, the earliest is compared, as the ingest would store it.
    """
    from sunledger.operators import telegrams as tg
    from sunledger.sources.schemas import METER_MEASURES

    rows = tg.pivot_meter(tg.assemble_telegrams(chunks, header)).filter(F.col("sample").isNotNull())
    first = rows.groupBy("site_id", "sample").agg(F.min_by(F.struct(*rows.columns), F.col("telegram_no")).alias("r")).select("r.*")
    stored = meter.select("site_id", "sample", *[F.col(n).alias(f"s_{n}") for n, _ in METER_MEASURES])
    j = first.join(stored, ["site_id", "sample"], "inner")
    same = F.lit(True)
    for n, _ in METER_MEASURES:
        same = same & F.col(n).eqNullSafe(F.col(f"s_{n}"))
    return j.select("site_id", "sample", "telegram_no", same.alias("same"))


def days_without_clock(telegrams: DataFrame) -> DataFrame:
    """``site_id``, ``day`` and ``no_time``: the telegrams without a time, on the day of the nearest one with a time.

    ``telegrams`` has ``site_id``, ``telegram_no`` and ``day``.  The last earlier
    time counts, or else the first later one; ``day`` is NULL if a site has none.
    """
    days = 100_000  # more than a calendar needs, so that number and day share one whole number
    known = F.when(F.col("day").isNotNull(), F.col("telegram_no") * days + F.unix_date("day"))
    rows = scan.running(telegrams.withColumn("_known", known), ["site_id"], "telegram_no", "_known", "_latest", "max").filter("day is null")
    first = telegrams.filter("day is not null").groupBy("site_id").agg(F.min_by("day", "telegram_no").alias("_first"))
    day = F.coalesce(F.date_from_unix_date((F.col("_latest") % days).cast("int")), "_first")
    return rows.join(first, "site_id", "left").groupBy("site_id", day.alias("day")).agg(F.count("*").alias("no_time"))


def site_health_daily(meter: DataFrame, inverter: DataFrame, frames: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per site and day from its first to its last in any source: gaps, failed polls, telegrams without a time and falling counters.

    Telegrams of a site whose meter never gives a time are on a row without a day.
    """
    from sunledger.operators import telegrams as tg

    # The telegrams' days are read by several passes; two narrow columns are stored rather than the text read again.
    spark, path = meter.sparkSession, scratch_path(meter.sparkSession, "telegram-days")
    tg.pivot_meter(tg.assemble_telegrams(chunks)).select("site_id", "telegram_no", F.to_date("sample").alias("day")).write.parquet(path)
    telegrams = spark.read.schema("site_id long, telegram_no long, day date").parquet(path)

    seen = lambda rows, at, name: rows.select("site_id", F.to_date(at).alias("day")).distinct().withColumn(name, F.lit(False))
    stored = seen(meter, "sample", "meter_gap"), seen(inverter, "sample", "inverter_gap")
    other = frames.select("site_id", F.to_date("received_at").alias("day")).unionByName(telegrams.select("site_id", "day"))
    every = other.unionByName(stored[0].select("site_id", "day")).unionByName(stored[1].select("site_id", "day"))
    bounds = every.filter("day is not null").groupBy("site_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    spine = bounds.select("site_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))

    polls = poll_success_daily(frames).select("site_id", "day", (F.col("failed") / F.col("polls")).alias("poll_failure_rate"))
    falls = counter_regressions(meter).groupBy("site_id", F.to_date("sample").alias("day")).agg(F.count("*").alias("regressions"))
    no_time = days_without_clock(telegrams)
    out = spine
    for signal in (*stored, polls, no_time, falls):
        out = out.join(signal, ["site_id", "day"], "left")
    out = out.select(
        "site_id",
        "day",
        F.col("meter_gap").isNull().alias("meter_gap"),
        F.col("inverter_gap").isNull().alias("inverter_gap"),
        "poll_failure_rate",
        F.coalesce("no_time", F.lit(0)).alias("no_time"),
        F.coalesce("regressions", F.lit(0)).alias("regressions"),
    )
    return out.unionByName(no_time.filter("day is null"), allowMissingColumns=True)


def counter_regressions(meter: DataFrame) -> DataFrame:
    """Readings where a lifetime counter is lower than at the site's previous reading of it.

    Windows run per (site, counter, day), so a site with a long history is
    split into days; each day's first reading is compared with the previous
    reporting day's last value, found from a small per-day table.
    """
    long = meter.select(
        "site_id",
        "sample",
        F.explode(F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).alias("value")) for c in METER_COUNTERS])).alias("c"),
    ).select("site_id", "sample", "c.counter", "c.value").filter(F.col("value").isNotNull())
    long = long.withColumn("day", F.to_date("sample"))
    w = Window.partitionBy("site_id", "counter", "day").orderBy("sample")
    within = long.select(
        "*",
        F.lag("sample").over(w).alias("prev_sample"),
        F.lag("value").over(w).alias("prev_value"),
    )
    last = long.groupBy("site_id", "counter", "day").agg(F.max_by(F.struct("sample", "value"), "sample").alias("last"))
    wd = Window.partitionBy("site_id", "counter").orderBy("day")
    carry = last.select("site_id", "counter", "day", F.lag("last").over(wd).alias("carry"))
    j = within.join(carry, ["site_id", "counter", "day"], "left")
    prev_sample = F.coalesce("prev_sample", F.col("carry.sample"))
    prev_value = F.when(F.col("prev_sample").isNotNull(), F.col("prev_value")).otherwise(F.col("carry.value"))
    out = j.select("site_id", "sample", "counter", prev_sample.alias("previous_sample"), prev_value.alias("previous_value"), "value")
    return out.filter(F.col("value") < F.col("previous_value"))


def ingest_conflicts(frames: DataFrame, inverter: DataFrame) -> DataFrame:
    """Captured readings whose key is already stored, and whether all measures agree."""
    cand = inv.capture_candidates(frames)
    stored = inverter.select("site_id", "sample", *[F.col(n).alias(f"s_{n}") for n, _ in INVERTER_MEASURES])
    j = cand.join(stored, ["site_id", "sample"], "inner")
    same = F.lit(True)
    for n, _ in INVERTER_MEASURES:
        same = same & F.col(n).eqNullSafe(F.col(f"s_{n}"))
    return j.select("site_id", "sample", "poll_id", same.alias("same"))


def peak_power_days(inverter: DataFrame) -> DataFrame:
    """Per site: the highest output power, the earliest day it occurred and its first sample."""
    best = inverter.filter(F.col("power_ac").isNotNull()).groupBy("site_id").agg(
        F.min(F.struct((-F.col("power_ac").cast("long")).alias("neg"), F.col("sample").alias("sample"))).alias("b")
    )
    return best.select(
        "site_id", F.to_date("b.sample").alias("day"), (-F.col("b.neg")).cast("int").alias("peak_power_ac"), F.col("b.sample").alias("first_sample")
    )


def yield_vs_fleet(inverter: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site and day: generation per installed kWp, beside the median of all sites that day.

    Site-days without a yield and sites without a capacity above 0 are left out.
    """
    capacity = sites.filter("capacity_kwp > 0").select("site_id", "capacity_kwp")
    specific = F.col("yield_today").cast("double") / F.col("capacity_kwp").cast("double")
    days = repaired_daily_generation(inverter).filter("yield_today is not null").join(capacity, "site_id")
    # Read by several passes; one row for each site and day is stored rather than the readings aggregated again.
    path = scratch_path(inverter.sparkSession, "specific-yield")
    days.select("site_id", "day", specific.alias("specific_yield")).write.parquet(path)
    days = inverter.sparkSession.read.schema("site_id long, day date, specific_yield double").parquet(path)
    fleet = days.groupBy("day").agg(F.count("*").alias("peers")).join(exact_median_of_doubles(days, ["day"], "specific_yield"), "day")
    ratio = F.when(F.col("median") != 0, F.col("specific_yield") / F.col("median"))
    return days.join(fleet, "day").select("site_id", "day", "specific_yield", "peers", F.col("median").alias("fleet_median"), ratio.alias("ratio"))


YIELD_VS_FLEET_SQL = """
WITH g AS (SELECT site_id, CAST(sample AS DATE) AS day, max(yield_total) - min(yield_total) AS y FROM inverter GROUP BY ALL),
s AS (SELECT site_id, day, CAST(y AS DOUBLE) / CAST(capacity_kwp AS DOUBLE) AS specific_yield
      FROM g JOIN sites USING (site_id) WHERE y IS NOT NULL AND capacity_kwp > 0),
f AS (SELECT day, count(*) AS peers, quantile_cont(specific_yield, 0.5) AS fleet_median FROM s GROUP BY day)
SELECT site_id, day, specific_yield, peers, fleet_median,
       CASE WHEN fleet_median <> 0 THEN specific_yield / fleet_median END AS ratio
FROM s JOIN f USING (day)
"""


def specific_yield_ranking(inverter: DataFrame, sites: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` sites with the highest yield per installed kWp."""
    monthly = period_yield(inverter, "month")
    cap = sites.filter(F.col("capacity_kwp").isNotNull() & (F.col("capacity_kwp") != 0)).select("site_id", "capacity_kwp")
    j = monthly.join(cap, "site_id", "inner").withColumn(
        "specific_yield", F.col("yield").cast("double") / F.col("capacity_kwp").cast("double")
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("specific_yield").desc(), F.col("site_id").asc())
    ranked = j.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("year", "month", "rank", "site_id", "yield", "specific_yield")


def approx_power_quantiles(inverter: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per site and month: readings while producing and approximate p50, p90, p99 of output power.

    ``percentile_approx`` keeps a fixed-size mergeable sketch per group, so
    memory does not grow with the group; ``accuracy`` 1000 bounds the rank
    error to 0.1% of the readings.
    """
    rows = inverter.filter(F.col("power_ac") > 0)
    q = F.percentile_approx("power_ac", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("site_id", F.year("sample").alias("year"), F.month("sample").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), q.alias("q")
    )
    return out.select(
        "site_id", "year", "month", "readings",
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"),
    )


def fleet_daily_energy(daily: DataFrame) -> DataFrame:
    """Per day: reporting sites and fleet totals of generated, exported and consumed Wh."""
    return daily.groupBy("day").agg(
        F.count(F.lit(1)).alias("sites"),
        F.count("g").alias("sites_with_generation"),
        F.sum("g").cast("decimal(28,3)").alias("g_wh"),
        F.sum("e").cast("decimal(28,3)").alias("e_wh"),
        F.sum("c").cast("decimal(28,3)").alias("c_wh"),
    )




METER_GAP_DAYS_SQL = """
WITH have AS (SELECT DISTINCT site_id, CAST(sample AS DATE) AS day FROM meter),
b AS (SELECT site_id, min(day) AS lo, max(day) AS hi FROM have GROUP BY site_id),
spine AS (SELECT site_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT s.site_id, s.day FROM spine s ANTI JOIN have h ON h.site_id = s.site_id AND h.day = s.day
"""

COUNTER_REGRESSIONS_SQL = """
WITH long AS (
  UNPIVOT (SELECT site_id, sample, kwh_in_1, kwh_in_2, kwh_out_1, kwh_out_2 FROM meter)
  ON kwh_in_1, kwh_in_2, kwh_out_1, kwh_out_2 INTO NAME counter VALUE value),
w AS (SELECT site_id, sample, counter, value,
             lag(sample) OVER (PARTITION BY site_id, counter ORDER BY sample) AS previous_sample,
             lag(value) OVER (PARTITION BY site_id, counter ORDER BY sample) AS previous_value
      FROM long WHERE value IS NOT NULL)
SELECT site_id, sample, counter, previous_sample, previous_value, value FROM w WHERE value < previous_value
"""

PEAK_POWER_DAYS_SQL = """
SELECT site_id, CAST(arg_min(sample, (-power_ac, sample)) AS DATE) AS day, max(power_ac) AS peak_power_ac,
       arg_min(sample, (-power_ac, sample)) AS first_sample
FROM inverter WHERE power_ac IS NOT NULL GROUP BY site_id
"""

SPECIFIC_YIELD_RANKING_SQL = """
WITH m AS (SELECT site_id, CAST(year(sample) AS INTEGER) AS year, CAST(month(sample) AS INTEGER) AS month,
                  max(yield_total) - min(yield_total) AS yield FROM inverter GROUP BY 1, 2, 3),
j AS (SELECT m.*, CAST(m.yield AS DOUBLE) / CAST(s.capacity_kwp AS DOUBLE) AS specific_yield
      FROM m JOIN sites s ON s.site_id = m.site_id WHERE s.capacity_kwp IS NOT NULL AND s.capacity_kwp <> 0),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY specific_yield DESC, site_id) AS INTEGER) AS rank FROM j)
SELECT year, month, rank, site_id, yield, specific_yield FROM r WHERE rank <= 10
"""

INVERTER_GAP_DAYS_SQL = METER_GAP_DAYS_SQL.replace("FROM meter", "FROM inverter")


def _site_health_sql() -> str:
    from sunledger.operators import telegrams as tg

    return f"""
WITH t AS (SELECT site_id, telegram_no, CAST(sample AS DATE) AS day FROM ({tg.PIVOT_METER_SQL})),
c AS (SELECT *, last_value(day IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY telegram_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS earlier,
             first_value(day IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY telegram_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS later FROM t),
n AS (SELECT site_id, coalesce(earlier, later) AS day, count(*) AS no_time FROM c WHERE day IS NULL GROUP BY ALL),
m AS (SELECT DISTINCT site_id, CAST(sample AS DATE) AS day FROM meter),
i AS (SELECT DISTINCT site_id, CAST(sample AS DATE) AS day FROM inverter),
b AS (SELECT site_id, min(day) AS lo, max(day) AS hi FROM (
        FROM m UNION ALL FROM i UNION ALL SELECT site_id, CAST(received_at AS DATE) FROM frames UNION ALL SELECT site_id, day FROM t)
      WHERE day IS NOT NULL GROUP BY site_id),
s AS (SELECT site_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
p AS (SELECT site_id, day, failed / polls AS poll_failure_rate FROM ({inv.POLL_SUCCESS_DAILY_SQL})),
r AS (SELECT site_id, CAST(sample AS DATE) AS day, count(*) AS regressions FROM ({COUNTER_REGRESSIONS_SQL}) GROUP BY ALL)
SELECT s.site_id, s.day, m.day IS NULL AS meter_gap, i.day IS NULL AS inverter_gap, poll_failure_rate,
       coalesce(no_time, 0) AS no_time, coalesce(regressions, 0) AS regressions
FROM s LEFT JOIN m USING (site_id, day) LEFT JOIN i USING (site_id, day) LEFT JOIN p USING (site_id, day)
LEFT JOIN n USING (site_id, day) LEFT JOIN r USING (site_id, day)
UNION ALL SELECT site_id, NULL, NULL, NULL, NULL, no_time, NULL FROM n WHERE day IS NULL
"""


SITE_HEALTH_DAILY_SQL = _site_health_sql()
