"""Unbroken spells of one inverter status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.operators import inverter as inv
from sunledger.session import scratch_path


def inverter_status_spells(frames: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Per site, the longest runs of good polls with the same status, numbered in order.

    Runs are found within each site and day.  A table of days then says which of
    them go on from the day before and how many spells came earlier, so that no
    site's history is sorted in one task.
    """
    good = inv.checked_attempts(frames).filter((F.col("outcome") == "accepted") & (F.col("attempt") <= max_attempts))
    polls = good.groupBy("poll_id").agg(F.min_by(F.struct("site_id", "received_at", "status"), "attempt").alias("r"))
    polls = polls.select("poll_id", "r.*").withColumn("day", F.to_date("received_at"))
    in_order = Window.partitionBy("site_id", "day").orderBy("received_at", "poll_id")
    polls = polls.withColumn("_new", (~F.col("status").eqNullSafe(F.lag("status").over(in_order))).cast("long"))
    runs = polls.withColumn("run", F.sum("_new").over(in_order)).groupBy("site_id", "day", "run", "status").agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.count("*").alias("readings")
    )
    # Read twice; the few runs are stored rather than the frames decoded again.
    spark, path = frames.sparkSession, scratch_path(frames.sparkSession, "status-runs")
    runs.write.parquet(path)
    runs = spark.read.schema(runs.schema).parquet(path)

    by_day = Window.partitionBy("site_id").orderBy("day")
    days = runs.groupBy("site_id", "day").agg(F.min_by("status", "run").alias("_from"), F.max_by("status", "run").alias("_to"), F.max("run").alias("_runs"))
    days = days.withColumn("goes_on", F.coalesce(F.col("_from") == F.lag("_to").over(by_day), F.lit(False)).cast("long"))
    earlier = F.sum(F.col("_runs") - F.col("goes_on")).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("site_id", "day", "goes_on", F.coalesce(earlier, F.lit(0)).alias("earlier"))

    # A run that starts a spell also tells the spell before it when the next one came.
    number = F.col("earlier") + F.col("run") - F.col("goes_on")
    starts = F.col("run") > F.col("goes_on")
    told = runs.join(days, ["site_id", "day"]).withColumn("_no", number)
    told = told.withColumn("spell_no", F.explode(F.when(starts, F.array(F.col("_no") - 1, F.col("_no"))).otherwise(F.array("_no"))))
    own = F.col("spell_no") == F.col("_no")
    return told.filter("spell_no > 0").groupBy("site_id", "spell_no").agg(
        F.max(F.when(own, F.col("status"))).alias("status"),
        F.min(F.when(own, F.col("first"))).alias("first_sample"),
        F.max(F.when(own, F.col("last"))).alias("last_sample"),
        F.min(F.when(~own, F.col("first"))).alias("next_sample"),
        F.sum(F.when(own, F.col("readings"))).alias("readings"),
    )


INVERTER_STATUS_SPELLS_SQL = f"""WITH {inv.ATTEMPTS_CTE},
polls AS (SELECT site_id, poll_id, received_at, status FROM outcomes WHERE outcome = 'accepted' AND attempt <= 3
      QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY attempt) = 1),
marked AS (SELECT *, status IS DISTINCT FROM lag(status) OVER (PARTITION BY site_id ORDER BY received_at, poll_id) AS fresh FROM polls),
numbered AS (SELECT *, CAST(count_if(fresh) OVER (PARTITION BY site_id ORDER BY received_at, poll_id) AS BIGINT) AS spell_no FROM marked),
spells AS (SELECT site_id, spell_no, min(status) AS status, min(received_at) AS first_sample, max(received_at) AS last_sample, count(*) AS readings
      FROM numbered GROUP BY site_id, spell_no)
SELECT *, lead(first_sample) OVER (PARTITION BY site_id ORDER BY spell_no) AS next_sample FROM spells
"""
