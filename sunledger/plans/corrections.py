"""Daily uploads that late captures have made wrong.

Only days that new readings can change are worked out again: their own day, and
for meter readings the day after, whose baseline they move.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions import timefn as tf
from sunledger.plans import export, ingest
from sunledger.plans.reports import daily_output


def touched_days(new_meter: DataFrame, new_inverter: DataFrame) -> DataFrame:
    """The site-days whose upload form new readings can change."""
    days = lambda rows, after: rows.select("site_id", F.explode(F.array(*(F.date_add(F.to_date("sample"), n) for n in after))).alias("day"))
    return days(new_meter, (0, 1)).unionByName(days(new_inverter, (0,))).distinct()


def forms_of_days(meter: DataFrame, inverter: DataFrame, touched: DataFrame) -> DataFrame:
    """The upload forms of some site-days, from the readings of these and of the days before."""
    first, last = touched.agg(F.min("day"), F.max("day")).first()
    if first is None:  # nothing is touched, and nothing is read
        first = last = dt.date(1, 1, 2)
    read = touched.select("site_id", F.explode(F.array("day", F.date_sub("day", 1))).alias("day")).distinct()
    near = lambda rows: rows.filter(tf.day_range_filter("sample", first - dt.timedelta(days=1), last)).withColumn("day", F.to_date("sample"))
    m, i = (near(rows).join(read, ["site_id", "day"], "left_semi").drop("day") for rows in (meter, inverter))
    return export.daily_forms(daily_output(m, i)).join(touched, ["site_id", "day"], "left_semi")


def output_corrections(meter: DataFrame, inverter: DataFrame, new_meter: DataFrame, new_inverter: DataFrame) -> DataFrame:
    """Site-days whose upload form changes once the new readings count: ``old_body`` (NULL if none) and ``new_body``."""
    touched = touched_days(new_meter, new_inverter)
    old = forms_of_days(meter, inverter, touched).withColumnRenamed("body", "old_body")
    new = forms_of_days(meter.unionByName(new_meter), inverter.unionByName(new_inverter), touched).withColumnRenamed("body", "new_body")
    return new.join(old, ["site_id", "day"], "left").filter(~F.col("old_body").eqNullSafe(F.col("new_body"))).select("site_id", "day", "old_body", "new_body")


def run_output_corrections(spark: SparkSession, meter: DataFrame, inverter: DataFrame, chunks: DataFrame, frames: DataFrame, outbox_path: str) -> DataFrame:
    """Queue the forms that captures not yet stored would correct, and return them with the old ones.

    The stored readings stay as they are.  A rerun replaces the queued requests.
    """
    new_meter = ingest.staged(spark, ingest.meter_rows_to_append(chunks, meter), "late-meter")
    new_inverter = ingest.staged(spark, ingest.inverter_rows_to_append(frames, inverter), "late-inverter")
    changed = ingest.staged(spark, output_corrections(meter, inverter, new_meter, new_inverter), "corrections")
    day_no = F.date_format("day", "yyyyMMdd").cast("long")
    requests = changed.select("site_id", F.lit(export.OUTPUT_KIND).alias("kind"), day_no.alias("batch_no"), F.col("new_body").alias("body"))
    export.write_outbox(spark, requests, outbox_path)
    return changed
