"""Keep the five-minute status table current as meter readings stream in.

Status rows depend on whole days (the yield repair, yesterday's close), so a
batch cannot be turned into status rows on its own.  Each batch instead
stores its readings, finds the site-days it touches plus the day after (whose
baseline it changes), recomputes ``status_report`` for exactly those
site-days from the stored readings of those days and the day before, and
replaces those site-days in the status table, leaving every other site and
day untouched.  Late readings therefore correct the slots they affect.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions import timefn as tf
from sunledger.operators.align import STATUS_REPORT_SQL, status_report
from sunledger.sources.schemas import METER_COLUMNS
from sunledger.sources.sinks import replace_rows

STATUS_COLUMNS = [
    "site_id", "slot", "grid_sample", "date", "time", "power_in_w", "power_out_w", "wh_in_1", "wh_in_2",
    "wh_out_1", "wh_out_2", "yield_wh", "power_ac", "power_dc_1", "power_dc_2", "current_dc_1", "current_dc_2",
    "voltage_dc_1", "voltage_dc_2", "voltage_ac", "temperature", "inverter_sample",
]


def recompute_days(meter: DataFrame, inverter: DataFrame, touched: DataFrame, start=None, end=None) -> DataFrame:
    """Status rows of the touched ``(site_id, day)`` slots, from the readings of those days and two days before.

    A midnight slot can take its meter reading from minutes before midnight, and
    that reading's baseline is the close of the day before.
    """
    need = touched.select("site_id", F.explode(F.array(*[F.date_add("day", -n) for n in range(3)])).alias("day")).distinct()
    m = meter.withColumn("day", F.to_date("sample")).join(need, ["site_id", "day"], "left_semi").drop("day")
    i = inverter.withColumn("day", F.to_date("sample")).join(need, ["site_id", "day"], "left_semi").drop("day")
    rows = status_report(m, i, start, end).withColumn("day", F.to_date("slot"))
    return rows.join(touched, ["site_id", "day"], "left_semi")


def start_status(
    spark: SparkSession,
    meter_stream: DataFrame,
    inverter: DataFrame,
    store_path: str,
    status_path: str,
    checkpoint_path: str,
    start=None,
    end=None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; ``store_path`` keeps the readings seen, ``status_path`` the status rows by day."""

    def process(batch: DataFrame, batch_id: int) -> None:
        # The store is partitioned by day and batch: a replayed batch overwrites
        # its own partitions, and a recomputation reads only the days it needs.
        (
            batch.select(*METER_COLUMNS)
            .withColumn("day", F.to_date("sample"))
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id")
            .parquet(store_path)
        )
        days = batch.select("site_id", F.to_date("sample").alias("day")).distinct()
        touched = days.select("site_id", F.explode(F.array(*[F.date_add("day", n) for n in range(3)])).alias("day")).distinct().persist()
        wanted = [r[0] for r in touched.select("day").distinct().collect()]
        if not wanted:
            touched.unpersist()
            return
        read_days = sorted({d for w in wanted for d in (w - dt.timedelta(days=n) for n in range(3))})
        stored = spark.read.parquet(store_path).filter(F.col("day").isin(read_days)).select(*METER_COLUMNS)
        inv = inverter.filter(tf.days_filter("sample", read_days))
        rows = recompute_days(stored, inv, touched, start, end).select(*STATUS_COLUMNS, "day")
        replace_rows(spark, rows, status_path, ["site_id", "day"], "day", replaced_keys=touched)
        touched.unpersist()

    w = meter_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 minutes")
    return w.start()


def read_status(spark: SparkSession, status_path: str) -> DataFrame:
    return spark.read.parquet(status_path).select(*STATUS_COLUMNS)


STREAM_STATUS_SQL = STATUS_REPORT_SQL
