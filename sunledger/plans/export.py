"""Rendering upload requests and records, and the outbox they are stored in.

Uploads are not sent from Spark: each request is stored as a row
``(site_id, kind, batch_no, body)`` in an outbox folder partitioned by
``kind``, so a separate sender can post them and retry failures.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.functions import scan
from sunledger.functions import timefn as tf
from sunledger.operators.align import status_rows, with_consumption
from sunledger.sources.sinks import path_exists, replace_rows

OUTBOX_KEY = ["site_id", "kind", "batch_no"]


def _fixed(c, places: int):
    return F.col(c).cast(f"decimal(38,{places})").cast("string")


def status_lines(status: DataFrame, null_text: str = "", keys: tuple[str, ...] = ("site_id", "grid_sample")) -> DataFrame:
    """One upload line of fourteen comma-separated fields per status row, beside its ``keys``."""
    j = with_consumption(status)
    volts = F.round(F.col("voltage_ac").cast("decimal(20,6)"), 2).cast("decimal(20,2)").cast("string")
    fields = [
        F.date_format("date", "yyyyMMdd"),
        F.col("time"),
        _fixed("yield_wh", 3),
        F.col("power_ac").cast("string"),
        _fixed("energy_wh", 3),
        _fixed("power_w", 3),
        _fixed("temperature", 2),
        volts,
        F.col("power_dc_1").cast("string"),
        F.col("power_dc_2").cast("string"),
        _fixed("current_dc_1", 1),
        _fixed("current_dc_2", 1),
        _fixed("voltage_dc_1", 1),
        _fixed("voltage_dc_2", 1),
    ]
    line = F.concat_ws(",", *[F.coalesce(f, F.lit(null_text)) for f in fields])
    return j.select(*keys, line.alias("line"))


def hourly_status_lines(meter: DataFrame, inverter: DataFrame) -> DataFrame:
    """The lines that a status upload run for each full hour would send, and whether one run over everything sends the same.

    Each hour's range includes both ends, so a reading on a full hour is in two.  The
    run over everything is one more range of the same pass.
    """
    everything = tf.ntz(dt.datetime.min)

    def ranges(at: Column) -> Column:
        hour = tf.floor_to(at, 3600)
        before = F.when(at == hour, F.array(hour - F.expr("INTERVAL 1 HOUR"))).otherwise(F.array().cast("array<timestamp_ntz>"))
        return F.concat(F.array(everything, hour), before)

    lines = status_lines(status_rows(meter, inverter, ranges=ranges), keys=("site_id", "range_start", "grid_sample"))
    whole = F.max(F.when(F.col("range_start") == everything, F.col("line"))).over(Window.partitionBy("site_id", "grid_sample"))
    return lines.withColumn("same", F.coalesce(F.col("line") == whole, F.lit(False))).filter(F.col("range_start") != everything)


def batch_lines(lines: DataFrame, size: int = 30) -> DataFrame:
    """Each site's lines in time order, in batches of at most ``size``, as a form-encoded body.

    Lines are numbered with a blocked running count, so a site with many
    lines is not numbered in a single task; only one batch is gathered per row.
    """
    d = lines.withColumn("_t", tf.epoch_micros("grid_sample")).withColumn("_one", F.lit(1).cast("long"))
    d = scan.running(d, ["site_id"], "_t", "_one", "_n", "sum", inclusive=True, block=86_400 * 1_000_000)
    d = d.withColumn("batch_no", F.expr(f"(_n - 1) div {size}"))
    g = d.groupBy("site_id", "batch_no").agg(F.array_sort(F.collect_list(F.struct("_t", "line"))).alias("_l"))
    joined = F.array_join(F.transform("_l", lambda x: x["line"]), ";")
    return g.select(
        "site_id",
        F.col("batch_no").cast("long").alias("batch_no"),
        F.size("_l").cast("int").alias("lines"),
        F.concat(F.lit("data="), F.url_encode(joined)).alias("body"),
    )


def daily_forms(daily: DataFrame) -> DataFrame:
    """Per daily output row, the upload form with values truncated to integers and NULL sent as 0."""

    def whole(c):
        return F.coalesce(F.col(c).cast("long"), F.lit(0)).cast("string")

    body = F.concat(
        F.lit("d="), F.col("d"), F.lit("&g="), whole("g"), F.lit("&e="), whole("e"),
        F.lit("&pp="), whole("pp"), F.lit("&c="), whole("c"),
    )
    return daily.select("site_id", "day", body.alias("body"))


def export_json(readings: DataFrame) -> DataFrame:
    """One JSON record per stored reading; time as text, measures as numbers or null."""
    fmt = F.when(
        F.date_format("sample", "SSSSSS") == "000000", F.date_format("sample", "yyyy-MM-dd HH:mm:ss")
    ).otherwise(F.date_format("sample", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    cols = [fmt.alias("sample") if c == "sample" else F.col(c) for c in readings.columns]
    return readings.select("site_id", "sample", F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("json"))


def write_json(readings: DataFrame, path: str) -> None:
    """Write the JSON records as JSON lines to ``path`` (one file set per run)."""
    export_json(readings).select("json").write.mode("overwrite").text(path)


OUTBOX_SCHEMA = "site_id long, kind string, batch_no long, body string"


def write_outbox(spark: SparkSession, requests: DataFrame, path: str) -> DataFrame:
    """Store requests in the outbox partitioned by ``kind``; a rewrite replaces, never duplicates.

    A request replaces the stored one with the same ``(site_id, kind,
    batch_no)``; other stored requests stay.  Only the touched ``kind``
    partitions are rewritten.  Returns the outbox as read back.
    """
    req = requests.select("site_id", "kind", F.col("batch_no").cast("long").alias("batch_no"), "body")
    replace_rows(spark, req, path, OUTBOX_KEY, "kind")
    if not path_exists(spark, path):
        return spark.createDataFrame([], OUTBOX_SCHEMA)
    return spark.read.parquet(path).select(*OUTBOX_KEY, "body")


STATUS_KIND = "status"
OUTPUT_KIND = "output"
