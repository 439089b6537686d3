"""Ingest jobs: captured datagrams and serial text into the stored reading tables.

Storing is insert-if-absent on ``(site_id, sample)``: the first write wins,
stored rows never change, and replaying the same captures appends nothing.
The key test is a ``left_anti`` join against the stored table's key columns
only, restricted to the days the incoming rows touch, so a table partitioned
by day is pruned to those partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions import timefn as tf
from sunledger.operators import inverter as inv
from sunledger.operators import telegrams as tg
from sunledger.session import scratch_path
from sunledger.sources.schemas import INVERTER, INVERTER_COLUMNS, METER, METER_COLUMNS
from sunledger.sources.sinks import path_exists


def _touched_days_filter(incoming: DataFrame):
    """Filter on ``sample`` covering the days of ``incoming`` (one small aggregate)."""
    lo, hi = incoming.agg(F.min("sample"), F.max("sample")).first()
    if lo is None:
        return F.lit(False)
    return tf.day_range_filter("sample", lo, hi)


def new_keys_only(incoming: DataFrame, target: DataFrame, order_by: list[str], prune_days: bool = False) -> DataFrame:
    """Rows of ``incoming`` whose ``(site_id, sample)`` is absent from ``target``.

    Where incoming rows share a key, the first by ``order_by`` is kept.  With
    ``prune_days`` the target is read only for the days the incoming rows span.
    """
    first = incoming.groupBy("site_id", "sample").agg(
        F.min_by(F.struct(*incoming.columns), F.struct(*order_by)).alias("_r")
    ).select("_r.*")
    keys = target.select("site_id", "sample")
    if prune_days:
        keys = keys.filter(_touched_days_filter(incoming))
    return first.join(keys, ["site_id", "sample"], "left_anti")


def append_new(incoming: DataFrame, target: DataFrame, order_by: list[str]) -> DataFrame:
    """Insert-if-absent: the incoming rows whose key the target lacks (first by ``order_by``)."""
    return new_keys_only(incoming, target, order_by)


def inverter_rows_to_append(frames: DataFrame, inverter: DataFrame) -> DataFrame:
    """Readings from captured datagrams that the stored inverter table does not hold yet."""
    cand = inv.capture_candidates(frames)
    return new_keys_only(cand, inverter, ["poll_id", "attempt"]).select(*INVERTER_COLUMNS)


def meter_rows_to_append(chunks: DataFrame, meter: DataFrame, header: str = tg.DEFAULT_HEADER) -> DataFrame:
    """Readings from serial text that the stored meter table does not hold yet."""
    rows = tg.pivot_meter(tg.assemble_telegrams(chunks, header)).filter(F.col("sample").isNotNull())
    return new_keys_only(rows, meter, ["telegram_no"]).select(*METER_COLUMNS)


def run_inverter_ingest(spark: SparkSession, frames: DataFrame, target_path: str, quarantine_path: str, failed_path: str,
                        stored: DataFrame | None = None) -> DataFrame:
    """Append new readings to the stored inverter table, write rejects and failed polls apart.

    ``stored`` holds readings kept elsewhere that also count as present.  The
    frames are decoded once.  A replay adds nothing to any of the folders.
    Returns the appended rows (read back from what this run wrote).
    """
    checked = staged(spark, inv.checked_attempts(frames), "attempts")
    rejected = checked.filter(F.col("outcome") != "accepted").select(*inv.ATTEMPT_KEY, F.col("outcome").alias("reason"))
    _append_unseen(spark, rejected, quarantine_path, "reason")
    _append_unseen(spark, inv.poll_outcomes(checked).filter("failed"), failed_path)
    present = present_keys(spark, target_path, INVERTER, stored)
    rows = new_keys_only(inv.chosen_readings(checked), present, ["poll_id", "attempt"], prune_days=True)
    return append_rows(spark, rows.select(*INVERTER_COLUMNS), target_path)


def run_meter_ingest(spark: SparkSession, chunks: DataFrame, target_path: str, quarantine_path: str, unmapped_path: str,
                     header: str = tg.DEFAULT_HEADER, stored: DataFrame | None = None) -> DataFrame:
    """Append new meter readings from serial text; quarantine telegrams without a time; count unmapped codes.

    ``stored`` and replays are treated as in the inverter ingest.
    """
    telegrams = staged(spark, tg.assemble_telegrams(chunks, header), "telegrams")
    pivoted = staged(spark, tg.pivot_meter(telegrams), "meter-rows")
    _append_unseen(spark, pivoted.filter(F.col("sample").isNull()), quarantine_path)
    tg.unmapped_codes(telegrams).write.mode("overwrite").parquet(unmapped_path)
    present = present_keys(spark, target_path, METER, stored)
    rows = new_keys_only(pivoted.filter(F.col("sample").isNotNull()), present, ["telegram_no"], prune_days=True)
    return append_rows(spark, rows.select(*METER_COLUMNS), target_path)


def present_keys(spark: SparkSession, path: str, schema, elsewhere: DataFrame | None) -> DataFrame:
    """Keys stored at ``path``, which may not exist yet, and in ``elsewhere``."""
    keys = spark.createDataFrame([], "site_id long, sample timestamp_ntz")
    if path_exists(spark, path):
        keys = keys.unionByName(spark.read.schema(schema).parquet(path).select("site_id", "sample"))
    return keys if elsewhere is None else keys.unionByName(elsewhere.select("site_id", "sample"))


def staged(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once to the shared checkpoint area and read back."""
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _append_unseen(spark: SparkSession, rows: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Append the rows that ``path`` does not hold yet, so that a replay adds nothing."""
    if path_exists(spark, path):
        rows = rows.exceptAll(spark.read.schema(rows.schema).parquet(path).select(*rows.columns))
    append_rows(spark, rows, path, partition_col)


def append_rows(spark: SparkSession, rows: DataFrame, path: str, partition_col: str | None = None) -> DataFrame:
    """Stage ``rows``, append them to the table at ``path`` and return the staged copy.

    Staging first means that tests against the table finish before anything is added to it.
    """
    out = staged(spark, rows, "append")
    w = out.write.mode("append")
    (w.partitionBy(partition_col) if partition_col else w).parquet(path)
    return out
