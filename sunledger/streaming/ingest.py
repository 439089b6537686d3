"""Continuous inverter ingest from captured datagrams.

Each micro-batch is validated, decoded and screened once, like the batch ingest;
rejected attempts go to the quarantine folder under the batch's id (so a
replayed batch overwrites, never duplicates, its quarantine rows) and the
good readings are inserted if their key is absent.  The key test reads the
target as it stands, so rows however late are still accepted, and a batch
replayed after a failure finds its own rows already stored and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunledger.operators import inverter as inv
from sunledger.plans.ingest import append_rows, new_keys_only, present_keys, staged
from sunledger.sources import schemas

QUARANTINE_SCHEMA = "site_id long, poll_id long, attempt int, received_at timestamp_ntz, reason string, arrivals long"


def store_frames(spark: SparkSession, frames: DataFrame, batch_id: int, target_path: str, quarantine_path: str, stored: DataFrame | None) -> DataFrame:
    """Ingest one micro-batch; returns each poll's good reading, stored before or not."""
    arrivals = frames.groupBy("poll_id", "attempt").agg(F.count("*").alias("arrivals"))
    checked = staged(spark, inv.checked_attempts(frames).join(arrivals, ["poll_id", "attempt"]), "attempts")
    rejected = checked.filter(F.col("outcome") != "accepted").select(*inv.ATTEMPT_KEY, F.col("outcome").alias("reason"), "arrivals")
    rejected.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
    readings = inv.chosen_readings(checked)
    # Only the stored days this batch spans are read for the key test.
    present = present_keys(spark, target_path, schemas.INVERTER, stored)
    rows = new_keys_only(readings, present, ["poll_id", "attempt"], prune_days=True)
    append_rows(spark, rows.select(*schemas.INVERTER_COLUMNS), target_path)
    return readings


def start_ingest(
    spark: SparkSession,
    frames_stream: DataFrame,
    target_path: str,
    checkpoint_path: str,
    quarantine_path: str,
    stored: DataFrame | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; ``stored`` holds readings kept elsewhere that also count as present."""

    def process(batch: DataFrame, batch_id: int) -> None:
        store_frames(spark, batch, batch_id, target_path, quarantine_path, stored)

    w = frames_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """One row per rejected attempt: why, how often it arrived, and the batch that stored it first.

    Each batch counts its own arrivals, and a replay replaces them, so none counts twice.
    """
    by_batch = spark.read.schema(f"{QUARANTINE_SCHEMA}, batch_id long").parquet(quarantine_path)
    first = F.min_by(F.struct("site_id", "received_at", "reason"), "batch_id").alias("r")
    found = by_batch.groupBy("poll_id", "attempt").agg(first, F.sum("arrivals").alias("arrivals"), F.min("batch_id").alias("batch_id"))
    return found.select("r.site_id", "poll_id", "attempt", "r.received_at", "r.reason", "arrivals", "batch_id")


STREAM_INGEST_QUARANTINE_SQL = f"""
SELECT v.site_id, v.poll_id, v.attempt, v.received_at, coalesce(v.reject_reason, s.quarantine_reason) AS reason,
       (SELECT count(*) FROM frames f WHERE f.poll_id = v.poll_id AND f.attempt = v.attempt) AS arrivals
FROM ({inv.VALIDATE_FRAMES_SQL}) v LEFT JOIN ({inv.SCREEN_READINGS_SQL}) s ON s.poll_id = v.poll_id AND s.attempt = v.attempt
WHERE coalesce(v.reject_reason, s.quarantine_reason) IS NOT NULL
"""
