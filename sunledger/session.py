"""Session settings the jobs rely on, and the shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: wall-clock times in UTC, adaptive execution
# (coalesces small shuffles, splits skewed join partitions at run time).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to an existing session."""
    for k, v in SESSION_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def build_session(master: str | None = None, app_name: str = "sunledger", shuffle_partitions: int | None = None,
                  checkpoint_folder: str | None = None) -> SparkSession:
    """A session for command-line runs; on a cluster the master comes from spark-submit."""
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_folder:
        b = b.config("spark.checkpoint.dir", checkpoint_folder)
    for k, v in SESSION_SETTINGS.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it, so it
    must be storage every executor can reach.  It is never invented here.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    if d.startswith("file:"):
        d = d[len("file:"):]
    return d.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the checkpoint folder for one run of one job."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
