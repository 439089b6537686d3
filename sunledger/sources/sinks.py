"""Idempotent table writes used by jobs and streams.

Parquet has no row-level update, so "replace these rows" is done per
partition: the partitions touched by the new rows are read, the rows being
replaced are removed with an anti-join, the new rows are added, and the
result is staged in the shared checkpoint folder before it overwrites only
those partitions (dynamic partition overwrite).  Re-running a write with the
same rows leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.session import scratch_path


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def replace_rows(
    spark: SparkSession,
    new_rows: DataFrame,
    path: str,
    match_cols: list[str],
    partition_col: str,
    replaced_keys: DataFrame | None = None,
) -> None:
    """Make ``path`` hold ``new_rows`` in place of the stored rows that share ``match_cols``.

    ``replaced_keys`` (default: the keys of ``new_rows``) names the stored rows
    to remove, so a recomputation can also delete rows that no longer exist.
    Only partitions of ``partition_col`` that the keys touch are rewritten.
    """
    base = scratch_path(spark, "replace")
    new_rows.write.parquet(f"{base}/new")
    new = spark.read.schema(new_rows.schema).parquet(f"{base}/new")
    if not path_exists(spark, path):
        # Nothing stored yet, so nothing is read back: write the rows directly.
        if not new.isEmpty():
            new.write.partitionBy(partition_col).parquet(path)
        return
    keys = (replaced_keys if replaced_keys is not None else new).select(*match_cols).distinct()
    parts = [r[0] for r in keys.select(partition_col).distinct().collect()]
    existing = spark.read.parquet(path).filter(F.col(partition_col).isin(parts))
    before = {r[0] for r in existing.select(partition_col).distinct().collect()}
    keep = existing.join(keys, match_cols, "left_anti").select(*new.columns)
    new.unionByName(keep).write.parquet(f"{base}/merged")
    merged = spark.read.schema(new.schema).parquet(f"{base}/merged")
    after = {r[0] for r in merged.select(partition_col).distinct().collect()}
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
    # A dynamic overwrite leaves partitions without new rows as they were, so emptied ones are overwritten by name.
    for emptied in before - after:
        merged.limit(0).drop(partition_col).write.mode("overwrite").parquet(f"{path}/{partition_col}={emptied}")
