"""Scans of the stored and captured tables.

Each table is a Parquet dataset (a file or a folder, possibly partitioned)
named after the table inside one location.  Reads use the fixed schemas, so
filters on ``sample`` and column projections reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.sources import schemas


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan ``<location>/<name>.parquet`` with the table's fixed schema."""
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(location, name))
    return df.select(*[f.name for f in schema.fields])


def read_readings(
    spark: SparkSession,
    kind: str,
    location: str,
    format: str = "parquet",
    jdbc_options: dict[str, str] | None = None,
    site_range: tuple[int, int, int] | None = None,
) -> DataFrame:
    """Scan the stored ``meter`` or ``inverter`` readings, values unchanged.

    ``format`` is ``parquet`` (``location`` is the folder holding the table)
    or ``jdbc`` (``location`` is a JDBC URL and the table has the kind's name).
    For JDBC, ``site_range = (lowest, highest, partitions)`` splits the read
    into parallel range queries on ``site_id``; ``jdbc_options`` passes driver
    options such as ``driver``, ``user`` or ``fetchsize``.  Nothing is
    filtered, deduplicated or ordered.
    """
    if kind not in ("meter", "inverter"):
        raise ValueError(f"kind must be 'meter' or 'inverter', not {kind!r}")
    schema = schemas.TABLES[kind]
    if format == "parquet":
        return read_table(spark, location, kind)
    if format == "jdbc":
        reader = (
            spark.read.format("jdbc")
            .option("url", location)
            .option("dbtable", kind)
            .option("preferTimestampNTZ", "true")
        )
        for k, v in (jdbc_options or {}).items():
            reader = reader.option(k, v)
        if site_range is not None:
            lo, hi, n = site_range
            reader = (
                reader.option("partitionColumn", "site_id")
                .option("lowerBound", str(lo))
                .option("upperBound", str(hi))
                .option("numPartitions", str(n))
            )
        df = reader.load()
        by_name = {c.lower(): c for c in df.columns}
        return df.select(*[df[by_name[f.name]].cast(f.dataType).alias(f.name) for f in schema.fields])
    raise ValueError(f"unsupported format {format!r}")


def read_frames(spark: SparkSession, location: str) -> DataFrame:
    """Captured inverter datagrams, one row per poll attempt, bytes untouched."""
    return read_table(spark, location, "frames")


def read_chunks(spark: SparkSession, location: str) -> DataFrame:
    """Raw meter serial text as read, one row per read; ``seq`` orders a site's reads."""
    return read_table(spark, location, "chunks")


def read_sites(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "sites")


def stream_table(spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<location>/<name>.parquet`` as a file stream with the table's fixed schema.

    New files appearing in the dataset folder become new micro-batches.  The
    path is given as a one-character glob so that a single-file dataset and a
    folder of files are read the same way.
    """
    schema = schemas.TABLES[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(location, name)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
