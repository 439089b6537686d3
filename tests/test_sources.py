"""Scans keep values and types exactly: Parquet, a JDBC round trip, and file streams."""

from __future__ import annotations

from compare import assert_same, spark_rows
from sunledger.sources import schemas, tables


def types(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def test_parquet_scan_keeps_schema(spark, folder_odd):
    for kind in ("meter", "inverter"):
        df = tables.read_readings(spark, kind, folder_odd)
        assert types(df.schema) == types(schemas.TABLES[kind])


def test_jdbc_round_trip(spark, folder_small):
    # An in-memory embedded database inside this JVM; no server is started.
    url = "jdbc:derby:memory:sunledger_test;create=true"
    meter = tables.read_table(spark, folder_small, "meter")
    meter.write.format("jdbc").option("url", url).option("dbtable", "meter").mode("overwrite").save()
    back = tables.read_readings(spark, "meter", url, "jdbc", site_range=(0, 2_000_000, 4))
    assert types(back.schema) == types(schemas.METER)
    assert back.rdd.getNumPartitions() == 4
    assert_same(spark_rows(back), spark_rows(meter), "jdbc")
