"""Each stream, fed in several micro-batches with a stop and restart, ends equal to its batch job."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same, duck_rows, spark_rows
from conftest import duck
from sunledger import catalog
from sunledger.operators import align
from sunledger.plans import export, ingest, reports
from sunledger.sources import schemas, tables
from sunledger.streaming import counters as sc
from sunledger.streaming import ingest as si
from sunledger.streaming import status as ss
from sunledger.streaming import telegrams as st
from sunledger.streaming import uploads as su


def split_table(spark, folder, name, out_dir, parts, order):
    """Write a table as ``parts`` files in arrival order, so a file stream sees several batches."""
    df = tables.read_table(spark, folder, name)
    bucket = (F.ntile(parts).over(Window.orderBy(*order)) - 1).alias("_part")
    staged = df.select("*", bucket)
    path = os.path.join(out_dir, f"{name}.parquet")
    for i in range(parts):
        staged.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(path)
    return path


def run_twice(start):
    """Run a stream to the end of the files present, stop, and restart it once more."""
    q = start(1)
    q.awaitTermination()
    q = start(1)
    q.awaitTermination()


def test_stream_ingest_equals_batch(spark, folder_small, tmp_path):
    src = str(tmp_path / "src")
    split_table(spark, folder_small, "frames", src, 4, ["received_at", "poll_id", "attempt"])
    stored = tables.read_table(spark, folder_small, "inverter")
    target, ck, quar = str(tmp_path / "t"), str(tmp_path / "ck"), str(tmp_path / "q")
    run_twice(lambda n: si.start_ingest(spark, tables.stream_table(spark, src, "frames", n), target, ck, quar, stored=stored))
    got = spark.read.schema(schemas.INVERTER).parquet(target)
    want = ingest.inverter_rows_to_append(tables.read_table(spark, folder_small, "frames"), stored)
    assert_same(spark_rows(got), spark_rows(want.select(*got.columns)), "stream_ingest")
    # Replaying every file again appends nothing.
    again = si.start_ingest(spark, tables.stream_table(spark, src, "frames"), target, str(tmp_path / "ck2"), quar, stored=stored)
    again.awaitTermination()
    assert spark.read.parquet(target).count() == got.count()


def test_stream_telegrams_equals_batch(spark, folder_small, tmp_path):
    src = str(tmp_path / "src")
    split_table(spark, folder_small, "chunks", src, 5, ["seq", "site_id"])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_twice(lambda n: st.start_telegrams(spark, tables.stream_table(spark, src, "chunks", n), out, ck))
    got = spark.read.parquet(out).select(*schemas.METER_COLUMNS)
    want = catalog.pivot_meter(spark, folder_small).select(*schemas.METER_COLUMNS)
    assert_same(spark_rows(got), spark_rows(want), "stream_telegrams")


def test_daily_uploads_equal_the_forms_of_all_readings(spark, folder_small, tmp_path):
    spark.conf.set("spark.sql.shuffle.partitions", "2")  # many short jobs
    src, base, ck = (str(tmp_path / n) for n in ("src", "tables", "ck"))
    split_table(spark, folder_small, "chunks", src, 2, ["seq", "site_id"])
    split_table(spark, folder_small, "frames", src, 2, [F.hash("poll_id")])
    m, i, c, f = (tables.read_table(spark, folder_small, t) for t in ("meter", "inverter", "chunks", "frames"))
    m, i = m.filter("day(sample) % 3 > 0"), i.filter("day(sample) % 4 > 0")
    stream = lambda name: tables.stream_table(spark, src, name, 1)
    run_twice(lambda n: su.start_daily_uploads(spark, stream("frames"), stream("chunks"), m, i, base, ck))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    got = {(r.site_id, r.kind, r.batch_no): r.body for r in su.read_forms(spark, base).collect()}
    all_m, all_i = m.unionByName(ingest.meter_rows_to_append(c, m)), i.unionByName(ingest.inverter_rows_to_append(f, i))
    want = export.daily_forms(reports.daily_output(all_m, all_i)).collect()
    assert got == {(r.site_id, "output", int(r.day.strftime("%Y%m%d"))): r.body for r in want}
    forms = spark.read.parquet(f"{base}/outbox")
    assert forms.filter("batch_id > 0").count() > 0 and forms.count() > len(got)  # later batches replaced some


def write_chunks(spark, path, rows):
    spark.createDataFrame(rows, schemas.CHUNKS).coalesce(1).write.mode("append").parquet(path)


def test_open_telegrams_are_carried_in_a_short_text(spark, tmp_path):
    # Made-up meter text for the test: telegrams torn across reads, noise without an end, and a last line without one.
    reads = [
        "noise\r\n/IS", "K5-TEST\r\n0-0:1.0.0(210116221532W)\r\n1-0:1.8.1(000001.000*kWh)\r\n1-0:1.8", ".2(000002.000*kWh)\r\n1-0:1.8.1(9*kWh)\r\n",
        "junk line\r\n" * 20_000, "y" * 30_000, "\r\n1-0:2.7.0(00.250*kW)\r\n!1A", "2B", "more\r\n!1A2B\r\n/ISK5\r\n1-0:1.7.0(01.500*kW)\r\n!FFFF",
    ]
    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    start = lambda: st.start_telegrams(spark, tables.stream_table(spark, src, "chunks", 1), out, ck).awaitTermination()
    for seq, text in enumerate(reads):
        pieces = [text[i : i + 1000] for i in range(0, len(text), 1000)]
        write_chunks(spark, f"{src}/chunks.parquet", [(7, seq * 1000 + i, p) for i, p in enumerate(pieces)])
        start()
        kept = spark.read.parquet(f"{ck}-open-text/{seq % 2}").collect()
        assert all(len(r.text) < 5000 for r in kept), seq
    got = spark.read.parquet(out).orderBy("batch_id", "kwh_in_1").collect()
    assert [(float(r.kwh_in_1 or 0), float(r.kwh_in_2 or 0), float(r.power_in or 0), float(r.power_out or 0), r.sample is None) for r in got] == [
        (1.0, 2.0, 0.0, 0.25, False), (0.0, 0.0, 1.5, 0.0, True),
    ]


def test_stream_status_equals_batch(spark, folder_small, tmp_path):
    src = str(tmp_path / "src")
    # Arrival order is not time order: late rows land in later files.
    split_table(spark, folder_small, "meter", src, 3, [F.hash("site_id", "sample")])
    meter = tables.read_table(spark, folder_small, "meter")
    inverter = tables.read_table(spark, folder_small, "inverter")
    store, status, ck = str(tmp_path / "store"), str(tmp_path / "status"), str(tmp_path / "ck")
    run_twice(lambda n: ss.start_status(spark, tables.stream_table(spark, src, "meter", n), inverter, store, status, ck))
    got = ss.read_status(spark, status)
    want = align.status_report(meter, inverter)
    assert_same(spark_rows(got), spark_rows(want.select(*got.columns)), "stream_status")


def test_status_of_midnight_and_after_the_last_meter_reading(spark, tmp_path):
    # The slot at midnight takes readings from before it, the last slot one from after the last meter reading.
    at = lambda day, hour, minute: dt.datetime(2021, 5, day, hour, minute)
    meter = lambda rows: spark.createDataFrame([(1, t, *[Decimal(n)] * 4, Decimal(1), Decimal(0), *[None] * 12) for n, t in rows], schemas.METER)
    first = meter([(1, at(1, 12, 0)), (2, at(2, 23, 57))])
    second = meter([(3, at(3, 0, 0)), (4, at(3, 12, 0))])
    names = [f.name for f in schemas.INVERTER.fields]
    values = {"site_id": 1, "power_ac": 500, "yield_total": Decimal(10)}
    rows = [tuple((values | {"sample": t}).get(n) for n in names) for t in (at(2, 23, 58), at(3, 12, 1))]
    inverter = spark.createDataFrame(rows, schemas.INVERTER)
    src, store, status, ck = (str(tmp_path / n) for n in ("src", "store", "status", "ck"))
    for part in (first, second):
        part.coalesce(1).write.mode("append").parquet(f"{src}/meter.parquet")
        ss.start_status(spark, tables.stream_table(spark, src, "meter", 1), inverter, store, status, ck).awaitTermination()
    got = ss.read_status(spark, status)
    want = align.status_report(first.unionByName(second), inverter)
    assert_same(spark_rows(got), spark_rows(want.select(*got.columns)), "stream_status")
    assert {r.grid_sample: r.inverter_sample for r in got.collect()}[at(3, 12, 0)] == at(3, 12, 1)


def test_quarantine_counts_each_arrival_once(spark, folder_small, tmp_path):
    src = str(tmp_path / "src")
    split_table(spark, folder_small, "frames", src, 3, [F.hash("received_at", "attempt")])
    target, ck, quar = (str(tmp_path / n) for n in ("t", "ck", "q"))
    start = lambda: si.start_ingest(spark, tables.stream_table(spark, src, "frames", 1), target, ck, quar).awaitTermination()
    start()
    last = max(int(name) for name in os.listdir(f"{ck}/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):  # as if the job had died before it noted its last batch as done
        os.remove(f"{ck}/commits/{name}")
    start()
    got = si.read_quarantine(spark, quar)
    assert got.select("batch_id").distinct().count() > 1
    assert_same(spark_rows(got.drop("batch_id")), duck_rows(duck(folder_small), si.STREAM_INGEST_QUARANTINE_SQL, got.columns[:-1]), "quarantine")


def test_stream_daily_counters_equals_batch(spark, folder_small, tmp_path):
    src = str(tmp_path / "src")
    split_table(spark, folder_small, "meter", src, 3, [F.hash("site_id", "sample")])
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    run_twice(lambda n: sc.start_daily_counters(spark, tables.stream_table(spark, src, "meter", n), table, ck, "1200 days"))
    got = spark.read.parquet(table).select(*sc.COUNTER_COLUMNS)
    meter = tables.read_table(spark, folder_small, "meter")
    aggs = []
    for c, s in (("kwh_in_1", "in_1"), ("kwh_in_2", "in_2"), ("kwh_out_1", "out_1"), ("kwh_out_2", "out_2")):
        aggs += [F.min(c).alias(f"min_{s}"), F.max(c).alias(f"max_{s}")]
    want = meter.groupBy("site_id", F.to_date("sample").alias("day")).agg(*aggs)
    assert_same(spark_rows(got), spark_rows(want.select(*got.columns)), "stream_daily_counters")
