"""Writing jobs keep their promises on replay, and batch plans have the intended shape."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from sunledger import catalog
from sunledger.operators import align, counters, inverter
from sunledger.plans import export, ingest, jobs, usage
from sunledger.sources import schemas, sinks, tables


def _copy_table(folder, name, dst):
    os.makedirs(dst, exist_ok=True)
    shutil.copy(os.path.join(folder, f"{name}.parquet"), os.path.join(dst, "part-0.parquet"))
    return dst


def test_inverter_ingest_replay_appends_nothing(spark, folder_small, tmp_path):
    target = _copy_table(folder_small, "inverter", str(tmp_path / "inverter"))
    frames = tables.read_table(spark, folder_small, "frames")
    before = spark.read.parquet(target).count()
    appended = ingest.run_inverter_ingest(spark, frames, target, str(tmp_path / "q"), str(tmp_path / "failed")).count()
    assert appended > 0
    assert spark.read.parquet(target).count() == before + appended
    apart = [spark.read.parquet(str(tmp_path / f)).count() for f in ("q", "failed")]
    again = ingest.run_inverter_ingest(spark, frames, target, str(tmp_path / "q"), str(tmp_path / "failed")).count()
    assert again == 0
    assert [spark.read.parquet(str(tmp_path / f)).count() for f in ("q", "failed")] == apart
    keys = spark.read.parquet(target).groupBy("site_id", "sample").count().filter("count > 1").count()
    assert keys == 0
    quarantined = spark.read.parquet(str(tmp_path / "q")).groupBy("reason").count().collect()
    assert {r.reason for r in quarantined} <= {"length", "header", "crc", "clock", "status", "yield_today", "yield_total"}


def test_meter_ingest_replay_appends_nothing(spark, folder_small, tmp_path):
    target = _copy_table(folder_small, "meter", str(tmp_path / "meter"))
    chunks = tables.read_table(spark, folder_small, "chunks")
    first = ingest.run_meter_ingest(spark, chunks, target, str(tmp_path / "q"), str(tmp_path / "u")).count()
    again = ingest.run_meter_ingest(spark, chunks, target, str(tmp_path / "q"), str(tmp_path / "u")).count()
    assert first >= 0 and again == 0
    assert spark.read.parquet(target).groupBy("site_id", "sample").count().filter("count > 1").count() == 0


def test_outbox_rewrite_replaces(spark, folder_small, tmp_path):
    meter = tables.read_table(spark, folder_small, "meter")
    inv = tables.read_table(spark, folder_small, "inverter")
    box = str(tmp_path / "outbox")
    as_of = catalog.latest_meter_sample(spark, folder_small)
    jobs.run_status_upload(spark, meter, inv, box, start=None, end=None)
    jobs.run_daily_output_upload(spark, meter, inv, box, as_of)
    n1 = spark.read.parquet(box).count()
    jobs.run_status_upload(spark, meter, inv, box, start=None, end=None)
    jobs.run_daily_output_upload(spark, meter, inv, box, as_of)
    out = spark.read.parquet(box)
    assert out.count() == n1
    assert out.groupBy("site_id", "kind", "batch_no").count().filter("count > 1").count() == 0
    assert {r.kind for r in out.select("kind").distinct().collect()} <= {"status", "output"}
    # A rewrite of one request replaces its body and keeps the others.
    one = out.filter("kind = 'status'").limit(1).withColumn("body", F.lit("data=changed"))
    key = one.select("site_id", "batch_no").first()
    export.write_outbox(spark, one, box)
    after = spark.read.parquet(box)
    assert after.count() == n1
    body = after.filter((F.col("kind") == "status") & (F.col("site_id") == key[0]) & (F.col("batch_no") == key[1])).first().body
    assert body == "data=changed"


def test_sensor_refresh_replaces_states(spark, folder_small, tmp_path):
    meter = tables.read_table(spark, folder_small, "meter")
    inv = tables.read_table(spark, folder_small, "inverter")
    sites = tables.read_table(spark, folder_small, "sites")
    path = str(tmp_path / "states")
    jobs.run_sensor_refresh(spark, meter, inv, sites, path, dt.datetime(2021, 6, 1, 12))
    latest = catalog.latest_meter_sample(spark, folder_small)
    got = jobs.run_sensor_refresh(spark, meter, inv, sites, path, latest)
    want = jobs.sensor_states_at(meter, inv, sites, latest)
    assert_same(spark_rows(got.select(*want.columns)), spark_rows(want), "sensor_refresh")
    assert got.count() == 12 * sites.count()


def test_json_export_round_trip(spark, folder_small, tmp_path):
    inv = tables.read_table(spark, folder_small, "inverter")
    path = str(tmp_path / "json")
    export.write_json(inv, path)
    schema = schemas.INVERTER
    back = spark.read.schema(schema).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").json(path)
    assert_same(spark_rows(back), spark_rows(inv), "json round trip")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filters_reach_the_scan(spark, folder_small):
    meter = tables.read_table(spark, folder_small, "meter")
    inv = tables.read_table(spark, folder_small, "inverter")
    plan = _plan(align.status_report(meter, inv, "2021-06-01 10:00:00", "2021-06-01 11:00:00"))
    assert "PushedFilters: [IsNotNull(sample), GreaterThanOrEqual(sample" in plan
    # Every scan of the range report is cut on sample: meter rows, the baseline day and whole inverter days.
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln]
    assert scans and all("GreaterThanOrEqual(sample" in ln and "LessThan" in ln for ln in scans), scans
    plan = _plan(counters.counter_deltas(meter, "2021-01-01", "2021-12-31"))
    assert "LessThan(sample" in plan
    assert "ReadSchema: struct<site_id:bigint,sample:timestamp_ntz,kwh_in_1" in plan and "voltage_l1" not in plan


def test_batch_plans_have_no_cartesian_product_or_python(spark, folder_small):
    for name in ("status_report", "usage_summary", "daily_output", "decode_frames", "assemble_telegrams",
                 "year_over_year", "energy_snapshot", "counter_regressions", "inverter_capture_ingest"):
        plan = _plan(getattr(catalog, name)(spark, folder_small))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, name


def test_windows_are_partitioned(spark, folder_small):
    inv = tables.read_table(spark, folder_small, "inverter")
    plan = _plan(counters.rebase_daily_yield(inv))
    assert "Window [min(yield_total" in plan and "SinglePartition" not in plan
    plan = _plan(inverter.first_valid_attempt(tables.read_table(spark, folder_small, "frames")))
    assert plan.count("Exchange hashpartitioning(poll_id") == 1


def _fmt(v, places=None):
    from decimal import ROUND_HALF_UP, Decimal

    if v is None:
        return ""
    if places is None:
        return str(v)
    return str(Decimal(str(v)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_status_lines_match_a_python_rendering(spark, folder_small):
    status = catalog.status_report(spark, folder_small)
    cons = align.interval_consumption(status)
    lines = {(r.site_id, r.grid_sample): r.line for r in export.status_lines(status).collect()}
    c = {(r.site_id, r.grid_sample): r for r in cons.collect()}
    rows = status.collect()
    assert rows and len(lines) == len(rows)
    for s in rows:
        k = c[(s.site_id, s.grid_sample)]
        fields = [
            s.date.strftime("%Y%m%d"), s.time, _fmt(s.yield_wh, 3), _fmt(s.power_ac), _fmt(k.energy_wh, 3),
            _fmt(k.power_w, 3), _fmt(s.temperature, 2),
            "" if s.voltage_ac is None else _fmt(round(s.voltage_ac, 6), 2),
            _fmt(s.power_dc_1), _fmt(s.power_dc_2), _fmt(s.current_dc_1, 1), _fmt(s.current_dc_2, 1),
            _fmt(s.voltage_dc_1, 1), _fmt(s.voltage_dc_2, 1),
        ]
        assert lines[(s.site_id, s.grid_sample)] == ",".join(fields)
        assert lines[(s.site_id, s.grid_sample)].count(",") == 13


def test_replacing_rows_empties_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "id long, kind string, v int").select("id", "v", "kind")
    sinks.replace_rows(spark, rows, path, ["id", "kind"], "kind")
    sinks.replace_rows(spark, rows.limit(0), path, ["id", "kind"], "kind", replaced_keys=rows.filter("id = 1"))
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(2, 2, "b")]


def test_signed_temperature_and_self_consumption(spark):
    t = spark.sql("SELECT 1L site_id, timestamp_ntz'2023-01-01' sample, cast(t AS decimal(6,2)) temperature FROM VALUES (6550.6), (6553.5), (54.2), (null) v(t)")
    assert [None if r[2] is None else float(r[2]) for r in inverter.signed_temperature(t).collect()] == [-3.0, -0.1, 54.2, None]
    d = spark.sql("SELECT 1L site_id, date'2023-01-01' day, cast(g AS decimal(18,3)) g, cast(e AS decimal(18,3)) e, cast(c AS decimal(18,3)) c FROM VALUES (3000, 1000, 4000), (3000, 4000, 0), (null, 1, 1) v(g, e, c)")
    assert [tuple(r)[2:] for r in usage.daily_self_consumption(d).collect()] == [(66.66, 50.0), (-33.33, None), (None, None)]


def test_writing_jobs_return_what_they_stored(spark, folder_odd):
    records = catalog.export_json(spark, folder_odd)
    readings = tables.read_table(spark, folder_odd, "inverter")
    keys = ["site_id", "sample"]
    assert records.select(*keys).exceptAll(readings.select(*keys)).isEmpty() and records.count() == readings.count()
    requests = catalog.status_upload(spark, folder_odd)
    assert {r.kind for r in requests.select("kind").distinct().collect()} <= {"status"}
    assert requests.columns == catalog.write_outbox(spark, folder_odd).columns == ["site_id", "kind", "batch_no", "body"]
