"""Hand-computed cases, one per tricky rule, on small rows built here."""

from __future__ import annotations

import datetime as dt
import random
import statistics
import urllib.parse
from decimal import Decimal as D

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sunledger.functions import frames as fx
from sunledger.functions import quantiles, scan
from sunledger.operators import align, counters, inverter, telegrams, timegrid
from sunledger.plans import export, ingest, reports, usage
from sunledger.sources import schemas

T = dt.datetime

# A reply frame built from documented register values (not a device capture).
GOLDEN = bytes.fromhex(
    "AA557F03921506071004200E5600061535005DFFFFFFFFFFFFFFFF0000000000000000000000000000093B0922092A00480048"
    "004A13891388138800001429000100000000000000000000000000000000000000000000021E000000000168000082CF000008"
    "04000000000000000000000000000000000000000000000000000000000000000000000000000000000000000000000000749C"
)


def with_crc(body: bytes) -> bytes:
    """Replace the trailer of a 153-byte frame with the CRC of its bytes 2-150."""
    c = fx.crc16(body[2:151])
    return body[:151] + bytes([c & 0xFF, c >> 8])


def put(frame: bytes, offset: int, value: int, nbytes: int = 2) -> bytes:
    return with_crc(frame[:offset] + value.to_bytes(nbytes, "big") + frame[offset + nbytes:])


def frames_df(spark, rows):
    return spark.createDataFrame(rows, schemas.FRAMES)


def meter_df(spark, rows):
    """Meter rows from (site, sample, kwh_in_1, kwh_in_2, kwh_out_1, kwh_out_2); other measures NULL."""
    full = [(s, t, *[None if v is None else D(str(v)) for v in vals], *[None] * 14) for s, t, *vals in rows]
    return spark.createDataFrame(full, schemas.METER)


def inverter_df(spark, rows):
    """Inverter rows from (site, sample, yield_today, yield_total, power_ac); other measures 0."""
    out = []
    for s, t, yt, ytot, p in rows:
        r = {n: (0 if isinstance(typ, type(schemas.INVERTER["power_ac"].dataType)) else D(0)) for n, typ in schemas.INVERTER_MEASURES}
        r.update(yield_today=None if yt is None else D(str(yt)), yield_total=None if ytot is None else D(str(ytot)), power_ac=p)
        out.append((s, t, *[r[n] for n, _ in schemas.INVERTER_MEASURES]))
    return spark.createDataFrame(out, schemas.INVERTER)


def test_crc_vectors():
    assert fx.crc16(b"123456789") == 0x4B37
    assert fx.crc16(bytes.fromhex("7F0375940049")) == 0xC2D5
    assert fx.crc16(GOLDEN[2:151]) == GOLDEN[151] + 256 * GOLDEN[152]


def test_golden_frame_decodes(spark):
    df = frames_df(spark, [(1, 1, 1, T(2021, 6, 7, 16, 5), GOLDEN)])
    r = inverter.decode_frames(df).first()
    assert r.device_time == T(2021, 6, 7, 16, 4, 32)
    assert (r.voltage_dc_1, r.current_dc_1, r.voltage_dc_2, r.current_dc_2) == (D("367.0"), D("0.6"), D("542.9"), D("9.3"))
    assert r.voltage_dc_3 == D("6553.5") and r.frequency_ac_1 == D("50.01") and r.power_ac == 5161
    assert (r.status, r.temperature, r.yield_today, r.yield_total, r.working_hours) == ("NORMAL", D("54.2"), D("36.0"), D("3348.7"), 2052)
    p = inverter.dc_power(inverter.accepted_readings(df)).first()
    assert (p.power_dc_1, p.power_dc_2, p.power_dc_3, p.power_dc_4) == (D("220.20"), D("5048.97"), None, None)
    c = inverter.conform_inverter(inverter.accepted_readings(df)).first()
    assert (c.power_dc_1, c.power_dc_2, c.sample) == (220, 5049, T(2021, 6, 7, 16, 5))


def test_each_frame_check_fires(spark):
    flipped = GOLDEN[:40] + bytes([GOLDEN[40] ^ 0x01]) + GOLDEN[41:]
    rows = [
        (1, 1, 1, T(2021, 1, 1), GOLDEN[:152]),
        (1, 2, 1, T(2021, 1, 1), with_crc(b"\xAA\x56" + GOLDEN[2:])),
        (1, 3, 1, T(2021, 1, 1), flipped),
        (1, 4, 1, T(2021, 1, 1), b""),
        (1, 5, 1, T(2021, 1, 1), GOLDEN),
        (1, 5, 1, T(2021, 1, 1), GOLDEN),  # an exact repeat counts once
    ]
    got = {r.poll_id: r.reject_reason for r in inverter.validate_frames(frames_df(spark, rows)).collect()}
    assert got == {1: "length", 2: "header", 3: "crc", 4: "length", 5: None}


def test_screening_order_and_limits(spark):
    month13 = put(GOLDEN, 6, 13 << 8 | GOLDEN[7], 2)
    rows = [
        (1, 1, 1, T(2021, 1, 1), month13),
        (1, 2, 1, T(2021, 1, 1), put(GOLDEN, 63, 4)),
        (1, 3, 1, T(2021, 1, 1), put(GOLDEN, 93, 65000)),
        (1, 4, 1, T(2021, 1, 1), put(GOLDEN, 93, 65001)),
        (1, 5, 1, T(2021, 1, 1), put(GOLDEN, 95, 40000001, 4)),
    ]
    got = {r.poll_id: r.quarantine_reason for r in inverter.screen_readings(frames_df(spark, rows)).collect()}
    assert got == {1: "clock", 2: "status", 3: None, 4: "yield_today", 5: "yield_total"}


def test_first_valid_attempt(spark):
    bad = GOLDEN[:152]
    rows = [
        (1, 10, 1, T(2021, 1, 1), bad), (1, 10, 2, T(2021, 1, 1, 0, 0, 1), GOLDEN), (1, 10, 3, T(2021, 1, 1, 0, 0, 2), GOLDEN),
        (1, 11, 1, T(2021, 1, 1), bad), (1, 11, 2, T(2021, 1, 1), bad), (1, 11, 3, T(2021, 1, 1), bad),
        (1, 11, 4, T(2021, 1, 1), GOLDEN),
    ]
    got = {r.poll_id: (r.attempts, r.chosen_attempt, r.failed) for r in inverter.first_valid_attempt(frames_df(spark, rows)).collect()}
    assert got == {10: (3, 2, False), 11: (3, None, True)}


def test_absent_phase_is_zeroed(spark):
    f = put(GOLDEN, 43, 65535)
    r = inverter.mask_absent_phases(inverter.accepted_readings(frames_df(spark, [(1, 1, 1, T(2021, 1, 1), f)]))).first()
    assert (r.voltage_ac_2, r.current_ac_2, r.frequency_ac_2) == (0, 0, 0)
    assert (r.voltage_ac_3, r.current_ac_3) == (D("234.6"), D("7.4"))


def test_waiting_reset(spark):
    f = put(GOLDEN, 63, 0)
    r = inverter.reset_waiting_yield(inverter.accepted_readings(frames_df(spark, [(1, 1, 1, T(2021, 1, 1), f)]))).first()
    assert (r.status, r.yield_today) == ("WAITING", D("0.0"))


def test_daily_repairs(spark):
    inv = inverter_df(spark, [(1, T(2021, 1, 1, 6), 36.0, 100.0, 0), (1, T(2021, 1, 1, 9), 0.4, 100.4, 0), (1, T(2021, 1, 1, 12), 1.0, 101.0, 0)])
    fixed = sorted((r.sample, r.yield_today, r.yield_today_broken) for r in counters.rebase_daily_yield(inv).collect())
    assert [x[1] for x in fixed] == [D("0.0"), D("0.4"), D("1.0")]
    assert [x[2] for x in fixed] == [D("36.0"), D("0.4"), D("1.0")]
    stale = sorted((r.sample, r.yield_today) for r in counters.zero_stale_prefix(inv).collect())
    assert [x[1] for x in stale] == [D("0.0"), D("0.4"), D("1.0")]


def test_slot_edges(spark):
    inv = inverter_df(spark, [(1, T(2021, 1, 1, 9, 57, 29), 1, 1, 1), (1, T(2021, 1, 1, 9, 57, 30), 1, 1, 1), (1, T(2021, 1, 1, 10), 1, 1, 1)])
    got = sorted((r.slot, r.sample) for r in timegrid.snap_first(inv).collect())
    assert got == [(T(2021, 1, 1, 9, 55), T(2021, 1, 1, 9, 57, 29)), (T(2021, 1, 1, 10), T(2021, 1, 1, 9, 57, 30))]
    meter = meter_df(spark, [(1, T(2021, 1, 1, 9, 57, 2), 1, 1, 1, 1), (1, T(2021, 1, 1, 10, 0, 2), 1, 1, 1, 1)])
    a = align.align_streams(meter, inv).collect()
    assert [(r.slot, r.grid_sample, r.inverter_sample, r.meter_sample) for r in a] == [
        (T(2021, 1, 1, 10), T(2021, 1, 1, 10, 0, 2), T(2021, 1, 1, 9, 57, 30), T(2021, 1, 1, 9, 57, 2))
    ]


def test_no_baseline_no_rows(spark):
    meter = meter_df(spark, [(1, T(2021, 1, 1, 12), 1, 1, 1, 1), (1, T(2021, 1, 3, 12), 2, 2, 2, 2), (1, T(2021, 1, 4, 12), 3, 3, 3, 3)])
    days = {r.sample.date() for r in align.since_midnight(meter).collect()}
    assert days == {dt.date(2021, 1, 4)}
    out = reports.daily_output(meter, inverter_df(spark, [(1, T(2021, 1, 4, 12), 5.0, 10.0, 100)]))
    r = out.collect()
    assert len(r) == 1 and r[0].day == dt.date(2021, 1, 4)
    assert (r[0].g, r[0].e, r[0].pp) == (D("0.000"), D("2000.000"), 100)
    assert r[0].c == D("2000.000") + r[0].g - r[0].e


def test_midday_gap_yields_zero_then_final(spark):
    meter = meter_df(spark, [(1, T(2021, 1, 1, 8, 0, 2), 1, 1, 1, 1)] + [(1, T(2021, 1, 2, h, 0, 2), 2, 2, 2, 2) for h in (8, 12, 20)])
    inv = inverter_df(spark, [(1, T(2021, 1, 2, 8, 0, 10), 0, 10.0, 1), (1, T(2021, 1, 2, 16, 0, 10), 0, 14.0, 1)])
    got = {r.grid_sample.hour: r.yield_wh for r in align.fill_yield(meter, inv).collect() if r.grid_sample.day == 2}
    assert got == {8: D("0.000"), 12: D("0.000"), 20: D("4000.000")}


def test_day_count_counts_whole_spans(spark):
    meter = meter_df(spark, [(1, T(2021, 1, 1, 23, 57, 30), 1, 1, 1, 1), (1, T(2021, 1, 3, 1), 2, 2, 2, 2)])
    r = usage.usage_report(meter, inverter_df(spark, [(1, T(2021, 1, 2, 12), 1.0, 1.0, 1)])).first()
    assert r.day_count == 2


def test_ratio_truncation(spark):
    u = spark.createDataFrame(
        [(1, "a", D("0"), D("4"), D("3"), D("1"), 1), (1, "b", D("0"), D("4"), D("0"), D("1"), 1)],
        "site_id long, period string, kwh_in decimal(11,3), kwh_out decimal(11,3), generation decimal(20,1), consumption decimal(22,3), day_count int",
    )
    sites = spark.createDataFrame([(1, D("1.000"))], schemas.SITES)
    got = {r.period: r.own_usage for r in usage.usage_ratios(u, sites).collect()}
    assert got == {"a": -33.33, "b": None}


def test_year_over_year_missing_month(spark):
    inv = inverter_df(spark, [
        (1, T(2021, 1, 1), 0, 10.0, 1), (1, T(2021, 1, 31), 0, 20.0, 1), (1, T(2021, 2, 1), 0, 21.0, 1), (1, T(2021, 2, 28), 0, 31.0, 1),
        (1, T(2022, 1, 1), 0, 40.0, 1), (1, T(2022, 1, 31), 0, 45.0, 1),
    ])
    sites = spark.createDataFrame([(1, D("4.000"))], schemas.SITES)
    rows = reports.year_over_year(inv, sites).collect()
    assert [(r.month, r.base_text, r.other_text) for r in rows] == [
        (1, "10.0(2.5)", "5.0(1.3)"), (2, "10.0(2.5)", "()"), (None, "21.0(5.25)", "5.0(1.25)")
    ]


def test_batches_of_thirty(spark):
    lines = spark.createDataFrame(
        [(1, T(2021, 1, 1) + dt.timedelta(minutes=5 * i), f"20210101,{i:02d}:00,a b") for i in range(61)],
        "site_id long, grid_sample timestamp_ntz, line string",
    )
    got = sorted((r.batch_no, r.lines, r.body) for r in export.batch_lines(lines).collect())
    assert [g[:2] for g in got] == [(0, 30), (1, 30), (2, 1)]
    first = ";".join(f"20210101,{i:02d}:00,a b" for i in range(30))
    assert got[0][2] == "data=" + urllib.parse.quote_plus(first, safe="*")


def test_golden_telegram(spark):
    # Made-up meter text for the test, torn across three reads.
    text = (
        "noise before the header\r\n/ISK5-TEST\r\n0-0:1.0.0(210116221532W)\r\n1-0:1.8.1(001234.567*kWh)\r\n"
        "1-0:1.8.2(002345.678*kWh)\r\n1-0:2.8.1(000123.456*kWh)\r\n1-0:2.8.2(000234.567*kWh)\r\n1-0:1.7.0(00.412*kW)\r\n"
        "1-0:2.7.0(00.000*kW)\r\n1-0:31.7.0(002*A)\r\n1-0:32.7.0(231.4*V)\r\n1-3:0.2.8(50)\r\n0-0:96.14.0(0001)\r\n!1A2B\r\n"
        "/ISK5-TEST\r\n0-0:1.0.0(210116221542W)\r\n"
    )
    cuts = [0, 37, 38, 200, len(text)]
    chunks = spark.createDataFrame([(7, i, text[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))], schemas.CHUNKS)
    tele = telegrams.assemble_telegrams(chunks)
    rows = telegrams.pivot_meter(tele).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert r["sample"] == T(2021, 1, 16, 22, 15, 32)
    assert (r["kwh_in_1"], r["power_in"], r["current_l1"], r["voltage_l1"]) == (D("1234.567"), D("0.412"), 2, D("231.400"))
    assert sum(v is None for k, v in r.items() if k not in ("site_id", "sample", "telegram_no")) == 10
    assert [(u.code, u.occurrences) for u in telegrams.unmapped_codes(tele).collect()] == [("0.2.8", 1)]
    q = telegrams.telegram_quality(chunks).first()
    assert (q.complete, q.restarted, q.unfinished) == (1, 0, 1)


def test_chunk_boundaries_do_not_matter(spark):
    # Made-up meter text for the test: three telegrams, a restart and junk.
    rnd = random.Random(5)
    body = "".join(
        f"/ISK{k}\r\n0-0:1.0.0(2101162215{k:02d}W)\r\n1-0:1.8.1({k:06d}.000*kWh)\r\n" + ("" if k == 1 else "!AB12\r\n")
        for k in range(4)
    ) + "x\r\n"
    for _ in range(3):
        cuts = sorted({0, len(body), *rnd.sample(range(1, len(body)), 12)})
        chunks = spark.createDataFrame([(3, i * 10, body[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))], schemas.CHUNKS)
        got = [(r.telegram_no, r.lines) for r in telegrams.assemble_telegrams(chunks).orderBy("telegram_no").collect()]
        assert [g[1][0] for g in got] == ["/ISK0", "/ISK2", "/ISK3"]
        assert got[0][1][-1] == "!AB12" and got[0][0] == 1


def test_append_new_first_write_wins(spark, tmp_path):
    target = meter_df(spark, [(1, T(2021, 1, 1), 1, 1, 1, 1)])
    incoming = meter_df(spark, [(1, T(2021, 1, 1), 9, 9, 9, 9), (1, T(2021, 1, 2), 5, 5, 5, 5), (1, T(2021, 1, 2), 6, 6, 6, 6)])
    incoming = incoming.withColumn("n", F.monotonically_increasing_id())
    out = ingest.append_new(incoming, target, ["n"]).collect()
    assert [(r.sample, r.kwh_in_1) for r in out] == [(T(2021, 1, 2), D("5.000"))]
    again = ingest.append_new(incoming, target.unionByName(spark.createDataFrame(out, incoming.schema).drop("n")), ["n"])
    assert again.count() == 0


def test_running_scan_matches_window(spark):
    rnd = random.Random(1)
    rows = [(k, pos, rnd.randint(0, 9), rnd.choice([None, rnd.randint(0, 99)])) for k in (1, 2) for pos in rnd.sample(range(5000), 700)]
    df = spark.createDataFrame(rows, "k long, pos long, v long, m long")
    got = scan.running(df, ["k"], "pos", "v", "s", "sum", inclusive=False, block=64)
    got = scan.running(got, ["k"], "pos", "m", "mx", "max", inclusive=True, block=64)
    w = Window.partitionBy("k").orderBy("pos")
    want = df.select("k", "pos", F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("s"),
                     F.max("m").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("mx"))
    assert sorted(tuple(r) for r in got.select("k", "pos", "s", "mx").collect()) == sorted(tuple(r) for r in want.collect())


def test_exact_median(spark):
    rnd = random.Random(2)
    rows = [(k, rnd.randint(-3_000_000_000, 3_000_000_000)) for k in range(4) for _ in range(rnd.randint(1, 300))]
    rows += [(9, 5), (9, 5), (9, 7), (9, 1_000_000)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: r.median for r in quantiles.exact_median(df, ["k"], "v").collect()}
    for k in {r[0] for r in rows}:
        assert got[k] == statistics.median([v for kk, v in rows if kk == k])


def test_exact_median_of_doubles(spark):
    rnd = random.Random(3)
    rows = [(k, rnd.choice([rnd.uniform(-3, 9), 2.0 ** rnd.randint(-60, 60), rnd.random() * 1e-9, 0.0])) for k in range(5) for _ in range(rnd.randint(1, 200))]
    rows += [(9, 1.0), (9, 4.0), (9, 5.0), (10, 0.1), (10, 0.1 + 2**-56), (11, 0.0)]
    df = spark.createDataFrame(rows, "k long, v double")
    got = {r.k: r.median for r in quantiles.exact_median_of_doubles(df, ["k"], "v").collect()}
    assert got == {k: statistics.median([v for kk, v in rows if kk == k]) for k in got} and len(got) == 8


def test_days_filter_spans_the_days(spark):
    from sunledger.functions import timefn

    days = [dt.date(2021, 1, 2), dt.date(2021, 1, 3), dt.date(2021, 1, 7)]
    df = spark.createDataFrame([(T(2021, 1, d, 12),) for d in range(1, 10)], "sample timestamp_ntz")
    got = sorted(r.sample.day for r in df.filter(timefn.days_filter("sample", days)).collect())
    assert got == [2, 3, 4, 5, 6, 7]


def test_power_quantiles_rank_error(spark, folder_mid):
    from sunledger import catalog

    got = {(r.site_id, r.year, r.month): r for r in catalog.approx_power_quantiles(spark, folder_mid).collect()}
    rows = (
        spark.read.parquet(f"{folder_mid}/inverter.parquet")
        .filter("power_ac > 0")
        .select("site_id", F.year("sample").alias("y"), F.month("sample").alias("m"), "power_ac")
        .collect()
    )
    groups: dict = {}
    for r in rows:
        groups.setdefault((r.site_id, r.y, r.m), []).append(r.power_ac)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        g = got[key]
        assert g.readings == n
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (key, q, v)
            # Integer ranks cannot come closer than 0.5 to a fractional target
            # such as 7.5, so small groups are allowed one rank.
            assert min(abs(rk - q * n) for rk in ranks) <= max(1.0, 0.01 * n), (key, q, v)


def test_wall_clock_math_ignores_the_process_time_zone(tmp_path):
    import os
    import subprocess
    import sys
    from pathlib import Path

    code = (
        "import datetime as dt, sys\n"
        f"sys.path.insert(0, {str(Path(__file__).resolve().parents[1])!r})\n"
        "from pyspark.sql import SparkSession\n"
        "from sunledger import session\n"
        "from sunledger.functions import timefn as tf\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "session.configure(s)\n"
        "df = s.createDataFrame([(dt.datetime(2021, 1, 1, 9, 57, 30),)], 'sample timestamp_ntz')\n"
        "r = df.select(tf.round_to('sample', 300).alias('a'), tf.ntz('2021-01-01 10:00:00').alias('b')).first()\n"
        "print(r.a.isoformat(), r.b.isoformat())\n"
    )
    env = dict(os.environ, TZ="America/New_York")
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert out.stdout.split() == ["2021-01-01T10:00:00", "2021-01-01T10:00:00"], out.stderr[-2000:]


def test_second_sixty_is_no_time(spark):
    from sunledger.operators.telegrams import telegram_time

    rows = spark.createDataFrame([("230601101560S",), ("230601101559S",)], "v string")
    assert [r[0] is None for r in rows.select(telegram_time(F.col("v"))).collect()] == [True, False]


def test_json_keeps_null_measures(spark):
    from sunledger.plans.export import export_json

    row = spark.sql("SELECT 1L AS site_id, TIMESTAMP_NTZ'2023-01-01 00:00:00' AS sample, CAST(NULL AS INT) AS power_ac")
    assert '"power_ac":null' in export_json(row).first()["json"]


def test_telegrams_without_a_clock_take_the_nearest_day(spark):
    from sunledger.operators import quality

    d = lambda n: dt.date(2021, 6, n) if n else None
    many = 3 * 65_536  # over several blocks of the running scan
    rows = [(1, i, d(n)) for i, n in enumerate([0, 0, 4, 0, 9, 5, 0], 1)] + [(2, 1, None), (2, 2, None), (3, 1, d(7)), (3, many, None), (3, many + 1, d(8))]
    got = quality.days_without_clock(spark.createDataFrame(rows, "site_id long, telegram_no long, day date"))
    assert {(r.site_id, r.day): r.no_time for r in got.collect()} == {(1, d(4)): 3, (1, d(5)): 1, (2, None): 2, (3, d(7)): 1}
