"""Aligning meter and inverter readings on the five-minute grid.

Meter grid rows drive.  Each is paired with the inverter reading snapped to
the same slot, and then with the earliest meter reading of that inverter
reading's calendar minute, which is closer in time than the grid reading.

Every join is an equi-join on ``site_id`` plus a time key; the lookups are
pre-aggregated to one row per key (a ``min_by`` carrying the whole row), so
no join multiplies rows and the full rows travel with the aggregate instead
of needing a second join back to the readings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions import timefn as tf
from sunledger.operators.counters import daily_generation, prior_day_baseline, rebase_daily_yield
from sunledger.operators.timegrid import snap_first, snap_on_grid
from sunledger.sources.schemas import METER_COLUMNS, METER_COUNTERS

SLOT_SECONDS = 300

# What a status row is made of; other columns are not read.
STATUS_METER_COLUMNS = ["sample", "power_in", "power_out", *METER_COUNTERS]
STATUS_INVERTER_COLUMNS = [
    "sample", "yield_today", "power_ac", "power_dc_1", "power_dc_2", "current_dc_1", "current_dc_2",
    "voltage_dc_1", "voltage_dc_2", "voltage_ac_1", "voltage_ac_2", "voltage_ac_3", "temperature",
]


def _minute_bounds(start, end):
    lo = None if start is None else tf.as_datetime(start).replace(second=0, microsecond=0)
    hi = None
    if end is not None:
        e = tf.as_datetime(end).replace(second=0, microsecond=0)
        hi = e + dt.timedelta(minutes=1) - dt.timedelta(microseconds=1)
    return lo, hi


def _day_bounds(start, end, shift: int = 0):
    lo = None if start is None else tf.as_date(start) + dt.timedelta(days=shift)
    hi = None if end is None else tf.as_date(end) + dt.timedelta(days=shift)
    return lo, hi


def earliest_in_minute(meter: DataFrame, start=None, end=None, columns=tuple(METER_COLUMNS)) -> DataFrame:
    """The earliest meter row of each site and calendar minute, as a struct ``m`` of ``columns``.

    Only minutes that an inverter reading in ``[start, end]`` can fall in are read.
    """
    lo, hi = _minute_bounds(start, end)
    rows = meter.filter(tf.time_range_filter("sample", lo, hi))
    return rows.groupBy("site_id", tf.floor_to("sample", 60).alias("minute")).agg(
        F.min_by(F.struct(*columns), F.col("sample")).alias("m")
    )


def align_streams(meter: DataFrame, inverter: DataFrame, start=None, end=None) -> DataFrame:
    """Per meter grid row: its slot, the slot's inverter reading and the meter reading to use."""
    grid = snap_on_grid(meter, start, end, SLOT_SECONDS).withColumnRenamed("sample", "grid_sample")
    snap = snap_first(inverter, start, end, SLOT_SECONDS).withColumnRenamed("sample", "inverter_sample")
    minute = earliest_in_minute(meter, start, end, ("sample",)).select(
        "site_id", "minute", F.col("m.sample").alias("minute_sample")
    )
    j = grid.join(snap, ["site_id", "slot"], "left").withColumn("minute", tf.floor_to("inverter_sample", 60))
    j = j.join(minute, ["site_id", "minute"], "left")
    return j.select(
        "site_id",
        "slot",
        "grid_sample",
        "inverter_sample",
        F.coalesce("minute_sample", "grid_sample").alias("meter_sample"),
    )


def since_midnight(meter: DataFrame) -> DataFrame:
    """Each reading's counters minus the previous day's close, in Wh; days without a baseline vanish."""
    base = prior_day_baseline(meter).select(
        "site_id", "day", *[F.col(c).alias(f"b_{c}") for c in METER_COUNTERS]
    )
    rows = meter.withColumn("day", F.to_date("sample")).join(base, ["site_id", "day"], "inner")
    names = {"kwh_in_1": "wh_in_1", "kwh_in_2": "wh_in_2", "kwh_out_1": "wh_out_1", "kwh_out_2": "wh_out_2"}
    return rows.select(
        "site_id",
        "sample",
        *[((F.col(c) - F.col(f"b_{c}")) * 1000).cast("decimal(18,3)").alias(names[c]) for c in METER_COUNTERS],
    )


def _fill(inverter_yield, daily_yield, daily_last, meter_sample):
    fallback = F.when(
        daily_last.isNotNull() & (daily_last < meter_sample), daily_yield
    ).otherwise(F.lit(0))
    return (F.coalesce(inverter_yield, fallback) * 1000).cast("decimal(18,3)")


def fill_yield(meter: DataFrame, inverter: DataFrame, start=None, end=None) -> DataFrame:
    """Generation since midnight per aligned slot; the day's final yield only after its last reading."""
    aligned = align_streams(meter, inverter, start, end)
    lo, hi = _day_bounds(start, end)
    fixed = rebase_daily_yield(inverter.filter(tf.day_range_filter("sample", lo, hi)))
    daily = daily_generation(fixed).select("site_id", "day", F.col("yield_today").alias("d_yield"), "last_sample")
    at = fixed.select("site_id", F.col("sample").alias("inverter_sample"), F.col("yield_today").alias("i_yield"))
    j = aligned.join(at, ["site_id", "inverter_sample"], "left").withColumn("day", F.to_date("meter_sample"))
    j = j.join(daily, ["site_id", "day"], "left")
    return j.select(
        "site_id", "grid_sample", _fill(F.col("i_yield"), F.col("d_yield"), F.col("last_sample"), F.col("meter_sample")).alias("yield_wh")
    )


def status_report(meter: DataFrame, inverter: DataFrame, start=None, end=None) -> DataFrame:
    """Five-minute status rows: meter power, energy since midnight, generation and inverter gauges."""
    return status_rows(meter, inverter, start, end).orderBy("site_id", "slot")


def status_rows(
    meter: DataFrame, inverter: DataFrame, start=None, end=None, ranges: Callable[[Column], Column] | None = None
) -> DataFrame:
    """The rows of ``status_report``, in any order.

    Inputs are cut once, on pushed filters: whole days of inverter readings
    for the daily repair, the day before for the meter baseline, and the
    range (widened to whole minutes) for the grid and minute lookups.

    ``ranges`` gives, for a time, the array of starts of the ranges of whole
    minutes that it lies in.  The report is then made for each range by itself, all in
    one pass, with the column ``range_start`` in front.
    """
    mark = ["range_start"] if ranges else []
    by_range = lambda rows: rows.withColumn("range_start", F.explode(ranges(F.col("sample")))) if ranges else rows
    lo_min, hi_min = _minute_bounds(start, end)
    d_lo, d_hi = _day_bounds(start, end)
    b_lo, b_hi = _day_bounds(start, end, -1)

    # Inverter: repaired whole days; the day's summary and each slot's first reading.
    fixed = rebase_daily_yield(inverter.filter(tf.day_range_filter("sample", d_lo, d_hi)))
    daily = daily_generation(fixed).select("site_id", "day", F.col("yield_today").alias("d_yield"), F.col("last_sample").alias("d_last"))
    snap = (
        by_range(fixed.filter(tf.time_range_filter("sample", start, end)))
        .withColumn("slot", tf.round_to("sample", SLOT_SECONDS))
        .groupBy("site_id", *mark, "slot")
        .agg(F.min_by(F.struct(*STATUS_INVERTER_COLUMNS), F.col("sample")).alias("inv"))
    )

    # Meter: grid rows in range, earliest row per minute, and yesterday's close.
    meter_rows = meter.filter(tf.time_range_filter("sample", lo_min, hi_min))
    grid = (
        by_range(meter_rows.filter(tf.time_range_filter("sample", start, end) & (F.minute("sample") % 5 == 0)))
        .select("site_id", *mark, tf.floor_to("sample", 60).alias("slot"), F.struct(*STATUS_METER_COLUMNS).alias("g"))
    )
    per_minute = earliest_in_minute(meter_rows, start, end, STATUS_METER_COLUMNS)
    base = prior_day_baseline(meter.filter(tf.day_range_filter("sample", b_lo, b_hi))).select(
        "site_id", "day", *[F.col(c).alias(f"b_{c}") for c in METER_COUNTERS]
    )

    j = grid.join(snap, ["site_id", *mark, "slot"], "left")
    j = j.withColumn("minute", tf.floor_to(F.col("inv.sample"), 60)).join(per_minute, ["site_id", "minute"], "left")
    j = j.withColumn("e", F.when(F.col("m").isNotNull(), F.col("m")).otherwise(F.col("g")))
    j = j.withColumn("day", F.to_date("e.sample")).join(base, ["site_id", "day"], "inner")
    j = j.join(daily, ["site_id", "day"], "left")

    def wh(c):
        return ((F.col(f"e.{c}") - F.col(f"b_{c}")) * 1000).cast("decimal(18,3)")

    def inv(c):
        return F.col(f"inv.{c}")

    volts = inv("voltage_ac_1") + inv("voltage_ac_2") + inv("voltage_ac_3")
    return j.select(
        *mark,
        "site_id",
        "slot",
        F.col("g.sample").alias("grid_sample"),
        F.col("day").alias("date"),
        F.date_format("slot", "HH:mm").alias("time"),
        (F.col("e.power_in") * 1000).cast("decimal(18,3)").alias("power_in_w"),
        (F.col("e.power_out") * 1000).cast("decimal(18,3)").alias("power_out_w"),
        wh("kwh_in_1").alias("wh_in_1"),
        wh("kwh_in_2").alias("wh_in_2"),
        wh("kwh_out_1").alias("wh_out_1"),
        wh("kwh_out_2").alias("wh_out_2"),
        _fill(inv("yield_today"), F.col("d_yield"), F.col("d_last"), F.col("e.sample")).alias("yield_wh"),
        inv("power_ac").alias("power_ac"),
        inv("power_dc_1").alias("power_dc_1"),
        inv("power_dc_2").alias("power_dc_2"),
        inv("current_dc_1").alias("current_dc_1"),
        inv("current_dc_2").alias("current_dc_2"),
        inv("voltage_dc_1").alias("voltage_dc_1"),
        inv("voltage_dc_2").alias("voltage_dc_2"),
        (volts.cast("double") / F.lit(3.0)).alias("voltage_ac"),
        inv("temperature").alias("temperature"),
        F.col("inv.sample").alias("inverter_sample"),
    )


def with_consumption(status: DataFrame) -> DataFrame:
    """Status rows with the energy and power used on site: import - export + generation."""
    energy = (
        F.col("wh_in_1") + F.col("wh_in_2") - F.col("wh_out_1") - F.col("wh_out_2")
        + F.when(F.col("yield_wh") >= 0, F.floor("yield_wh")).otherwise(F.ceil("yield_wh"))
    )
    power = (
        F.coalesce(F.col("power_ac").cast("decimal(18,3)"), F.lit(0))
        + F.coalesce("power_in_w", F.lit(0))
        - F.coalesce("power_out_w", F.lit(0))
    )
    return status.withColumns({"energy_wh": energy.cast("decimal(18,3)"), "power_w": power.cast("decimal(18,3)")})


def interval_consumption(status: DataFrame) -> DataFrame:
    """Energy and power used on site per status row."""
    return with_consumption(status).select("site_id", "grid_sample", "energy_wh", "power_w")


def adjacent_period(meter: DataFrame, start_date=None, end_date=None, pattern: str = "YYYY-MM") -> DataFrame:
    """Per meter period, the closing counters of the period that ends exactly one month later."""
    from sunledger.functions.period import period_label

    rows = meter.filter(tf.day_range_filter("sample", start_date, end_date))
    per = rows.groupBy("site_id", period_label("sample", pattern).alias("period")).agg(
        F.max("sample").alias("last_sample"), *[F.max(c).alias(c) for c in METER_COUNTERS]
    )
    nxt = per.select(
        "site_id",
        (F.col("last_sample") - F.expr("INTERVAL 1 MONTH")).alias("last_sample"),
        F.col("period").alias("next_period"),
        *[F.col(c).alias(c.replace("kwh_", "next_")) for c in METER_COUNTERS],
    )
    return per.select("site_id", "period", "last_sample").join(nxt, ["site_id", "last_sample"], "left").select(
        "site_id", "period", "next_period", "next_in_1", "next_in_2", "next_out_1", "next_out_2"
    )


ALIGN_STREAMS_SQL = """
WITH grid AS (
  SELECT site_id, date_trunc('minute', sample) AS slot, sample AS grid_sample FROM meter WHERE minute(sample) % 5 = 0),
snap AS (
  SELECT site_id, TIMESTAMP '1970-01-01' + to_microseconds(CAST(floor((epoch_us(sample) + 150000000) / 300000000) AS BIGINT) * 300000000) AS slot,
         min(sample) AS inverter_sample
  FROM inverter GROUP BY ALL),
mm AS (SELECT site_id, date_trunc('minute', sample) AS minute, min(sample) AS minute_sample FROM meter GROUP BY ALL)
SELECT g.site_id, g.slot, g.grid_sample, s.inverter_sample, coalesce(mm.minute_sample, g.grid_sample) AS meter_sample
FROM grid g
LEFT JOIN snap s ON s.site_id = g.site_id AND s.slot = g.slot
LEFT JOIN mm ON mm.site_id = g.site_id AND mm.minute = date_trunc('minute', s.inverter_sample)
"""

SINCE_MIDNIGHT_SQL = """
WITH b AS (SELECT site_id, CAST(sample AS DATE) + 1 AS day, max(kwh_in_1) AS i1, max(kwh_in_2) AS i2,
                  max(kwh_out_1) AS o1, max(kwh_out_2) AS o2 FROM meter GROUP BY site_id, CAST(sample AS DATE))
SELECT m.site_id, m.sample, (m.kwh_in_1 - b.i1) * 1000 AS wh_in_1, (m.kwh_in_2 - b.i2) * 1000 AS wh_in_2,
       (m.kwh_out_1 - b.o1) * 1000 AS wh_out_1, (m.kwh_out_2 - b.o2) * 1000 AS wh_out_2
FROM meter m JOIN b ON b.site_id = m.site_id AND b.day = CAST(m.sample AS DATE)
"""

_STATUS_CTES = ALIGN_STREAMS_SQL.strip()[len("WITH "):].rsplit("SELECT g.site_id", 1)[0].rstrip().rstrip(",") + """,
aligned AS (
  SELECT g.site_id, g.slot, g.grid_sample, s.inverter_sample, coalesce(mm.minute_sample, g.grid_sample) AS meter_sample
  FROM grid g
  LEFT JOIN snap s ON s.site_id = g.site_id AND s.slot = g.slot
  LEFT JOIN mm ON mm.site_id = g.site_id AND mm.minute = date_trunc('minute', s.inverter_sample)),
fixed AS (
  SELECT i.*, i.yield_total - min(i.yield_total) OVER (PARTITION BY i.site_id, CAST(i.sample AS DATE)) AS fixed_yield FROM inverter i),
daily AS (SELECT site_id, CAST(sample AS DATE) AS day, max(fixed_yield) AS d_yield, max(sample) AS d_last FROM fixed GROUP BY 1, 2),
base AS (SELECT site_id, CAST(sample AS DATE) + 1 AS day, max(kwh_in_1) AS i1, max(kwh_in_2) AS i2,
                max(kwh_out_1) AS o1, max(kwh_out_2) AS o2 FROM meter GROUP BY site_id, CAST(sample AS DATE))
"""

FILL_YIELD_SQL = f"""
WITH {_STATUS_CTES}
SELECT a.site_id, a.grid_sample,
       coalesce(f.fixed_yield, CASE WHEN d.d_last < a.meter_sample THEN d.d_yield ELSE 0 END) * 1000 AS yield_wh
FROM aligned a
LEFT JOIN fixed f ON f.site_id = a.site_id AND f.sample = a.inverter_sample
LEFT JOIN daily d ON d.site_id = a.site_id AND d.day = CAST(a.meter_sample AS DATE)
"""

STATUS_REPORT_SQL = f"""
WITH {_STATUS_CTES}
SELECT a.site_id, a.slot, a.grid_sample, CAST(e.sample AS DATE) AS date, strftime(a.slot, '%H:%M') AS time,
       e.power_in * 1000 AS power_in_w, e.power_out * 1000 AS power_out_w,
       (e.kwh_in_1 - b.i1) * 1000 AS wh_in_1, (e.kwh_in_2 - b.i2) * 1000 AS wh_in_2,
       (e.kwh_out_1 - b.o1) * 1000 AS wh_out_1, (e.kwh_out_2 - b.o2) * 1000 AS wh_out_2,
       coalesce(f.fixed_yield, CASE WHEN d.d_last < a.meter_sample THEN d.d_yield ELSE 0 END) * 1000 AS yield_wh,
       f.power_ac, f.power_dc_1, f.power_dc_2, f.current_dc_1, f.current_dc_2, f.voltage_dc_1, f.voltage_dc_2,
       CAST(f.voltage_ac_1 + f.voltage_ac_2 + f.voltage_ac_3 AS DOUBLE) / 3 AS voltage_ac, f.temperature,
       a.inverter_sample
FROM aligned a
JOIN meter e ON e.site_id = a.site_id AND e.sample = a.meter_sample
JOIN base b ON b.site_id = a.site_id AND b.day = CAST(e.sample AS DATE)
LEFT JOIN fixed f ON f.site_id = a.site_id AND f.sample = a.inverter_sample
LEFT JOIN daily d ON d.site_id = a.site_id AND d.day = CAST(a.meter_sample AS DATE)
"""

INTERVAL_CONSUMPTION_SQL = f"""
WITH s AS ({STATUS_REPORT_SQL})
SELECT site_id, grid_sample, wh_in_1 + wh_in_2 - wh_out_1 - wh_out_2 + trunc(yield_wh) AS energy_wh,
       coalesce(power_ac, 0) + coalesce(power_in_w, 0) - coalesce(power_out_w, 0) AS power_w
FROM s
"""

ADJACENT_PERIOD_SQL = """
WITH p AS (SELECT site_id, strftime(sample, '%Y-%m') AS period, max(sample) AS last_sample,
                  max(kwh_in_1) AS i1, max(kwh_in_2) AS i2, max(kwh_out_1) AS o1, max(kwh_out_2) AS o2
           FROM meter GROUP BY 1, 2)
SELECT p.site_id, p.period, n.period AS next_period, n.i1 AS next_in_1, n.i2 AS next_in_2, n.o1 AS next_out_1, n.o2 AS next_out_2
FROM p LEFT JOIN p n ON n.site_id = p.site_id AND n.last_sample - INTERVAL 1 MONTH = p.last_sample
"""
