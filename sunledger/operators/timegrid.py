"""Range filters, day spines, five-minute slots and period labels.

Inverter and meter clocks are not aligned: inverter readings are snapped to
the *nearest* slot (earliest reading wins), meter readings are kept only on
the grid and *floored* to it.  Every key starts with ``site_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions import timefn as tf
from sunledger.functions.period import DEFAULT_PATTERN, period_label


def filter_range(df: DataFrame, by: str = "time", start=None, end=None, as_of=None, ts: str = "sample") -> DataFrame:
    """Keep rows in an inclusive time range, an inclusive date range, or on the day of ``as_of``.

    ``by='time'``: ``start <= ts <= end``; ``by='date'``: ``date(start) <= date(ts) <= date(end)``;
    ``by='day'``: ``date(ts) = date(as_of)``.  Rows are returned unchanged.  Every
    form is written on the bare column so Parquet min/max statistics prune row groups.
    """
    if by == "time":
        cond = tf.time_range_filter(ts, start, end)
    elif by == "date":
        cond = tf.day_range_filter(ts, start, end)
    elif by == "day":
        if as_of is None:
            raise ValueError("by='day' needs as_of")
        cond = tf.day_range_filter(ts, as_of, as_of)
    else:
        raise ValueError(f"by must be 'time', 'date' or 'day', not {by!r}")
    return df.filter(F.col(ts).isNotNull() & cond)


def day_spine(readings: DataFrame, shift_days: int = -1) -> DataFrame:
    """One row per site and calendar day between its first and last reading day, shifted.

    With the default shift of -1 each row names the baseline day of a reporting day.
    Only the per-site first and last day cross the shuffle (partial aggregation).
    """
    bounds = readings.groupBy("site_id").agg(
        F.min("sample").alias("_first"), F.max("sample").alias("_last")
    )
    days = F.sequence(
        F.date_add(F.to_date("_first"), shift_days), F.date_add(F.to_date("_last"), shift_days), F.expr("INTERVAL 1 DAY")
    )
    return bounds.select("site_id", F.explode(days).alias("day"))


def snap_first(inverter: DataFrame, start=None, end=None, seconds: int = 300) -> DataFrame:
    """Round inverter samples to the nearest slot (halves up) and keep the earliest per slot."""
    rows = filter_range(inverter.select("site_id", "sample"), "time", start, end)
    return (
        rows.withColumn("slot", tf.round_to("sample", seconds))
        .groupBy("site_id", "slot")
        .agg(F.min("sample").alias("sample"))
    )


def snap_on_grid(meter: DataFrame, start=None, end=None, seconds: int = 300) -> DataFrame:
    """Keep meter rows whose minute is a multiple of five and floor them to the slot.

    Several rows in one slot each give a row; nothing is deduplicated.
    """
    minutes = seconds // 60
    rows = filter_range(meter.select("site_id", "sample"), "time", start, end)
    return rows.filter(F.minute("sample") % minutes == 0).select(
        "site_id", tf.floor_to("sample", 60).alias("slot"), "sample"
    )


def with_period(readings: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Label each reading with its period text (``YYYY-MM`` by default)."""
    return readings.select("site_id", "sample", period_label("sample", pattern).alias("period"))



FILTER_RANGE_SQL = """
SELECT * FROM meter
WHERE CAST(sample AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2023-12-31'
"""

DAY_SPINE_SQL = """
SELECT site_id, CAST(d AS DATE) - 1 AS day
FROM (SELECT site_id, CAST(min(sample) AS DATE) AS lo, CAST(max(sample) AS DATE) AS hi
      FROM meter GROUP BY site_id) b,
     LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS d)
"""

SNAP_FIRST_SQL = """
SELECT site_id,
       TIMESTAMP '1970-01-01' + to_microseconds(CAST(floor((epoch_us(sample) + 150000000) / 300000000) AS BIGINT) * 300000000) AS slot,
       min(sample) AS sample
FROM inverter
GROUP BY ALL
"""

SNAP_ON_GRID_SQL = """
SELECT site_id, date_trunc('minute', sample) AS slot, sample
FROM meter
WHERE minute(sample) % 5 = 0
"""

WITH_PERIOD_SQL = """
SELECT site_id, sample, strftime(sample, '%Y-%m') AS period FROM meter
"""
