"""Wall-clock time helpers for ``TIMESTAMP_NTZ`` columns.

All arithmetic runs on microseconds since 1970-01-01 00:00:00 on the wall
clock, so results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch() -> Column:
    return ntz(_EPOCH)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from the wall-clock epoch to ``ts``."""
    return F.timestamp_diff("MICROSECOND", epoch(), col(ts))


def from_epoch_micros(us: Column) -> Column:
    return F.timestamp_add("MICROSECOND", us, epoch())


def ntz(value: str | dt.datetime | dt.date) -> Column:
    """A literal ``TIMESTAMP_NTZ``.

    Built from text: a Python ``datetime`` literal would be read in the local
    time zone of the Python process, shifting the wall clock on machines not
    set to UTC.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def as_datetime(value: str | dt.date | dt.datetime) -> dt.datetime:
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    return value


def day(ts: Column | str) -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(col(ts))


def floor_to(ts: Column | str, seconds: int) -> Column:
    """Floor a time to a multiple of ``seconds`` since the epoch."""
    step = seconds * MICROS_PER_SECOND
    us = epoch_micros(ts)
    return from_epoch_micros(F.floor(us / F.lit(step)).cast("long") * step)


def round_to(ts: Column | str, seconds: int) -> Column:
    """Round a time to the nearest multiple of ``seconds``; halves go up."""
    step = seconds * MICROS_PER_SECOND
    us = epoch_micros(ts)
    return from_epoch_micros(F.floor((us + F.lit(step // 2)) / F.lit(step)).cast("long") * step)


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Number of whole 24-hour spans from ``start`` to ``end`` (truncated)."""
    return F.timestamp_diff("DAY", col(start), col(end))


def day_range_filter(ts: Column | str, start_date=None, end_date=None) -> Column:
    """``start_date <= date(ts) <= end_date`` written on the bare column.

    Written as a half-open range on ``ts`` so that it reaches the Parquet scan
    as a pushed filter; ``None`` leaves that side open.
    """
    cond = F.lit(True)
    if start_date is not None:
        cond = cond & (col(ts) >= ntz(as_date(start_date)))
    if end_date is not None:
        cond = cond & (col(ts) < ntz(as_date(end_date) + dt.timedelta(days=1)))
    return cond


def time_range_filter(ts: Column | str, start=None, end=None) -> Column:
    """``start <= ts <= end``, both inclusive; ``None`` leaves that side open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col(ts) >= ntz(as_datetime(start)))
    if end is not None:
        cond = cond & (col(ts) <= ntz(as_datetime(end)))
    return cond


def days_filter(ts: Column | str, days) -> Column:
    """A pruning filter from the first to the last of ``days``, for Parquet statistics and date partitions.

    It keeps days in between too, so callers select the exact days afterwards.
    """
    ordered = sorted({as_date(d) for d in days})
    return day_range_filter(ts, ordered[0], ordered[-1]) if ordered else F.lit(False)
