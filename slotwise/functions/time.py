"""Time helpers: the caller's clock (``as_of``) and day boundaries.

Jobs never read the wall clock.  ``as_of`` is a driver-side constant, so
day boundaries become literals that Catalyst pushes to the parquet scan
as range filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "%Y-%m-%d %H:%M:%S"


def to_datetime(value) -> dt.datetime:
    """Accept a ``datetime``, a ``date`` or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def ts_lit(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal (never shifted by the session zone)."""
    return F.lit(to_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value) -> Column:
    return F.lit(to_date(value).isoformat()).cast("date")


def day_start(day) -> dt.datetime:
    d = to_date(day)
    return dt.datetime(d.year, d.month, d.day)


def on_day(col: Column, day) -> Column:
    """``col`` falls on calendar day ``day``, written as a half-open range."""
    start = day_start(day)
    return (col >= ts_lit(start)) & (col < ts_lit(start + dt.timedelta(days=1)))


def in_days(col: Column, first_day, last_day) -> Column:
    """``col`` falls on a day from ``first_day`` to ``last_day`` inclusive."""
    return (col >= ts_lit(day_start(first_day))) & (
        col < ts_lit(day_start(last_day) + dt.timedelta(days=1)))


def whole_seconds(col: Column) -> Column:
    """Cut a ``TIMESTAMP_NTZ`` down to the whole second."""
    return F.date_trunc("second", col).cast("timestamp_ntz")


def seconds_of_day(col: Column) -> Column:
    return F.hour(col) * 3600 + F.minute(col) * 60 + F.floor(F.second(col)).cast("int")


def check_positive(name: str, value: int) -> int:
    if int(value) < 1:
        raise ValueError(f"{name} must be at least 1, got {value}")
    return int(value)


_EPOCH_NTZ = "1970-01-01 00:00:00"
_DAY_MICROS = 86_400_000_000


def micros_since_epoch(col: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock ``TIMESTAMP_NTZ``."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), col)


def event_time(col: Column) -> Column:
    """A ``TIMESTAMP`` for watermarks whose UTC reading equals the wall clock.

    Watermarks need ``TIMESTAMP``; a plain cast would shift wall-clock
    times by the session zone.  This conversion does not depend on it.
    """
    return F.timestamp_micros(micros_since_epoch(col))


def utc_day(ts: Column) -> Column:
    """Calendar day of a ``TIMESTAMP`` read in UTC, whatever the session zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"),
                      F.floor(F.unix_micros(ts) / _DAY_MICROS).cast("int"))
