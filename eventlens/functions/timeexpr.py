"""Time arithmetic as Spark column expressions.

Windows in this library are aligned to 1970-01-01 UTC and computed on epoch
microseconds, so results never depend on the session time zone.  All helpers
return built-in expressions, which stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_US = {
    "microsecond": 1,
    "millisecond": 1_000,
    "ms": 1_000,
    "second": 1_000_000,
    "s": 1_000_000,
    "sec": 1_000_000,
    "minute": 60_000_000,
    "min": 60_000_000,
    "hour": 3_600_000_000,
    "h": 3_600_000_000,
    "day": 86_400_000_000,
    "d": 86_400_000_000,
    "week": 604_800_000_000,
}

_DURATION = re.compile(r"^\s*(-?\d+)\s*([a-z]+?)s?\s*$")


def duration_us(duration: str | int) -> int:
    """Microseconds in a duration such as ``"5 seconds"`` or ``"1 hour"``.

    Integers are taken as microseconds already.
    """
    if isinstance(duration, int):
        return duration
    match = _DURATION.match(duration.lower())
    if not match:
        raise ValueError(f"cannot read duration {duration!r}")
    amount, unit = int(match.group(1)), match.group(2)
    if unit not in _UNITS_US:
        raise ValueError(f"unknown time unit in {duration!r}")
    return amount * _UNITS_US[unit]


def interval_text(duration: str | int) -> str:
    """A duration as Spark interval text, e.g. ``"5000000 microseconds"``."""
    return f"{duration_us(duration)} microseconds"


def epoch_us(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 UTC of a timestamp column."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def from_epoch_us(us: Column) -> Column:
    """Timestamp from microseconds since 1970-01-01 UTC."""
    return F.timestamp_micros(us)


def floor_to(us: Column, step_us: int) -> Column:
    """Index of the ``step_us``-long slot holding ``us`` (floor division).

    Division rounds toward minus infinity, so times before 1970 land in the
    slot that holds them rather than the next one.
    """
    step = F.lit(step_us)
    return F.call_function("div", us - F.pmod(us, step), step)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    days = floor_to(F.unix_micros(F.col(ts) if isinstance(ts, str) else ts), 86_400_000_000)
    return F.date_from_unix_date(days.cast("int"))


def utc_text(ts: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A timestamp written as UTC wall-clock text, whatever the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), col.cast("timestamp_ntz"))
    return F.date_format(wall, pattern)
