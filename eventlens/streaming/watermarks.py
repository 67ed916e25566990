"""Event time of streams: the watermark of each hand-over, and arrival time.

A watermark tells up to which event time a stream is taken to be complete.
Without an allowance it follows the newest time, which fits input whose times
rise with arrival; with one, it stays that far behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.timeexpr import duration_us


def watermarks(
    newest: Sequence[tuple[object, int | None]], before: int | None = None, disorder: str = "0 seconds"
) -> list[tuple[object, int | None, int | None]]:
    """The watermark before and after each of some hand-overs, in microseconds.

    ``newest`` holds each hand-over with its newest event time, null if it has
    none, and ``before`` is the watermark before the first.  A watermark never
    goes back, and is null until there was a time.
    """
    out = []
    for handover, time in newest:
        marks = [mark for mark in (before, None if time is None else time - duration_us(disorder)) if mark is not None]
        out.append((handover, before, max(marks, default=None)))
        before = out[-1][2]
    return out


def with_processing_time(df: DataFrame, column: str = "read_at") -> DataFrame:
    """Add ``column``: the time of the micro-batch (or batch query) that reads the row."""
    return df.withColumn(column, F.current_timestamp())
