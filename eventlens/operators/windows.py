"""Tumbling and sliding window aggregation.

Windows are half-open, ``[start, end)``, aligned to 1970-01-01 UTC, and a
window with no rows has no output row.

Batch counts over sliding windows use panes: rows are first counted per
slide-long pane (a partial aggregate that shrinks the data), then a running sum
per key takes each pane count in with the first window that covers it and out
after the last.  So two rows per pane count are shuffled and sorted, however
many windows cover it.  Spark's own ``window()`` instead copies every raw row
into every window, which is slow when a row falls in hundreds of windows.  Streams do
the same in two chained stateful aggregates: a tumbling count per pane, then
a sliding ``window()`` sum over each closed pane's time (``window_time``),
so only pane counts, not raw rows, are copied into the covering windows and
the watermark follows both steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timeexpr import duration_us, epoch_us, floor_to, from_epoch_us, interval_text

_LATEST_US = 2**63 - 1


def within_time_range(ts: str, size_us: int) -> Column:
    """Whether every window of ``size_us`` around ``ts`` begins and ends at a time that a timestamp can hold."""
    return epoch_us(ts).between(-_LATEST_US + size_us, _LATEST_US - size_us)


def row_count(weight: str | None) -> Column:
    """Number of rows, or the sum of ``weight`` where each row stands for so many."""
    return F.count(F.lit(1)) if weight is None else F.sum(weight)


def pane_counts(df: DataFrame, keys: Sequence[str | Column], length: str, ts: str = "ts") -> DataFrame:
    """Rows per key and stretch of ``length``: ``ts`` (its start), keys and ``n``.

    Counts of several parts of a table can be put together and handed to the
    window counts below with ``weight="n"``, for windows that begin and end
    where such a stretch does.
    """
    length_us = duration_us(length)
    kept = df.filter(within_time_range(ts, length_us))
    pane = kept.groupBy(floor_to(epoch_us(ts), length_us).alias("_pane"), *_keys(keys)).agg(F.count("*").alias("n"))
    rest = [c for c in pane.columns if c != "_pane"]
    return pane.select(from_epoch_us(F.col("_pane") * F.lit(length_us)).alias("ts"), *rest)


def _keys(keys: Sequence[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def window_bounds(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Replace a ``window`` struct column by ``window_start`` and ``window_end``."""
    rest = [c for c in df.columns if c != window_col]
    return df.select(
        F.col(f"{window_col}.start").alias("window_start"),
        F.col(f"{window_col}.end").alias("window_end"),
        *rest,
    )


def window_aggregate(
    df: DataFrame,
    keys: Sequence[str | Column],
    aggs: Sequence[Column],
    size: str,
    slide: str | None = None,
    ts: str = "ts",
) -> DataFrame:
    """Aggregate per key and time window: ``window_start, window_end, keys, aggs``.

    Works on batch and streaming DataFrames.  Spark plans the aggregates as a
    partial (map-side) plus a final step, so a hot key is combined before the
    shuffle.  A stream needs a watermark on ``ts`` for append output.
    """
    win = F.window(ts, interval_text(size), interval_text(slide) if slide else None)
    out = df.groupBy(win.alias("window"), *_keys(keys)).agg(*aggs)
    return window_bounds(out)


def tumbling_count(
    df: DataFrame,
    keys: Sequence[str | Column],
    size: str = "1 hour",
    ts: str = "ts",
    count_col: str = "cnt",
    weight: str | None = None,
) -> DataFrame:
    """Rows per key and tumbling window: ``window_start, window_end, keys, cnt``.

    With ``weight`` each row counts that many times.  Windows that reach past
    the first or last time that a timestamp can hold are left out.
    """
    if df.isStreaming:
        return window_aggregate(df, keys, [F.count(F.lit(1)).alias(count_col)], size, None, ts)
    size_us = duration_us(size)
    slot = floor_to(epoch_us(ts), size_us).alias("_slot")
    kept = df.filter(within_time_range(ts, size_us))
    counted = kept.groupBy(slot, *_keys(keys)).agg(row_count(weight).alias(count_col))
    rest = [c for c in counted.columns if c != "_slot"]
    return counted.select(
        from_epoch_us(F.col("_slot") * F.lit(size_us)).alias("window_start"),
        from_epoch_us((F.col("_slot") + F.lit(1)) * F.lit(size_us)).alias("window_end"),
        *rest,
    )


def sliding_count(
    df: DataFrame,
    keys: Sequence[str | Column],
    size: str = "1 hour",
    slide: str = "5 minutes",
    ts: str = "ts",
    count_col: str = "cnt",
    weight: str | None = None,
) -> DataFrame:
    """Rows per key and sliding window: ``window_start, window_end, keys, cnt``.

    With ``weight`` each row of a batch counts that many times, at least once.
    A row falls in ``size / slide`` windows.  Batch input is counted per pane
    first (see the module notes); the pane form needs ``size`` to be a whole
    number of slides and falls back to ``window()`` otherwise.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us != 0:
        return window_aggregate(df, keys, [row_count(weight).alias(count_col)], size, slide, ts)
    if df.isStreaming:
        panes = df.groupBy(F.window(ts, interval_text(slide)).alias("_pane"), *_keys(keys)).agg(
            F.count(F.lit(1)).alias(count_col)
        )
        rest = [c for c in panes.columns if c not in ("_pane", count_col)]
        panes = panes.select(F.window_time("_pane").alias("_pane_time"), *rest, count_col)
        return window_aggregate(
            panes, rest, [F.sum(count_col).alias(count_col)], size, slide, ts="_pane_time"
        )
    return pane_sum(
        df.filter(within_time_range(ts, size_us + slide_us))
        .groupBy(floor_to(epoch_us(ts), slide_us).alias("_pane"), *_keys(keys))
        .agg(row_count(weight).alias(count_col)),
        "_pane",
        count_col,
        size_us // slide_us,
        slide_us,
    )


#: Panes are summed in blocks of 2 ** 10, which bounds the rows that a task holds for one key.
_BLOCK_BITS = 10


def pane_sum(panes: DataFrame, pane_col: str, value_col: str, per_window: int, slide_us: int) -> DataFrame:
    """Sum per-pane values into the sliding windows that cover each pane.

    ``panes`` holds one row per pane index and key with an additive value.  A
    pane ``p`` lies in the windows ending at panes ``p + 1`` to
    ``p + per_window``.  Returns ``window_start, window_end, keys, value``.
    """
    keys = [c for c in panes.columns if c not in (pane_col, value_col)]
    first, last = F.col(pane_col) + F.lit(1), F.col(pane_col) + F.lit(per_window)
    summed = constant_stretches(span_changes(panes, first, last, keys, value_col, _BLOCK_BITS), keys, value_col)
    windows = summed.select(F.explode(F.sequence("_at", F.col("_next") - 1)).alias("_end"), *keys, value_col)
    return windows.select(
        from_epoch_us((F.col("_end") - F.lit(per_window)) * F.lit(slide_us)).alias("window_start"),
        from_epoch_us(F.col("_end") * F.lit(slide_us)).alias("window_end"),
        *keys,
        value_col,
    )


def span_changes(df: DataFrame, first: Column, last: Column, keys: Sequence[str], value: str, bits: int) -> DataFrame:
    """Where running sums per key change if each row adds ``value`` from step ``first`` to step ``last``.

    Returns ``_block, keys, _at, _change``.  Blocks of ``2 ** bits`` steps are
    summed apart: a row that reaches over a block's end is cut there.
    """
    cut = df.withColumns({"_first": first, "_last": last})
    cut = cut.withColumn("_block", F.explode(F.sequence(F.shiftright("_first", bits), F.shiftright("_last", bits))))
    begin = F.greatest("_first", F.shiftleft("_block", bits))
    end = F.least(F.col("_last") + 1, F.shiftleft(F.col("_block") + 1, bits))
    changes = [F.struct(at.alias("_at"), by.alias("_change")) for at, by in ((begin, F.col(value)), (end, -F.col(value)))]
    return cut.select("_block", *keys, F.inline(F.array(*changes)))


def constant_stretches(changes: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Stretches of steps, from ``_at`` to before ``_next``, in which a key's running sum stays the same and above 0."""
    in_order = Window.partitionBy("_block", *keys).orderBy("_at")
    sums = changes.select(
        *keys, "_at", F.sum("_change").over(in_order).alias(value), F.lead("_at").over(in_order).alias("_next")
    )
    return sums.where((F.col(value) > 0) & (F.col("_at") < F.col("_next")))
