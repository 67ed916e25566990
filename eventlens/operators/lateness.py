"""Rows that arrive behind the newest event time seen so far.

A stream's watermark follows the largest event time seen; a row whose time
lies behind it misses windows that already closed.  Finding such rows needs a
running maximum over arrival order, which is one global order.  A single
unpartitioned window would put the whole feed in one task, so the scan runs in
two levels:

1. rows are cut into blocks of consecutive arrival order (``block`` column);
2. the maximum of each block is taken -- one row per block -- and an
   exclusive running maximum over those few rows gives each block the
   largest time seen before it;
3. within each block (one task per block) a window gives every row the
   largest time of the earlier rows of its block, and the larger of the two
   is the maximum before the row.

Work is one sort per block; only the per-block maxima, whose number grows
with the feed's duration rather than its volume, meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_before(
    df: DataFrame, value: str, order: Sequence[str | Column], block: Column, out: str = "max_before"
) -> DataFrame:
    """Add ``out``: the largest ``value`` of all rows earlier in ``order``.

    ``block`` must not decrease along ``order`` (for instance a coarse time
    bucket of the arrival time).  ``out`` is null for the first row.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    with_block = df.withColumn("_block", block)
    per_block = with_block.groupBy("_block").agg(F.max(value).alias("_block_max"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("_block", F.max("_block_max").over(earlier).alias("_carried"))
    inside = Window.partitionBy("_block").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    scanned = with_block.withColumn("_local", F.max(value).over(inside))
    joined = scanned.join(carried, "_block", "left")
    best = F.greatest(F.col("_local"), F.col("_carried"))
    return joined.withColumn(out, best).drop("_block", "_local", "_carried")


def late_rows(
    df: DataFrame,
    ts: str,
    order: Sequence[str | Column],
    block: Column,
    tolerance_seconds: int = 0,
) -> DataFrame:
    """Rows whose ``ts`` is more than ``tolerance_seconds`` behind the maximum before them.

    Adds ``max_before`` and ``lag_seconds`` (whole seconds behind, rounded
    down).  With no tolerance, a row equal to the maximum is not late.
    """
    marked = max_before(df, ts, order, block)
    # The distance between two times may not fit in microseconds.
    behind = F.unix_micros("max_before").cast("decimal(20,0)") - F.unix_micros(ts).cast("decimal(20,0)")
    lag = F.call_function("div", behind, F.lit(1_000_000)).cast("long")
    return marked.filter(behind > F.lit(tolerance_seconds * 1_000_000)).withColumn("lag_seconds", lag)
