"""Per-key event sequences: neighbours and running counts in event-time order.

Pattern detectors look at each key's events in time order: the row before or
after an event, or how many events of a kind came earlier.  A window
``partitionBy(key).orderBy(ts)`` does that, but it puts all rows of a key in
one task, and one key (a scripted account, a hot order) may hold a large
share of the data.  The scans here therefore split each key's sequence into
time blocks and work in two levels:

1. within each ``(key, block)`` a window gives every row its neighbour or
   running count inside the block -- the rows of a hot key spread over as
   many tasks as it has blocks;
2. one summary row per ``(key, block)`` (its first and last row, or its
   count) is carried across blocks by a window over the summaries, whose
   number grows with the time covered rather than with the row count;
3. rows at a block edge take the carried value, joined back on
   ``(key, block)`` -- the same partitioning as step 1, so the large side is
   not shuffled again.

The block is a time bucket of the first sort column, so it never decreases
along the order.  Rows tied on every sort column are taken as equal; callers
make the order total on the columns they read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timeexpr import duration_us, epoch_us, floor_to

#: Default block length of the scans.
DEFAULT_BLOCK = "1 hour"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _block(ts: str, block: str) -> Column:
    return floor_to(epoch_us(ts), duration_us(block))


def with_neighbour(
    df: DataFrame,
    key: Sequence[str],
    ts: str,
    order: Sequence[str],
    fields: Sequence[str],
    out: str,
    direction: str = "previous",
    block: str = DEFAULT_BLOCK,
) -> DataFrame:
    """Add struct ``out`` holding ``fields`` of the row before (or after) each row.

    Rows are ordered per ``key`` by ``ts`` then ``order``; ``out`` is null on
    the first (or last) row of a key.  ``direction`` is ``"previous"`` or
    ``"next"``.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    sort = [ts, *order]
    packed = F.struct(*[F.col(c).alias(c) for c in fields])
    rows = df.withColumn("_blk", _block(ts, block))
    inside = Window.partitionBy(*key, "_blk").orderBy(*_cols(sort))
    step = F.lag(packed, 1) if direction == "previous" else F.lead(packed, 1)
    rows = rows.withColumn("_local", step.over(inside))

    # The edge row of each block: the largest sort key for "previous" (it is
    # what the next block sees before its first row), the smallest for "next".
    edge_struct = F.struct(*[F.col(c).alias(f"_s{i}") for i, c in enumerate(sort)], packed.alias("_v"))
    edge = F.max(edge_struct) if direction == "previous" else F.min(edge_struct)
    summary = df.withColumn("_blk", _block(ts, block)).groupBy(*key, "_blk").agg(edge.alias("_edge"))
    across = Window.partitionBy(*key).orderBy("_blk")
    carry = F.lag("_edge", 1) if direction == "previous" else F.lead("_edge", 1)
    summary = summary.select(*key, "_blk", carry.over(across).getField("_v").alias("_carried"))

    joined = rows.join(summary, [*key, "_blk"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_local"), F.col("_carried"))).drop("_blk", "_local", "_carried")


def with_running_count(
    df: DataFrame,
    key: Sequence[str],
    ts: str,
    order: Sequence[str],
    condition: Column,
    out: str,
    block: str = DEFAULT_BLOCK,
    ties: str = "together",
) -> DataFrame:
    """Add ``out``: how many rows of the key up to and including this one meet ``condition``.

    Rows are ordered per ``key`` by ``ts`` then ``order``.  With ``ties`` set
    to ``"together"``, rows tied on all sort columns are counted together (a
    ``RANGE`` frame), so the count is the same for each of them; with
    ``"apart"`` each tied row counts one more than the one before it (a
    ``ROWS`` frame), which numbers the copies of a repeated row apart.
    """
    if ties not in ("together", "apart"):
        raise ValueError("ties must be 'together' or 'apart'")
    sort = [ts, *order]
    rows = df.withColumn("_blk", _block(ts, block)).withColumn("_hit", condition.cast("long"))
    inside = Window.partitionBy(*key, "_blk").orderBy(*_cols(sort))
    if ties == "together":
        inside = inside.rangeBetween(Window.unboundedPreceding, 0)
    else:
        inside = inside.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_local", F.sum("_hit").over(inside))

    summary = rows.groupBy(*key, "_blk").agg(F.sum("_hit").alias("_n"))
    earlier = Window.partitionBy(*key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*key, "_blk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_carried"))

    joined = rows.join(summary, [*key, "_blk"], "left")
    return joined.withColumn(out, F.col("_local") + F.col("_carried")).drop("_blk", "_hit", "_local", "_carried")


def with_latest(
    df: DataFrame, key: Sequence[str], ts: str, value: str, out: str, block: str = DEFAULT_BLOCK
) -> DataFrame:
    """Add ``out``: the last ``value`` that isn't null among the key's rows up to and including this one.

    The rows of a key have different times ``ts``.
    """
    rows = df.withColumn("_blk", _block(ts, block))
    inside = Window.partitionBy(*key, "_blk").orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    found = F.when(F.col(value).isNotNull(), F.col(ts))
    summary = rows.groupBy(*key, "_blk").agg(F.max_by(value, found).alias("_last"))
    earlier = Window.partitionBy(*key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*key, "_blk", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))

    joined = rows.withColumn("_local", F.last(value, ignorenulls=True).over(inside)).join(summary, [*key, "_blk"], "left")
    return joined.withColumn(out, F.coalesce("_local", "_carried")).drop("_blk", "_local", "_carried")
