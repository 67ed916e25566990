"""Distinct-visitor counts per time window: exact, bitmap and approximate.

* :func:`distinct_per_window` -- exact count of distinct values per tumbling
  window.  Spark plans it as a dedupe on ``(window, value)`` (partial, then
  final) and a count, so a busy visitor is collapsed before the shuffle.
* :func:`bitmap_distinct_per_window` -- number of set bits when every value is
  a bit position, built from Spark's bitmap aggregates.  Each
  ``(window, bucket)`` group holds one fixed 4 KiB bitmap, so memory per
  group is bounded whatever the traffic.
* :func:`sliding_distinct_count` -- exact distinct count over sliding
  windows without copying rows into every window (see its docstring).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timeexpr import duration_us, epoch_us, floor_to, from_epoch_us


def _tumbling_slot(ts: str, size_us: int) -> Column:
    return floor_to(epoch_us(ts), size_us)


def _bounds(slot: str, size_us: int) -> list[Column]:
    return [
        from_epoch_us(F.col(slot) * F.lit(size_us)).alias("window_start"),
        from_epoch_us((F.col(slot) + F.lit(1)) * F.lit(size_us)).alias("window_end"),
    ]


def distinct_per_window(
    df: DataFrame, value: str, size: str = "1 hour", ts: str = "ts", keys: Sequence[str] = (), out: str = "uv"
) -> DataFrame:
    """Exact distinct ``value`` count per tumbling window and key."""
    size_us = duration_us(size)
    counted = df.groupBy(_tumbling_slot(ts, size_us).alias("_slot"), *keys).agg(
        F.count_distinct(value).alias(out)
    )
    return counted.select(*_bounds("_slot", size_us), *keys, out)


def approx_distinct_per_window(
    df: DataFrame, value: str, size: str = "1 hour", ts: str = "ts", rsd: float = 0.01, out: str = "uv_estimate"
) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per tumbling window.

    Each window holds one fixed-size sketch (about 16 Ki registers at
    ``rsd=0.01``), merged across tasks; its relative standard error is
    ``rsd``.
    """
    size_us = duration_us(size)
    counted = df.groupBy(_tumbling_slot(ts, size_us).alias("_slot")).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias(out)
    )
    return counted.select(*_bounds("_slot", size_us), out)


def bitmap_distinct_per_window(
    df: DataFrame, position: str, size: str = "1 hour", ts: str = "ts", out: str = "uv"
) -> DataFrame:
    """Distinct non-negative bit positions per tumbling window, via bitmaps.

    Positions are split into 32 Ki-bit buckets; each ``(window, bucket)`` is
    one bitmap, OR-merged across tasks; the window's count sums the buckets'
    set bits.
    """
    size_us = duration_us(size)
    one_based = F.col(position) + F.lit(1)
    buckets = df.groupBy(
        _tumbling_slot(ts, size_us).alias("_slot"), F.bitmap_bucket_number(one_based).alias("_bucket")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position(one_based)).alias("_bits"))
    counted = buckets.groupBy("_slot").agg(F.sum(F.bitmap_count("_bits")).alias(out))
    return counted.select(*_bounds("_slot", size_us), out)


def sliding_distinct_count(
    df: DataFrame,
    value: str,
    size: str = "1 hour",
    slide: str = "5 seconds",
    ts: str = "ts",
    out: str = "uv",
    block: str = "1 day",
) -> DataFrame:
    """Exact distinct ``value`` count per sliding window: ``window_end, out``.

    A value seen in slide-long pane ``p`` is in every window ending at panes
    ``p + 1`` to ``p + k`` (``k = size / slide``).  Instead of copying each
    row into ``k`` windows, the job:

    1. dedupes ``(value, pane)``;
    2. merges each value's overlapping ranges of window ends with ``lag`` and
       ``lead`` over its panes -- a value has at most one row per pane, so a
       hot value costs at most ``span / slide`` rows;
    3. turns each merged range into a ``+1`` at its first window end and a
       ``-1`` after its last, and sums these per window end;
    4. prefix-sums the deltas in ``block``-long blocks (a small per-block
       total gives each block its starting level), and
    5. expands each constant stretch into its window ends.

    Work is proportional to distinct ``(value, pane)`` pairs plus output rows.
    Windows with no values have no row.
    """
    slide_us, size_us = duration_us(slide), duration_us(size)
    if size_us % slide_us:
        raise ValueError("size must be a whole number of slides")
    k = size_us // slide_us
    per_block = max(duration_us(block) // slide_us, 1)

    panes = df.select(F.col(value).alias("_v"), floor_to(epoch_us(ts), slide_us).alias("_p")).filter(
        F.col("_v").isNotNull()
    )
    panes = panes.dropDuplicates(["_v", "_p"])
    by_value = Window.partitionBy("_v").orderBy("_p")
    marked = panes.select(
        "_p",
        F.lag("_p").over(by_value).alias("_prev"),
        F.lead("_p").over(by_value).alias("_next"),
    )
    gap = F.lit(k)
    starts = marked.filter(F.col("_prev").isNull() | (F.col("_p") - F.col("_prev") > gap)).select(
        (F.col("_p") + F.lit(1)).alias("_e"), F.lit(1).cast("long").alias("_d")
    )
    ends = marked.filter(F.col("_next").isNull() | (F.col("_next") - F.col("_p") > gap)).select(
        (F.col("_p") + gap + F.lit(1)).alias("_e"), F.lit(-1).cast("long").alias("_d")
    )
    deltas = starts.unionByName(ends).groupBy("_e").agg(F.sum("_d").alias("_d"))

    # A zero delta at the start of every block in range keeps each constant
    # stretch inside one block.
    def block_of(c: Column) -> Column:
        return floor_to(c, per_block)

    span = deltas.agg(F.min(block_of(F.col("_e"))).alias("_lo"), F.max(block_of(F.col("_e"))).alias("_hi"))
    block_starts = span.select(
        F.explode(F.sequence(F.col("_lo") * F.lit(per_block), F.col("_hi") * F.lit(per_block), F.lit(per_block)))
        .alias("_e"),
        F.lit(0).cast("long").alias("_d"),
    )
    points = deltas.unionByName(block_starts).groupBy("_e").agg(F.sum("_d").alias("_d"))
    points = points.withColumn("_b", block_of(F.col("_e")))

    # One row per block (a day of panes by default), so this unpartitioned
    # window is bounded by the time span, not by the data volume.
    block_totals = points.groupBy("_b").agg(F.sum("_d").alias("_t"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    block_levels = block_totals.select("_b", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_base"))

    in_block = Window.partitionBy("_b").orderBy("_e")
    running = points.join(block_levels, "_b").select(
        "_e",
        (F.col("_base") + F.sum("_d").over(in_block.rowsBetween(Window.unboundedPreceding, 0))).alias("_level"),
        F.coalesce(F.lead("_e").over(in_block), (F.col("_b") + F.lit(1)) * F.lit(per_block)).alias("_stop"),
    )
    stretches = running.filter(F.col("_level") > 0)
    windows = stretches.select(
        F.explode(F.sequence("_e", F.col("_stop") - F.lit(1))).alias("_end"), F.col("_level").alias(out)
    )
    return windows.select(from_epoch_us(F.col("_end") * F.lit(slide_us)).alias("window_end"), out)
