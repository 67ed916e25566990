"""Exact top-n per step where each row counts over a span of steps.

A request counts in every window that holds it: 120 of them for ten minutes
sliding every five seconds.  Copying each count into all its windows takes
memory and time for rows that nearly all are dropped again.  Here a key's count is
a running sum instead, which rises where a span begins and falls where it ends:

* Between two changes the count is constant.  Such a stretch of steps is cut into a
  few parts of 1, 2, 4, ... steps, each beginning at a multiple of its length.
* Keys are ranked per part.  A step's leaders are among the leaders of the parts
  that hold it, one part of each length, so only these are copied to the steps.

The rows are dealt out by time and key, in as many pieces as their number asks
for.  So a task's memory doesn't grow with the table, nor with a busy hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timeexpr import duration_us, epoch_us, floor_to, from_epoch_us
from eventlens.operators.ranking import leaders, top_n
from eventlens.operators.windows import row_count, within_time_range

#: Spans that one task ranks, about.
SPANS_PER_TASK = 50_000


def span_leaders(spans: DataFrame, key: str, n: int, longest: int) -> DataFrame:
    """Top ``n`` values of ``key`` at each step, ties to the smaller key: ``step, key, cnt, rnk``.

    A row of ``spans`` adds ``n`` to the count of its ``key`` from step ``first`` to
    step ``last``, at most ``longest`` steps.  Rows whose ``last`` is before
    their ``first`` count nowhere.
    """
    spans = spans.where("first <= last").select("first", "last", key, "n")
    tasks = max(spans.sparkSession.sparkContext.defaultParallelism, 1 + spans.count() // SPANS_PER_TASK)

    # Blocks of steps are ranked apart; no part of a stretch reaches over a block's end.
    bits = longest.bit_length() + 3
    block = F.explode(F.sequence(F.shiftright("first", bits), F.shiftright("last", bits)))
    cut = spans.withColumn("_block", block)
    begin = F.greatest("first", F.shiftleft("_block", bits))
    end = F.least(F.col("last") + 1, F.shiftleft(F.col("_block") + 1, bits))
    edges = [F.struct(at.alias("_at"), by.alias("_change")) for at, by in ((begin, F.col("n")), (end, -F.col("n")))]
    changes = cut.select("_block", key, F.inline(F.array(*edges))).repartitionByRange(tasks, "_block", key)

    in_order = Window.partitionBy("_block", key).orderBy("_at")
    counts = changes.select(
        key, "_at", F.sum("_change").over(in_order).alias("cnt"), F.lead("_at").over(in_order).alias("_next")
    )
    parts = counts.where("cnt > 0").select(key, "cnt", F.explode(_parts(F.col("_at"), F.col("_next"), longest)).alias("_part"))
    parts = parts.where("_part is not null").select("_part.*", key, "cnt")
    best = top_n(parts, ["_length", "_from"], [F.desc("cnt"), F.asc(key)], n)
    steps = F.explode(F.sequence("_from", F.col("_from") + F.col("_length") - 1))
    return leaders(best.select(steps.alias("step"), key, "cnt"), "step", key, n)


def _parts(begin: Column, end: Column, longest: int) -> Column:
    """The parts of the steps from ``begin`` to before ``end``, as an array of ``_length, _from`` and nulls."""
    parts = []
    for power in range(longest.bit_length()):
        length = F.lit(1 << power).cast("long")
        # What is left for this length lies between two multiples of it; an odd one at either side is a part.
        low, high = F.shiftright(begin + (length - 1), power), F.shiftright(end, power)
        for odd, place in ((low, low), (high, high - 1)):
            is_part = (low < high) & (odd.bitwiseAND(F.lit(1)) == 1)
            parts.append(F.when(is_part, F.struct(length.alias("_length"), (place * length).alias("_from"))))
    return F.array(*parts)


def running_leaders(df: DataFrame, key: str, size: str, slide: str, n: int, weight: str | None = None) -> DataFrame:
    """Top ``n`` values of ``key`` per sliding window by row count: ``window_end, key, cnt, rnk``.

    Equals :func:`eventlens.operators.ranking.leaders` over
    :func:`eventlens.operators.windows.sliding_count`, for a ``size`` of whole
    slides.  With ``weight`` each row counts that many times, and rows are taken to be
    counts per slide already (see :func:`eventlens.operators.windows.pane_counts`).
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us != 0:
        raise ValueError("size must be a whole number of slides")
    per_window = size_us // slide_us
    kept = df.filter(within_time_range("ts", size_us + slide_us))
    first = (floor_to(epoch_us("ts"), slide_us) + 1).alias("first")
    if weight is None:
        panes = kept.groupBy(first, key).agg(row_count(weight).alias("n"))
    else:
        panes = kept.select(first, key, F.col(weight).alias("n"))
    ranked = span_leaders(panes.withColumn("last", F.col("first") + (per_window - 1)), key, n, per_window)
    return ranked.select(from_epoch_us(F.col("step") * F.lit(slide_us)).alias("window_end"), key, "cnt", "rnk")
