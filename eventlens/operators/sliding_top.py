"""Exact top-n per sliding window that skips keys which cannot rank.

Counting every key in every sliding window copies each pane count into all
``size / slide`` windows that cover it (120 for a ten-minute window sliding
every five seconds), although a window keeps only ``n`` keys.  With a long
tail of rare keys nearly all of those copies are thrown away.  This operator
first proves which keys cannot reach the top ``n`` and copies only the others.

A window is ``P = size / slide`` panes long and panes are gathered into
blocks of ``B = P / m`` panes.  Windows are grouped by where they end: group
``g`` holds the ``B`` windows whose last pane lies in block ``g``, so every
window of the group lies within blocks ``g - m`` to ``g``.

* Upper bound: a key's count in any window of group ``g`` is at most its
  count over blocks ``g - m`` to ``g`` together, which covers the window and
  at most ``B`` panes more.
* Lower bound: exact counts of a few candidate keys (the ``n`` keys with the
  largest upper bounds in the group) give, for each window, a count that at
  least ``n`` keys reach; the smallest of these over the group's windows is
  the group's bar.  A window with fewer than ``n`` counted candidates sets the
  bar to zero.
* A key whose upper bound is below its group's bar has fewer views than at
  least ``n`` keys in every window of the group, so it cannot rank there and
  is left out of that group's windows.

The result equals ranking all counts; only the amount of work changes.  The
pane counts are a partial aggregate, so a hot key is combined before any
shuffle.  The bound tables have a row per key and block, and the join with
the surviving keys is shuffled, or broadcast when adaptive execution measures
the survivors as small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timeexpr import duration_us, epoch_us, floor_to, from_epoch_us
from eventlens.operators.ranking import leaders
from eventlens.operators.windows import row_count, within_time_range


def _floor_div(c: Column, step: int) -> Column:
    s = F.lit(step)
    return F.call_function("div", c - F.pmod(c, s), s)


def _same_key(left: DataFrame, right: DataFrame, key: str) -> Column:
    return left[key].eqNullSafe(right[key])


def sliding_leaders(
    df: DataFrame,
    key: str,
    size: str,
    slide: str,
    n: int,
    ts: str = "ts",
    count_col: str = "cnt",
    rank_col: str = "rnk",
    blocks_per_window: int = 2,
    weight: str | None = None,
) -> DataFrame:
    """Top ``n`` values of ``key`` per sliding window by row count, ties to the smaller key.

    Returns ``window_end, key, count_col, rank_col`` for batch ``df``; equals
    :func:`eventlens.operators.ranking.leaders` over
    :func:`eventlens.operators.windows.sliding_count`.  ``size`` must be a
    whole number of slides; ``blocks_per_window`` (``m``) is lowered until it
    divides the number of slides per window.  With ``weight`` each row counts
    that many times.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us != 0:
        raise ValueError("size must be a whole number of slides")
    per_window = size_us // slide_us
    m = max(1, min(blocks_per_window, per_window))
    while per_window % m:
        m -= 1
    per = per_window // m

    kept = df.filter(within_time_range(ts, 2 * size_us))
    panes = kept.groupBy(floor_to(epoch_us(ts), slide_us).alias("pane"), F.col(key)).agg(row_count(weight).alias("pc"))
    panes = panes.withColumn("block", _floor_div(F.col("pane"), per))

    # Upper bound per key and group: its count over blocks g - m to g.
    blocks = panes.groupBy("block", key).agg(F.sum("pc").alias("bc"))
    bounds = (
        blocks.select(F.explode(F.sequence(F.col("block"), F.col("block") + F.lit(m))).alias("g"), key, "bc")
        .groupBy("g", key)
        .agg(F.sum("bc").alias("ub"))
    )

    # Lower bound per group from the exact counts of its n strongest keys.
    strongest = bounds.withColumn(
        "_r", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("ub"), F.asc(key)))
    ).filter(F.col("_r") <= F.lit(n))
    candidate_counts = _window_counts(panes, strongest.select("g", key), key, per, m)
    nth = (
        candidate_counts.withColumn(
            "_r", F.row_number().over(Window.partitionBy("end").orderBy(F.desc("wc")))
        )
        .filter(F.col("_r") == F.lit(n))
        .select("g", "end", F.col("wc").alias("nth"))
    )
    bars = nth.groupBy("g").agg(
        F.when(F.count(F.lit(1)) == F.lit(per), F.min("nth")).otherwise(F.lit(0)).alias("bar")
    )

    # Keys that may rank in some window of their group.
    survivors = (
        bounds.join(bars, "g", "left")
        .filter(F.col("ub") >= F.coalesce(F.col("bar"), F.lit(0)))
        .select("g", key)
    )
    counts = _window_counts(panes, survivors, key, per, m)
    counts = counts.select(
        from_epoch_us(F.col("end") * F.lit(slide_us)).alias("window_end"), key, F.col("wc").alias(count_col)
    )
    return leaders(counts, "window_end", key, n, count_col, rank_col)


def _window_counts(panes: DataFrame, chosen: DataFrame, key: str, per: int, m: int) -> DataFrame:
    """Exact counts of the ``chosen`` (group, key) pairs in every window of their group.

    Returns ``g, end, key, wc`` where ``end`` is the window's end pane index.
    Blocks are ``per`` panes long and a window ``m * per``.  A pane in block
    ``b`` feeds windows of groups ``b`` to ``b + m``; the windows of group
    ``g`` end at panes ``g * per + 1`` to ``(g + 1) * per``.
    """
    fed = panes.select(
        F.explode(F.sequence(F.col("block"), F.col("block") + F.lit(m))).alias("g"), "pane", key, "pc"
    )
    joined = fed.join(chosen, (fed["g"] == chosen["g"]) & _same_key(fed, chosen, key), "left_semi")
    first = F.greatest(F.col("pane") + F.lit(1), F.col("g") * F.lit(per) + F.lit(1))
    last = F.least(F.col("pane") + F.lit(m * per), (F.col("g") + F.lit(1)) * F.lit(per))
    spread = joined.filter(first <= last).select(
        "g", F.explode(F.sequence(first, last)).alias("end"), key, "pc"
    )
    return spread.groupBy("g", "end", key).agg(F.sum("pc").alias("wc"))
