"""Keyed time joins: interval join, tumbling-window join and reconciliation.

An interval join checks its time range only after the key match, so a key
with many rows on both sides would compare every pair.  The joins here add a
time bucket to the equi-join key: with buckets as long as the join's reach,
a partner of a left row lies in the left row's bucket or a neighbouring one.
Each right row is offered to the three buckets around it, and every pair is
found exactly once, in the left row's bucket.  Work per key then grows with
the number of close pairs, not with the product of the key's row counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.timeexpr import duration_us, epoch_us, floor_to, from_epoch_us


def interval_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    lower: str = "-5 seconds",
    upper: str = "5 seconds",
    left_ts: str = "ts",
    right_ts: str = "ts",
) -> DataFrame:
    """Inner join on ``on`` with ``left_ts + lower <= right_ts <= left_ts + upper``.

    Both ends are inclusive and every matching pair is emitted.  The sides'
    other columns must not share names (rename the time columns apart
    first); the result has ``on`` once, then the left and right columns.
    """
    lo, hi = duration_us(lower), duration_us(upper)
    if lo > hi:
        raise ValueError("lower must not exceed upper")
    reach = max(abs(lo), abs(hi), 1)
    lb = left.withColumn("_b", floor_to(epoch_us(left_ts), reach))
    rb_base = floor_to(epoch_us(right_ts), reach)
    rb = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns],
        F.explode(F.sequence(rb_base - 1, rb_base + 1)).alias("_rb"),
    )
    cond = [F.col(c) == F.col(f"_r_{c}") for c in on]
    cond.append(F.col("_b") == F.col("_rb"))
    cond.append(epoch_us(right_ts) >= epoch_us(left_ts) + F.lit(lo))
    cond.append(epoch_us(right_ts) <= epoch_us(left_ts) + F.lit(hi))
    joined = lb.join(rb, cond, "inner")
    rest_left = [c for c in left.columns if c not in on]
    rest_right = [c for c in right.columns if c not in on]
    return joined.select(*on, *rest_left, *rest_right)


def window_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    size: str = "5 seconds",
    left_ts: str = "ts",
    right_ts: str = "ts",
) -> DataFrame:
    """Inner join of rows with equal ``on`` whose times fall in the same tumbling window.

    Windows are ``[start, start + size)`` aligned to 1970-01-01 UTC.  Rows
    close in time on either side of a boundary do not pair.  Returns ``on``,
    ``window_start``, ``window_end``, then the other left and right columns.
    """
    step = duration_us(size)
    lw = left.withColumn("_slot", floor_to(epoch_us(left_ts), step))
    rw = right.withColumn("_slot", floor_to(epoch_us(right_ts), step))
    joined = lw.join(rw, [*on, "_slot"], "inner")
    rest_left = [c for c in left.columns if c not in on]
    rest_right = [c for c in right.columns if c not in on]
    return joined.select(
        *on,
        from_epoch_us(F.col("_slot") * F.lit(step)).alias("window_start"),
        from_epoch_us((F.col("_slot") + F.lit(1)) * F.lit(step)).alias("window_end"),
        *rest_left,
        *rest_right,
    )


def earliest_per_key(df: DataFrame, key: str, ts: str = "ts", out: str | None = None) -> DataFrame:
    """One row per ``key`` with its earliest ``ts`` (renamed ``out``); partial aggregation first."""
    return df.groupBy(key).agg(F.min(ts).alias(out or ts))


def reconcile(
    orders: DataFrame,
    pays: DataFrame,
    key: str = "order_id",
    tolerance: str = "5 seconds",
    order_ts: str = "order_ts",
    pay_ts: str = "pay_ts",
) -> DataFrame:
    """Match one row per key on each side: ``key, status, order_ts, pay_ts``.

    ``orders`` and ``pays`` hold at most one row per ``key`` (see
    :func:`earliest_per_key`).  A key on both sides whose times differ by at
    most ``tolerance``, in either order, is ``matched``.  Otherwise an order
    row is ``unmatched_order`` and a pay row ``unmatched_pay``; a key on both
    sides but too far apart gives both.  Every input row appears in exactly
    one output row.
    """
    joined = orders.select(key, order_ts).join(pays.select(key, pay_ts), key, "full_outer")
    return reconcile_sides(joined, key, tolerance, order_ts, pay_ts)


def reconcile_sides(
    joined: DataFrame, key: str, tolerance: str, order_ts: str = "order_ts", pay_ts: str = "pay_ts"
) -> DataFrame:
    """:func:`reconcile` where each key already has one row with both times, null where a side is missing."""
    tol = duration_us(tolerance)
    both = F.col(order_ts).isNotNull() & F.col(pay_ts).isNotNull()
    close = F.abs(epoch_us(order_ts) - epoch_us(pay_ts)) <= F.lit(tol)
    matched = both & close
    null_ts = F.lit(None).cast("timestamp")
    outcomes = F.when(
        matched,
        F.array(F.struct(F.lit("matched").alias("status"), F.col(order_ts).alias("o"), F.col(pay_ts).alias("p"))),
    ).otherwise(
        F.filter(
            F.array(
                F.struct(F.lit("unmatched_order").alias("status"), F.col(order_ts).alias("o"), null_ts.alias("p")),
                F.struct(F.lit("unmatched_pay").alias("status"), null_ts.alias("o"), F.col(pay_ts).alias("p")),
            ),
            lambda s: s["o"].isNotNull() | s["p"].isNotNull(),
        )
    )
    exploded = joined.select(key, F.explode(outcomes).alias("_r"))
    return exploded.select(
        key,
        F.col("_r.status").alias("status"),
        F.col("_r.o").alias(order_ts),
        F.col("_r.p").alias(pay_ts),
    )
