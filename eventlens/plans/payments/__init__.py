"""Order payments against provider confirmations.

The order side is ``order_events`` rows whose ``event_type`` is exactly
``pay``; the provider side is every ``pay_events`` row
(``order_id, pay_channel, ts``).  Order ids match as exact text.

* Interval join -- every pair of the same order within five seconds either way.
* Window join -- pairs of the same order in the same five-second window.
* Reconciliation -- each side reduced to its earliest row per order, then
  matched, unconfirmed orders and orphan confirmations, written as one main
  and two side outputs; a daily summary counts them.
* Hourly counts of every order lifecycle event.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timeexpr import utc_date
from eventlens.operators.joins import earliest_per_key, interval_join, reconcile, reconcile_sides, window_join
from eventlens.operators.windows import tumbling_count
from eventlens.sources.sinks import routed
from eventlens.sources.tables import read_table, read_table_stream, table_path
from eventlens.streaming.incremental import Nearby, SameKeys, followed, kept_rows
from eventlens.streaming.runner import appended_root

#: How far apart an order payment and its confirmation may be.
TOLERANCE = "5 seconds"


def order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Order-side payments: ``order_id, order_ts``."""
    orders = read_table(spark, folder, "order_events", ["order_id", "event_type", "ts"])
    return orders.filter(F.col("event_type") == F.lit("pay")).select("order_id", F.col("ts").alias("order_ts"))


def confirmations(spark: SparkSession, folder: str) -> DataFrame:
    """Provider confirmations: ``order_id, pay_channel, pay_ts``."""
    pays = read_table(spark, folder, "pay_events", ["order_id", "pay_channel", "ts"])
    return pays.select("order_id", "pay_channel", F.col("ts").alias("pay_ts"))


def pairs_within_tolerance(orders: DataFrame, pays: DataFrame) -> DataFrame:
    """Payments (``order_id, order_ts``) with confirmations (``order_id, pay_channel, pay_ts``) close in time."""
    joined = interval_join(orders, pays, ["order_id"], f"-{TOLERANCE}", TOLERANCE, left_ts="order_ts", right_ts="pay_ts")
    return joined.select("order_id", "order_ts", "pay_channel", "pay_ts")


def pairs_within_window(orders: DataFrame, pays: DataFrame) -> DataFrame:
    """The same pairs, but of those in the same tumbling window."""
    joined = window_join(orders, pays, ["order_id"], TOLERANCE, left_ts="order_ts", right_ts="pay_ts")
    return joined.select("order_id", "window_end", "order_ts", "pay_ts", "pay_channel")


def order_pay_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each order payment with every confirmation of its order within five seconds either way."""
    return pairs_within_tolerance(order_payments(spark, folder), confirmations(spark, folder))


def order_pay_window_join(spark: SparkSession, folder: str) -> DataFrame:
    """Order payments paired with confirmations of the same order in the same five-second window."""
    return pairs_within_window(order_payments(spark, folder), confirmations(spark, folder))


def reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """``order_id, status, order_ts, pay_ts`` of the earliest payment and confirmation per order."""
    orders = earliest_per_key(order_payments(spark, folder), "order_id", "order_ts")
    pays = earliest_per_key(confirmations(spark, folder), "order_id", "pay_ts")
    return reconcile(orders, pays, "order_id", TOLERANCE)


def order_pay_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Matched payments, unconfirmed orders and orphan confirmations.

    Written as one table with a folder per status (``matched``,
    ``unmatched_order``, ``unmatched_pay``) under the job's folder; the rows
    written are returned.
    """
    return routed(spark, reconciliation(spark, folder), "order_pay_reconcile", table_path(folder, "order_events"))


def reconcile_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation outcomes per UTC day (of the order, else of the confirmation) and status."""
    outcomes = reconciliation(spark, folder)
    day = utc_date(F.coalesce(F.col("order_ts"), F.col("pay_ts")))
    return outcomes.groupBy(day.alias("day"), "status").agg(F.count(F.lit(1)).alias("cnt"))


def order_event_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Order events per hourly tumbling window and verbatim event type."""
    events = read_table(spark, folder, "order_events", ["event_type", "ts"])
    return tumbling_count(events, ["event_type"], "1 hour").select("window_end", "event_type", "cnt")


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order of either feed: when it was created, paid, cancelled and confirmed, and how it was paid.

    Each time is the earliest of its kind, and ``pay_channel`` belongs to the
    earliest confirmation.  Both feeds are one table before the grouping, so
    each order is combined map-side and shuffled once.
    """
    orders = read_table(spark, folder, "order_events", ["order_id", "event_type", "ts"])
    pays = read_table(spark, folder, "pay_events", ["order_id", "pay_channel", "ts"])
    # Nulls come first in the order of structs, so a flag puts a known channel before none.
    confirmation = F.struct("ts", F.col("pay_channel").isNull().alias("unknown"), "pay_channel")
    both = orders.unionByName(
        pays.select("order_id", "ts", confirmation.alias("confirmation")), allowMissingColumns=True
    )

    def first(event_type: str) -> Column:
        return F.min(F.when(F.col("event_type") == event_type, F.col("ts")))

    return (
        both.groupBy("order_id")
        .agg(
            first("create").alias("created_at"),
            first("pay").alias("paid_at"),
            first("cancel").alias("cancelled_at"),
            F.min("confirmation").alias("confirmation"),
        )
        .select(
            "order_id",
            "created_at",
            "paid_at",
            "cancelled_at",
            F.col("confirmation.ts").alias("confirmed_at"),
            "confirmation.pay_channel",
        )
    )


# ---------------------------------------------------------------------------
# The same joins on the two tables read as streams.
#
# Both feeds are one stream, whose micro-batches are kept by day.  New rows of
# either side are joined with all rows around them (see
# :mod:`eventlens.streaming.incremental`), so no state has to wait for partners.

#: How far the newest event must be past a row's last possible partner where the feeds keep growing.
STREAM_DISORDER = "10 seconds"


def _payment_stream(spark: SparkSession, folder: str, job: str) -> tuple[DataFrame, str]:
    """Order payments and confirmations as one stream, ``order_id, paid, pay_channel, ts``, and the job's folder."""
    orders = read_table_stream(spark, folder, "order_events", ["order_id", "event_type", "ts"])
    pays = read_table_stream(spark, folder, "pay_events", ["order_id", "pay_channel", "ts"])
    orders = orders.filter(F.col("event_type") == F.lit("pay"))
    both = orders.select("order_id", F.lit(True).alias("paid"), F.lit(None).cast("string").alias("pay_channel"), "ts")
    both = both.unionByName(pays.withColumn("paid", F.lit(False)))
    return both, appended_root(spark, job, [table_path(folder, "order_events"), table_path(folder, "pay_events")])


def _followed_pairs(
    spark: SparkSession, folder: str, job: str, pairs: Callable[[DataFrame, DataFrame], DataFrame], scope: Nearby
) -> DataFrame:
    stream, root = _payment_stream(spark, folder, job)

    def joined(rows: DataFrame) -> DataFrame:
        orders = rows.filter("paid").select("order_id", F.col("ts").alias("order_ts"))
        return pairs(orders, rows.filter("not paid").select("order_id", "pay_channel", F.col("ts").alias("pay_ts")))

    return followed(kept_rows(stream, root), joined, root, scope, STREAM_DISORDER)


def order_pay_interval_join_stream(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`order_pay_interval_join` with both tables read as streams."""
    near = Nearby("order_ts", before=TOLERANCE, after=TOLERANCE)
    return _followed_pairs(spark, folder, "order_pay_interval_join_stream", pairs_within_tolerance, near)


def order_pay_window_join_stream(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`order_pay_window_join` with both tables read as streams."""
    near = Nearby("window_end", before=TOLERANCE)
    return _followed_pairs(spark, folder, "order_pay_window_join_stream", pairs_within_window, near)


def order_pay_reconcile_stream(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`order_pay_reconcile` with both tables read as streams.

    Each micro-batch keeps one small row per order, with the earliest time of
    either side.  Only orders with new rows are reconciled anew.  Results land
    under ``status=matched``, ``status=unmatched_order`` and
    ``status=unmatched_pay`` of the job's log.
    """
    stream, root = _payment_stream(spark, folder, "order_pay_reconcile_stream")

    def earliest(rows: DataFrame) -> DataFrame:
        side = {name: F.min(F.when(is_side, F.col("ts"))) for name, is_side in (("o", F.col("paid")), ("p", ~F.col("paid")))}
        sides = rows.groupBy("order_id").agg(side["o"].alias("order_ts"), side["p"].alias("pay_ts"))
        return sides.withColumn("ts", F.greatest("order_ts", "pay_ts"))

    def reconciled(rows: DataFrame) -> DataFrame:
        sides = rows.groupBy("order_id").agg(F.min("order_ts").alias("order_ts"), F.min("pay_ts").alias("pay_ts"))
        outcomes = reconcile_sides(sides, "order_id", TOLERANCE)
        return outcomes.withColumn("since", F.greatest("order_ts", "pay_ts"))

    scope = SameKeys("since", ("order_id",), after=TOLERANCE)
    return followed(kept_rows(stream, root, earliest), reconciled, root, scope, STREAM_DISORDER, ("status",)).drop("since")
