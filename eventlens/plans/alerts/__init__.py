"""Alerts over login and order events.

* Login jobs read ``login_events`` (``user_id, ip, event_type, ts``) and look
  at each user's ``fail`` and ``success`` rows in time order.
* Order jobs read ``order_events`` (``order_id, event_type, ts``) and judge
  each ``create`` by what follows it.

The rules themselves live in :mod:`eventlens.operators.patterns`; the jobs
here pick the tables, limits and outputs.  Create-then-pay matching writes
its matches and its timeouts as two outputs of one run (see
:func:`eventlens.sources.sinks.routed`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators.patterns import (
    alerts_of_steps,
    consecutive_failures,
    creates_without_follow_up,
    failure_steps,
    login_failure_alerts as failure_alerts,
    match_next,
)
from eventlens.sources.sinks import routed
from eventlens.sources.tables import read_table, read_table_stream, table_path
from eventlens.streaming.incremental import Nearby, followed, kept_rows
from eventlens.streaming.runner import appended_root

#: How long after a user's first failure the login alert waits for a success.
LOGIN_DEADLINE = "5 seconds"
#: Failures within the deadline that raise a login alert.
LOGIN_MIN_FAILURES = 2
#: Payment limits of create-then-pay matching: the short limit of the
#: detector and the fifteen-minute limit of the order job.
PAY_LIMIT = "5 seconds"
PAY_LIMIT_LONG = "15 minutes"


def _logins(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "login_events", ["user_id", "event_type", "ts"])


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_events", ["order_id", "event_type", "ts"])


def login_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose first failure since a success is followed by enough failures
    and no success before its five-second deadline.

    Returns ``user_id, first_fail_ts, alert_ts, failures``.
    """
    return failure_alerts(_logins(spark, folder), LOGIN_DEADLINE, LOGIN_MIN_FAILURES)


def consecutive_login_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of adjacent failed logins of one user at most five seconds apart."""
    return consecutive_failures(_logins(spark, folder), LOGIN_DEADLINE)


def order_timeouts(spark: SparkSession, folder: str, limit: str, job: str) -> DataFrame:
    """Create-then-pay matching within ``limit``, written as main and side outputs.

    Matches go to ``status=matched`` and timeouts to ``status=timeout`` of
    one fresh table under the job's folder; the rows written are returned
    (``order_id, status, start_ts, end_ts``).
    """
    judged = match_next(_orders(spark, folder), "order_id", "create", "pay", limit)
    return routed(spark, judged, job, table_path(folder, "order_events"))


def order_timeout_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Each create matched to a payment following it within five seconds, or timed out."""
    return order_timeouts(spark, folder, PAY_LIMIT, "order_timeout_pattern")


def order_timeout_15min(spark: SparkSession, folder: str) -> DataFrame:
    """Each create matched to a payment following it within fifteen minutes, or timed out."""
    return order_timeouts(spark, folder, PAY_LIMIT_LONG, "order_timeout_15min")


def unpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Creates with no other event of the order within five seconds either side.

    Returns ``order_id, create_ts, deadline``.
    """
    return creates_without_follow_up(_orders(spark, folder), "order_id", "create", PAY_LIMIT)


# ---------------------------------------------------------------------------
# The same alerts on the event tables read as streams.
#
# Each micro-batch keeps the rows that take part.  After the last one, the days
# that new rows can change are judged anew by the rules above (see
# :mod:`eventlens.streaming.incremental`), so files may come in any order.

#: How far the newest event must be past a deadline where a table keeps growing.
STREAM_DISORDER = "10 seconds"


def _followed(
    spark: SparkSession,
    folder: str,
    job: str,
    table: str,
    key: str,
    rule: Callable[[DataFrame], DataFrame],
    scope: Nearby,
    outputs: tuple[str, ...] = (),
) -> DataFrame:
    root = appended_root(spark, job, [table_path(folder, table)])
    events = read_table_stream(spark, folder, table, [key, "event_type", "ts"])
    return followed(kept_rows(events, root), rule, root, scope, STREAM_DISORDER, outputs)


def login_failure_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`login_failure_alerts` on ``login_events`` read as a stream.

    Whether a failure is the first since a success can depend on a login long
    ago.  So the events of a user and minute are kept as what they do to the rule
    (:func:`eventlens.operators.patterns.failure_steps`), and these steps are
    put together in the end.
    """
    steps = _followed(
        spark,
        folder,
        "login_failure_alerts_stream",
        "login_events",
        "user_id",
        lambda rows: failure_steps(rows, LOGIN_DEADLINE, LOGIN_MIN_FAILURES),
        # A minute's step depends on the events up to its last deadline.
        Nearby("minute", after="65 seconds"),
    )
    return alerts_of_steps(steps)


def consecutive_login_failures_stream(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`consecutive_login_failures` on ``login_events`` read as a stream."""
    return _followed(
        spark,
        folder,
        "consecutive_login_failures_stream",
        "login_events",
        "user_id",
        lambda rows: consecutive_failures(rows, LOGIN_DEADLINE),
        Nearby("second_ts", before=LOGIN_DEADLINE),
    )


def order_timeout_pattern_stream(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`order_timeout_pattern` on ``order_events`` read as a stream.

    Matches land under ``status=matched`` and timeouts under ``status=timeout``
    of the job's log.
    """
    return _followed(
        spark,
        folder,
        "order_timeout_pattern_stream",
        "order_events",
        "order_id",
        lambda rows: match_next(rows, "order_id", "create", "pay", PAY_LIMIT),
        Nearby("start_ts", after=PAY_LIMIT),
        outputs=("status",),
    )


def unpaid_orders_stream(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`unpaid_orders` on ``order_events`` read as a stream."""
    return _followed(
        spark,
        folder,
        "unpaid_orders_stream",
        "order_events",
        "order_id",
        lambda rows: creates_without_follow_up(rows, "order_id", "create", PAY_LIMIT),
        Nearby("create_ts", before=PAY_LIMIT, after=PAY_LIMIT),
    )
