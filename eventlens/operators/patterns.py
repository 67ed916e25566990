"""Keyed event-sequence patterns: login failure alerts, consecutive failures,
create-then-pay matching and orders left without a follow-up event.

Each detector is a batch DataFrame operator that states its rule over the
whole history at once, in event-time order per key (ties broken by a column
the caller names), so the result does not depend on arrival order.  The
per-key orderings go through :mod:`eventlens.operators.sequences`, which
splits a key's history into time blocks so that one very busy key is spread
over many tasks.  Aggregations combine map-side before they shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timeexpr import duration_us, epoch_us, floor_to
from eventlens.operators.sequences import with_neighbour, with_running_count


def _shift(ts: str, us: int):
    return F.timestamp_micros(epoch_us(ts) + F.lit(us))


def login_failure_alerts(
    events: DataFrame,
    within: str = "5 seconds",
    min_failures: int = 2,
    key: str = "user_id",
    fail: str = "fail",
    success: str = "success",
) -> DataFrame:
    """Alerts ``key, first_fail_ts, alert_ts, failures`` of the deadline rule.

    Only ``fail`` and ``success`` rows (exact text) take part.  Per key, in
    ``ts`` order with failures before successes at equal times, the rows
    between two successes form a run.  The first failure of a run sets a
    deadline ``within`` later; the deadline fires unless the success that
    ends the run comes at or before it, and it alerts when at least
    ``min_failures`` failures of the run came at or before it.  A run has at
    most one deadline: after it fires, later failures wait for a success.
    """
    rows = events.filter(F.col("event_type").isin(fail, success)).select(key, "event_type", "ts")
    # Successes seen so far, counting each copy of a repeated success apart,
    # number the runs: a failure belongs to the run after the successes
    # before it, and a success closes the run before it.
    numbered = with_running_count(
        rows, [key], "ts", ["event_type"], F.col("event_type") == F.lit(success), "_succ", ties="apart"
    )
    fails = numbered.filter(F.col("event_type") == F.lit(fail)).select(key, F.col("_succ").alias("_run"), "ts")
    ends = numbered.filter(F.col("event_type") == F.lit(success)).select(
        key, (F.col("_succ") - F.lit(1)).alias("_run"), F.col("ts").alias("_end")
    )
    # Fold repeated failure times first, so a burst is one row per instant.
    per_instant = fails.groupBy(key, "_run", "ts").agg(F.count(F.lit(1)).alias("_n"))
    firsts = per_instant.groupBy(key, "_run").agg(F.min("ts").alias("first_fail_ts"))
    firsts = firsts.withColumn("alert_ts", _shift("first_fail_ts", duration_us(within)))
    counted = (
        per_instant.join(firsts, [key, "_run"])
        .filter(F.col("ts") <= F.col("alert_ts"))
        .groupBy(key, "_run", "first_fail_ts", "alert_ts")
        .agg(F.sum("_n").alias("failures"))
    )
    judged = counted.join(ends, [key, "_run"], "left")
    fired = judged.filter(F.col("_end").isNull() | (F.col("_end") > F.col("alert_ts")))
    return fired.filter(F.col("failures") >= F.lit(min_failures)).select(
        key, "first_fail_ts", "alert_ts", F.col("failures").cast("long").alias("failures")
    )


def failure_steps(
    events: DataFrame, within: str = "5 seconds", min_failures: int = 2, key: str = "user_id"
) -> DataFrame:
    """What the events of each key and minute do to the rule of :func:`login_failure_alerts`.

    The rule's state before a minute is whether failures since the last success
    were seen.  Returns ``key, minute, first_alert, alerts, last_type``: an alert
    that the minute raises only if there were none, the alerts that it raises in
    any case, and its last event, which gives the state after it.  Alerts look at
    events up to ``within`` after the minute, which must be under a minute.
    :func:`alerts_of_steps` puts the steps together, so a key's events are never
    sorted as a whole.
    """
    length, span = duration_us("1 minute"), duration_us(within)
    rows = events.filter(F.col("event_type").isin("fail", "success")).select(key, "event_type", "ts")
    own = floor_to(epoch_us("ts"), length)
    # The first events of a minute also stand at the end of the minute before.
    also = F.when(floor_to(F.try_subtract(epoch_us("ts"), F.lit(span)), length) < own, F.array(own - 1, own))
    rows = rows.withColumn("_own", own).withColumn("_minute", F.explode(F.coalesce(also, F.array(own))))
    group = Window.partitionBy(key, "_minute")
    next_ones = group.orderBy(epoch_us("ts")).rangeBetween(0, span)
    rows = rows.select(
        key,
        "event_type",
        "ts",
        "_own",
        "_minute",
        F.lag("event_type").over(group.orderBy("ts", "event_type")).alias("_before"),
        F.count_if(F.col("event_type") == "fail").over(next_ones).alias("failures"),
        F.count_if(F.col("event_type") == "success").over(next_ones).alias("_successes"),
    ).filter("_own = _minute")
    raises = (F.col("event_type") == "fail") & (F.col("_successes") == 0) & (F.col("failures") >= min_failures)
    alert = F.struct(F.col("ts").alias("first_fail_ts"), _shift("ts", span).alias("alert_ts"), "failures")
    steps = rows.groupBy(key, "_minute").agg(
        F.max(F.when(raises & F.col("_before").isNull(), alert)).alias("first_alert"),
        # Each needs a success and the time of its deadline, so there are few.
        F.sort_array(F.collect_list(F.when(raises & (F.col("_before") == "success"), alert))).alias("alerts"),
        F.max_by("event_type", F.struct("ts", "event_type")).alias("last_type"),
    )
    return steps.select(key, F.timestamp_micros(F.col("_minute") * length).alias("minute"), "first_alert", "alerts", "last_type")


def alerts_of_steps(steps: DataFrame, key: str = "user_id") -> DataFrame:
    """The alerts of :func:`login_failure_alerts` from the steps of all minutes."""
    state = F.lag("last_type").over(Window.partitionBy(key).orderBy("minute"))
    first = F.when(F.col("first_alert").isNull() | (F.coalesce(state, F.lit("")) == "fail"), F.array())
    alerts = F.concat(F.coalesce(first, F.array("first_alert")), "alerts")
    return steps.withColumn("alerts", alerts).select(key, F.explode("alerts").alias("_alert")).select(key, "_alert.*")


def consecutive_failures(
    events: DataFrame,
    within: str = "5 seconds",
    key: str = "user_id",
    fail: str = "fail",
    success: str = "success",
) -> DataFrame:
    """Pairs ``key, first_ts, second_ts`` of adjacent failures at most ``within`` apart.

    Only ``fail`` and ``success`` rows (exact text) take part, ordered per
    key by ``ts`` with failures first at equal times.  A run of k close
    failures gives k - 1 pairs.
    """
    rows = events.filter(F.col("event_type").isin(fail, success)).select(key, "event_type", "ts")
    paired = with_neighbour(rows, [key], "ts", ["event_type"], ["event_type", "ts"], "_prev")
    close = epoch_us("ts") - epoch_us(F.col("_prev.ts")) <= F.lit(duration_us(within))
    hits = paired.filter(
        (F.col("event_type") == F.lit(fail)) & (F.col("_prev.event_type") == F.lit(fail)) & close
    )
    return hits.select(key, F.col("_prev.ts").alias("first_ts"), F.col("ts").alias("second_ts"))


def match_next(
    events: DataFrame,
    key: str = "order_id",
    first: str = "create",
    then: str = "pay",
    within: str = "5 seconds",
) -> DataFrame:
    """Judge each ``first`` event by the very next event of its key: ``key, status, start_ts, end_ts``.

    Rows are ordered per key by ``ts``, then ``event_type`` in byte order.
    The next row being ``then`` less than ``within`` later is ``matched``
    (``end_ts`` its time); no next row, or one ``within`` or more later, is
    ``timeout`` (``end_ts`` null); another event sooner gives no row.
    Repeated rows stay separate, so a repeated ``first`` meets its twin.
    """
    rows = events.select(key, "event_type", "ts")
    paired = with_neighbour(rows, [key], "ts", ["event_type"], ["event_type", "ts"], "_next", direction="next")
    starts = paired.filter(F.col("event_type") == F.lit(first))
    gap = epoch_us(F.col("_next.ts")) - epoch_us("ts")
    soon = gap < F.lit(duration_us(within))
    status = (
        F.when(F.col("_next").isNull() | ~soon, F.lit("timeout"))
        .when(F.col("_next.event_type") == F.lit(then), F.lit("matched"))
    )
    judged = starts.select(
        key,
        status.alias("status"),
        F.col("ts").alias("start_ts"),
        F.when(status == F.lit("matched"), F.col("_next.ts")).alias("end_ts"),
    )
    return judged.filter(F.col("status").isNotNull())


def creates_without_follow_up(
    events: DataFrame,
    key: str = "order_id",
    first: str = "create",
    within: str = "5 seconds",
) -> DataFrame:
    """``first`` events with no other event of the key within ``within`` either side.

    Returns ``key, create_ts, deadline`` with ``deadline = create_ts + within``.
    Any event type other than exactly ``first`` counts as a follow-up, also
    one that comes before.  Each ``first`` row is judged alone.

    The anti-join's key adds a time bucket of length ``within``: a follow-up
    near a create lies in the create's bucket or a neighbouring one, so each
    follow-up time is offered to three buckets and the range test only ever
    compares rows close in time, even for a key with very many events.
    """
    span = duration_us(within)
    creates = events.filter(F.col("event_type") == F.lit(first)).select(
        key, F.col("ts").alias("create_ts"), floor_to(epoch_us("ts"), span).alias("_b")
    )
    others = (
        events.filter(~F.col("event_type").eqNullSafe(F.lit(first)))
        .select(F.col(key).alias("_okey"), F.col("ts").alias("_other_ts"))
        .distinct()
        .select(
            "_okey",
            "_other_ts",
            F.explode(
                F.sequence(floor_to(epoch_us("_other_ts"), span) - 1, floor_to(epoch_us("_other_ts"), span) + 1)
            ).alias("_b"),
        )
    )
    others = others.withColumnRenamed("_b", "_ob")
    near = (
        (F.col(key) == F.col("_okey"))
        & (F.col("_b") == F.col("_ob"))
        & (epoch_us("_other_ts") >= epoch_us("create_ts") - F.lit(span))
        & (epoch_us("_other_ts") <= epoch_us("create_ts") + F.lit(span))
    )
    unpaid = creates.join(others, near, "left_anti")
    return unpaid.select(key, "create_ts", _shift("create_ts", span).alias("deadline"))
