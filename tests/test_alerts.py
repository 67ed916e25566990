"""Login and order alerts: batch and stream jobs against direct re-statements of the rules.

The re-statements below walk each key's rows one at a time, exactly as the
rules are worded, on the small tables with nulls, repeated rows and repeated
keys.  The stream jobs are also run over a table whose files arrive out of
event-time order, one file per micro-batch.
"""

from __future__ import annotations

import datetime as dt
import time
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventlens.plans import alerts, payments
from tests.oracle import spark_rows

FIVE_S = 5_000_000


def _table_rows(spark, folder, name, columns):
    df = spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)
    return spark_rows(df)[1]


def _by_key(rows):
    groups = defaultdict(list)
    for key, kind, ts in rows:
        groups[key].append((ts, kind))
    for events in groups.values():
        events.sort()
    return groups


def login_alerts_by_hand(rows, within=FIVE_S, min_failures=2):
    """The deadline rule, walked row by row per user."""
    out = []
    for user, events in _by_key([r for r in rows if r[1] in ("fail", "success")]).items():
        fails, marker, due = [], False, None
        for ts, kind in events:
            if due is not None and ts > due:
                if len(fails) >= min_failures:
                    out.append((user, fails[0], due, len(fails)))
                fails, due = [], None
            if kind == "fail":
                fails.append(ts)
                if not marker:
                    marker, due = True, ts + within
            else:
                fails, marker, due = [], False, None
        if due is not None and len(fails) >= min_failures:
            out.append((user, fails[0], due, len(fails)))
    return Counter(out)


def next_event_by_hand(rows, within=FIVE_S):
    """Each create judged by the next row of its order."""
    out = []
    for order, events in _by_key(rows).items():
        for i, (ts, kind) in enumerate(events):
            if kind != "create":
                continue
            nxt = events[i + 1] if i + 1 < len(events) else None
            if nxt is None or nxt[0] - ts >= within:
                out.append((order, "timeout", ts, None))
            elif nxt[1] == "pay":
                out.append((order, "matched", ts, nxt[0]))
    return Counter(out)


def test_login_alerts_follow_the_rule(spark, odd):
    rows = _table_rows(spark, odd, "login_events", ["user_id", "event_type", "ts"])
    want = login_alerts_by_hand(rows)
    assert sum(want.values()) > 0
    assert Counter(spark_rows(alerts.login_failure_alerts(spark, odd))[1]) == want
    assert Counter(spark_rows(alerts.login_failure_alerts_stream(spark, odd))[1]) == want


def test_order_timeouts_follow_the_rule(spark, odd):
    rows = _table_rows(spark, odd, "order_events", ["order_id", "event_type", "ts"])
    want = next_event_by_hand(rows)
    assert {status for _, status, _, _ in want} == {"matched", "timeout"}
    assert Counter(spark_rows(alerts.order_timeout_pattern(spark, odd))[1]) == want
    assert Counter(spark_rows(alerts.order_timeout_pattern_stream(spark, odd))[1]) == want


def test_timeouts_and_matches_are_separate_outputs(spark, sf001):
    df = alerts.order_timeout_pattern(spark, sf001)
    statuses = {r[0] for r in df.select("status").distinct().collect()}
    assert statuses == {"matched", "timeout"}
    assert df.filter("status = 'timeout' AND end_ts IS NOT NULL").count() == 0


STREAM_JOBS = [
    (alerts.login_failure_alerts_stream, alerts.login_failure_alerts),
    (alerts.consecutive_login_failures_stream, alerts.consecutive_login_failures),
    (alerts.order_timeout_pattern_stream, alerts.order_timeout_pattern),
    (alerts.unpaid_orders_stream, alerts.unpaid_orders),
    (payments.order_pay_interval_join_stream, payments.order_pay_interval_join),
    (payments.order_pay_window_join_stream, payments.order_pay_window_join),
    (payments.order_pay_reconcile_stream, payments.order_pay_reconcile),
]


@pytest.mark.parametrize("stream_job, batch_job", STREAM_JOBS, ids=[s.__name__ for s, _ in STREAM_JOBS])
def test_stream_equals_batch_and_rerun_adds_nothing(spark, sf001, stream_job, batch_job):
    want = Counter(spark_rows(batch_job(spark, sf001))[1])
    first = Counter(spark_rows(stream_job(spark, sf001))[1])
    assert first == want
    again = Counter(spark_rows(stream_job(spark, sf001))[1])
    assert again == want


def _dated_rows():
    """Made-up events with dates of broken clocks, 1970 and 2201, and one user who fails every second for an hour."""
    days = [dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc) for year in (1970, 2201)]
    late = [day + dt.timedelta(seconds=s) for day in days for s in (0, 3)]
    busy = [dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s) for s in range(3600)]
    orders = {"order_id": ["x", "x", "y", "z"], "event_type": ["create", "pay", "create", "pay"], "ts": late}
    logins = {
        "user_id": ["x", "x", "y", "y", *["busy"] * 3600],
        "event_type": ["fail"] * 4 + ["success" if s % 50 == 49 else "fail" for s in range(3600)],
        "ts": late + busy,
    }
    return {
        "order_events": pa.table(orders),
        "pay_events": pa.table({"order_id": ["x", "y", "z", "z"], "pay_channel": ["a", None, "b", "b"], "ts": late}),
        "login_events": pa.table(logins),
    }


def test_streams_equal_batch_for_files_in_any_order(spark, odd, tmp_path):
    # Every file holds rows of the whole time and is a micro-batch of its own; the last two come in a second run.
    spark.conf.set("spark.eventlens.maxFilesPerTrigger", "1")
    parts = {}
    for name, more in _dated_rows().items():
        table = pq.read_table(f"{odd}/{name}.parquet").select(more.column_names)
        table = pa.concat_tables([table, more.cast(table.schema)])
        parts[name] = [table.take(list(range(i, table.num_rows, 4))) for i in range(4)]
        (tmp_path / f"{name}.parquet").mkdir()
    try:
        for files in ((3, 1), (0, 2)):
            for name, tables in parts.items():
                for i in files:
                    pq.write_table(tables[i], tmp_path / f"{name}.parquet" / f"part-{i}.parquet")
            for stream_job, batch_job in STREAM_JOBS:
                want = Counter(spark_rows(batch_job(spark, str(tmp_path)))[1])
                assert Counter(spark_rows(stream_job(spark, str(tmp_path)))[1]) == want, stream_job.__name__
    finally:
        spark.conf.unset("spark.eventlens.maxFilesPerTrigger")


def _write_login_files(folder, batches):
    """Write each batch of ``(user, type, second)`` rows as its own file, in order."""
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    table_dir = folder / "login_events.parquet"
    table_dir.mkdir()
    schema = pa.schema(
        [("user_id", pa.string()), ("ip", pa.string()), ("event_type", pa.string()), ("ts", pa.timestamp("us", "UTC"))]
    )
    for i, rows in enumerate(batches):
        data = {
            "user_id": [u for u, _, _ in rows],
            "ip": ["10.0.0.1"] * len(rows),
            "event_type": [k for _, k, _ in rows],
            "ts": [base + dt.timedelta(seconds=s) for _, _, s in rows],
        }
        pq.write_table(pa.table(data, schema=schema), table_dir / f"part-{i:03d}.parquet")
        time.sleep(0.05)
    return base


def test_login_stream_orders_late_rows(spark, tmp_path):
    # Made-up logins; later files hold rows earlier than some rows of the
    # files before them.
    batches = [
        [("a", "fail", 100), ("a", "fail", 103), ("b", "fail", 105), ("b", "success", 107)],
        [("a", "success", 101), ("b", "fail", 104), ("c", "fail", 106), ("c", "fail", 108)],
        [("a", "fail", 104), ("a", "fail", 106), ("c", "FAIL", 107), ("a", "fail", 110)],
    ]
    base = _write_login_files(tmp_path, batches)
    flat = [(u, k, int((base + dt.timedelta(seconds=s)).timestamp() * 1_000_000)) for b in batches for u, k, s in b]
    want = login_alerts_by_hand(flat)
    assert sum(want.values()) > 0
    spark.conf.set("spark.eventlens.maxFilesPerTrigger", "1")
    try:
        got = Counter(spark_rows(alerts.login_failure_alerts_stream(spark, str(tmp_path)))[1])
    finally:
        spark.conf.unset("spark.eventlens.maxFilesPerTrigger")
    assert got == want
    assert Counter(spark_rows(alerts.login_failure_alerts(spark, str(tmp_path)))[1]) == want
