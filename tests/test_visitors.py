from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlens.functions.hashing import bitmap_offset
from eventlens.operators.visitors import bitmap_distinct_per_window, sliding_distinct_count
from eventlens.plans import leaderboards, visitors
from tests.oracle import duck_rows

ORACLE_JOBS = [
    "unique_visitors_hourly",
    "unique_visitors_bitmap",
    "unique_visitors_sliding",
    "unique_visitors_bitmap_sliding",
    "item_unique_visitors_daily",
    "item_conversion",
    "visitor_sessions",
    "visitor_retention_daily",
    "unique_visitors_hourly_stream",
    "running_unique_visitors",
]


def test_offsets_of_known_ids(spark):
    ids = spark.createDataFrame([(1,), (12,), (543462,), (9223372036854775807,)], "u long")
    got = [r.o for r in ids.select(bitmap_offset("u").alias("o")).collect()]
    assert got == [49, 3039, 398203944, 206843804]


def test_small_bitmap_collides(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(u, base) for u in range(150)], "user_id long, ts timestamp")
    wide = rows.select("ts", bitmap_offset("user_id").alias("o"))
    narrow = rows.select("ts", bitmap_offset("user_id", 64).alias("o"))
    assert bitmap_distinct_per_window(wide, "o").first().uv == 150
    assert bitmap_distinct_per_window(narrow, "o").first().uv == 44


def test_bitmap_never_exceeds_exact(spark, sf001):
    exact = visitors.unique_visitors_hourly(spark, sf001).select("window_end", F.col("uv").alias("exact"))
    bits = visitors.unique_visitors_bitmap(spark, sf001)
    assert bits.join(exact, "window_end").filter("uv > exact").count() == 0


def test_sliding_distinct_matches_brute_force(spark):
    # Hand-made views: a gap longer than the window, overlapping visits and a
    # repeated view, over short windows so the brute force stays small.
    data = [("a", 0), ("a", 3), ("a", 30), ("b", 2), ("b", 2), ("b", 9), ("c", 11), (None, 4)]
    base = 1_717_372_800
    rows = spark.createDataFrame(
        [(u, dt.datetime.fromtimestamp(base + s, dt.timezone.utc)) for u, s in data], "user_id string, ts timestamp"
    )
    got = {
        r.e: r.uv
        for r in sliding_distinct_count(rows, "user_id", "10 seconds", "2 seconds", block="6 seconds")
        .select(F.unix_seconds("window_end").alias("e"), "uv")
        .collect()
    }
    want = {}
    for end in range(base - 20, base + 60, 2):
        users = {u for u, s in data if u is not None and end - 10 <= base + s < end}
        if users:
            want[end] = len(users)
    assert got == want


def test_approx_within_five_percent(spark, sf001):
    est = visitors.approx_unique_visitors_hourly(spark, sf001)
    exact = visitors.unique_visitors_hourly(spark, sf001).select("window_end", "uv")
    joined = est.join(exact, "window_end", "full").collect()
    assert joined and all(abs(r.uv_estimate - r.uv) <= 0.05 * r.uv for r in joined)


def test_frequent_items_bounds(spark, odd):
    got = leaderboards.approx_hot_items_daily(spark, odd)
    _, rows = duck_rows(
        odd,
        """
        WITH v AS (SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, item_id
                   FROM user_behavior WHERE behavior = 'pv')
        SELECT CAST(day AS VARCHAR) d, item_id, count(*) c, sum(count(*)) OVER (PARTITION BY day) n
        FROM v GROUP BY day, item_id
        """,
    )
    truth = {(d, i): (c, n) for d, i, c, n in rows}
    found = {(str(r.day), r.item_id): r.est_cnt for r in got.collect()}
    for (d, i), (c, n) in truth.items():
        if c >= 0.01 * n:
            assert (d, i) in found
        if (d, i) in found:
            assert c >= 0.009 * n
            assert abs(found[(d, i)] - c) <= 0.001 * n
    assert found

