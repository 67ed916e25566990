from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from eventlens.plans import leaderboards, reference_sql
from tests.oracle import assert_same_rows

ORACLE_JOBS = [
    "hot_items_sliding",
    "item_view_counts_sliding",
    "hot_categories_sliding",
    "hot_items_sql_hop",
    "hot_items_hourly_sql",
    "hot_items_hourly",
    "hot_items_per_category_hourly",
    "top_bought_items_daily",
    "behavior_counts_hourly",
    "hot_items_stream",
    "hot_items_changelog",
]


@pytest.mark.parametrize("name", ORACLE_JOBS)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    job = getattr(leaderboards, name)
    assert assert_same_rows(job(spark, folder), folder, reference_sql(name)) > 0


def _views(spark, rows):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data = [(1, item, 1, "pv", base + dt.timedelta(seconds=sec)) for item, sec in rows]
    return spark.createDataFrame(data, "user_id long, item_id long, category_id int, behavior string, ts timestamp")


def test_hot_items_boundaries(spark):
    views = _views(spark, [(10, 0), (10, 60), (20, 120), (30, 299), (40, 300), (40, 3599), (20, 3600)])
    ranked = leaderboards.hot_items(views)
    base = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    got = {}
    for r in ranked.select((F.unix_seconds("window_end") - base).alias("e"), "item_id", "cnt", "rnk").collect():
        got.setdefault(r.e, []).append((r.rnk, r.item_id, r.cnt))
    assert len(got) == 24
    assert sorted(got[300]) == [(1, 10, 2), (2, 20, 1), (3, 30, 1)]
    assert sorted(got[3600]) == [(1, 10, 2), (2, 40, 2), (3, 20, 1)]
    assert sorted(got[3900]) == [(1, 40, 2), (2, 20, 1)]
    assert sorted(got[7200]) == [(1, 20, 1)]


def test_sliding_counts_sum_to_views_times_windows(spark, sf001):
    counts = leaderboards.item_view_counts_sliding(spark, sf001)
    views = spark.read.parquet(f"{sf001}/user_behavior.parquet").filter("behavior = 'pv'").count()
    assert counts.agg(F.sum("cnt")).first()[0] == 12 * views


def test_report_lists_ranks_in_order(spark, sf0001):
    report = leaderboards.hot_items_report(spark, sf0001)
    ranked = leaderboards.hot_items_sliding(spark, sf0001)
    assert report.count() == ranked.select("window_end").distinct().count()
    row = report.orderBy("window_end").first()
    lines = row.report.split("\n")
    assert lines[0].startswith("Window end: ") and lines[0].endswith(" UTC")
    assert [line.split()[0] for line in lines[1:]] == [f"No.{i}" for i in range(1, len(lines))]


def test_filters_reach_the_scan(spark, sf001):
    plan = leaderboards.hot_items_sliding(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(behavior,pv\)", plan)
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:timestamp>" in plan
