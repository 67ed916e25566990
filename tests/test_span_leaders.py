"""Leaders from running sums equal ranking every key in every window, with far fewer copies."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlens.operators import span_leaders
from eventlens.operators.ranking import leaders
from eventlens.operators.windows import pane_counts, sliding_count
from eventlens.plans import leaderboards

UTC = dt.timezone.utc


def _rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


@pytest.mark.parametrize("size, slide", [("10 minutes", "5 seconds"), ("8 minutes", "1 minute"), ("1 minute", "1 minute")])
@pytest.mark.parametrize("spans_per_task", [100, 50_000])
def test_leaders_equal_ranking_all_counts(spark, monkeypatch, size, slide, spans_per_task):
    monkeypatch.setattr(span_leaders, "SPANS_PER_TASK", spans_per_task)
    rng = random.Random(7)
    starts = [dt.datetime(2024, 3, 1, tzinfo=UTC), dt.datetime(1969, 12, 31, 23, 50, tzinfo=UTC)]
    rows = [
        (rng.choice(["a", "b", None]) if rng.random() < 0.3 else f"k{rng.randint(0, 300)}", rng.choice(starts) + dt.timedelta(seconds=rng.randint(0, 9000)))
        for _ in range(3000)
    ]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    want = leaders(sliding_count(df, ["k"], size, slide), "window_end", "k", 3)
    got = span_leaders.running_leaders(df, "k", size, slide, 3)
    assert _rows(got, *want.columns) == _rows(want, *want.columns)
    parts = [pane_counts(df.where(F.col("ts") < "2000-01-01"), ["k"], slide), pane_counts(df, ["k"], slide)]
    twice = span_leaders.running_leaders(parts[0].unionAll(parts[1]), "k", size, slide, 3, weight="n")
    doubled = df.unionAll(df.where(F.col("ts") < "2000-01-01"))
    want = leaders(sliding_count(doubled, ["k"], size, slide), "window_end", "k", 3)
    assert _rows(twice, *want.columns) == _rows(want, *want.columns)


def _most_tasks(spark, job, folder):
    """The number of tasks of the largest stage that ``job`` runs outside its micro-batches."""
    group = f"{job.__name__} {folder}"
    spark.sparkContext.setJobGroup(group, group)
    assert job(spark, folder).count() > 0
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    return max(stage.numTasks for stage in stages if stage)


def _write(folder, table, rows):
    (folder / f"{table}.parquet").mkdir()
    pq.write_table(pa.table(rows), folder / f"{table}.parquet/0.parquet")


def test_closing_windows_are_ranked_in_more_tasks_when_there_are_more_items(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(span_leaders, "SPANS_PER_TASK", 100, raising=False)
    hour = pa.array([dt.datetime(2024, 3, 1, tzinfo=UTC)] * 3000, pa.timestamp("us", tz="UTC"))
    items = {"delivered_at": hour, "item_id": pa.array(range(3000), pa.int64()), "behavior": ["pv"] * 3000, "ts": hour}
    _write(tmp_path, "behavior_deliveries", items)
    assert _most_tasks(spark, leaderboards.hot_items_on_close, str(tmp_path)) >= 30
