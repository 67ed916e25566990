"""Stream jobs over input that arrives in several files, in any order.

A table here is a folder of Parquet files; the stream reads one file per
micro-batch, so windows span batches and a second run resumes.  Rows stay in
order of arrival or are shuffled, and some have dates of broken clocks.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlens.operators.ranking_changes import ranking_changes
from eventlens.plans import leaderboards, text
from eventlens.streaming.incremental import Nearby, followed, kept_rows
from eventlens.streaming.runner import appended_root
from tests.oracle import spark_rows

UTC = dt.timezone.utc


@pytest.fixture(autouse=True)
def one_file_per_batch(spark):
    spark.conf.set("spark.eventlens.maxFilesPerTrigger", "1")
    yield
    spark.conf.unset("spark.eventlens.maxFilesPerTrigger")


def _shuffled_parts(source, name, parts=4):
    """Table ``name`` in ``parts`` files that each hold rows of the whole time."""
    table = pq.read_table(f"{source}/{name}.parquet")
    return [table.take(list(range(i, table.num_rows, parts))) for i in range(parts)]


def _odd_views():
    """Made-up views with times of broken clocks: 1970, 2201 and milliseconds taken for seconds."""
    micros = [0, 7_289_000_000_000_000, 1_717_400_000_000_000_000]
    columns = {
        "user_id": pa.array([1, 2, 3], pa.int64()),
        "item_id": pa.array([7, 8, 9], pa.int64()),
        "category_id": pa.array([1, 1, 1], pa.int32()),
        "behavior": ["pv"] * 3,
        "ts": pa.array(micros, pa.timestamp("us", tz="UTC")),
    }
    return pa.table(columns)


def _write(folder, name, tables, start=0):
    target = folder / f"{name}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    for i, table in enumerate(tables, start):
        pq.write_table(table, target / f"part-{i:03d}.parquet")


def _same(got, want):
    assert Counter(spark_rows(got)[1]) == Counter(spark_rows(want.select(*got.columns))[1])


def _same_times(spark, got, want):
    """Like :func:`_same`, with an equal number of windows."""
    _same(got, want)
    assert got.select("window_end").distinct().count() == want.select("window_end").distinct().count()


def test_each_result_is_written_once(spark, tmp_path):
    day = dt.datetime(2024, 3, 1, tzinfo=UTC)

    def views(item, *hours):
        at = pa.array([day + dt.timedelta(hours=h) for h in hours], pa.timestamp("us", tz="UTC"))
        return pa.table({"item_id": pa.array([item] * len(hours), pa.int64()), "behavior": ["pv"] * len(hours), "ts": at})

    def written():
        log = f"{appended_root(spark, 'hot_items_report_stream', [f'{tmp_path}/user_behavior.parquet'])}/log"
        runs = spark.read.option("basePath", log).parquet(f"{log}/run=*")
        return sorted(map(tuple, runs.groupBy("run", "change").count().collect()))

    _write(tmp_path, "user_behavior", [views(1, 0, 100)])
    for _ in range(2):
        assert leaderboards.hot_items_report_stream(spark, str(tmp_path)).count() == 24
        assert written() == [(0, 1, 24)]
    # A later day adds its windows; one view that comes late changes the twelve windows that hold it.
    _write(tmp_path, "user_behavior", [views(2, 200), views(2, 100)], start=1)
    assert leaderboards.hot_items_report_stream(spark, str(tmp_path)).count() == 36
    assert written() == [(0, 1, 24), (1, -1, 12), (1, 1, 24)]


def test_a_run_that_stopped_before_its_results_is_made_up_for(spark, tmp_path):
    day = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = [(day + dt.timedelta(hours=h), h) for h in range(60)]
    _write(tmp_path, "events", [pa.Table.from_pylist([{"ts": t, "n": n} for t, n in rows[i::2]]) for i in range(2)])
    stream = spark.readStream.schema("ts timestamp, n long").parquet(f"{tmp_path}/events[.]parquet")
    root, scope = f"{tmp_path}/job", Nearby("day", before="20 hours")

    def daily(rows):
        return rows.groupBy(F.date_trunc("day", "ts").alias("day")).agg(F.sum("n").alias("n"))

    def broken(rows):
        return daily(rows).withColumn("n", F.raise_error(F.lit("stopped")).cast("long"))

    with pytest.raises(Exception, match="stopped"):
        followed(kept_rows(stream, root), broken, root, scope)
    for _ in range(2):
        found = followed(kept_rows(stream, root), daily, root, scope)
        assert sorted(row.n for row in found.collect()) == [276, 642, 852]


def test_published_rankings_never_change(spark, sf0001, tmp_path):
    table = pq.read_table(f"{sf0001}/behavior_deliveries.parquet")
    times = sorted(set(table["delivered_at"].to_pylist()))
    parts = [table.filter(pc.is_in(table["delivered_at"], pa.array(times[i::1][:9], table["delivered_at"].type))) for i in (0, 9, 18)]
    parts.append(table.filter(pc.greater_equal(table["delivered_at"], pa.scalar(times[27], table["delivered_at"].type))))
    _write(tmp_path, "behavior_deliveries", parts[:2])
    first = Counter(spark_rows(leaderboards.hot_items_on_close(spark, str(tmp_path)))[1])
    _write(tmp_path, "behavior_deliveries", parts[2:], start=2)
    _, rows = spark_rows(leaderboards.hot_items_on_close(spark, str(tmp_path)))
    assert Counter(rows) == Counter(spark_rows(leaderboards.hot_items_on_close(spark, sf0001))[1])
    last = max(row[0] for row in first)
    closed = Counter({row: n for row, n in first.items() if row[0] < last})
    assert closed and not closed - Counter(rows)


def test_ranking_changes_equal_rankings_made_batch_by_batch(spark):
    import random

    random.seed(5)
    rows = [
        (window, random.choice([1, 1, 2, 3, 4, 5, 6]), batch, random.randint(1, 4))
        for batch in range(8)
        for window in range(3)
        for _ in range(random.randint(0, 6))
    ]
    want, totals, before = Counter(), Counter(), set()
    for batch in range(8):
        for window, key, b, cnt in rows:
            if b == batch:
                totals[window, key] += cnt
        now = set()
        for window in range(3):
            order = sorted((-cnt, key) for (w, key), cnt in totals.items() if w == window)
            now |= {(key, -cnt, window, rank) for rank, (cnt, key) in enumerate(order[:2], 1)}
        want.update([(batch, True, *row) for row in now - before] + [(batch, False, *row) for row in before - now])
        before = now
    counts = spark.createDataFrame(rows, "window_end long, item long, batch_id long, cnt long")
    assert Counter(map(tuple, ranking_changes(counts, "item", 2).collect())) == want


def test_delivered_changes_fold_to_the_ranking(spark, sf0001):
    log = leaderboards.hot_items_change_log(spark, sf0001)
    assert not log.filter("not is_insert").isEmpty()
    row = ["item_id", "icount", "window_end", "row_num"]
    folded = log.groupBy(*row).agg(F.sum(F.when(F.col("is_insert"), 1).otherwise(-1)).alias("net")).filter("net <> 0")
    views = spark.read.parquet(f"{sf0001}/behavior_deliveries.parquet").filter("behavior = 'pv'")
    views.createOrReplaceTempView("delivered_views")
    ranking = spark.sql(
        """SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY icount DESC, item_id) AS row_num FROM (
               SELECT item_id, count(*) AS icount, window(ts, '1 hour').end AS window_end
               FROM delivered_views GROUP BY item_id, window(ts, '1 hour')))
           WHERE row_num <= 5"""
    )
    _same(folded.select(*row), ranking)


def test_each_word_counts_in_one_window(spark, sf0001, tmp_path):
    _write(tmp_path, "text_lines", _shuffled_parts(sf0001, "text_lines"))
    windows = text.word_count_windows(spark, str(tmp_path))
    assert windows.groupBy("window_end", "word").count().filter("count > 1").isEmpty()
    words = text.explode_words(spark, sf0001).groupBy("word").agg(F.count("*").alias("cnt"))
    _same(windows.groupBy("word").agg(F.sum("cnt").alias("cnt")), words)
