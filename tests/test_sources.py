"""Feed readers, versioned upserts and the per-window callback."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from eventlens.operators.lateness import late_rows
from eventlens.sources import workspace
from eventlens.sources.feeds import read_lines, read_topic
from eventlens.sources.sinks import read_latest, routed, upsert_latest


def test_read_lines_batch_and_stream(spark, tmp_path):
    (tmp_path / "a.txt").write_text("1,2,3,pv,10\n\nlast line without newline")
    assert [r.value for r in read_lines(spark, str(tmp_path)).collect()] == [
        "1,2,3,pv,10",
        "",
        "last line without newline",
    ]
    assert read_lines(spark, str(tmp_path), streaming=True).isStreaming


def test_read_topic_builds_a_stream_of_text_values(spark):
    try:
        records = read_topic(spark, "localhost:9092", "hotitems")
    except Exception as exc:  # the Kafka connector is not on this class path
        assert "kafka" in str(exc).lower()
        return
    assert records.isStreaming and records.columns == ["partition", "offset", "timestamp", "value"]


def test_upsert_keeps_the_latest_version_and_replays_are_harmless(spark, tmp_path):
    table = str(tmp_path / "kept")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    upsert_latest(spark.createDataFrame([("a", 1), ("b", 1)], schema), table, 0, ["k"])
    upsert_latest(spark.createDataFrame([("a", 2)], schema), table, 1, ["k"])
    upsert_latest(spark.createDataFrame([("a", 2)], schema), table, 1, ["k"])
    got = {r.k: r.v for r in read_latest(spark, table, schema, ["k"]).collect()}
    assert got == {"a": 2, "b": 1}
    before = {r.k: r.v for r in read_latest(spark, table, schema, ["k"], before_batch=1).collect()}
    assert before == {"a": 1, "b": 1}


def test_latest_values_take_as_many_files_however_many_batches_there_were(spark, tmp_path):
    table, schema = str(tmp_path / "versions"), "k long, v long"
    assert read_latest(spark, table, spark.createDataFrame([], schema).schema, ["k"]).count() == 0
    files = {}
    for batch in range(27):
        rows = spark.createDataFrame([(batch % 5, batch), (100 + batch, batch)], schema).coalesce(1)
        upsert_latest(rows, table, batch, ["k"])
        latest = read_latest(spark, table, rows.schema, ["k"], batch + 1)
        files[batch] = len(latest.inputFiles())
    assert files[26] == files[10] == files[18] <= 4
    got = {row.k: row.v for row in read_latest(spark, table, rows.schema, ["k"]).collect()}
    assert got == {k: max(b for b in range(27) if b % 5 == k) for k in range(5)} | {100 + b: b for b in range(27)}


def test_routes_of_an_empty_result_read_back(spark):
    empty = spark.createDataFrame([], "k string, status string")
    assert routed(spark, empty, "empty_routes", "nowhere").collect() == []


def test_times_at_both_ends_of_the_range_are_compared(spark):
    rows = [(1, 9223372036854), (2, -9223372036854), (3, 9223372036854)]
    times = spark.createDataFrame(rows, "n int, s long").select("n", F.timestamp_seconds("s").alias("ts"))
    late = late_rows(times, "ts", ["n"], F.lit(0))
    assert [(row.n, row.lag_seconds) for row in late.select("n", "lag_seconds").collect()] == [(2, 18446744073708)]


def test_jobs_on_a_cluster_need_a_shared_folder():
    class Context:
        master, folder = "local[4]", None

        def getCheckpointDir(self):
            return self.folder

        def setCheckpointDir(self, folder):
            self.folder = folder

    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=Context())
    assert workspace.work_root(session) == workspace.work_root(session)
    session.sparkContext = Context()
    session.sparkContext.master = "local-cluster[2,1,1024]"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.work_root(session)
