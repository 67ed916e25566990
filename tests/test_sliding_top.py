"""The pruned sliding top-n equals ranking every key in every window."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators.ranking import leaders
from eventlens.operators.sliding_top import sliding_leaders
from eventlens.operators.windows import sliding_count


def _plain(df, key, size, slide, n):
    return leaders(sliding_count(df, [key], size, slide), "window_end", key, n)


def _same(a, b):
    def rows(df):
        return sorted(tuple(r) for r in df.fillna(-1).collect())

    assert rows(a) == rows(b.select(*a.columns))


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("blocks", [1, 2, 3, 4])
def test_random_skewed_keys(spark, seed, blocks):
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for _ in range(3000):
        # A few hot keys, a long tail, and some times before 1970.
        key = rng.choice([1, 2, 3]) if rng.random() < 0.3 else rng.randint(4, 400)
        second = rng.randint(-600, 7200)
        when = base if second >= 0 else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        rows.append((key, when + dt.timedelta(seconds=second)))
    df = spark.createDataFrame(rows, "k long, ts timestamp")
    got = sliding_leaders(df, "k", "12 minutes", "1 minute", 3, blocks_per_window=blocks)
    _same(got, _plain(df, "k", "12 minutes", "1 minute", 3))


def test_ties_nulls_and_sparse_windows(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(k, base + dt.timedelta(seconds=s)) for k, s in [(None, 0), (None, 1), (5, 0), (6, 0), (7, 3000), (8, 3000)]]
    rows += [(k, base + dt.timedelta(seconds=9000)) for k in (1, 2, 3, 4, 5)]
    df = spark.createDataFrame(rows, "k long, ts timestamp")
    got = sliding_leaders(df, "k", "10 minutes", "5 minutes", 2)
    _same(got, _plain(df, "k", "10 minutes", "5 minutes", 2))
    assert got.filter(F.col("k").isNull()).count() > 0


def test_real_tables(spark, odd):
    views = spark.read.parquet(f"{odd}/user_behavior.parquet").filter("behavior = 'pv'").select("item_id", "ts")
    got = sliding_leaders(views, "item_id", "1 hour", "5 minutes", 3)
    plain = _plain(views, "item_id", "1 hour", "5 minutes", 3)
    assert got.exceptAll(plain.select(*got.columns)).count() == 0
    assert plain.select(*got.columns).exceptAll(got).count() == 0
