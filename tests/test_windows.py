"""Counts per sliding window equal adding each row to every window that holds it."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from eventlens.operators.windows import pane_counts, sliding_count

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _at(seconds):
    return EPOCH + dt.timedelta(seconds=seconds)


def _counted(rows, keys, size, slide):
    """Rows per window start, window end and key, with ``size`` and ``slide`` in seconds."""
    counts = Counter()
    for *row, ts in rows:
        first = (ts - EPOCH) // dt.timedelta(seconds=slide) + 1
        for end in range(first * slide, first * slide + size, slide):
            counts[(_at(end - size), _at(end), *row[:keys])] += 1
    return counts


def _found(df):
    found = Counter()
    for start, end, *key, cnt in df.collect():
        window = (start.astimezone(dt.timezone.utc), end.astimezone(dt.timezone.utc), *key)
        assert window not in found
        found[window] = cnt
    return found


@pytest.mark.parametrize("size, slide", [(3600, 300), (5, 1), (60, 60)])
@pytest.mark.parametrize("keys", [["k", "v"], ["k"], []])
def test_sliding_counts_equal_adding_each_row_to_its_windows(spark, size, slide, keys):
    rng = random.Random(3)
    # Around 1970 and around the end of a block of panes.
    starts = [0, slide * 1024 * 1700, 86400 * 20000]
    times = [_at(rng.choice(starts) + rng.randint(-4 * size, 4 * size)) for _ in range(400)]
    rows = [(rng.choice(["a", "b", None, ""]), rng.choice([1, None]), time) for time in times]
    rows += rows[:100]
    df = spark.createDataFrame(rows, "k string, v int, ts timestamp")
    want = _counted(rows, len(keys), size, slide)
    assert _found(sliding_count(df, keys, f"{size} seconds", f"{slide} seconds")) == want
    panes = pane_counts(df, keys, f"{slide} seconds")
    assert _found(sliding_count(panes, keys, f"{size} seconds", f"{slide} seconds", weight="n")) == want
    assert sliding_count(df.limit(0), keys, f"{size} seconds", f"{slide} seconds").collect() == []


def test_counts_are_spread_over_their_windows_after_the_last_shuffle(spark):
    df = spark.createDataFrame([("a", EPOCH)], "k string, ts timestamp")
    plan = sliding_count(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode(sequence(") < plan.index("Exchange")
