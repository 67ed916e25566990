"""Ranked search, nearest vectors and hard negatives against plain loops over all rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import hard_negatives, nearest, queries, ranked_search, vectors
from tests.llm.conftest import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def ranked(documents, items, k):
    """Every item scored with every document."""
    bags = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in documents]
    n_documents, n_terms = sum(bool(bag) for _, bag in bags), sum(sum(bag.values()) for _, bag in bags)
    out = set()
    for item_id, text in items:
        scores = []
        for doc_id, bag in bags:
            m, score = 75 + 25 * sum(bag.values()) * n_documents // n_terms, 0
            for term in TERM.findall((text or "").translate(LOWER)):
                df = sum(term in other for _, other in bags)
                weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1)))
                score += weight * (10**9 * bag[term] // (1000 * bag[term] + 12 * m))
            scores.append((-score, doc_id is None, doc_id))
        best = sorted(row for row in scores if row[0] < 0)[:k]
        out |= {(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1)}
    return out


@pytest.fixture(scope="module")
def texts(odd_rows):
    own = random.Random(4)
    some = [" ".join(own.choices("Ba ce-di É2 ñu 日本 x_y fo.".split(), k=own.randint(0, 12))) for _ in range(120)]
    return [(doc_id, text) for doc_id, text, _ in odd_rows] + [(100 - i, text) for i, text in enumerate(some + some[:40])]


ITEMS = [(1, "ba BA é2 É2"), (2, "日本 fo x"), (3, None), (4, "..."), (5, prose(2, 60)), (5, prose(2, 60)), (6, "unseen"), (None, "di")]


def test_ranked_search_equals_scoring_every_document(spark, texts, tmp_path, monkeypatch):
    documents = spark.createDataFrame(texts, "doc_id long, text string").withColumn("terms", F.lit(1))
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    expected = ranked(texts, set(ITEMS), 7)
    found = ranked_search.search_documents(documents, items, 7).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    # An item a pass, two of them scored together.
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 1)
    assert set(map(tuple, ranked_search.search_documents(documents, items, 7).collect())) == expected

    documents.write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    found = queries.ranked_documents(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert set(map(tuple, found.collect())) == ranked(texts, set(ITEMS), 20)


def test_items_are_scored_in_groups(monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 1)
    terms = [(np.array([0, 2]), np.array([1, 2])), (np.array([1]), np.array([1]))]
    items = ranked_search._Items(terms, np.array([10, 100, 1000]))
    m, owners, own, counts = np.array([75, 100]), np.array([0, 0, 1]), np.array([0, 2, 1]), np.array([1, 1, 1])
    one, two = 10**9 // (1000 + 900), 10**9 // (1000 + 1200)
    found = [(item, scores.tolist()) for item, scores in items.scores(m, owners, own, counts)]
    assert found == [(0, [[2010 * one, 0]]), (1, [[0, 100 * two]])]


def test_searches_of_nothing(spark, no_documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert not ranked_search.search_documents(no_documents, items).collect()
    assert not ranked_search.search_documents(no_documents, items.limit(0)).collect()
    empty = spark.createDataFrame([(100, None, 1), (200, [None], 1), (300, [float("nan")], 1)], VECTORS)
    for rows in (empty, empty.limit(0)):
        assert not nearest.nearest_vectors(rows, F.col("vec_id") % 5 == 0, 3).collect()
        assert not hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 5 == 0).collect()


VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def embeddings():
    """Groups of near copies, equal vectors, vectors of any direction, and rows that take no part."""
    own = np.random.default_rng(8)
    centres = own.normal(size=(6, 12))
    near = centres[own.integers(0, 6, 300)] + own.normal(size=(300, 12)) * 0.05
    rows = np.concatenate([near, own.normal(size=(200, 12)), np.repeat(near[:1], 30, axis=0), np.zeros((2, 12))]) / 4
    rows = [(i, row, int(own.integers(0, 4))) for i, row in enumerate(rows.astype(np.float32).tolist())]
    odd = [(600, None, 1), (605, [1.0, None], 1), (610, [float("inf")] * 12, 1), (615, [0.5, 0.25], 2), (620, [], 3)]
    return rows + odd + [(None, [1.0] * 12, 1), (625, [0.3] * 12, None)]


def whole(rows):
    """Participating rows as whole numbers of equal length."""
    out = []
    for vec_id, row, label in rows:
        if vec_id is not None and row is not None and all(x is not None and math.isfinite(x) for x in row):
            out.append((vec_id, np.array([math.floor(256 * x) for x in row] + [0] * (12 - len(row))), label))
    return out


def neighbours(rows, every, k):
    out = set()
    for vec_id, row, _ in rows:
        if vec_id % every == 0:
            scores = sorted((-int(row @ other), i) for i, other, _ in rows if i != vec_id)[:k]
            out |= {(vec_id, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    return out


def test_nearest_vectors_equal_comparing_all(spark, embeddings, tmp_path, monkeypatch):
    table = spark.createDataFrame(embeddings, VECTORS)
    expected = neighbours(whole(embeddings), 5, 4)
    assert set(map(tuple, nearest.nearest_vectors(table, F.col("vec_id") % 5 == 0, 4).collect())) == expected
    monkeypatch.setattr(vectors, "QUERIES_A_BLOCK", 9)
    assert set(map(tuple, nearest.nearest_vectors(table, F.col("vec_id") % 5 == 0, 4, pivots=7).collect())) == expected
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.nearest_embeddings(spark, str(tmp_path))
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert set(map(tuple, found.collect())) == neighbours(whole(embeddings), 50, 5)


def test_cells_that_cannot_hold_neighbours_are_left_out(spark):
    own = np.random.default_rng(3)
    centres = np.eye(8)[np.arange(400) % 8]
    rows = (centres + own.normal(size=(400, 8)) * 0.01) * 256
    pivots = np.round(np.eye(8) * 256).astype(np.int64)
    table = spark.createDataFrame([(i, [int(x) for x in row], True) for i, row in enumerate(rows)], "vec_id long, vector array<long>, is_query boolean")
    cells = nearest._in_cells(table, pivots)
    radii = np.array([row[0] for row in cells.groupBy("cell").agg(F.max("radius").alias("r")).orderBy("cell").select("r").collect()])
    assert nearest._bounds(cells, pivots, radii, 6).tolist() == np.eye(8, dtype=bool).tolist()


def mined(rows, every, positives=5, negatives=10, low=30, high=90):
    out, rows = set(), [row for row in whole(rows) if row[2] is not None]
    for anchor, own, label in rows:
        if anchor % every:
            continue
        scores = sorted((-int(own @ other), i, of) for i, other, of in rows if i != anchor)
        for positive, i, _ in [row for row in scores if row[2] == label][:positives]:
            found = [row for row in scores if row[2] != label and low * -positive <= 100 * -row[0] <= high * -positive]
            out |= {(anchor, i, rank, j, -positive, -score) for rank, (score, j, _) in enumerate(found[:negatives], 1)}
    return out


def test_hard_negatives_equal_comparing_all(spark, embeddings, monkeypatch):
    table = spark.createDataFrame(embeddings + embeddings[:20], VECTORS).withColumn("code", F.lit("x"))
    expected = mined(embeddings, 5)
    assert len(expected) > 1000
    assert set(map(tuple, hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect())) == expected
    monkeypatch.setattr(vectors, "QUERIES_A_BLOCK", 30)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0, positives=2, negatives=3, share=(0, 100))
    assert set(map(tuple, found.collect())) == mined(embeddings, 5, 2, 3, 0, 100)


@pytest.mark.parametrize("width", [0, 1, 12, 64, 100])
def test_scores_lie_in_their_intervals(width):
    own = np.random.default_rng(width)
    rows = np.floor(own.normal(size=(300, width)) * own.choice([1, 50, 4000], size=(300, 1))).astype(np.int64)
    codes = hard_negatives.Codes.of(rows)
    widths = []
    for anchor in rows[:40]:
        low, high = codes.intervals(anchor)
        scores = rows @ anchor
        assert (low <= scores).all() and (scores <= high).all()
        widths.append(((high - low) / (vectors.lengths(rows) * vectors.lengths(anchor[None]) + 1)).mean())
    # Without the code an interval would be twice the product of both lengths.
    assert width < 12 or np.mean(widths) < 1


@pytest.mark.parametrize("size", [100, 10**5, 10**8])
def test_products_are_exact(size):
    own = np.random.default_rng(size)
    left, right = own.integers(-size, size, (20, 33)), own.integers(-size, size, (30, 33))
    expected = [[sum(a * b for a, b in zip(x, y, strict=True)) for y in right.tolist()] for x in left.tolist()]
    assert vectors.products(left, right).tolist() == expected
