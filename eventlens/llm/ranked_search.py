"""Ranked lexical search of a few texts over a whole corpus, by bags of words.

Only the items' own words matter for their scores.  So each document is cut
down to a bag: those words with their counts, and a figure for its length.
Documents with equal bags form a class and have equal scores for every item.
A class is scored once, and only the best classes are expanded into their
documents.

A document's score is the sum over an item's terms, repeats included, of
``w * (10^9 tf div (1000 tf + 12 m))``.  There ``w`` is the term's weight
``floor(1000 ln((2N + 2) / (2 df + 1)))``, ``tf`` its count in the document and
``m`` = ``75 + (25 n N div L)``, for ``n`` terms in the document, and ``L``
terms in all ``N`` documents that have any.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm import vectors, words
from eventlens.llm.scratch import in_parts, written

#: Bytes of item text, and items, that are searched for in one pass over the documents.
ITEM_BYTES, MOST_ITEMS = 1 << 25, 100_000
#: Items that are scored together.
ITEMS_AT_ONCE = 256


def _item_terms(texts: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Sorted hashes of all terms, and each item's terms as places in them with their counts."""
    own = []
    for _, _, scanned in words.scan(pa.array(texts, type=pa.large_string()), separators=words.SIGNS):
        hashes = scanned.word_hashes()
        own += [hashes[a:b] for a, b in zip(scanned.word_offsets[:-1], scanned.word_offsets[1:], strict=True)]
    vocabulary = np.unique(np.concatenate(own))
    return vocabulary, [np.unique(np.searchsorted(vocabulary, hashes), return_counts=True) for hashes in own]


def _bags(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``n``, the number of a document's terms, and the places and counts of those in ``vocabulary``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, texts in words.scan(batch.column("text"), separators=words.SIGNS):
                hashes = texts.word_hashes()
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                owners = np.repeat(np.arange(texts.n), texts.n_words)
                known = vocabulary[place] == hashes
                keys, counts = np.unique(owners[known] * len(vocabulary) + place[known], return_counts=True)
                offsets = np.searchsorted(keys // len(vocabulary), np.arange(texts.n + 1)).astype(np.int32)
                terms = (keys % len(vocabulary)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(begin, end - begin),
                        pa.array(texts.n_words),
                        pa.ListArray.from_arrays(offsets, terms),
                        pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
                    ],
                    names=["doc_id", "n", "terms", "counts"],
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scan, "doc_id long, n long, terms array<int>, counts array<int>")


class _Items:
    """Items of one pass with the weights of their terms, scored against classes in groups."""

    def __init__(self, terms: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray) -> None:
        self.weights = weights
        self.groups = []
        for begin in range(0, len(terms), ITEMS_AT_ONCE):
            own = terms[begin : begin + ITEMS_AT_ONCE]
            used = np.unique(np.concatenate([places for places, _ in own]))
            column = np.full(len(weights), -1, dtype=np.int32)
            column[used] = np.arange(len(used))
            repeats = np.zeros((len(own), len(used)), dtype=np.int64)
            for i, (places, counts) in enumerate(own):
                repeats[i, column[places]] = counts
            self.groups.append((begin, column, repeats))

    def scores(self, m: np.ndarray, owners: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each group its first item and a matrix of scores, items by classes."""
        parts = self.weights[terms] * (10**9 * counts // (1000 * counts + 12 * m[owners]))
        for begin, column, repeats in self.groups:
            known = column[terms] >= 0
            table = np.zeros((len(m), repeats.shape[1]), dtype=np.int64)
            table[owners[known], column[terms[known]]] = parts[known]
            yield begin, vectors.products(repeats, table)


def _best_classes(classes: DataFrame, items: _Items, n_items: int, k: int) -> DataFrame:
    """The ``k`` best classes that each task has for each item."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int, list]]] = [[] for _ in range(n_items)]
        for batch in batches:
            step = max(1, vectors.SCORES_AT_ONCE // max(repeats.shape[1] for _, _, repeats in items.groups))
            for begin in range(0, len(batch), step):
                part = batch.slice(begin, step)
                terms, counts, members = part.column("terms"), part.column("counts"), part.column("members")
                owners = np.repeat(np.arange(len(part)), terms.value_lengths().to_numpy())
                first = part.column("first").fill_null(np.iinfo(np.int64).max).to_numpy()
                found = items.scores(
                    part.column("m").to_numpy(), owners, terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
                )
                for item, scores in found:
                    for i, own in enumerate(scores, item):
                        least = best[i][-1][0] if len(best[i]) == k else 1
                        near = np.flatnonzero(own >= max(1, least))
                        near = near[vectors.best(own[near], first[near], k)]
                        if len(near):
                            new = [(int(own[c]), int(first[c]), members[int(c)].as_py()) for c in near]
                            best[i] = sorted(best[i] + new, key=lambda x: (-x[0], x[1]))[:k]
        for i in range(0, n_items, 1000):
            rows = [(item, score, members) for item in range(i, min(n_items, i + 1000)) for score, _, members in best[item]]
            if rows:
                item, score, members = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(item, pa.int32()), pa.array(score, pa.int64()), pa.array(members, classes_type)],
                    names=["item", "score", "members"],
                )

    classes_type = pa.list_(pa.struct([("doc_id", pa.int64())]))
    return classes.mapInArrow(score, "item int, score long, members array<struct<doc_id: long>>")


def _search(documents: DataFrame, items: list[tuple], item_type: str, k: int) -> DataFrame:
    """One pass over the documents for the given items."""
    spark = documents.sparkSession
    vocabulary, terms = _item_terms([text for _, text in items])
    if not len(vocabulary):
        return spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    bags = written(_bags(documents, vocabulary), "bags")
    n_documents, n_terms = bags.agg(F.count_if(F.col("n") > 0), F.greatest(F.sum("n"), F.lit(1))).first()
    holders = Counter(dict(bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    weights = np.array(
        [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[i] + 1))) for i in range(len(vocabulary))]
    )

    # A product of large counts fits in a decimal, not in 64 bits.
    length = F.expr(f"cast(75 + (cast(25 * n as decimal(19, 0)) * {n_documents}bd div {n_terms}) as long)")
    classes = bags.where("size(terms) > 0").select("doc_id", length.alias("m"), "terms", "counts")
    classes = classes.withColumn("hash", F.xxhash64("m", "terms", "counts"))
    alike = ["hash", "m", "terms", "counts"]
    place = F.row_number().over(Window.partitionBy(*alike).orderBy(F.asc_nulls_last("doc_id")))
    # A class can't have more than its first k documents in the result.
    classes = classes.withColumn("place", place).where(F.col("place") <= k).groupBy(*alike).agg(
        F.min("doc_id").alias("first"), F.collect_list(F.struct("doc_id")).alias("members")
    )
    found = _best_classes(classes.drop("hash"), _Items(terms, weights), len(items), k)
    found = found.select("item", "score", F.explode("members.doc_id").alias("doc_id"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], f"item int, item_id {item_type}")
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def search_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest scoring documents for each item, with a score above 0.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores are
    ranked by ascending ``doc_id``, null last.

    Terms are runs of letters, digits and characters beyond ASCII; only A to Z are
    lower-cased.  A text that is null or without terms is never found and finds
    nothing.  Each row of ``documents`` is a document of its own, also where ids
    or texts repeat.  A repeated item counts once; one id with two texts has two
    rankings.
    """
    item_type = items.schema["item_id"].dataType.simpleString()
    parts = in_parts(items.select("item_id", "text"), ITEM_BYTES, MOST_ITEMS)
    found = [written(_search(documents, part, item_type, k), "ranked") for part in parts]
    if not found:
        return documents.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out
