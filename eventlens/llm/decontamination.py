"""Find passages of benchmark items in documents.

Windows nearly as long as an item slide over every document word by word, and
each gets a 64-bit SimHash.  Items of similar length share a window length, so a
document is scanned once for each class of lengths.  The fingerprints of an
item's first and last words are kept in a multi-index: cut into blocks, any two
fingerprints within the radius are close in at least one block, so looking up
every block's neighbourhood misses none of them.

Edits can spoil both of these windows and still leave the item recognisable.  A
passage at the threshold keeps some run of the item's words unbroken, so short
runs all along the item are kept too, close enough that one lies within it.

A candidate counts when the passage of the item's own length there has a
weighted similarity of its word shingles, each weighted by how often it occurs,
that meets the threshold.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import words
from eventlens.llm.scratch import in_parts

BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
_LANES = np.uint64(0x0101010101010101)


@dataclass(frozen=True)
class Match:
    """What counts as a leaked passage, and how far fingerprints may differ."""

    similarity: float = 0.8
    shingle_words: int = 5
    radius: int = 11
    #: Items shorter than this are found by equal fingerprints, of the whole item or all but a word at one end: any
    #: other change takes them below the threshold.
    exact_below: int = 13
    #: A class of items holds lengths up to this times its shortest.
    class_ratio: float = 1.25
    #: Longest window; longer items are looked up by windows of this length and verified whole.
    longest_window: int = 240
    #: Items, and bytes of their text, that are looked up in one pass over the documents; more of them take more passes.
    items_per_pass: int = 20_000
    bytes_per_pass: int = 1 << 25
    #: Longest run of words that is looked up unchanged.
    longest_run: int = 12

    def lost(self, n: int) -> int:
        """Most shingles of an item of ``n`` words that a passage at the threshold lacks; it may be a word shorter."""
        shingles = max(1, n - self.shingle_words + 1)
        return int((shingles * (1 - self.similarity) + self.similarity) / (1 + self.similarity) + 1e-9)

    def cuts(self, n: int) -> int:
        """Most places within an item at which such a passage departs from it."""
        return self.lost(n) // max(1, self.shingle_words - 1)

    def unbroken(self, n: int) -> int:
        """Words of the longest run that such a passage shares with the item, at least."""
        left = n - self.lost(n)
        return max(1, min(-(-(left + k * (self.shingle_words - 1)) // (k + 1)) for k in range(self.cuts(n) + 1)))


class SimHashes:
    """SimHash of every window of words in a slice, for any window of at most 255 words.

    Words of under four bytes carry no weight.  Eight counters share a 64-bit
    number, one byte each, and a window's counts are the difference of two
    running sums: the bytes can't overflow into each other.  The sums are made
    once for all window lengths.
    """

    def __init__(self, texts: words.Texts, hashes: np.ndarray) -> None:
        heavy = texts.ends - texts.starts >= 4
        self.weights = np.concatenate([[0], np.cumsum(heavy)])
        hashes = np.where(heavy, hashes, np.uint64(0))
        self.sums = np.zeros((8, len(hashes) + 1), dtype=np.uint64)
        for k in range(8):
            np.cumsum((hashes >> np.uint64(k)) & _LANES, out=self.sums[k, 1:])

    def windows(self, size: int) -> np.ndarray:
        n = max(0, len(self.weights) - size)
        # Added to a counter, it sets the top bit when more than half of the weighted words have the bit.
        lift = (127 - (self.weights[size:][:n] - self.weights[:n]) // 2).astype(np.uint64) * _LANES
        out = np.zeros(n, dtype=np.uint64)
        tops = _LANES << np.uint64(7)
        for k in range(8):
            counts = self.sums[k, size:][:n] - self.sums[k, :n]
            counts += lift
            counts &= tops
            counts >>= np.uint64(7 - k)
            out |= counts
        return out


class MultiIndex:
    """Finds all stored fingerprints within ``radius`` of the ones asked for."""

    def __init__(self, prints: np.ndarray, radius: int) -> None:
        self.prints, self.radius = prints, radius
        near = [0] + [
            sum(1 << b for b in bits) for r in range(1, radius // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), r)
        ]
        self.first, self.owners = [], []
        for block in range(BLOCKS):
            own = self._block(prints, block)
            places = (own[:, None] ^ np.array(near)).ravel()
            order = np.argsort(places, kind="stable")
            self.owners.append(np.repeat(np.arange(len(prints)), len(near))[order])
            self.first.append(np.concatenate([[0], np.cumsum(np.bincount(places, minlength=1 << BLOCK_BITS))]))

    @staticmethod
    def _block(prints: np.ndarray, block: int) -> np.ndarray:
        return ((prints >> np.uint64(block * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)

    def search(self, prints: np.ndarray) -> np.ndarray:
        """Rows ``(position in prints, position of a stored fingerprint)``, each pair once."""
        found = []
        for block in range(BLOCKS):
            place = self._block(prints, block)
            begin = self.first[block][place]
            size = self.first[block][place + 1] - begin
            at = np.flatnonzero(size)
            begin, size = begin[at], size[at]
            asked = np.repeat(at, size)
            stored = self.owners[block][np.repeat(begin - np.cumsum(size) + size, size) + np.arange(len(asked))]
            close = np.bitwise_count(prints[asked] ^ self.prints[stored]) <= self.radius
            found.append(np.stack([asked[close], stored[close]], axis=1))
        return np.unique(np.concatenate(found), axis=0)


def _weighted(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(words.rolling(hashes, min(size, len(hashes))), return_counts=True)


def weighted_similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller weights over the sum of the larger ones."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = int(np.minimum(a[1][i], b[1][j]).sum())
    return common / (int(a[1].sum()) + int(b[1].sum()) - common)


class _Items:
    """Items of one pass, by class of window length."""

    def __init__(self, items: list[tuple[int, str]], match: Match) -> None:
        self.match = match
        self.hashes, self.ids, self.shingles = [], [], []
        classes: dict[tuple[int, bool], list[tuple[np.uint64, int, int]]] = defaultdict(list)
        known = []
        for item_id, text in items:
            _, _, texts = next(words.scan(pa.array([text]), separators=words.SIGNS))
            if texts.n_words[0]:
                known.append((int(texts.n_words[0]), item_id, texts))
        known.sort(key=lambda item: item[:2])
        shortest = 0
        for n, item_id, texts in known:
            exact = n < match.exact_below
            if n > match.class_ratio * shortest or shortest < match.exact_below:
                shortest = n
            # Shorter than the item, so that a change near one end leaves the window at the other end as it was.
            size = n if exact else min(-(-4 * shortest // 5), match.longest_window)
            hashes = texts.word_hashes()
            prints = SimHashes(texts, hashes).windows(size)
            for offset in sorted({0, n - size}):
                classes[size, exact].append((prints[offset], len(self.ids), offset))
            shingles = n - match.shingle_words + 1
            if exact and shingles - 1 >= match.similarity * shingles:
                for offset, own in enumerate(SimHashes(texts, hashes).windows(n - 1)):
                    classes[n - 1, exact].append((own, len(self.ids), offset))
            self.ids.append(item_id)
            self.hashes.append(hashes)
            self.shingles.append(_weighted(hashes, match.shingle_words))
        self.classes = []
        for (size, exact), entries in classes.items():
            prints, owners, offsets = (np.array(x) for x in zip(*entries, strict=True))
            index = MultiIndex(prints.astype(np.uint64), 0 if exact else match.radius)
            self.classes.append((size, index, owners, offsets))
        self._keep_runs()

    def _keep_runs(self) -> None:
        """Hashes of short runs along every item, sorted, with the item and the place of each."""
        match = self.match
        long = [i for i, own in enumerate(self.hashes) if len(own) >= match.exact_below]
        self.run = min([match.longest_run, *(match.unbroken(len(self.hashes[i])) for i in long)])
        runs, owners, offsets = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for i in long:
            last = len(self.hashes[i]) - self.run
            places = np.append(np.arange(0, last, match.unbroken(len(self.hashes[i])) - self.run + 1), last)
            runs.append(words.rolling(self.hashes[i], self.run)[places])
            owners.append(np.full(len(places), i))
            offsets.append(places)
        runs = np.concatenate(runs)
        order = np.argsort(runs, kind="stable")
        self.runs, self.run_owners, self.run_offsets = runs[order], np.concatenate(owners)[order], np.concatenate(offsets)[order]
        self.may_hold = np.zeros(1 << 20, dtype=bool)
        self.may_hold[runs >> np.uint64(44)] = True

    def _shared_runs(self, hashes: np.ndarray, owners: np.ndarray) -> list[list[int]]:
        """Rows ``[text, item, first word]``: where an item would begin that shares a run with the text."""
        runs = words.rolling(hashes, self.run)
        at = np.flatnonzero(self.may_hold[runs >> np.uint64(44)])
        at = at[owners[at] == owners[at + self.run - 1]]
        first = np.searchsorted(self.runs, runs[at])
        size = np.searchsorted(self.runs, runs[at], side="right") - first
        entry = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        at = np.repeat(at, size)
        rows = np.stack([owners[at], self.run_owners[entry], at - self.run_offsets[entry]], axis=1)
        return np.unique(rows, axis=0).tolist()

    def _best_near(self, hashes: np.ndarray, item: int, begin: int, low: int, high: int) -> tuple[float, int, int] | None:
        """Best passage that begins near ``begin``, as words may be missing or added before a shared run."""
        match, n = self.match, len(self.hashes[item])
        away = match.cuts(n) + 1
        region = _weighted(hashes[max(low, begin - away) : min(high, begin + n + away + 1)], match.shingle_words)
        _, i, j = np.intersect1d(region[0], self.shingles[item][0], assume_unique=True, return_indices=True)
        common = int(np.minimum(region[1][i], self.shingles[item][1][j]).sum())
        if common < int(self.shingles[item][1].sum()) - match.lost(n):
            return None
        best = None
        for first in range(max(low, begin - away), min(high, begin + away + 1)):
            for more in (0, -1, 1):
                end = min(high, first + n + more)
                if end <= first:
                    continue
                similarity = weighted_similarity(_weighted(hashes[first:end], match.shingle_words), self.shingles[item])
                if similarity >= match.similarity:
                    passage = (similarity, low - first, end - first)
                    best = max(best or passage, passage)
        return best

    def found(self, texts: words.Texts) -> dict[tuple[int, int], tuple[float, int, int]]:
        """Best passage ``(similarity, first word, words)`` for each text and item that match."""
        hashes, bounds, match = texts.word_hashes(), texts.word_offsets, self.match
        owners = np.repeat(np.arange(texts.n), texts.n_words)
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        sums = SimHashes(texts, hashes)
        for size, index, items, offsets in self.classes:
            prints = sums.windows(size)
            inside = np.flatnonzero(owners[: len(prints)] == owners[size - 1 :][: len(prints)])
            pairs = index.search(prints[inside])
            for at, entry in zip(inside[pairs[:, 0]].tolist(), pairs[:, 1].tolist(), strict=True):
                text, item = int(owners[at]), int(items[entry])
                n, low, high = len(self.hashes[item]), int(bounds[text]), int(bounds[text + 1])
                for more in (0, -1, 1):  # a word may be missing or added
                    begin = at if not offsets[entry] else at + size - n - more
                    end = min(high, begin + n + more)
                    begin = max(low, begin)
                    own = _weighted(hashes[begin:end], match.shingle_words)
                    similarity = weighted_similarity(own, self.shingles[item])
                    if similarity >= match.similarity:
                        passage = (similarity, low - begin, end - begin)
                        best[text, item] = max(best.get((text, item), passage), passage)
                    if similarity == 1:
                        break
        known = set(best)
        for text, item, begin in self._shared_runs(hashes, owners):
            if (text, item) not in known:
                passage = self._best_near(hashes, item, begin, int(bounds[text]), int(bounds[text + 1]))
                if passage:
                    best[text, item] = max(best.get((text, item), passage), passage)
        return {key: (s, -first, n) for key, (s, first, n) in best.items()}


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, match: Match = Match()) -> DataFrame:
    """Passages of ``benchmark`` texts found in ``documents``.

    Returns one row for each document and item that match: ``doc_id``,
    ``item_id``, ``first_word`` (from 0) and ``n_words`` of the best passage,
    and its ``similarity``.  Words are runs of letters, digits and characters
    beyond ASCII, so signs around them don't matter, nor does the case of A to Z.

    Null and empty texts match nothing, on either side.  Rows with a null
    ``doc_id`` are searched too, repeated rows each give their rows, other
    columns are ignored, and empty tables give no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, first_word long, n_words long, similarity double"
    out = None
    for shared in _passes(documents, benchmark, match):

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = _Items(shared.value, match)
            for batch in batches:
                doc_ids = batch.column("doc_id")
                for begin, _, slice_ in words.scan(batch.column("text"), separators=words.SIGNS):
                    rows = [
                        (doc_ids[begin + text].as_py(), items.ids[item], first, n, similarity)
                        for (text, item), (similarity, first, n) in sorted(items.found(slice_).items())
                    ]
                    if rows:
                        columns = [pa.array(c) for c in zip(*rows, strict=True)]
                        columns[:2] = [c.cast(pa.int64()) for c in columns[:2]]
                        yield pa.RecordBatch.from_arrays(
                            columns, names=["doc_id", "item_id", "first_word", "n_words", "similarity"]
                        )

        found = texts.mapInArrow(search, schema)
        out = found if out is None else out.union(found)
    return documents.sparkSession.createDataFrame([], schema) if out is None else out


def _passes(documents: DataFrame, benchmark: DataFrame, match: Match) -> Iterator[Broadcast]:
    """Benchmark items in lists of bounded size, sent to the executors."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    for part in in_parts(items, match.bytes_per_pass, match.items_per_pass):
        yield documents.sparkSession.sparkContext.broadcast(part)


def clean_documents(documents: DataFrame, benchmark: DataFrame, match: Match = Match()) -> DataFrame:
    """Rows of ``documents`` that hold no benchmark passage, all columns unchanged.

    Each row is judged by its own text, whatever its ``doc_id``.
    """
    at = documents.columns.index("text")
    for shared in _passes(documents, benchmark, match):

        def drop_leaks(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = _Items(shared.value, match)
            for batch in batches:
                clean = np.ones(len(batch), dtype=bool)
                for begin, _, slice_ in words.scan(batch.column(at), separators=words.SIGNS):
                    clean[[begin + text for text, _ in items.found(slice_)]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(drop_leaks, documents.schema)
    return documents
