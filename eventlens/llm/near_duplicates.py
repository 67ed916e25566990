"""Near-duplicate documents by circulant MinHash, banding and exact verification.

A document is its set of distinct word shingles.  One permutation places the
shingles in a fixed universe; a second one, shifted by one place for each
coordinate, gives the whole signature.  Documents that agree on a band of
their signature are candidates.

Equal shingle sets are folded into their smallest document first, and every
band links its documents to its smallest one only, so a large group of copies
costs a row for each document and band.  Candidates linked in this way form
clusters.  Within a cluster the full sets are compared, also of pairs that the
bands linked only through others, and a link is one that meets the threshold
exactly.  Large clusters are cut into blocks.  Their documents are compared with
the first one of the cluster, and only those that it isn't linked with are then
compared with all blocks.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm import words
from eventlens.llm.components import connected_components
from eventlens.llm.scratch import written

#: Places of the permuted universe.
UNIVERSE = 1 << 20


@dataclass(frozen=True)
class Similarity:
    """Documents are linked when their sets' Jaccard similarity is ``percent`` / 100 or more.

    With the default bands, a pair at 85 % similarity misses all of them with a
    probability below one in a million.
    """

    percent: int = 85
    shingle_words: int = 5
    bands: int = 44
    rows: int = 8
    #: Documents of a block within a large cluster, and shingles.
    block_documents: int = 2000
    block_shingles: int = 2_000_000
    #: Members of clusters up to which they are sent to all executors.
    sent_members: int = 1_000_000

    @property
    def coordinates(self) -> int:
        return self.bands * self.rows

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Exact test of two sorted sets."""
        small, large = (a, b) if len(a) <= len(b) else (b, a)
        at = np.searchsorted(large, small)
        at[at == len(large)] = 0
        common = int(np.count_nonzero(large[at] == small))
        return 100 * common >= self.percent * (len(a) + len(b) - common)


@functools.lru_cache(maxsize=1)
def _shifted(coordinates: int) -> np.ndarray:
    """Row p holds the second permutation's values at places p, p + 1, ...: one for each coordinate."""
    order = np.argsort(words.mix(np.arange(UNIVERSE, dtype=np.uint64))).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[:coordinates]]), coordinates)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash of a set that isn't empty."""
    table = _shifted(coordinates)
    places = (words.mix(shingles) >> np.uint64(44)).astype(np.int64)
    out = table[places[:2048]].min(axis=0)
    for i in range(2048, len(places), 2048):
        np.minimum(out, table[places[i : i + 2048]].min(axis=0), out=out)
    return out


def _describe(documents: DataFrame, how: Similarity) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``bands`` of every document."""
    band_seeds = words.mix(np.arange(how.bands, dtype=np.uint64) + np.uint64(99))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, texts in words.scan(batch.column("text")):
                sets = words.shingle_sets(texts, how.shingle_words)
                filled = [i for i, s in enumerate(sets) if len(s)]
                keys: list[bytes | None] = [None] * len(sets)
                bands: list[np.ndarray | None] = [None] * len(sets)
                if filled:
                    signed = np.stack([signature(sets[i], how.coordinates) for i in filled]).astype(np.uint64)
                    signed = signed.reshape(len(filled), how.bands, how.rows)
                    hashed = np.repeat(band_seeds[None, :], len(filled), axis=0)
                    for k in range(how.rows):
                        hashed = words.mix(hashed + signed[:, :, k])
                    for i, own in zip(filled, hashed.view(np.int64), strict=True):
                        keys[i] = hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest()
                        bands[i] = own
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(begin, end - begin),
                        pa.array([len(s) for s in sets], type=pa.int64()),
                        pa.array(keys, type=pa.binary()),
                        pa.array(bands, type=pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "set_key", "bands"],
                )

    return documents.mapInArrow(describe, "doc_id long, n_shingles long, set_key binary, bands array<long>")


class _Members:
    """Documents of one part of a cluster.

    ``asked`` marks those that are compared with all others of the part, and
    ``grouped`` those that are known to be in one group.
    """

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.asked: list[bool] = []
        self.grouped: list[bool] = []
        self.sets: list[np.ndarray] = []

    def links(self, how: Similarity) -> list[tuple[int, int]]:
        """Links that connect all documents linked with an asked one, each group to its smallest id."""
        n = len(self.ids)
        sizes = np.array([len(s) for s in self.sets])
        asked, grouped, groups = np.array(self.asked, dtype=bool), np.array(self.grouped, dtype=bool), np.arange(n)
        groups[grouped] = n
        signed = np.stack([signature(s, how.coordinates) for s in self.sets]) if n > 4 else None
        # Five standard deviations below the threshold: agreement of a linked pair is not lower.
        share = how.percent / 100
        least = share - 5 * (share * (1 - share) / how.coordinates) ** 0.5
        linked = set()
        for i in np.flatnonzero(asked).tolist():
            open_ = (groups != groups[i]) & (~asked | (np.arange(n) > i))
            open_ &= 100 * np.minimum(sizes[i], sizes) >= how.percent * np.maximum(sizes[i], sizes)
            others = np.flatnonzero(open_)
            if signed is not None and len(others):
                others = others[(signed[others] == signed[i]).mean(axis=1) >= least]
            for j in others.tolist():
                if groups[i] != groups[j] and how.linked(self.sets[i], self.sets[j]):
                    groups[groups == groups[j]] = groups[i]
                    linked |= {i, j}
        first: dict[int, int] = {}
        for i in linked:
            first[groups[i]] = min(self.ids[i], first.get(groups[i], self.ids[i]))
        return [(first[groups[i]], self.ids[i]) for i in linked if self.ids[i] != first[groups[i]]]


def _verified(texts: DataFrame, members: DataFrame, n_members: int, how: Similarity) -> DataFrame:
    """Exact links within each part; ``members`` has ``doc_id``, ``cluster``, ``part``, ``asked`` and ``grouped``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, members = None, _Members()

        def close() -> Iterator[pa.RecordBatch]:
            links = members.links(how)
            if links:
                left, right = zip(*links, strict=True)
                yield pa.RecordBatch.from_pydict({"left": left, "right": right})

        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("cluster", "part")), strict=True))
            ids, asked, grouped = (batch.column(c).to_pylist() for c in ("doc_id", "asked", "grouped"))
            for begin, _, texts in words.scan(batch.column("text")):
                for i, own in enumerate(words.shingle_sets(texts, how.shingle_words), begin):
                    if keys[i] != part:
                        yield from close()
                        part, members = keys[i], _Members()
                    members.ids.append(ids[i])
                    members.asked.append(asked[i])
                    members.grouped.append(grouped[i])
                    members.sets.append(own)
        yield from close()

    # A row of members takes 32 bytes.  While they are few, they go to the texts and not the texts to them.
    few = n_members <= how.sent_members
    # Rows of a part are consecutive.
    parts = texts.join(F.broadcast(members) if few else members, "doc_id").repartition("cluster", "part").sortWithinPartitions("cluster", "part")
    return parts.mapInArrow(verify, "left long, right long")


def _blocks(members: DataFrame, how: Similarity) -> DataFrame:
    """``cluster`` and ``n``, the number of blocks that its ``members`` fill."""
    fill = F.greatest(F.count("*") / how.block_documents, F.sum("n_shingles") / how.block_shingles)
    return members.groupBy("cluster").agg(F.ceil(fill).alias("n"))


def _numbers(n: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))


def _links(texts: DataFrame, clusters: DataFrame, how: Similarity) -> DataFrame:
    """Links that connect all linked documents of each cluster: ``doc_id``, ``cluster`` (its first document) and ``n_shingles``."""
    blocked = written(clusters.join(_blocks(clusters, how), "cluster"), "clusters")
    block, yes, no = F.pmod(F.xxhash64("doc_id"), "n"), F.lit(True), F.lit(False)
    is_first = F.col("doc_id") == F.col("cluster")
    # All pairs of a small cluster; in a large one, each block with the first document.
    first = blocked.where(is_first & (F.col("n") > 1)).select("doc_id", "cluster", _numbers("n").alias("part"), yes, no)
    others = blocked.where(~is_first | (F.col("n") == 1)).select("doc_id", "cluster", block, F.col("n") == 1, no)
    columns = ["doc_id", "cluster", "part", "asked", "grouped"]
    links = written(_verified(texts, others.union(first).toDF(*columns), 2 * blocked.count(), how), "links")

    large = blocked.where("n > 1")
    if large.isEmpty():
        return links
    near = links.select(F.greatest("left", "right").alias("doc_id")).distinct().withColumn("grouped", yes)
    large = written(large.join(near, "doc_id", "left").withColumn("grouped", is_first | F.col("grouped").isNotNull()), "large")
    rest = large.where("not grouped")
    if rest.isEmpty():
        return links
    rest = rest.join(_blocks(rest, how).withColumnRenamed("n", "n_rest"), "cluster")
    sizes = rest.select("cluster", "n_rest").distinct()
    asked = rest.select("doc_id", "cluster", "n_rest", F.pmod(F.xxhash64("doc_id"), "n_rest").alias("own"), _numbers("n").alias("block"))
    asked = asked.select("doc_id", "cluster", F.col("block") * F.col("n_rest") + F.col("own"), yes, no)
    others = large.join(sizes, "cluster").select("doc_id", "cluster", "n_rest", "grouped", block.alias("block"), _numbers("n_rest").alias("own"))
    others = others.select("doc_id", "cluster", F.col("block") * F.col("n_rest") + F.col("own"), no, "grouped")
    members = asked.union(others).toDF(*columns)
    return links.union(_verified(texts, members, members.count(), how))


def near_duplicates(documents: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """Group documents whose shingle sets are linked, directly or through others.

    Returns for each row ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest ``doc_id`` of its group.  Words are told
    apart by white space and compared without the case of A to Z.  A document
    with fewer words than a shingle has its whole word sequence as the only one.

    Null texts and texts without words have an empty set and are a group of
    their own.  Rows with a null ``doc_id`` are linked with nothing and have a
    null ``component_id``.  A row given twice is in one group; a ``doc_id`` is
    expected to have one text.
    Other columns are ignored, and an empty table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = written(_describe(texts, how), "signatures")
    sets = described.where("doc_id is not null and n_shingles > 0")
    classes = written(
        sets.groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "bands", "n_shingles")).alias("first"), F.count("*").alias("copies"))
        .select("set_key", "copies", "first.*"),
        "classes",
    )

    entries = classes.select("doc_id", F.explode("bands").alias("band"))
    heads = entries.groupBy("band").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    candidates = entries.join(heads, "band").where("doc_id <> head").select("doc_id", "head")
    linked = connected_components(candidates, "doc_id", "head")

    clusters = linked.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    clusters = clusters.union(linked.select(F.col("component").alias("doc_id"), F.col("component").alias("cluster")).distinct())
    clusters = clusters.join(classes.select("doc_id", "n_shingles"), "doc_id")
    groups = connected_components(_links(texts, clusters, how), "left", "right")

    copies = classes.where("copies > 1").select("set_key", F.col("doc_id").alias("first_id"))
    return (
        described.select("doc_id", "n_shingles", "set_key")
        .join(copies, "set_key", "left")
        .withColumn("first_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("first_id", "doc_id")))
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    )


def distinct_documents(documents: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """Rows of ``documents`` without those that repeat another, all columns unchanged.

    Of each group the document with the smallest ``doc_id`` stays, once if it
    was delivered several times.  Rows with a null ``doc_id`` are compared like
    all others and stay only where their group has no ``doc_id``.  Texts without
    words are like no other; one of them stays for each ``doc_id``.
    """
    # Written, so that a row has the same number whenever it is read.  The given columns stay in one.
    numbered = written(documents.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered")
    ids = numbered.select("number", F.col("row.doc_id").alias("id"))
    groups = near_duplicates(numbered.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text")), how)
    groups = groups.join(ids, F.col("doc_id") == F.col("number"))
    filled = F.col("n_shingles") > 0
    kept = (
        groups.groupBy(F.when(filled, F.col("component_id")).alias("group"), F.when(~filled, F.col("id")).alias("empty_id"))
        .agg(F.min(F.struct(F.col("id").isNull(), "id", "number")).alias("first"))
        .select(F.col("first.number").alias("number"))
    )
    return numbered.join(kept, "number", "left_semi").select("row.*")
