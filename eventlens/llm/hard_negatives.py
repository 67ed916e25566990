"""Hard negatives for contrastive training, found with rotated one-bit codes.

Every vector is rotated into a space of more dimensions, where only the signs
of its components are kept: the code.  With the code are stored how far the
vector goes along it and how long the rest is.  For an anchor, popcounts of
code bits give the part of a score that lies along the code, and by
Cauchy-Schwarz the rest adds at most the product of both rests.  So each score
lies in a known interval.  Rows whose interval shows that they can't be among
the wanted ones are passed over, and all others get their exact score.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm import vectors
from eventlens.llm.scratch import written

#: Code bits for each dimension of a vector; more bits make the intervals narrower.
BITS_A_DIMENSION = 4
#: Bits of each rotated component of an anchor.
PLANES = 6


@functools.lru_cache(maxsize=2)
def rotation(width: int) -> np.ndarray:
    """Random matrix that keeps inner products; it has a row for each code bit."""
    bits = max(64, -(-BITS_A_DIMENSION * width // 64) * 64)
    return np.linalg.qr(np.random.default_rng(11).normal(size=(bits, width)))[0]


class Codes:
    """One-bit codes of vectors: ``words`` holds the bits, a column for each vector.

    A vector is ``slope`` times its code, projected to where vectors lie, and a
    rest of length ``rest`` at right angles to it; ``scale`` is one over the
    squared length of that projection.
    """

    def __init__(self, words: np.ndarray, slope: np.ndarray, rest: np.ndarray, scale: np.ndarray) -> None:
        self.words, self.slope, self.rest, self.scale = words, slope, rest, scale
        self.ones = np.bitwise_count(words).sum(axis=0, dtype=np.int64)

    def __getitem__(self, rows: np.ndarray) -> Codes:
        return Codes(self.words[:, rows], self.slope[rows], self.rest[rows], self.scale[rows])

    @classmethod
    def of(cls, own: np.ndarray) -> Codes:
        turn = rotation(own.shape[1])
        turned = own @ turn.T
        positive = turned > 0
        signs = np.where(positive, 1.0, -1.0) / np.sqrt(len(turn))
        squared = ((signs @ turn) ** 2).sum(axis=1)
        scale = np.divide(1, squared, out=np.zeros(len(own)), where=squared > 1e-9)
        along = (turned * signs).sum(axis=1)
        rest = np.sqrt(np.maximum(0, vectors.lengths(own) ** 2 - along**2 * scale))
        words = np.packbits(positive, axis=1).view(np.uint64).T
        return cls(np.ascontiguousarray(words), along * scale, rest, scale)

    def intervals(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that each vector can have with ``anchor``."""
        turn = rotation(len(anchor))
        turned, bits = turn @ anchor, len(turn)
        least = turned.min()
        step = max((turned.max() - least) / ((1 << PLANES) - 1), 1e-9)
        levels = np.rint((turned - least) / step).astype(np.int64)
        error = np.sqrt(((turned - least - step * levels) ** 2).sum())
        planes = np.packbits(levels >> np.arange(PLANES)[:, None] & 1, axis=1).view(np.uint64)
        common = np.bitwise_count(self.words & planes[:, :, None]).sum(axis=1, dtype=np.int32)
        common = (1 << np.arange(PLANES)) @ common
        along = (least * (2 * self.ones - bits) + step * (2 * common - levels.sum())) / np.sqrt(bits)
        sure = np.maximum(0, np.abs(along) - error)
        across = np.sqrt(np.maximum(0, anchor @ anchor - sure**2 * self.scale))
        middle = self.slope * along
        # The last two terms cover the rounding of these figures.
        half = np.abs(self.slope) * error + across * self.rest + 1e-9 * np.abs(middle) + 0.01
        return middle - half, middle + half


def _kth(values: np.ndarray, k: int) -> float:
    """The ``k``-th highest value; lower than all if there are fewer."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def _encoded(rows: DataFrame, width: int) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = Codes.of(vectors.matrix(batch.column("vector"), width))
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array([word.tobytes() for word in codes.words.T], type=pa.binary()),
                    *map(pa.array, (codes.slope, codes.rest, codes.scale)),
                ],
                names=[*batch.schema.names, "code", "slope", "rest", "scale"],
            )

    kept = "vec_id long, vector array<long>, label int, is_anchor boolean"
    return rows.mapInArrow(encode, f"{kept}, code binary, slope double, rest double, scale double")


class _Slice:
    """Rows that a task compares its anchors with."""

    def __init__(self, table: pa.Table, width: int) -> None:
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.own = vectors.matrix(table["vector"], width)
        words = np.frombuffer(b"".join(table["code"].to_pylist()), dtype=np.uint64).reshape(len(self.ids), -1)
        self.codes = Codes(np.ascontiguousarray(words.T), *(table[name].to_numpy() for name in ("slope", "rest", "scale")))


def _result(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = [np.concatenate(column) for column in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * len(names)
    return pa.table(columns, names=names)


def _positives(width: int, k: int):
    """Compares anchors with rows of the same label."""

    def compare(anchors: pa.Table, others: pa.Table) -> pa.Table:
        rows, out = _Slice(others, width), []
        labels, ids = anchors["label"].to_numpy(), anchors["anchor_id"].to_numpy()
        own = vectors.matrix(anchors["vector"], width)
        for label in np.unique(labels):
            alike = np.flatnonzero(rows.labels == label)
            codes = rows.codes[alike]
            for i in np.flatnonzero(labels == label):
                low, high = codes.intervals(own[i])
                other = rows.ids[alike] != ids[i]
                left = alike[other & (high >= _kth(low[other], k))]
                scores = vectors.products(own[i : i + 1], rows.own[left])[0]
                first = vectors.best(scores, rows.ids[left], k)
                out.append((np.full(len(first), ids[i]), rows.ids[left[first]], scores[first]))
        return _result(out, ["anchor_id", "vec_id", "score"])

    return compare


def _negatives(width: int, k: int, share: tuple[int, int]):
    """Compares anchors with rows of other labels whose score is in the range that each positive allows."""

    def compare(anchors: pa.Table, others: pa.Table) -> pa.Table:
        rows, out = _Slice(others, width), []
        labels, ids = anchors["label"].to_numpy(), anchors["anchor_id"].to_numpy()
        own, positives = vectors.matrix(anchors["vector"], width), anchors["positives"].to_pylist()
        for label in np.unique(labels):
            unlike = np.flatnonzero(rows.labels != label)
            codes = rows.codes[unlike]
            for i in np.flatnonzero(labels == label):
                # No range is open below a negative score.
                ranges = [(p["vec_id"], p["score"], -(-share[0] * p["score"] // 100), share[1] * p["score"] // 100) for p in positives[i] if p["score"] >= 0]
                low, high = codes.intervals(own[i])
                left = np.zeros(len(unlike), dtype=bool)
                for *_, least, most in ranges:
                    sure = _kth(low[(low >= least) & (high <= most)], k)
                    left |= (high >= max(least, sure)) & (low <= most)
                left = unlike[left]
                scores = vectors.products(own[i : i + 1], rows.own[left])[0]
                for positive, score, least, most in ranges:
                    inside = np.flatnonzero((scores >= least) & (scores <= most))
                    first = inside[vectors.best(scores[inside], rows.ids[left[inside]], k)]
                    same = [np.full(len(first), value) for value in (ids[i], positive, score)]
                    out.append((*same, rows.ids[left[first]], scores[first]))
        return _result(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return compare


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    share: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """Rows of another label that are nearly as close to an anchor as its positives.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``.  Each component counts
    as a whole number, ``scale`` times itself rounded down, and a score is the inner
    product, which must fit in 64 bits.  An anchor's positives are the other rows
    of its label with the highest scores.  For each of them come the highest scoring rows
    of other labels, among those with ``share[0]`` to ``share[1]`` percent of the
    positive's score.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``; equal scores are
    ranked by ascending id.

    Rows take no part if their id, label or vector is null or a component is null
    or not finite.  Vectors of different lengths are compared as if the shorter
    one ended in zeros.  A row given twice counts once.
    """
    spark = embeddings.sparkSession
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & vectors.usable("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        vectors.whole_numbers("embedding", scale).alias("vector"),
        F.col("label").cast("int").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = written(_encoded(rows.distinct(), width), "codes")
    n, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    blocks = vectors.blocks(n_anchors, vectors.QUERIES_A_BLOCK)
    slices = vectors.blocks(n, vectors.ROWS_A_BLOCK, spark.sparkContext.defaultParallelism)
    others = rows.drop("is_anchor").withColumns(
        {"slice": vectors.dealt("vec_id", slices), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))}
    )
    anchors = rows.where("is_anchor").select(
        F.col("vec_id").alias("anchor_id"), "vector", "label", vectors.dealt("vec_id", blocks).alias("block")
    )

    alike = vectors.compare_blocks(
        anchors, others, slices, _positives(width, positives), "anchor_id long, vec_id long, score long"
    )
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    alike = alike.withColumn("place", place).where(F.col("place") <= positives)
    alike = alike.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))

    found = vectors.compare_blocks(
        anchors.join(written(alike, "positives"), "anchor_id"),
        others,
        slices,
        _negatives(width, negatives, share),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    by_positive = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        found.withColumn("rank", F.row_number().over(by_positive))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
