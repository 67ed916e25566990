"""Score text quality with a factorisation machine.

Features are the hashed words of a text, figures of its structure, and numeric
metadata columns.  The model weighs every feature and every pair of features;
a pair's weight is the product of two short vectors.  Summed over all pairs
that is half of (the square of the sum - the sum of the squares), so scoring
takes time in proportion to the features and not to their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import quality_rules, words

#: Places that words are hashed to; figures and metadata have their own places after them.
WORD_PLACES = 1 << 14
_FIGURES = 9
_CAPITALS = words.byte_set(bytes(range(65, 91)))
_DIGITS = words.byte_set(b"0123456789")


@dataclass(frozen=True)
class Fit:
    """Settings of the training; ``most_rows`` bounds the labelled sample."""

    most_rows: int = 8000
    factors: int = 8
    epochs: int = 12
    #: A small sample is gone through more often, until so many steps are taken.
    least_steps: int = 600
    batch: int = 64
    rate: float = 0.05
    decay: float = 1e-4
    seed: int = 5


def _buckets(values: np.ndarray) -> np.ndarray:
    """Nonnegative figures on a scale from 0 to about 1."""
    return np.log1p(np.maximum(values, 0)) / 10


def features(texts: words.Texts, metadata: Sequence[np.ndarray] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature places and values of all texts end to end, and where each text begins."""
    n = texts.n_words
    each = np.maximum(1, n)
    owners = np.repeat(np.arange(texts.n), n)
    place = (texts.word_hashes() & np.uint64(WORD_PLACES - 1)).astype(np.int64)
    keys, counts = np.unique(owners * WORD_PLACES + place, return_counts=True)
    owners, place = keys // WORD_PLACES, keys % WORD_PLACES
    weight = np.sqrt(counts)
    norm = np.sqrt(np.bincount(owners, counts, minlength=texts.n))
    weight = weight / norm[owners]
    chars = np.maximum(1, quality_rules.word_chars(texts))
    figures = [
        np.ones(texts.n),
        _buckets(n),
        quality_rules.repeated_words(texts) / each,
        np.minimum(1, quality_rules.symbols(texts) / each),
        texts.count(_CAPITALS[texts.data]) / chars,
        texts.count(_DIGITS[texts.data]) / chars,
        chars / each / 10,
        np.bincount(owners, minlength=texts.n) / each,
        quality_rules.lines(texts)[1] / np.maximum(1, quality_rules.lines(texts)[0]),
        *(_buckets(np.nan_to_num(np.asarray(column, dtype=np.float64), nan=0.0)) for column in metadata),
    ]
    k = len(figures)
    owners = np.concatenate([owners, np.repeat(np.arange(texts.n), k)])
    place = np.concatenate([place, np.tile(WORD_PLACES + np.arange(k), texts.n)])
    weight = np.concatenate([weight, np.stack(figures, axis=1).ravel()])
    order = np.argsort(owners, kind="stable")
    return place[order], weight[order].astype(np.float32), np.searchsorted(owners[order], np.arange(texts.n + 1))


@dataclass
class FactorisationMachine:
    """``linear`` has a weight for every place, ``factors`` a row."""

    linear: np.ndarray
    factors: np.ndarray

    def raw(self, place: np.ndarray, value: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and the factor sums that its gradient needs.  No text is without features."""
        scaled = self.factors[place] * value[:, None]
        sums = np.add.reduceat(scaled, bounds[:-1], axis=0)
        squares = np.add.reduceat((scaled**2).sum(axis=1), bounds[:-1])
        return np.add.reduceat(self.linear[place] * value, bounds[:-1]) + ((sums**2).sum(axis=1) - squares) / 2, sums

    def score(self, texts: words.Texts, metadata: Sequence[np.ndarray] = ()) -> np.ndarray:
        """Probability that each text is labelled 1."""
        return 1 / (1 + np.exp(-np.clip(self.raw(*features(texts, metadata))[0], -30, 30)))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], places: int, fit: Fit) -> FactorisationMachine:
    """Fit the logistic loss by stochastic gradient steps of adaptive size.

    Without examples of both labels the model scores every text by their share.
    """
    random = np.random.default_rng(fit.seed)
    model = FactorisationMachine(
        np.zeros(places, dtype=np.float32), random.normal(0, 0.01, (places, fit.factors)).astype(np.float32)
    )
    labels = np.array([label for *_, label in examples], dtype=np.float32)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model.linear[WORD_PLACES] = np.log(share / (1 - share))
    if not len(labels) or labels.min() == labels.max():
        model.factors[:] = 0
        return model
    seen_linear, seen_factors = np.full(places, 1e-6, np.float32), np.full((places, fit.factors), 1e-6, np.float32)
    steps = -(-len(examples) // fit.batch)
    for _ in range(max(fit.epochs, -(-fit.least_steps // steps))):
        order = random.permutation(len(examples))
        for begin in range(0, len(order), fit.batch):
            own = order[begin : begin + fit.batch]
            place = np.concatenate([examples[i][0] for i in own])
            value = np.concatenate([examples[i][1] for i in own])
            sizes = np.array([len(examples[i][0]) for i in own])
            raw, sums = model.raw(place, value, np.concatenate([[0], np.cumsum(sizes)]))
            error = np.repeat((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[own]) / len(own), sizes)
            touched, at = np.unique(place, return_inverse=True)
            slope = np.bincount(at, error * value) + fit.decay * model.linear[touched]
            seen_linear[touched] += slope**2
            each = (error * value)[:, None] * (np.repeat(sums, sizes, axis=0) - model.factors[place] * value[:, None])
            turn = np.stack([np.bincount(at, each[:, f]) for f in range(fit.factors)], axis=1)
            turn += fit.decay * model.factors[touched]
            seen_factors[touched] += turn**2
            model.linear[touched] -= fit.rate * slope / np.sqrt(seen_linear[touched])
            model.factors[touched] -= fit.rate * turn / np.sqrt(seen_factors[touched])
    return model


def fit_quality(examples: DataFrame, metadata: Sequence[str] = (), fit: Fit = Fit()) -> FactorisationMachine:
    """Train on ``text``, ``label`` and the ``metadata`` columns of ``examples``, at most ``fit.most_rows`` rows."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _numbers(batch, metadata)
            for begin, end, texts in words.scan(batch.column("text"), lower=False):
                place, value, bounds = features(texts, [x[begin:end] for x in numbers])
                bounds = pa.array(bounds, type=pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(bounds, pa.array(place, type=pa.int32())),
                        pa.ListArray.from_arrays(bounds, pa.array(value)),
                        batch.column("label").slice(begin, end - begin),
                    ],
                    names=["place", "value", "label"],
                )

    rows = (
        examples.select("text", F.col("label").cast("int").alias("label"), *metadata)
        .mapInArrow(describe, "place array<int>, value array<float>, label int")
        .limit(fit.most_rows)
        .toArrow()
    )
    described = [
        (place.values.to_numpy(), value.values.to_numpy(), label.as_py())
        for place, value, label in zip(*(rows.column(c) for c in ("place", "value", "label")), strict=True)
    ]
    described.sort(key=lambda row: (len(row[0]), row[0].tobytes(), row[1].tobytes()))
    return train(described, WORD_PLACES + _FIGURES + len(metadata), fit)


def _numbers(batch: pa.RecordBatch, metadata: Sequence[str]) -> list[np.ndarray]:
    return [batch.column(name).cast(pa.float64()).to_numpy(zero_copy_only=False) for name in metadata]


def score_quality(documents: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = ()) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is good, for every row of ``documents``.

    Null texts are scored as empty ones and null metadata as 0.  A null
    ``doc_id`` stays null, repeated rows are scored each, other columns are
    ignored, and an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # of fixed size, whatever the corpus

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _numbers(batch, metadata)
            for begin, end, texts in words.scan(batch.column("text"), lower=False):
                scores = shared.value.score(texts, [x[begin:end] for x in numbers])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, end - begin), pa.array(scores.astype(np.float64))],
                    names=["doc_id", "score"],
                )

    text = F.col("text").cast("string").alias("text")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), text, *metadata).mapInArrow(
        score, "doc_id long, score double"
    )
