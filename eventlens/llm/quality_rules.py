"""Reject bad documents by a cascade of rules, the best value first.

Rules differ in what they cost and in how much they reject.  Both are measured
on a sample, and the rules are ordered by texts rejected per second.  Each rule
then looks only at the texts that all rules before it passed.  The order
changes the work and the rule named for a rejected text, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import words

#: Words of a window that counts as repeated when it occurs again.
WINDOW = 8

_SYMBOLS = words.byte_set(b"#*$%&|<>")
_CAPITALS = words.byte_set(bytes(range(65, 91)))
_LETTERS = words.byte_set(bytes(range(65, 91)) + bytes(range(97, 123)))
_CONTINUED = np.arange(256) & 0xC0 == 0x80


def word_chars(texts: words.Texts) -> np.ndarray:
    """Code points inside words."""
    return texts.count(texts.inside & ~_CONTINUED[texts.data])


def symbols(texts: words.Texts) -> np.ndarray:
    """Characters that mark up or decorate text."""
    return texts.count(_SYMBOLS[texts.data])


def lines(texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and how many of them equal an earlier line of their text."""
    cut = np.zeros(len(texts.data) + 1, dtype=bool)
    cut[texts.offsets] = True
    cut[np.flatnonzero(texts.data == 10) + 1] = True
    cuts = np.flatnonzero(cut)
    starts, ends = cuts[:-1], cuts[1:]
    ends = ends - (texts.data[ends - 1] == 10) if len(ends) else ends
    filled = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    starts, ends = starts[filled], ends[filled]
    owners = np.searchsorted(texts.offsets, starts, side="right") - 1
    _, again = words.repeated(texts.hashes(starts, ends), owners)
    return np.bincount(owners, minlength=texts.n), np.bincount(owners[again], minlength=texts.n)


def repeated_words(texts: words.Texts) -> np.ndarray:
    """Words in windows of :data:`WINDOW` words that occur twice or more in their text."""
    keys = words.rolling(texts.word_hashes(), WINDOW)
    owners = np.repeat(np.arange(texts.n), texts.n_words)
    at = np.flatnonzero(owners[: len(keys)] == owners[WINDOW - 1 :])
    twice, _ = words.repeated(keys[at], owners[at])
    edge = np.zeros(len(owners) + 1, dtype=np.int64)
    edge[at[twice]] += 1
    edge[at[twice] + WINDOW] -= 1
    return np.bincount(owners[np.cumsum(edge[:-1]) > 0], minlength=texts.n)


@dataclass(frozen=True)
class Rule:
    """``rejects`` says for each text whether the rule rejects it."""

    name: str
    rejects: Callable[[words.Texts], np.ndarray]


def _shouted(texts: words.Texts) -> np.ndarray:
    return 2 * texts.count(_CAPITALS[texts.data]) > np.maximum(1, texts.count(_LETTERS[texts.data]))


def _copied_lines(texts: words.Texts) -> np.ndarray:
    total, again = lines(texts)
    return 2 * again > total


def _stuttered(texts: words.Texts) -> np.ndarray:
    keys = texts.word_hashes()
    owners = np.repeat(np.arange(texts.n), texts.n_words)
    same = np.flatnonzero((keys[1:] == keys[:-1]) & (owners[1:] == owners[:-1]))
    return 10 * np.bincount(owners[same], minlength=texts.n) > 3 * texts.n_words


def _odd_word_length(texts: words.Texts) -> np.ndarray:
    chars, n = word_chars(texts), texts.n_words
    return (chars < 2 * n) | (chars > 25 * n)


#: A text is bad if it is very short, repeats its passages, lines or words, is full of symbols, is mostly in capitals,
#: or has words too short or too long for prose.
RULES = (
    Rule("few words", lambda t: t.n_words < 20),
    Rule("repeated words", lambda t: 100 * repeated_words(t) > 30 * t.n_words),
    Rule("symbols", lambda t: 5 * symbols(t) > t.n_words),
    Rule("copied lines", _copied_lines),
    Rule("capitals", _shouted),
    Rule("stutter", _stuttered),
    Rule("word length", _odd_word_length),
)


def _subset(texts: words.Texts, rows: np.ndarray) -> words.Texts:
    """Only the texts in ``rows``."""
    if len(rows) == texts.n:
        return texts
    parts = [texts.data[texts.offsets[i] : texts.offsets[i + 1]] for i in rows.tolist()]
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])
    return words.Texts(np.concatenate([texts.data[:0], *parts]), offsets, lower=False)


def first_rejection(texts: words.Texts, rules: Sequence[Rule]) -> np.ndarray:
    """Position in ``rules`` of the first rule that rejects each text, -1 where all pass it."""
    out = np.full(texts.n, -1)
    alive = np.arange(texts.n)
    for k, rule in enumerate(rules):
        rejected = np.asarray(rule.rejects(texts), dtype=bool)
        out[alive[rejected]] = k
        passed = np.flatnonzero(~rejected)
        if not len(passed):
            break
        alive, texts = alive[passed], _subset(texts, passed)
    return out


def order_rules(
    documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2000, seed: int = 7
) -> list[Rule]:
    """``rules`` by texts rejected per second of work, measured on about ``sample_rows`` random rows.

    Rules keep their given order where the sample holds no row.
    """
    fraction = min(1.0, sample_rows / max(1, documents.count()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = np.zeros(len(rules)), np.zeros(len(rules), dtype=np.int64)
        for batch in batches:
            for _, _, texts in words.scan(batch.column(0), lower=False):
                for k, rule in enumerate(rules):
                    began = time.process_time()
                    rejected[k] += int(np.sum(rule.rejects(texts)))
                    seconds[k] += time.process_time() - began
        yield pa.RecordBatch.from_pydict({"rule": range(len(rules)), "seconds": seconds, "rejected": rejected})

    measured = (
        documents.select(F.col("text").cast("string"))
        .sample(fraction, seed)
        .mapInArrow(measure, "rule long, seconds double, rejected long")
        .groupBy("rule")
        .agg((F.sum("rejected") / (F.sum("seconds") + 1e-6)).alias("value"))
        .collect()
    )
    value = {row["rule"]: row["value"] for row in measured}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: -value.get(k, 0.0))]


def judge_documents(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Measures and verdict of every document, judged by ``rules`` in their given order.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` and ``rejected_by``, the name of the
    first rule that rejects the text or null.  A null text has no words, and is
    rejected where a rule rejects the empty text.  A null ``doc_id`` stays
    null, repeated rows are judged each, other columns are ignored, and an
    empty table gives no rows.
    """
    rules = list(rules)
    names = np.array([rule.name for rule in rules] + [None], dtype=object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, texts in words.scan(batch.column("text"), lower=False):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(begin, end - begin),
                        *(
                            pa.array(np.asarray(x, dtype=np.int64))
                            for x in (
                                texts.n_words,
                                word_chars(texts),
                                symbols(texts),
                                lines(texts)[1],
                                repeated_words(texts),
                            )
                        ),
                        pa.array(names[first_rejection(texts, rules)].tolist(), type=pa.string()),
                    ],
                    names=[
                        "doc_id",
                        "n_words",
                        "word_chars",
                        "n_symbols",
                        "n_dup_lines",
                        "n_repeat_words",
                        "rejected_by",
                    ],
                )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        judge,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " rejected_by string",
    )


def passing_documents(documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2000) -> DataFrame:
    """Rows of ``documents`` whose text passes every rule, all their columns unchanged."""
    ordered = order_rules(documents, rules, sample_rows)
    column = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, texts in words.scan(batch.column(column), lower=False):
                passed = pa.array(first_rejection(texts, ordered) < 0)
                yield batch.slice(begin, end - begin).filter(passed)

    return documents.mapInArrow(keep, documents.schema)
