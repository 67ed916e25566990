"""Score toxicity of texts whose insults may be disguised.

Disguised words are read as what a noisy channel made of plain ones: letters
replaced by digits and signs, repeated, or set apart.  All readings of a word
form a lattice, and a Viterbi search picks the one that a character model of
the corpus finds most likely.  Letters that are set apart are read as one word
and also divided into several, in all ways that the model finds likely.  Plain
and restored words are then looked up in a lexicon that is learned from
labelled texts.
"""

from __future__ import annotations

import functools
import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import words
from eventlens.llm.scratch import written

#: Signs that stand for letters in disguised words.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
#: Signs that set letters apart.
APART = ".-_*~ "
#: Signs that may also be what they are at either end of a word.
PUNCTUATION = "!|+(" + APART + "\"'`),:;?/[]{}<>"
#: Longest word whose plain forms are kept for the next time it comes.
LONGEST_KEPT = 40

_LETTERS = words.byte_set(bytes(range(65, 91)) + bytes(range(97, 123)))
_SIGNS = words.byte_set("".join(LOOKALIKES).encode())
_APART = words.byte_set(APART.strip().encode())
_DIGITS = words.byte_set(b"0123456789")
_NEVER_IN_NUMBERS = words.byte_set(b"@!|")
_NOT_LETTERS = words.byte_set(bytes(i for i in range(128) if not _LETTERS[i]))

_CODES = np.zeros(256, dtype=np.int64)
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)

# Costs of the channel, as negative log-probabilities.
_REPLACED, _REPEATED = 1.0, 0.5
#: How much less likely than the best another division into words may be.
_UNSURE = 6.0


def character_counts(documents: DataFrame) -> np.ndarray:
    """How often every three characters of a to z follow each other in all texts; 0 stands for anything else."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, dtype=np.int64)
        for batch in batches:
            for _, _, texts in words.scan(batch.column(0)):
                codes = np.concatenate([[0], _CODES[texts.data], [0]])
                total += np.bincount(codes[:-2] * 729 + codes[1:-1] * 27 + codes[2:], minlength=27**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"code": seen, "n": total[seen]})

    out = np.zeros(27**3, dtype=np.float64)
    counted = documents.select(F.col("text").cast("string")).mapInArrow(count, "code long, n long")
    for row in counted.groupBy("code").agg(F.sum("n").alias("n")).collect():  # at most 27 ** 3 rows
        out[row.code] = row.n
    return out


class Channel:
    """Restores disguised words under the character model given by ``counts``."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts
        table = counts.reshape(27, 27, 27) + 0.1
        self.costs = (-np.log(table / table.sum(axis=2, keepdims=True))).ravel().tolist()
        self._kept = functools.lru_cache(maxsize=100_000)(self._restore)

    def restore(self, word: str) -> str:
        """The most likely plain forms of ``word``, with blanks between them."""
        return self._kept(word.lower()) if len(word) <= LONGEST_KEPT else self._restore(word.lower())

    def _restore(self, word: str) -> str:
        forms = set()
        for own in {word, word.strip(PUNCTUATION)}:
            readings = {self._read(own)}
            # Signs may stand for a real double letter, and letters set apart for the end and the start of two words.
            if any(a == b and a in LOOKALIKES for a, b in zip(own, own[1:])) or any(" " in letters for letters in readings):
                readings.add(self._read(own, repeats=False))
            for letters in readings:
                forms.add(letters.replace(" ", ""))
                if " " in letters:
                    forms |= self._words(letters)
        return " ".join(sorted(forms))

    def _read(self, word: str, repeats: bool = True) -> str:
        """The most likely letters of ``word``, with blanks where other signs set them apart.

        With ``repeats``, a repeated letter may be dropped.
        """
        costs, last, done, since = self.costs, "", [], 0
        # By the last two letters: the cost, and the letters so far as links to the ones before.
        paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for char in word:
            if _is_letter(char):
                options = [(ord(char) - 96, 0.0)]
            elif char in LOOKALIKES:
                options = [(ord(c) - 96, _REPLACED) for c in LOOKALIKES[char]]
            else:
                paths = {state: (cost, (0, letters)) for state, (cost, letters) in paths.items()}
                continue
            if repeats and char == last:
                options.append((-1, _REPEATED))
            last = char
            ahead: dict[int, tuple[float, tuple | None]] = {}
            for state, (cost, letters) in paths.items():
                for code, price in options:
                    if code < 0:
                        after, own = state, (cost + price, letters)
                    else:
                        after = state % 27 * 27 + code
                        own = (cost + price + costs[state * 27 + code], (code, letters))
                    if after not in ahead or own[0] < ahead[after][0]:
                        ahead[after] = own
            paths, since = ahead, since + 1
            if since > 1000 and len(paths) == 1:  # all that came before is settled
                (state, (cost, letters)), since = next(iter(paths.items())), 0
                done.append(_spelled(letters))
                paths = {state: (cost, None)}
        best = min(paths, key=lambda state: paths[state][0] + costs[state * 27])
        return ("".join(done) + _spelled(paths[best][1])).strip()

    def _words(self, spelled: str) -> set[str]:
        """Words of all likely ways to read ``spelled``, in which each blank may be nothing or the end of a word.

        A way is likely when its cost is at most ``_UNSURE`` above the lowest.
        """
        costs, text = self.costs, spelled.replace(" ", "")
        code = [ord(char) - 96 for char in text]
        n = len(code)
        ends = bytearray(n + 1)  # where a word may end
        at = 0
        for part in spelled.split():
            at += len(part)
            ends[at] = 1

        def cost(a: int, b: int, c: int) -> float:
            return costs[a * 729 + b * 27 + c]

        def start(i: int) -> float:
            return cost(code[i - 1] if i else 0, 0, code[i])

        # Lowest costs of the rest: after a word's end before letter i, after its first letter i, after a later letter i.
        ended, first, later = (array("d", bytes(8 * (n + 1))) for _ in range(3))
        for i in range(n - 1, -1, -1):
            for costs_after, before in ((first, 0), (later, code[i - 1] if i else 0)):
                stop = cost(before, code[i], 0) + ended[i + 1] if ends[i + 1] else math.inf
                go = cost(before, code[i], code[i + 1]) + later[i + 1] if i + 1 < n else math.inf
                costs_after[i] = min(stop, go)
            ended[i] = start(i) + first[i]
        most = ended[0] + _UNSURE
        found = set()
        reached = array("d", [0.0]) + array("d", [math.inf]) * n  # lowest cost up to a word's end before letter i
        for i in range(n):
            if reached[i] + ended[i] > most:
                continue
            own, before, j = reached[i] + start(i), 0, i
            while True:
                if ends[j + 1]:
                    whole = own + cost(before, code[j], 0)
                    if whole + ended[j + 1] <= most:
                        found.add(text[i : j + 1])
                        reached[j + 1] = min(reached[j + 1], whole)
                if j + 1 == n:
                    break
                own += cost(before, code[j], code[j + 1])
                before, j = code[j], j + 1
                if own + later[j] > most:
                    break
        return found


def _is_letter(char: str) -> bool:
    return "a" <= char <= "z"


def _spelled(letters: tuple | None) -> str:
    out = []
    while letters:
        code, letters = letters
        out.append(chr(96 + code) if code else " ")
    return "".join(reversed(out))


def _disguised(texts: words.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans that may be disguised words: the text, first byte and end of each."""
    data, starts, ends = texts.data, texts.starts, texts.ends
    owners = np.repeat(np.arange(texts.n), texts.n_words)
    if not len(starts):
        return owners, starts, ends
    letter, sign = _LETTERS[data], _SIGNS[data]
    shown = letter | sign

    def count(marked: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marked)])
        return total[end] - total[begin]

    beside = (sign[:-1] & shown[1:]) | (shown[:-1] & sign[1:])
    twice = letter[:-1] & (_CODES[data[:-1]] == _CODES[data[1:]])
    odd = count(beside | twice, starts, ends - 1) > 0
    # Signs that set apart, between the first and the last letter of a word.
    places = np.concatenate([np.flatnonzero(shown), [len(data)]])
    first = places[np.searchsorted(places, starts)]
    last = places[np.searchsorted(places, ends) - 1]
    odd |= count(_APART[data], np.minimum(first, ends), np.maximum(last, np.minimum(first, ends))) > 0
    # Amounts, dates and numbers are no words.
    odd &= (count(letter | _NEVER_IN_NUMBERS[data], starts, ends) > 0) | (count(_DIGITS[data], starts, ends) == 0)

    # Four or more single letters in a row.
    single = np.concatenate([[False], (ends - starts == 1) & shown[starts], [False]])
    joined = single[1:-2] & single[2:-1] & (owners[1:] == owners[:-1])
    edges = np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8))
    head, tail = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    long = tail - head >= 3
    head, tail = head[long], tail[long]
    return (
        np.concatenate([owners[odd], owners[head]]),
        np.concatenate([starts[odd], starts[head]]),
        np.concatenate([ends[odd], ends[tail]]),
    )


def _stems(texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of their beginnings, with the text that each is in."""
    owners = np.repeat(np.arange(texts.n), texts.n_words)
    sizes = texts.ends - texts.starts
    hashes, holders = [texts.word_hashes()], [owners]
    for size in (4, 5):
        long = np.flatnonzero(sizes >= size)
        begin = texts.starts[long]
        hashes.append(words.mix(texts.hashes(begin, begin + size) + np.uint64(size)))
        holders.append(owners[long])
    return np.concatenate(hashes), np.concatenate(holders)


def features(texts: words.Texts, channel: Channel) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and stems of every text, plain and restored, with the text that each is in."""
    plain = words.Texts(texts.data, texts.offsets, separators=_NOT_LETTERS)
    hashes, owners = _stems(plain)
    holders, begins, ends = _disguised(texts)
    if len(holders):
        # Each distinct word is restored once.
        _, first, which = np.unique(texts.hashes(begins, ends), return_index=True, return_inverse=True)
        restored = [channel.restore(texts.data[begins[i] : ends[i]].tobytes().decode("utf-8", "replace")) for i in first]
        found = []
        for begin, _, own in words.scan(pa.array(restored), separators=_NOT_LETTERS):
            more, at = _stems(own)
            found.append((more, at + begin))
        more, at = (np.concatenate(parts) for parts in zip(*found, strict=True))
        more = more[np.argsort(at, kind="stable")]
        sizes = np.bincount(at, minlength=len(first))
        begin, size = (np.cumsum(sizes) - sizes)[which], sizes[which]
        places = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        hashes = np.concatenate([hashes, more[places]])
        owners = np.concatenate([owners, np.repeat(holders, size)])
    return hashes, owners


@dataclass(frozen=True)
class Fit:
    """Settings of the training; ``most_rows`` bounds the labelled sample."""

    most_rows: int = 12_000
    #: Weight that a toxic text keeps for each further lexicon entry that is to explain it.
    kept_weight: float = 0.6
    #: Cost of a clean text that an entry is in.
    clean_cost: float = 3.0
    most_entries: int = 2000


@dataclass
class Lexicon:
    """Sorted ``entries`` with the share of texts holding each that are toxic; ``rest`` is that of texts with none."""

    entries: np.ndarray
    shares: np.ndarray
    rest: float

    def score(self, hashes: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
        """Probability that each of ``n`` texts is toxic, its entries taken as independent signs."""
        clean = np.full(n, math.log(1 - self.rest))
        if len(self.entries):
            at = np.minimum(np.searchsorted(self.entries, hashes), len(self.entries) - 1)
            hit = self.entries[at] == hashes
            pairs = np.unique(np.stack([owners[hit], at[hit]]), axis=1)
            clean += np.bincount(pairs[0], np.log(1 - self.shares[pairs[1]]), minlength=n)
        return 1 - np.exp(clean)


def fit_lexicon(examples: DataFrame, channel: Channel, fit: Fit = Fit()) -> Lexicon:
    """Learn from ``text`` and ``label`` (1: toxic) of ``examples``, at most ``fit.most_rows`` rows.

    Entries are chosen one after the other, each for the toxic texts that those
    before it explain least.  A word must be in more toxic texts than chance
    would bring about for any word that at least three texts share.
    """
    shared = examples.sparkSession.sparkContext.broadcast(channel.counts)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Channel(shared.value)
        for batch in batches:
            labels = batch.column("label").to_pylist()
            for begin, end, texts in words.scan(batch.column("text")):
                hashes, owners = features(texts, own)
                found = [np.unique(hashes[owners == i]).view(np.int64) for i in range(texts.n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(labels[begin:end], type=pa.int32()), pa.array(found, type=pa.list_(pa.int64()))],
                    names=["label", "found"],
                )

    described = examples.select("text", F.col("label").cast("int").alias("label")).limit(fit.most_rows)
    described = written(
        described.mapInArrow(describe, "label int, found array<long>").withColumn("row", F.monotonically_increasing_id()),
        "labelled",
    )
    sizes = {row.label: row.n for row in described.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    share = (toxic + 0.5) / (toxic + clean + 1)
    nothing = Lexicon(np.zeros(0, dtype=np.uint64), np.zeros(0), share)
    if not toxic or not clean:
        return nothing
    counts = described.select("label", F.explode("found").alias("word")).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("n")
    )
    frequent = counts.where("n >= 3").count()
    least = math.log(max(2, frequent)) / -math.log(share)
    value = F.col("toxic") - fit.clean_cost * (F.col("n") - F.col("toxic"))
    candidates = counts.where(value >= max(2.0, least)).orderBy(value.desc(), "word").limit(fit.most_entries)
    candidates = F.broadcast(candidates.select("word"))
    pairs = described.select("row", "label", F.explode("found").alias("word")).join(candidates, "word").toPandas()
    if not len(pairs):
        return nothing

    words_, column = np.unique(pairs["word"].to_numpy(), return_inverse=True)
    rows, row = np.unique(pairs["row"].to_numpy(), return_inverse=True)
    holds = np.zeros((len(words_), len(rows)), dtype=bool)
    holds[column, row] = True
    label = np.zeros(len(rows))
    label[row] = pairs["label"].to_numpy()
    weight = np.where(label == 1, 1.0, -fit.clean_cost)
    chosen: list[int] = []
    while True:
        gain = holds @ weight
        gain[chosen] = 0
        best = int(np.argmax(gain))
        if gain[best] < max(1.0, least / 3):
            break
        chosen.append(best)
        weight[holds[best] & (label == 1)] *= fit.kept_weight
    if not chosen:
        return nothing
    entries = words_[chosen].view(np.uint64)
    inside = holds[chosen]
    right, all_ = (inside & (label == 1)).sum(axis=1), inside.sum(axis=1)
    explained = inside.any(axis=0)
    missed = toxic - int((explained & (label == 1)).sum())
    order = np.argsort(entries)
    return Lexicon(
        entries[order],
        ((right + 0.5) / (all_ + 1))[order],
        (missed + 0.5) / (toxic + clean - int(explained.sum()) + 1),
    )


def score_toxicity(documents: DataFrame, channel: Channel, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is toxic, for every row of ``documents``.

    Null texts are scored as empty ones.  A null ``doc_id`` stays null, repeated
    rows are scored each, other columns are ignored, and an empty table gives no
    rows.
    """
    context = documents.sparkSession.sparkContext
    shared, entries = context.broadcast(channel.counts), context.broadcast(lexicon)  # of bounded size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Channel(shared.value)
        for batch in batches:
            for begin, end, texts in words.scan(batch.column("text")):
                scores = entries.value.score(*features(texts, own), texts.n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, end - begin), pa.array(scores)], names=["doc_id", "score"]
                )

    text = F.col("text").cast("string").alias("text")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(
        score, "doc_id long, score double"
    )
