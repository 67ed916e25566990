"""Words, lines and shingles of whole text columns as numpy arrays.

A batch of texts is scanned as one byte array.  Every word gets a 64-bit hash
from a prefix sum over its bytes, so no Python string is made per word.  Two
words are treated as equal when their hashes are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text scanned at once; a longer text is scanned alone.
SCAN_BYTES = 1 << 19

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values; distinct values stay distinct."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _ODD)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


def byte_set(members: bytes) -> np.ndarray:
    """Lookup table that is true for the bytes in ``members``."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


_BLANK = byte_set(BLANKS)
#: All ASCII characters but letters and digits.
SIGNS = byte_set(bytes(c for c in range(128) if not chr(c).isalnum()))


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer text comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SCAN_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_POWERS = _Powers()


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span ``[start, end)`` of ``values``."""
    up, down = _POWERS.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


class Texts:
    """A few texts, their bytes end to end, and the words in them.

    ``offsets`` has one entry more than there are texts.  ``starts`` and
    ``ends`` are byte positions of the words, and ``word_offsets`` says which
    words belong to each text.
    """

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, lower: bool = True, separators: np.ndarray = _BLANK
    ) -> None:
        self.data, self.offsets = data, offsets
        self.n = len(offsets) - 1
        self._values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
        inside = ~separators[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = np.flatnonzero(offsets[1:] > offsets[:-1])
        head, tail = offsets[filled], offsets[filled + 1] - 1
        first[head], last[tail] = inside[head], inside[tail]
        self.inside = inside
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.word_offsets = np.searchsorted(self.starts, offsets)

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    def word_hashes(self) -> np.ndarray:
        return _span_hashes(self._values, self.starts, self.ends)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any byte spans, equal to a word's hash for equal bytes."""
        return _span_hashes(self._values, starts, ends)

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        total = np.zeros(len(marked) + 1, dtype=np.int64)
        np.cumsum(marked, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def text(self, i: int) -> str:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes().decode("utf-8", "replace")


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive hashes."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    weight = 1
    for k in range(size):
        weight = weight * 0xA0761D6478BD642F % (1 << 64)
        out += hashes[k : k + n] * np.uint64(weight)
    return mix(out)


def shingle_sets(texts: Texts, size: int = 5) -> list[np.ndarray]:
    """Sorted distinct shingles of ``size`` words, one array per text.

    A text with fewer words has its whole word sequence as one shingle, and a
    text without words has none.
    """
    hashes, bounds = texts.word_hashes(), texts.word_offsets
    runs = rolling(hashes, size)
    out = []
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - begin >= size:
            out.append(np.unique(runs[begin : end - size + 1]))
        elif end > begin:
            out.append(rolling(hashes[begin:end], end - begin))
        else:
            out.append(hashes[:0])
    return out


def repeated(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more within one owner, and which of them are not the first there."""
    own = mix(keys + mix(owners.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = True
    twice = again.copy()
    twice[order[:-1][same]] = True
    return twice, again


def scan(
    column: pa.Array | pa.ChunkedArray, lower: bool = True, separators: np.ndarray = _BLANK
) -> Iterator[tuple[int, int, Texts]]:
    """Scan a text column; yields ``(first row, row after the last, texts)``.

    Null texts are empty.  Slices hold at most :data:`SCAN_BYTES`, unless one
    text alone is longer, so memory follows the longest text and not the batch.
    """
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    base = 0
    for chunk in chunks:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        n = len(chunk)
        if not n:
            continue
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[chunk.offset : chunk.offset + n + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
        row = 0
        while row < n:
            stop = int(np.searchsorted(offsets, offsets[row] + SCAN_BYTES, side="right")) - 1
            stop = min(n, max(row + 1, stop))
            yield (
                base + row,
                base + stop,
                Texts(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], lower, separators),
            )
            row = stop
        base += n
    pa.default_memory_pool().release_unused()
