"""Token ids of whole texts from a tokenizer file, with a cache of word pieces.

A natural text repeats its words, so each task encodes a word once and looks
it up by its 64-bit hash afterwards.  Texts are cut where a blank follows a
non-blank and where ``.``, ``,`` or ``!`` follows a letter or digit.  Both are
boundaries for tokenizers whose split pattern lets blanks only begin a piece,
so the ids are the same as those of the whole text.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from eventlens.llm import words

#: Slots of the cache, and ids it holds before it starts again; about 70 MB.
CACHE_SLOTS = 1 << 21
CACHE_IDS = 1 << 23

_LINE_BLANK = words.byte_set(b" \n")
_STOP = words.byte_set(b".,!")
_ALNUM = words.byte_set(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_CONTROL_SPACE = words.byte_set(b"\x09\x0b\x0c\x0d\x1c\x1d\x1e\x1f")
#: UTF-8 of the white space outside ASCII.
_WIDE_SPACE = [
    chr(c).encode()
    for c in (0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200C), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF)
]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _odd_spaces(data: np.ndarray) -> np.ndarray:
    """Positions of white space other than blank and newline, which a longer run of it may hold together."""
    found = [np.flatnonzero(_CONTROL_SPACE[data])]
    for lead in {c[0] for c in _WIDE_SPACE}:
        at = np.flatnonzero(data == lead)
        if len(at):
            found += [at[[data[i : i + 3].tobytes().startswith(tuple(_WIDE_SPACE)) for i in at]]]
    return np.concatenate(found)


class Encoder:
    """Encodes slices of text columns with one tokenizer; keep one per Python worker."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        # How the tokenizer hands a blank and a capital letter to its model, e.g. "ĠAb" or "ab".
        probe = self.tokenizer.normalizer.normalize_str(" Ab") if self.tokenizer.normalizer else " Ab"
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(probe)
        self._blank = pieces[0][0][:-2] if len(pieces) == 1 and pieces[0][0][-2:].lower() == "ab" else None
        self._lower = pieces[0][0].endswith("ab")
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(CACHE_SLOTS, dtype=np.uint64)
        self._at = np.zeros(CACHE_SLOTS, dtype=np.int32)
        self._len = np.zeros(CACHE_SLOTS, dtype=np.int32)
        self._ids = np.zeros(1 << 16, dtype=np.uint32)
        self._used = 0

    def encode_one(self, text: str) -> list[int]:
        """Ids of one text; special tokens in it are read as ordinary text."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _piece(self, piece: bytes) -> list[int]:
        word = piece.decode("utf-8", "replace")
        bare = word[1:] if word[0] == " " else word
        if self._blank is not None and bare.isascii() and bare.isalpha():
            bare = bare.lower() if self._lower else bare
            return [t.id for t in self.tokenizer.model.tokenize(self._blank + bare if word[0] == " " else bare)]
        return self.encode_one(word)

    def _store(self, ids: list[int]) -> None:
        end = self._used + len(ids)
        if end > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros(max(end, len(self._ids)), dtype=np.uint32)])
        self._ids[self._used : end] = ids
        self._used = end

    def encode(self, texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the position where each text's ids begin."""
        data, offsets = texts.data, texts.offsets
        if self._used > CACHE_IDS:
            self._clear()
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[texts.ends] = cut[offsets] = True
        stops = np.flatnonzero(_STOP[data[1:]] & _ALNUM[data[:-1]]) + 1
        cut[stops] = True
        cuts = np.flatnonzero(cut)
        starts, ends = cuts[:-1], cuts[1:]
        keys = texts.hashes(starts, ends)
        slots = (keys & np.uint64(CACHE_SLOTS - 1)).astype(np.int64)
        at, size = self._at[slots], self._len[slots]
        missed = np.flatnonzero(self._keys[slots] != keys)
        if len(missed):
            _, first, which = np.unique(keys[missed], return_index=True, return_inverse=True)
            first = missed[first]
            raw, bounds, new = data.tobytes(), [self._used], []
            for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True):
                ids = self._piece(raw[a:b])
                new += ids
                bounds.append(bounds[-1] + len(ids))
            self._store(new)
            new_at, new_len = np.array(bounds[:-1], dtype=np.int32), np.diff(bounds).astype(np.int32)
            at[missed], size[missed] = new_at[which], new_len[which]
            slots = slots[first]
            self._keys[slots], self._at[slots], self._len[slots] = keys[first], new_at, new_len
        total = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        ids = self._ids[np.repeat(at - total[:-1], size) + np.arange(total[-1])]
        bounds = total[np.searchsorted(cuts, offsets)]
        odd = np.unique(np.searchsorted(offsets, _odd_spaces(data), side="right") - 1)
        return self._whole(texts, odd, ids, bounds) if len(odd) else (ids, bounds)

    def _whole(
        self, texts: words.Texts, rows: np.ndarray, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts in ``rows`` uncut and put their ids in place."""
        parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        for i in rows.tolist():
            parts[i] = np.array(self.encode_one(texts.text(i)), dtype=np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of tokenizer file ``path``, one per Python worker."""
    return Encoder(path)


def encode_column(column: pa.Array | pa.ChunkedArray, path: str) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Encode a text column slice by slice; yields ``(first row, row after the last, ids, bounds)``."""
    own = encoder(path)
    for begin, end, texts in words.scan(column, lower=False, separators=_LINE_BLANK):
        yield begin, end, *own.encode(texts)
