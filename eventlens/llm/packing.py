"""Pack tokenized examples into training sequences of a fixed length.

Every example uses up three things of a sequence: tokens, one segment, and
loss-bearing tokens (those of the answer, not of its prompt).  Sequences are
filled by the dot-product heuristic of vector bin packing: of the waiting
examples that fit, the one whose demand points most the way of what is still
free goes in next.  When none fits, the largest waiting example is cut so that
its head fills the gap.

Each task packs the rows it reads, with a bounded number waiting, so nothing
is shuffled and every task leaves at most a few sequences that are not full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import tokens


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold, and how small a gap is padded instead of filled by a cut."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048
    smallest_cut: int = 8
    #: Examples that wait in a task for a sequence they suit.
    waiting: int = 1024


class _Packer:
    """Waiting examples as rows of numpy arrays; ``place`` fills one sequence."""

    def __init__(self, limits: Limits) -> None:
        self.limits = limits
        room = limits.waiting + 1
        self.capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.float64)
        self.demand = np.zeros((room, 3))
        self.payload: list[tuple] = [()] * room
        self.n = 0

    def add(self, doc_id, start: int, ids: np.ndarray, prompt: int, doc_tokens: int) -> None:
        """``prompt``: how many of the example's ids, counted from its first, bear no loss."""
        loss = len(ids) - min(len(ids), max(0, prompt - start))
        self.demand[self.n] = len(ids), 1, loss
        self.payload[self.n] = (doc_id, start, ids, prompt, doc_tokens)
        self.n += 1

    def _take(self, i: int) -> tuple:
        item = self.payload[i]
        self.n -= 1
        self.demand[i], self.payload[i] = self.demand[self.n], self.payload[self.n]
        self.payload[self.n] = ()
        return item

    def _head(self, i: int, free: np.ndarray) -> int:
        """How many of example ``i``'s first ids fit into what is free."""
        _, start, ids, prompt, _ = self.payload[i]
        return int(min(len(ids), free[0], max(0, prompt - start) + free[2]))

    def place(self) -> list[tuple]:
        """Pieces of the next sequence."""
        free, out = self.capacity.copy(), []
        while self.n and free[0] > 0 and free[1] > 0:
            demand = self.demand[: self.n]
            fits = (demand <= free).all(axis=1)
            if fits.any():
                value = demand @ (free / self.capacity**2)
                value[~fits] = -1
                best = int(np.argmax(value))
                free -= demand[best]
                out.append(self._take(best))
                continue
            longest = int(np.argmax(demand[:, 0]))
            head = self._head(longest, free)
            if head < self.limits.smallest_cut:
                if not out:
                    raise ValueError("no example fits into an empty sequence under these limits")
                break
            doc_id, start, ids, prompt, doc_tokens = self._take(longest)
            out.append((doc_id, start, ids[:head], prompt, doc_tokens))
            self.add(doc_id, start + head, ids[head:], prompt, doc_tokens)
            break
        return out


_PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("loss_tokens", pa.int64()),
        ("token_ids", pa.binary()),
    ]
)


def pack_examples(
    examples: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: Limits = Limits(),
    prompt_column: str | None = None,
) -> DataFrame:
    """Pack the ``text`` of ``examples`` into sequences within ``limits``.

    Each example's ids are those of its prompt, if ``prompt_column`` names one,
    then of its text, then ``end_id``.  Returns one row per piece: ``doc_id``,
    ``start`` (ids of the example before it), ``length``, ``doc_tokens`` (ids
    of the whole example), ``sequence_id``, ``offset`` (position in the
    sequence), ``loss_tokens`` and ``token_ids`` (unsigned 32-bit little-endian).

    Null and empty texts are an example of just ``end_id``.  A null ``doc_id``
    stays null, repeated rows are packed each, other columns are ignored, and
    an empty table gives no rows.
    """
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")]
    if prompt_column:
        columns.append(F.col(prompt_column).cast("string").alias("prompt"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(limits)
        sequence = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []

        def emit(most: int) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, rows
            while packer.n > most:
                offset = 0
                for doc_id, start, ids, prompt, doc_tokens in packer.place():
                    loss = len(ids) - min(len(ids), max(0, prompt - start))
                    rows.append((doc_id, start, len(ids), doc_tokens, sequence, offset, loss, ids.tobytes()))
                    offset += len(ids)
                sequence += 1
                if len(rows) >= 4096:
                    yield _batch(rows)
                    rows = []

        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            prompts = _prompts(batch, tokenizer) if prompt_column else None
            for begin, end, ids, bounds in tokens.encode_column(batch.column("text"), tokenizer):
                for i in range(begin, end):
                    own = np.append(ids[bounds[i - begin] : bounds[i - begin + 1]], np.uint32(end_id)).astype("<u4")
                    before = prompts[i] if prompts else own[:0]
                    own = np.concatenate([before, own])
                    whole, position = len(own), 0
                    while whole - position > limits.tokens:  # a long example gives full-length pieces first
                        packer.add(doc_ids[i], position, own[position : position + limits.tokens], len(before), whole)
                        position += limits.tokens
                        yield from emit(limits.waiting - 1)
                    packer.add(doc_ids[i], position, own[position:], len(before), whole)
                    yield from emit(limits.waiting - 1)
        yield from emit(0)
        if rows:
            yield _batch(rows)

    return examples.select(*columns).mapInArrow(
        pack,
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
        " loss_tokens long, token_ids binary",
    )


def _prompts(batch: pa.RecordBatch, tokenizer: str) -> list[np.ndarray]:
    out = []
    for begin, end, ids, bounds in tokens.encode_column(batch.column("prompt"), tokenizer):
        out += [ids[bounds[i] : bounds[i + 1]].astype("<u4") for i in range(end - begin)]
    return out


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=f.type) for c, f in zip(columns, _PIECES, strict=True)], schema=_PIECES
    )
