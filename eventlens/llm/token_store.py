"""Token files with compressed document boundaries.

A shard file holds the ids of its documents end to end, then two rising
sequences in Elias-Fano form: the documents' ids, and where each document
ends in the id array.  Elias-Fano keeps the low bits of every number as they
are and the high bits as gaps in unary, about 2 + log2(range / count) bits a
number, and finds the i-th number by selecting the i-th set bit.  A sample of
bit positions makes that selection a short scan.

Layout, all little-endian: ids of ``width`` bytes; for each sequence its low
bits, high bits and samples; a JSON footer; the footer's length in four bytes;
the magic ``ELTK``.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.llm import tokens
from eventlens.llm.scratch import file_system, new_folder, written

MAGIC = b"ELTK"
#: Every so many numbers, the position of their bit is kept.
SAMPLE = 256


def _packed(values: np.ndarray, bits: int) -> np.ndarray:
    """The low ``bits`` bits of each value, end to end."""
    places = np.arange(bits, dtype=np.uint64)
    return np.packbits(((values[:, None] >> places) & np.uint64(1)).astype(np.uint8), bitorder="little")


class EliasFano:
    """A rising sequence of integers; equal neighbours are allowed."""

    def __init__(self, base: int, n: int, bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray) -> None:
        self.base, self.n, self.bits, self.low, self.high, self.samples = base, n, bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode an int64 array that never falls."""
        n = len(values)
        base = int(values[0]) if n else 0
        rest = values.astype(np.uint64) - np.uint64(base % (1 << 64))
        bits = max(0, (int(rest[-1]) // n).bit_length() - 1) if n else 0
        ones = (rest >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        flags = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        flags[ones] = 1
        return cls(base, n, bits, _packed(rest, bits), np.packbits(flags, bitorder="little"), ones[::SAMPLE].astype("<i8"))

    def _low(self, i: np.ndarray) -> np.ndarray:
        out = np.zeros(len(i), dtype=np.uint64)
        for k in range(self.bits):
            at = i * self.bits + k
            out |= ((self.low[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(np.uint64) << np.uint64(k)
        return out

    def _value(self, i: np.ndarray, ones: np.ndarray) -> np.ndarray:
        rest = ((ones - i).astype(np.uint64) << np.uint64(self.bits)) | self._low(i)
        return (rest + np.uint64(self.base % (1 << 64))).view(np.int64)

    def select(self, i: int) -> int:
        """The ``i``-th number, from a scan between two sampled positions."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        sample = i // SAMPLE
        begin = int(self.samples[sample])
        end = int(self.samples[sample + 1]) if sample + 1 < len(self.samples) else 8 * len(self.high) - 1
        flags = np.unpackbits(self.high[begin >> 3 : (end >> 3) + 1], bitorder="little")[begin & 7 :]
        one = begin + int(np.flatnonzero(flags)[i - sample * SAMPLE])
        return int(self._value(np.array([i]), np.array([one]))[0])

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return self._value(np.arange(self.n), ones)

    def parts(self) -> list[bytes]:
        return [self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()]


class ShardFile:
    """Reads one shard file; only the footer and the boundaries are loaded at once."""

    def __init__(self, uri: str) -> None:
        files, path = file_system(uri)
        self.file = files.open_input_file(path)
        size = self.file.size()
        tail = self.file.read_at(8, size - 8)
        if tail[4:] != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        footer = int.from_bytes(tail[:4], "little")
        self.about = json.loads(self.file.read_at(footer, size - 8 - footer))
        self.doc_ids, self.ends = (self._sequence(**x) for x in self.about["sequences"])

    def _sequence(self, base: int, n: int, bits: int, at: int, sizes: list[int]) -> EliasFano:
        parts = []
        for size, kind in zip(sizes, ("u1", "u1", "<i8"), strict=True):
            parts.append(np.frombuffer(self.file.read_at(size, at), dtype=kind))
            at += size
        return EliasFano(base, n, bits, *parts)

    def span(self, begin: int, end: int) -> np.ndarray:
        """Ids from position ``begin`` to before ``end``."""
        width = self.about["width"]
        return np.frombuffer(self.file.read_at((end - begin) * width, begin * width), dtype=f"<u{width}").astype("<u4")

    def document(self, i: int) -> np.ndarray:
        """Ids of the ``i``-th document, found by selecting its two boundaries."""
        return self.span(self.ends.select(i - 1) if i else 0, self.ends.select(i))


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, folder: str, width: int = 4) -> DataFrame:
    """Write the ids of all texts, each followed by ``end_id``, in rising ``doc_id`` order.

    ``folder`` is on storage that all executors reach.  ``width`` is 2 where
    every id is below 65536, else 4.  Every attempt of a task writes a file of
    its own name, and the returned table lists those that count: ``shard`` (in
    order), ``file``, ``n_docs`` and ``n_ids``.

    A null text is empty.  Null ``doc_id`` values come first; the files hold
    them as the smallest 64-bit integer.  Repeated rows are written each, other
    columns are ignored, and an empty table gives no files.
    """
    ordered = (
        documents.select(
            F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
            F.col("text").cast("string").alias("text"),
        )
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        files, root = file_system(folder)
        name = f"ids-{shard:06d}-{uuid.uuid4().hex}.bin"
        doc_ids, ends, out = [], [np.zeros(1, dtype=np.int64)], None
        for batch in batches:
            doc_ids.append(batch.column("doc_id").to_numpy())
            for begin, end, ids, bounds in tokens.encode_column(batch.column("text"), tokenizer):
                if out is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(f"{root}/{name}")
                out.write(np.insert(ids, bounds[1:], end_id).astype(f"<u{width}").tobytes())
                ends.append(ends[-1][-1] + bounds[1:] + np.arange(1, end - begin + 1))
        if out is None:
            return
        ends = np.concatenate(ends[1:])
        at, described = int(ends[-1]) * width, []
        for values in (np.concatenate(doc_ids), ends):
            coded = EliasFano.of(values)
            parts = coded.parts()
            described.append(
                {"base": coded.base, "n": coded.n, "bits": coded.bits, "at": at, "sizes": [len(p) for p in parts]}
            )
            out.write(b"".join(parts))
            at += sum(map(len, parts))
        footer = json.dumps({"width": width, "end_id": end_id, "sequences": described}).encode()
        out.write(footer + len(footer).to_bytes(4, "little") + MAGIC)
        out.close()
        yield pa.RecordBatch.from_pydict(
            {"shard": [shard], "file": [f"{folder}/{name}"], "n_docs": [len(ends)], "n_ids": [int(ends[-1])]}
        )

    return written(ordered.mapInArrow(write, "shard long, file string, n_docs long, n_ids long"), "token_files")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the ``files`` that :func:`write_token_files` lists.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` of its ids as unsigned 32-bit little-endian integers.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("first", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = ShardFile(row["file"])
                doc_ids, ends = shard.doc_ids.values(), shard.ends.values()
                starts = np.concatenate([[0], ends[:-1]])
                for i in range(0, len(ends), 2048):
                    a, b = starts[i : i + 2048], ends[i : i + 2048]
                    checks = []
                    raw, origin = b"", 0
                    for s, e in zip(a.tolist(), b.tolist(), strict=True):
                        if 4 * (e - origin) > len(raw):  # read on from this document, a few million bytes at a time
                            stop = max(e, int(b[np.searchsorted(b, s + (1 << 20), side="right") - 1]))
                            raw, origin = shard.span(s, stop).tobytes(), s
                        checks.append(zlib.crc32(memoryview(raw)[4 * (s - origin) : 4 * (e - origin)]))
                    own = doc_ids[i : i + 2048]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(own, mask=own == np.iinfo(np.int64).min),
                            pa.array(a + row["first"]),
                            pa.array(b - a),
                            pa.array(checks, type=pa.int64()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    return (
        placed.select("file", "first")
        .repartition(max(1, files.count()))  # the rows are few and small, the files behind them aren't
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )


def token_folder(documents: DataFrame) -> str:
    """A new folder for token files on the session's shared storage."""
    return new_folder(documents.sparkSession, "ids")
