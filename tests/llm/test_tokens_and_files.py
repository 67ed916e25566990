"""Token ids, packed sequences, token files, flat files and shards."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm import packing, scratch, sharding, token_counts, token_store, tokens

WORDS = tokens.tokenizer_path("word_bpe_49k.json")
BYTES = tokens.tokenizer_path("byte_bpe_50k.json")


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_cached_ids_equal_those_of_the_whole_text(path):
    texts = ["", " ", "\n\n a  b\n", "Don't stop, I'm here.", "a\t b", "x  y", "1.5 é. !!", "<|endoftext|> z", "ΑΣ Σ"]
    found = [
        ids[a:b].tolist()
        for _, _, ids, bounds in tokens.encode_column(pa.array(texts), path)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True)
    ]
    assert found == [tokens.encoder(path).encode_one(text) for text in texts]


def test_packing_loses_no_id_and_keeps_the_limits(odd_documents, odd_rows):
    limits = packing.Limits(tokens=128, segments=3, loss_tokens=100)
    rows = packing.pack_examples(odd_documents, WORDS, 1, limits).toPandas()
    whole = sorted(tokens.encoder(WORDS).encode_one(text or "") + [1] for _, text, _ in odd_rows)
    assert rows["length"].sum() == sum(map(len, whole))
    for _, sequence in rows.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 128 and len(sequence) <= 3 and sequence["loss_tokens"].sum() <= 100
    own = rows[rows.doc_id == 4].sort_values("start")
    assert np.frombuffer(b"".join(own.token_ids), "<u4").tolist() == tokens.encoder(WORDS).encode_one(odd_rows[3][1]) + [1]


def test_prompt_ids_bear_no_loss(spark):
    rows = spark.createDataFrame([(1, "yes it is", "is it so")], "doc_id long, text string, prompt string")
    piece = packing.pack_examples(rows, WORDS, 1, prompt_column="prompt").first()
    assert (piece.length, piece.loss_tokens) == (7, 4)


def test_elias_fano_round_trip():
    random = np.random.default_rng(1)
    for values in ([], [7], [0, 0, 0], [-(2**63), -5, 0, 2**62], np.sort(random.integers(-(2**62), 2**62, 3000))):
        values = np.array(values, dtype=np.int64)
        coded = token_store.EliasFano.of(values)
        assert coded.values().tolist() == values.tolist()
        assert [coded.select(i) for i in range(0, len(values), 7)] == values[::7].tolist()


def test_token_files_return_every_document(odd_documents, odd_rows):
    folder = token_store.token_folder(odd_documents)
    files = token_store.write_token_files(odd_documents, BYTES, 0, folder, width=2)
    found = [tuple(row) for row in token_store.read_token_files(files).collect()]
    start, expected = 0, []
    for doc_id, text, _ in sorted(odd_rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        ids = np.array(tokens.encoder(BYTES).encode_one(text or "") + [0], dtype="<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(found, key=lambda row: row[1]) == expected
    first = token_store.ShardFile(files.orderBy("shard").first().file)
    assert len(first.document(0)) == expected[0][2]


def test_flat_files_are_counted_across_blocks(spark, tmp_path):
    random, expected = np.random.default_rng(1), []
    for k, (n, share) in enumerate(((0, 0), (1, 1), (1, 0), (5000, 0.01), (701, 0.5), (999, 0))):
        ids = random.integers(1, 9, n).astype("<u2")
        ids[random.random(n) < share] = 0
        ids.tofile(tmp_path / f"{k}.bin")
        ends = np.flatnonzero(ids == 0).tolist()
        starts = [0, *(end + 1 for end in ends)]
        expected += [(f"{k}.bin", i, a, b - a, True) for i, (a, b) in enumerate(zip(starts, ends, strict=False))]
        expected += [(f"{k}.bin", len(ends), starts[-1], n - starts[-1], False)] if starts[-1] < n else []
    counted = token_counts.count_tokens(token_counts.flat_files(spark, str(tmp_path)), 0, width=2, block_ids=100)
    assert sorted((r.path.split("/")[-1], *r[1:]) for r in counted.collect()) == expected


def test_shards_are_even_and_keep_equal_texts_together(spark, odd_documents):
    rows = [(i, f"text {i % 300} " + "x" * (i % 300)) for i in range(3000)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=5).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    assert placed.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard")["slot"])
    assert sharding.assign_shards(odd_documents, shards=3).count() == odd_documents.count()


def test_empty_tables_give_no_rows(no_documents):
    assert packing.pack_examples(no_documents, WORDS, 1).count() == 0
    assert sharding.assign_shards(no_documents).count() == 0
    files = token_store.write_token_files(no_documents, BYTES, 0, scratch.new_folder(no_documents.sparkSession, "none"))
    assert token_store.read_token_files(files).count() == 0
    assert token_counts.count_tokens(files.selectExpr("file as path", "n_ids as length"), 0).count() == 0
