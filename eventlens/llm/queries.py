"""Named jobs over a folder's ``documents`` or ``embeddings`` table, one per operator.

Each is a function of ``(spark, folder)``.  It applies its operator to every
row and whole text with production settings and derives digests of the output
(checksums and counts), so that a run can be compared with another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (
    decontamination,
    near_duplicates,
    nearest,
    packing,
    quality_model,
    quality_rules,
    ranked_search,
    sharding,
    token_store,
    tokens,
    toxicity,
    training,
)
from eventlens.llm import personal_data as pii
from eventlens.sources.tables import read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 0


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    pieces = packing.pack_examples(
        read_table(spark, folder, "documents", ["doc_id", "text"]),
        tokens.tokenizer_path(PACKING_TOKENIZER),
        PACKING_END_ID,
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies, and whether it is the one to keep."""
    groups = near_duplicates.near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether it passes the quality rules."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    judged = quality_rules.judge_documents(documents, quality_rules.order_rules(documents))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~failed & F.col("rejected_by").isNull()).alias("kept"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents", ["doc_id", "text"]), shards=24)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back from them."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    files = token_store.write_token_files(
        documents, tokens.tokenizer_path(STORE_TOKENIZER), STORE_END_ID, token_store.token_folder(documents), width=2
    )
    return token_store.read_token_files(files)


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a ``benchmark`` item, with the item and the place."""
    return decontamination.benchmark_passages(
        read_table(spark, folder, "documents", ["doc_id", "text"]),
        read_table(spark, folder, "benchmark", ["item_id", "text"]),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts by kind, and the places found by form and in all."""
    found = pii.find_personal_data(read_table(spark, folder, "documents", ["doc_id", "text"]))
    kinds = F.col("spans.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind.name}")
        for k, kind in enumerate(pii.KINDS)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(pii.listed(F.col("spans")), 256).alias("base_sha256"),
        pii.listed(F.col("all_spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; a quarter of the labels is held out of the training."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    held_out = training.fold(F.col("doc_id"), 4) == 2
    examples = training.labelled_texts(
        documents, read_table(spark, folder, "labels"), "quality", ~held_out, quality_model.Fit().most_rows
    )
    scores = quality_model.score_quality(documents, quality_model.fit_quality(examples))
    return _predicted(scores, held_out)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; a third of the labels is held out of the training."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    held_out = training.fold(F.col("doc_id"), 3) == 1
    examples = training.labelled_texts(
        documents, read_table(spark, folder, "labels"), "toxic", ~held_out, toxicity.Fit().most_rows
    )
    channel = toxicity.Channel(toxicity.character_counts(documents))
    scores = toxicity.score_toxicity(documents, channel, toxicity.fit_lexicon(examples, channel))
    return _predicted(scores, held_out)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each ``benchmark`` item best by its words."""
    return ranked_search.search_documents(
        read_table(spark, folder, "documents", ["doc_id", "text"]),
        read_table(spark, folder, "benchmark", ["item_id", "text"]),
        k=20,
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest other vectors of every fiftieth embedding, searched among all."""
    embeddings = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return nearest.nearest_vectors(embeddings, F.col("vec_id") % 50 == 0, k=5)


def _predicted(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
