"""Turn raw documents into packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, folder)`` that returns a table.
Every table is written to shared storage and read again before the next stage,
so that a stage that fails can be repeated alone.  All stages but the last keep
the columns of the documents.  Run it with::

    sequences = corpus_pipeline.run(spark, folder)

where ``folder`` holds the tables ``documents`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import decontamination, near_duplicates, packing, personal_data, quality_rules, queries, scratch, tokens
from eventlens.sources.tables import read_table

#: Copies at 80 % similarity or more; these bands miss such a pair with a probability below one in a million.
NEAR_COPIES = near_duplicates.Similarity(percent=80, bands=60, rows=7)


def drop_bad_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.passing_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return near_duplicates.distinct_documents(docs, NEAR_COPIES)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return decontamination.clean_documents(docs, read_table(spark, folder, "benchmark", ["item_id", "text"]))


def sanitise_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with labels in the place of personal data and ``n_chars`` as it then is."""
    clean = personal_data.sanitised_documents(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents, with their ids, packed into training sequences."""
    return packing.pack_examples(docs, tokens.tokenizer_path(queries.PACKING_TOKENIZER), queries.PACKING_END_ID)


STAGES = [
    ("quality rules", drop_bad_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", sanitise_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = scratch.written(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
