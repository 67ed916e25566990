"""Labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, chosen: Column, most: int) -> DataFrame:
    """Texts and their labels for at most ``most`` of the ``labels`` rows that ``chosen`` accepts.

    The rows are picked by a hash of their id, so the choice is random and the
    same in every run.  Only the picked ids, whose number is bounded, are sent
    to the executors.  Equal texts count once.
    """
    picked = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & chosen)
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(most)
    )
    return (
        documents.where("text is not null")
        .select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")
        .select("text", "label")
        .dropDuplicates(["text"])
    )
