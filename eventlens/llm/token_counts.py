"""Count the tokens of documents in flat token files that have no index.

A flat file is nothing but ids, with an end-of-document id after each
document.  Files are cut into blocks of equal length that tasks search for the
end id, whole arrays at once.  Documents don't keep to blocks: a running
maximum over the blocks of a file hands each one the last end before it, and a
running sum the number of documents before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.llm.scratch import file_system, written


def flat_files(spark, folder: str, pattern: str = "*.bin") -> DataFrame:
    """``path`` and ``length`` in bytes of the files in ``folder``; their content isn't read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select("path", "length")


def count_tokens(files: DataFrame, end_id: int, width: int = 2, block_ids: int = 4_000_000) -> DataFrame:
    """One row per document of ``files``, a table of ``path`` and ``length``.

    Returns ``path``, ``document`` (from 0 in its file), ``start`` (ids before
    it), ``n_tokens`` without the end id, and ``ended``, which is false for ids
    after the last end id of a file.  ``width`` is the bytes of an id.

    Empty files and rows without a path have no documents, two end ids in a row
    have an empty one between them, and a file listed twice is counted once.
    Bytes after the last whole id are ignored.
    """
    whole = files.where("path is not null").select("path", F.floor(F.col("length") / width).alias("n_ids")).distinct()
    last_block = F.floor((F.col("n_ids") - 1) / block_ids)
    blocks = whole.where("n_ids > 0").select("path", "n_ids", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                storage, path = file_system(row["path"])
                begin = row["block"] * block_ids
                size = min(block_ids, row["n_ids"] - begin)
                with storage.open_input_file(path) as file:
                    ids = np.frombuffer(file.read_at(size * width, begin * width), dtype=f"<u{width}")
                ends = np.flatnonzero(ids == end_id) + begin
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x]) for x in (row["path"], row["n_ids"], row["block"])]
                    + [pa.array([ends], type=pa.list_(pa.int64()))],
                    names=["path", "n_ids", "block", "ends"],
                )

    found = written(
        blocks.repartition(-(-max(1, blocks.count()) // 4))  # the rows are small, the blocks behind them are not
        .mapInArrow(search, "path string, n_ids long, block long, ends array<long>")
        .withColumns({"n_ends": F.size("ends"), "last_end": F.element_at("ends", F.when(F.size("ends") > 0, -1))}),
        "document_ends",
    )
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # The scan runs over one small row per block; the ends themselves stay where they are.
    carried = found.select(
        "path",
        "block",
        F.coalesce(F.max("last_end").over(before) + 1, F.lit(0)).alias("carried"),
        F.coalesce(F.sum("n_ends").over(before), F.lit(0)).alias("documents"),
    )
    ended = (
        found.join(carried, ["path", "block"])
        .select(
            "path",
            "documents",
            F.explode(
                F.arrays_zip(
                    F.sequence(F.lit(0), F.size("ends") - 1).alias("place"),
                    F.concat(F.array("carried"), F.transform("ends", lambda end: end + 1)).alias("start"),
                    F.col("ends").alias("end"),
                )
            ).alias("own"),
        )
        .where("own.end is not null")
        .select(
            "path",
            (F.col("documents") + F.col("own.place")).alias("document"),
            F.col("own.start").alias("start"),
            (F.col("own.end") - F.col("own.start")).alias("n_tokens"),
            F.lit(True).alias("ended"),
        )
    )
    rest = (
        found.groupBy("path")
        .agg(F.sum("n_ends").alias("document"), F.coalesce(F.max("last_end") + 1, F.lit(0)).alias("start"), F.max("n_ids").alias("n_ids"))
        .where("start < n_ids")
        .select("path", "document", "start", (F.col("n_ids") - F.col("start")).alias("n_tokens"), F.lit(False).alias("ended"))
    )
    return ended.union(rest)
