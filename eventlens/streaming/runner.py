"""Running a stream over the data available now, with exactly-once output.

Streams run with the ``availableNow`` trigger.  Their checkpoint and the commit
log of the file sink, or the number of the micro-batch, make the output exactly
once: a run that stops part way resumes after its last committed micro-batch,
and a micro-batch that is replayed replaces its own output.

A replay of finite input ends with all results settled.  Jobs whose input keeps
growing set the session option ``spark.eventlens.stream.finalFlush`` to
``false``; results that later events may still change then wait for a later run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlens.sources.workspace import job_dir

#: Session option that tells whether a replay settles results that later input could change (default on).
FINAL_FLUSH_OPTION = "spark.eventlens.stream.finalFlush"

_FILES = "path string, modificationTime timestamp, length long"


def final_flush_enabled(spark: SparkSession) -> bool:
    """Whether all results are settled at the end of a run (see :data:`FINAL_FLUSH_OPTION`)."""
    return str(spark.conf.get(FINAL_FLUSH_OPTION, "true")).lower() != "false"


def input_files(spark: SparkSession, inputs: Sequence[str]) -> DataFrame:
    """Location, time of change and size of every file of the tables ``inputs``; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(inputs))
    return files.select("path", "modificationTime", "length")


def appended_root(spark: SparkSession, job: str, inputs: Sequence[str]) -> str:
    """Folder of a job over tables to which files may be added in any order.

    The folder keeps a list of the files it has covered.  While they are all
    still there as they were, later runs go on in it and read new files only.
    Once one was replaced or removed, a new folder is begun.
    """
    now = input_files(spark, inputs)
    version = 0
    while True:
        root = job_dir(spark, job, ",".join([*inputs, str(version)]))
        listing = f"{root}/files"
        spark.createDataFrame([], _FILES).write.mode("ignore").parquet(listing)
        seen = spark.read.schema(_FILES).parquet(listing)
        if seen.join(now, seen.columns, "left_anti").isEmpty():
            now.join(seen, seen.columns, "left_anti").write.mode("append").parquet(listing)
            return root
        version += 1


def run_to_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    name: str | None = None,
) -> None:
    """Run streaming ``df`` over all input available now into a Parquet sink at ``path``."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``stream`` over all input available now, calling ``handler(batch, batch_id)``.

    ``handler`` must be idempotent per ``batch_id``: a micro-batch replayed
    after a failure is handed over again with the same id.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``table`` under ``batch_id=<id>``, replacing an earlier attempt.

    A micro-batch replayed after a failure overwrites only its own folder,
    so the table holds each batch's rows exactly once.
    """
    df.write.mode("overwrite").parquet(f"{table}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows :func:`write_batch` wrote to ``table``, with their ``batch_id``."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(table)


def read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The committed rows of a sink folder (empty with ``schema`` before any commit)."""
    return spark.read.schema(schema).parquet(path)
