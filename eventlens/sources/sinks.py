"""Result sinks: labelled tables and main/side outputs split by status.

A result is written as Parquet under a folder the caller names.  Splitting
by ``status`` is one write with ``partitionBy``, so every output kind lands
in its own sub-folder (``status=matched``, ``status=timeout``, ...) from a
single pass over the result, and readers of one kind prune the others.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.sources.workspace import job_dir


def write_result(df: DataFrame, path: str, fmt: str = "parquet", label: str | None = None) -> None:
    """Write ``df`` to a new table at ``path``, adding a ``label`` column when given."""
    out = df.withColumn("label", F.lit(label)) if label is not None else df
    out.write.format(fmt).mode("errorifexists").save(path)


def written_report(report: DataFrame, job: str, source: str, label: str) -> DataFrame:
    """Write the reports of one run of ``job`` to a new labelled table and return them from there."""
    path = f"{job_dir(report.sparkSession, job, source)}/runs/{uuid.uuid4().hex}"
    write_result(report, path, label=label)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def route_by_status(df: DataFrame, path: str, column: str = "status") -> None:
    """Write ``df`` to a new table at ``path`` with one sub-folder per ``column`` value."""
    df.write.mode("errorifexists").partitionBy(column).parquet(path)


def read_routes(spark: SparkSession, path: str, schema, column: str = "status", *values: str) -> DataFrame:
    """Rows of a routed table, all of them or only those of the given ``values``.

    The columns come back in the order of ``schema``, also when the table was
    written from no rows and so holds no file.
    """
    df = spark.read.schema(schema).parquet(path)
    if values:
        df = df.filter(F.col(column).isin(*values))
    return df.select(*[f.name for f in schema.fields])


def routed(spark: SparkSession, df: DataFrame, job: str, source: str, column: str = "status") -> DataFrame:
    """Write ``df`` as main and side outputs of one run of ``job`` and return what was written.

    Each run writes a fresh table under the job's folder (see
    :mod:`eventlens.sources.workspace`), so earlier runs are never touched.
    """
    path = f"{job_dir(spark, job, source)}/runs/{uuid.uuid4().hex}"
    route_by_status(df, path, column)
    return read_routes(spark, path, df.schema, column)


#: Batches after which the latest values are written together.
SNAPSHOT_EVERY = 8


def upsert_latest(updates: DataFrame, table: str, batch_id: int, keys: Sequence[str]) -> None:
    """Store ``updates`` (one row per key) as the values of micro-batch ``batch_id`` in ``table``.

    Each batch writes only its own ``batch_id=<id>`` folder, so a batch replayed
    after a failure replaces exactly its own rows.  Every few batches the latest
    values of all keys are written to an ``upto=<id>`` folder, and reads start from
    the last of these.  So they take as many files after a thousand batches as
    after ten.  Batches are numbered from 0 without gaps.
    """
    schema = updates.schema
    versioned = updates.withColumn("_version", F.lit(int(batch_id)).cast("long"))
    versioned.write.mode("overwrite").parquet(f"{table}/batch_id={int(batch_id)}")
    if (batch_id + 1) % SNAPSHOT_EVERY == 0:
        latest = _latest(updates.sparkSession, table, schema, keys, batch_id, batch_id + 1 - SNAPSHOT_EVERY)
        latest.write.mode("overwrite").parquet(f"{table}/upto={int(batch_id)}")


def _latest(
    spark: SparkSession, table: str, schema: T.StructType, keys: Sequence[str], last: int, start: int
) -> DataFrame:
    """Latest values from the snapshot before batch ``start`` and the batches from there to ``last``."""
    paths = [f"{table}/batch_id={i}" for i in range(start, last + 1)] + [f"{table}/upto={start - 1}"] * (start > 0)
    full = T.StructType([*schema.fields, T.StructField("_version", T.LongType())])
    if not paths:
        return spark.createDataFrame([], full)
    versions = spark.read.schema(full).parquet(*paths)
    rest = F.struct("_version", *[c for c in schema.names if c not in keys])
    return versions.groupBy(*keys).agg(F.max_by(rest, "_version").alias("_row")).select(
        *[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in full.names]
    )


def read_latest(
    spark: SparkSession, table: str, schema: T.StructType, keys: Sequence[str], before_batch: int | None = None
) -> DataFrame:
    """The latest value per key in a table written by :func:`upsert_latest`.

    With ``before_batch``, only values of earlier batches count, which is what a
    batch builds its update from.  A table that doesn't exist yet is empty.
    """
    if before_batch is None:
        spark.createDataFrame([], "_version long").write.mode("ignore").parquet(f"{table}/batch_id=-1")
        versions = spark.read.schema("_version long").parquet(f"{table}/batch_id=*")
        before_batch = versions.agg(F.coalesce(F.max("_version") + 1, F.lit(0))).first()[0]
    start = before_batch // SNAPSHOT_EVERY * SNAPSHOT_EVERY
    return _latest(spark, table, schema, keys, before_batch - 1, start).select(*schema.names)
