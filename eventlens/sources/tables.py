"""Readers for the event tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Readers select only the columns a job needs so that Spark prunes the scan,
and leave filters to the caller so that Catalyst pushes them into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Schemas of the event tables, as the jobs expect them.
SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("item_id", T.LongType()),
            T.StructField("category_id", T.IntegerType()),
            T.StructField("behavior", T.StringType()),
            T.StructField("ts", T.TimestampType()),
        ]
    ),
    "behavior_records": T.StructType(
        [
            T.StructField("key", T.BinaryType()),
            T.StructField("value", T.BinaryType()),
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("timestampType", T.IntegerType()),
        ]
    ),
    "access_lines": T.StructType([T.StructField("value", T.StringType())]),
    "marketing_events": T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("behavior", T.StringType()),
            T.StructField("channel", T.StringType()),
            T.StructField("ts", T.TimestampType()),
        ]
    ),
    "login_events": T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("ip", T.StringType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("ts", T.TimestampType()),
        ]
    ),
    "order_events": T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("ts", T.TimestampType()),
        ]
    ),
    "pay_events": T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("pay_channel", T.StringType()),
            T.StructField("ts", T.TimestampType()),
        ]
    ),
    "behavior_deliveries": T.StructType(
        [
            T.StructField("delivered_at", T.TimestampType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("item_id", T.LongType()),
            T.StructField("category_id", T.IntegerType()),
            T.StructField("behavior", T.StringType()),
            T.StructField("ts", T.TimestampType()),
        ]
    ),
    "access_deliveries": T.StructType(
        [T.StructField("delivered_at", T.TimestampType()), T.StructField("value", T.StringType())]
    ),
    "text_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("arrived_at", T.TimestampType()),
            T.StructField("value", T.StringType()),
        ]
    ),
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read table ``name`` from ``folder`` as a batch DataFrame.

    ``columns`` narrows the read schema; Spark then decodes only those
    Parquet columns.
    """
    df = spark.read.parquet(table_path(folder, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: Sequence[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` from ``folder`` as a stream of appended files.

    ``max_files_per_trigger`` (or the session setting
    ``spark.eventlens.maxFilesPerTrigger``) caps the files per micro-batch, at
    1000 if neither is given.  No job's result depends on it.
    """
    per_batch = max_files_per_trigger or spark.conf.get("spark.eventlens.maxFilesPerTrigger", "1000")
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", per_batch)
    # As a pattern, the name fits a folder of Parquet files as well as a single file.
    df = reader.parquet(table_path(folder, name).removesuffix(".parquet") + "[.]parquet")
    if columns is not None:
        df = df.select(*columns)
    return df


def event_view(df: DataFrame, name: str, columns: dict[str, str], time_col: str) -> str:
    """Register ``df`` as temporary view ``name`` for SQL over events.

    ``columns`` maps each output name to an input column; the column named
    ``time_col`` is cast to a timestamp so that SQL ``window()`` groups on it.
    Returns the view name.
    """
    from pyspark.sql import functions as F

    cols = [
        (F.col(src).cast("timestamp") if out == time_col else F.col(src)).alias(out) for out, src in columns.items()
    ]
    df.select(*cols).createOrReplaceTempView(name)
    return name
