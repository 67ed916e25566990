"""Raw feeds: text files of lines and topic records.

Both readers return one ``value`` column (a line, or a record's value as
text), in batch or streaming form; the decoders in
:mod:`eventlens.operators.ingest` turn that into typed rows.  Topic reads need
Spark's Kafka connector on the class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Text files at ``path`` as one row per line: ``value``.

    As a stream, files added to the folder are read as they appear; Spark
    splits large files into blocks, so a big file is read by many tasks.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.text(path)


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    offsets: str = "latest",
    streaming: bool = True,
) -> DataFrame:
    """Records of a Kafka ``topic``: ``partition, offset, timestamp, value`` with ``value`` as text.

    ``offsets`` is where a new stream starts (``latest`` or ``earliest``); a
    stream restarted from its checkpoint carries on from its committed
    offsets.  Each topic partition is read by its own task.
    """
    if streaming:
        reader = spark.readStream.format("kafka").option("startingOffsets", offsets)
    else:
        reader = spark.read.format("kafka").option("startingOffsets", offsets)
    records = reader.option("kafka.bootstrap.servers", servers).option("subscribe", topic).load()
    return records.select("partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))
