"""Ingestion of the raw feeds: topic behaviour records and web server access lines.

Both ingestion jobs read their feed as a stream of table files, decode every
row once and write a single Parquet sink partitioned by ``status``: the typed
rows under ``status=valid`` and the quarantined input, with a reason, under
``status=invalid``.  The sink and checkpoint live in the job's folder under
the session's checkpoint folder (see :mod:`eventlens.sources.workspace`), so a
run that stops part way resumes without losing or repeating records, and the
typed table and its quarantine always cover the input exactly once between
them.  The ingestion and quarantine jobs share the sink; whichever runs first
does the work.

The other jobs here look at arrival order: records that arrive behind the
event-time watermark, and encoding rows back into topic records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.parsing import encode_behavior_line
from eventlens.functions.timeexpr import epoch_us, floor_to
from eventlens.operators.lateness import late_rows
from eventlens.sources.tables import read_table, read_table_stream, table_path
from eventlens.streaming.runner import appended_root, read_sink, run_to_sink

#: Topic the behaviour feed is published to.
BEHAVIOR_TOPIC = "hotitems"

BEHAVIOR_COLUMNS = ["partition", "offset", "user_id", "item_id", "category_id", "behavior", "ts"]


def _ingest(spark: SparkSession, folder: str, job: str, table: str, decode, stream: bool = False) -> DataFrame:
    """Run the ingestion stream of ``table`` to its sink and return the sink's rows.

    With ``stream`` the sink is returned as a stream of its committed files,
    for jobs that continue from the ingested table.
    """
    root = appended_root(spark, job, [table_path(folder, table)])
    decoded = decode(read_table_stream(spark, folder, table))
    run_to_sink(decoded, f"{root}/table", f"{root}/checkpoint", partition_by=["status"])
    if stream:
        return spark.readStream.schema(decoded.schema).parquet(f"{root}/table")
    return read_sink(spark, f"{root}/table", decoded.schema)


def behavior_topic_records(behavior: DataFrame, topic: str = BEHAVIOR_TOPIC) -> DataFrame:
    """Behaviour rows encoded as keyless topic records: ``key, value, topic``."""
    return behavior.select(
        F.lit(None).cast("binary").alias("key"), encode_behavior_line().alias("value"), F.lit(topic).alias("topic")
    )


def publish_to_topic(records: DataFrame, bootstrap_servers: str) -> None:
    """Write ``key, value, topic`` records to a Kafka cluster (needs the Kafka connector)."""
    records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()


def publish_behavior_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """User behaviour rows as the comma-separated records published to the topic.

    When the session names a Kafka cluster in ``spark.eventlens.kafka.servers``
    the records are also written there.
    """
    behavior = read_table(spark, folder, "user_behavior")
    records = behavior_topic_records(behavior)
    servers = spark.conf.get("spark.eventlens.kafka.servers", None)
    if servers:
        publish_to_topic(records, servers)
    return records.select("value", "topic")


#: Arrival-order blocks of the lateness scan: 10 s of producer time each.
ARRIVAL_BLOCK_US = 10_000_000


#: Lines per arrival-order block of the access log lateness scan.
LINES_PER_BLOCK = 1 << 17
