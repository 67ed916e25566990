"""App promotion counts over short sliding windows, and where installations come from.

All jobs read ``marketing_events`` (``user_id, behavior, channel, ts``).  The
counts leave out rows whose behaviour is exactly ``UNINSTALL`` (null and other
spellings stay) and are made per five-second window sliding every second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timeexpr import utc_date
from eventlens.operators.behavior import drop_behavior
from eventlens.operators.sequences import with_latest
from eventlens.operators.windows import pane_counts, sliding_count
from eventlens.sources.tables import read_table, read_table_stream, table_path
from eventlens.streaming.incremental import Nearby, followed, kept_rows
from eventlens.streaming.runner import appended_root

WINDOW = "5 seconds"
SLIDE = "1 second"
#: How long a window waits for late events where the input keeps growing.
STREAM_DISORDER = "10 seconds"


def promotion_events(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Marketing events other than uninstalls, with ``columns`` and ``ts``."""
    wanted = list(dict.fromkeys([*columns, "behavior", "ts"]))
    events = read_table(spark, folder, "marketing_events", wanted)
    return drop_behavior(events, "UNINSTALL")


def marketing_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Events per channel and behaviour (both verbatim) per sliding five seconds."""
    events = promotion_events(spark, folder, "channel", "behavior")
    return sliding_count(events, ["channel", "behavior"], WINDOW, SLIDE).select(
        "window_start", "window_end", "channel", "behavior", "cnt"
    )


def marketing_total(spark: SparkSession, folder: str) -> DataFrame:
    """All events but uninstalls per sliding five seconds."""
    events = promotion_events(spark, folder)
    return sliding_count(events, [], WINDOW, SLIDE).select("window_start", "window_end", "cnt")


def install_sources_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Installations per day and channel of the device's latest click, and how many were removed later.

    ``source`` is null where no click came before the installation, or where
    the latest one has no channel.  Of clicks at one time the smallest channel
    counts.  Repeated rows change nothing.
    """
    events = read_table(spark, folder, "marketing_events", ["user_id", "behavior", "channel", "ts"])
    behavior = F.col("behavior")
    moments = (
        events.filter(behavior.isin("CLICK", "INSTALL"))
        .groupBy("user_id", "ts")
        .agg(
            F.bool_or(behavior == "INSTALL").alias("installed"),
            F.bool_or(behavior == "CLICK").alias("clicked"),
            F.min(F.when(behavior == "CLICK", F.col("channel"))).alias("channel"),
        )
        # A click without a channel still replaces the one before it.
        .select("user_id", "ts", "installed", F.when(F.col("clicked"), F.struct("channel")).alias("click"))
    )
    removals = events.filter(behavior == "UNINSTALL").groupBy("user_id").agg(F.max("ts").alias("removed_at"))
    installs = with_latest(moments, ["user_id"], "ts", "click", "source", block="1 day").filter("installed")
    return (
        installs.join(removals, "user_id", "left")
        .groupBy(utc_date("ts").alias("day"), F.col("source.channel").alias("source"))
        .agg(F.count("*").alias("installs"), F.count_if(F.col("removed_at") > F.col("ts")).alias("removed"))
    )


def _streamed(spark: SparkSession, folder: str, job: str, keys: list[str]) -> DataFrame:
    """Promotion events read as a stream, counted per second in every micro-batch and then per window."""
    root = appended_root(spark, job, [table_path(folder, "marketing_events")])
    events = read_table_stream(spark, folder, "marketing_events", ["channel", "behavior", "ts"])
    seconds = kept_rows(drop_behavior(events, "UNINSTALL"), root, lambda batch: pane_counts(batch, keys, SLIDE))

    def counts(rows: DataFrame) -> DataFrame:
        windows = sliding_count(rows, keys, WINDOW, SLIDE, weight="n")
        return windows.select("window_start", "window_end", *keys, "cnt")

    return followed(seconds, counts, root, Nearby("window_end", before=WINDOW), STREAM_DISORDER)


def marketing_by_channel_stream(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`marketing_by_channel` on ``marketing_events`` read as a stream that can stop and resume."""
    return _streamed(spark, folder, "marketing_by_channel_stream", ["channel", "behavior"])


def marketing_total_stream(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`marketing_total` on ``marketing_events`` read as a stream that can stop and resume."""
    return _streamed(spark, folder, "marketing_total_stream", [])
