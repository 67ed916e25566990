"""Unique-visitor jobs over page views of ``user_behavior``.

Exact counts dedupe users per window; the bitmap counts hash each user to
one bit of a ``2**29``-bit bitmap and count set bits, which bounds memory per
window and can only undercount (two users may share a bit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.hashing import bitmap_offset
from eventlens.operators.behavior import page_views
from eventlens.operators.visitors import (
    approx_distinct_per_window,
    bitmap_distinct_per_window,
    distinct_per_window,
    sliding_distinct_count,
)
from eventlens.functions.timeexpr import duration_us, floor_to, utc_date
from eventlens.operators.windows import pane_counts, window_aggregate
from eventlens.sources.tables import read_table, read_table_stream, table_path
from eventlens.sources.sinks import read_latest, upsert_latest
from eventlens.streaming.incremental import Nearby, SameKeys, followed, kept_rows
from eventlens.streaming.runner import appended_root, run_batches, write_batch

#: A visit ends when nothing more happens for this long.
VISIT_GAP = "30 minutes"


def _views(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return page_views(read_table(spark, folder, "user_behavior", ["behavior", *columns]))


def unique_visitors_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct viewers per hourly tumbling window."""
    return distinct_per_window(_views(spark, folder, "user_id", "ts"), "user_id", "1 hour")


def unique_visitors_bitmap(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bitmap offsets of viewers per hourly tumbling window."""
    views = _views(spark, folder, "user_id", "ts").select("ts", bitmap_offset("user_id").alias("offset"))
    return bitmap_distinct_per_window(views, "offset", "1 hour")


def unique_visitors_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct viewers per hour-long window sliding every 5 seconds."""
    return sliding_distinct_count(_views(spark, folder, "user_id", "ts"), "user_id", "1 hour", "5 seconds")


def unique_visitors_bitmap_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bitmap offsets per hour-long window sliding every 5 seconds."""
    views = _views(spark, folder, "user_id", "ts").select("ts", bitmap_offset("user_id").alias("offset"))
    return sliding_distinct_count(views, "offset", "1 hour", "5 seconds")


def approx_unique_visitors_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of hourly viewers (1% relative standard error)."""
    est = approx_distinct_per_window(_views(spark, folder, "user_id", "ts"), "user_id", "1 hour", rsd=0.01)
    return est.select("window_end", "uv_estimate")


def item_unique_visitors_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct viewers of each item per UTC calendar day."""
    views = _views(spark, folder, "user_id", "item_id", "ts")
    return views.groupBy(utc_date("ts").alias("day"), "item_id").agg(F.count_distinct("user_id").alias("uv"))


#: How long an hour waits for late views where the input keeps growing.
STREAM_DISORDER = "1 minute"


def _view_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Page views ``ts, user_id, offset`` of ``user_behavior`` read as a stream; ``offset`` is the user's bit."""
    events = read_table_stream(spark, folder, "user_behavior", ["user_id", "behavior", "ts"])
    return page_views(events).select("ts", "user_id", bitmap_offset("user_id").alias("offset"))


def _streamed_visitors(spark: SparkSession, folder: str, job: str, who: str) -> DataFrame:
    """Each micro-batch keeps the distinct ``who`` of every hour; an hour counts those of all batches."""
    root = appended_root(spark, job, [table_path(folder, "user_behavior")])
    seen = kept_rows(_view_stream(spark, folder), root, lambda batch: pane_counts(batch, [who], "1 hour"))
    hourly = Nearby("window_end", before="1 hour")
    return followed(seen, lambda rows: distinct_per_window(rows, who, "1 hour"), root, hourly, STREAM_DISORDER)


def unique_visitors_hourly_stream(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`unique_visitors_hourly` on ``user_behavior`` read as a stream that can stop and resume."""
    return _streamed_visitors(spark, folder, "unique_visitors_hourly_stream", "user_id")


def unique_visitors_bitmap_stream(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`unique_visitors_bitmap` on ``user_behavior`` read as a stream that can stop and resume."""
    return _streamed_visitors(spark, folder, "unique_visitors_bitmap_stream", "offset")


def running_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly bitmap unique visitors kept as a table that is updated while each hour is open.

    A micro-batch puts the bitmap offsets that it saw to those of the same days,
    writes these days anew, and stores the count of each of their hours as its
    latest value.  So it reads one version of the days that it touches, however
    many batches there were.  A batch replayed after a failure rewrites its own
    version.  Returns ``window_end, uv``, equal to :func:`unique_visitors_bitmap`
    once the whole input is read.
    """
    root = appended_root(spark, "running_unique_visitors", [table_path(folder, "user_behavior")])
    table, kept = f"{root}/table", f"{root}/offsets"
    schema = spark.createDataFrame([], "window_end timestamp, uv long, day long, version long").schema
    day_us = duration_us("1 day")

    def handle(batch: DataFrame, batch_id: int) -> None:
        day = floor_to(F.unix_micros("ts"), day_us)
        own = pane_counts(batch, ["offset"], "1 hour").select("ts", "offset", day.alias("day"))
        write_batch(own, f"{root}/seen", batch_id)
        own = spark.read.schema(own.schema).parquet(f"{root}/seen/batch_id={batch_id}")
        days = [row.day for row in own.select("day").distinct().collect()]
        versions = read_latest(spark, table, schema, ["window_end"], batch_id).filter(F.col("day").isin(days))
        for row in versions.groupBy("day").agg(F.max("version").alias("version")).collect():
            earlier = spark.read.schema("ts timestamp, offset long").parquet(f"{kept}/batch_id={row.version}/day={row.day}")
            own = own.unionByName(earlier.withColumn("day", F.lit(row.day)))
        own.distinct().write.mode("overwrite").partitionBy("day").parquet(f"{kept}/batch_id={batch_id}")
        offsets = spark.read.schema(own.schema).parquet(f"{kept}/batch_id={batch_id}")
        counts = distinct_per_window(offsets, "offset", "1 hour").select("window_end", "uv")
        begins = F.unix_micros("window_end") - duration_us("1 hour")
        counts = counts.withColumns({"day": floor_to(begins, day_us), "version": F.lit(batch_id).cast("long")})
        upsert_latest(counts, table, batch_id, ["window_end"])

    run_batches(_view_stream(spark, folder), handle, f"{root}/checkpoint")
    return read_latest(spark, table, schema, ["window_end"]).select("window_end", "uv")


#: Sketches of 2^14 registers have a relative standard error of 0.8%.
REACH_REGISTERS = 14


def category_reach_daily(spark: SparkSession, folder: str) -> DataFrame:
    """About how many users viewed each category on each day, and up to that day.

    Reads ``behavior_deliveries`` as a stream.  Every micro-batch keeps a sketch of
    its viewers per category and day, whose size is bounded however many they
    are.  Sketches of more batches and of more days are merged, so neither
    figure reads a view again.  Returns ``category_id, day, visitors, reach``.
    """
    root = appended_root(spark, "category_reach_daily", [table_path(folder, "behavior_deliveries")])
    columns = ["user_id", "category_id", "behavior", "ts"]
    views = page_views(read_table_stream(spark, folder, "behavior_deliveries", columns)).filter("category_id is not null")

    def sketches(batch: DataFrame) -> DataFrame:
        viewers = F.hll_sketch_agg("user_id", REACH_REGISTERS).alias("viewers")
        return window_aggregate(batch, ["category_id"], [viewers], "1 day").withColumnRenamed("window_start", "ts")

    def figures(rows: DataFrame) -> DataFrame:
        days = rows.groupBy("category_id", "ts").agg(F.hll_union_agg("viewers").alias("viewers"))
        so_far = F.hll_union_agg("viewers").over(Window.partitionBy("category_id").orderBy("ts"))
        return days.select(
            "category_id",
            "ts",
            F.hll_sketch_estimate("viewers").cast("double").alias("visitors"),
            F.hll_sketch_estimate(so_far).cast("double").alias("reach"),
        )

    found = followed(kept_rows(views, root, sketches), figures, root, SameKeys("ts", ("category_id",), after="1 day"))
    return found.select("category_id", utc_date("ts").alias("day"), "visitors", "reach")


def item_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """For each viewed item, how many of its viewers later put it in the cart, and how many bought it.

    A viewer counts when the last such event is not before the first view, so
    one row per item and user is enough, whatever the number of events.
    """
    events = read_table(spark, folder, "user_behavior", ["user_id", "item_id", "behavior", "ts"])

    def when(behavior: str):
        return F.when(F.col("behavior") == behavior, F.col("ts"))

    pairs = (
        events.filter(F.col("behavior").isin("pv", "cart", "buy"))
        .groupBy("item_id", "user_id")
        .agg(F.min(when("pv")).alias("viewed"), F.max(when("cart")).alias("carted"), F.max(when("buy")).alias("bought"))
        .filter("viewed is not null")
    )
    return pairs.groupBy("item_id").agg(
        F.count("*").alias("viewers"),
        F.count_if(F.col("carted") >= F.col("viewed")).alias("carted"),
        F.count_if(F.col("bought") >= F.col("viewed")).alias("bought"),
    )


def visitor_retention_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users who first came on a day, how many came on each day from then on.

    Any behaviour is a visit.  Rows at 1970-01-01 00:00:00 come from broken
    clocks and are left out.  A user is one row with its days, however busy.
    """
    events = read_table(spark, folder, "user_behavior", ["user_id", "ts"])
    day = utc_date("ts")
    users = (
        events.filter(F.col("ts") != F.timestamp_micros(F.lit(0)))
        .groupBy("user_id")
        .agg(F.min(day).alias("first_day"), F.collect_set(day).alias("days"))
    )
    returned = users.select("first_day", F.explode("days").alias("day")).groupBy("first_day", "day").agg(F.count("*").alias("returned"))
    newcomers = F.max(F.when(F.col("day") == F.col("first_day"), F.col("returned"))).over(Window.partitionBy("first_day"))
    return returned.select(
        "first_day", "day", newcomers.alias("new_users"), "returned", (F.col("returned") / newcomers).alias("share")
    )


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of each user: behaviour events with at most thirty minutes between one and the next.

    Events of the same half hour always share a visit, so visits are cut over
    one row per user and active half hour, and a busy user's events are never
    sorted in one task.
    """
    events = read_table(spark, folder, "user_behavior", ["user_id", "item_id", "behavior", "ts"])
    half_hour = floor_to(F.unix_micros("ts"), duration_us(VISIT_GAP)).alias("half_hour")
    cells = events.groupBy("user_id", half_hour, "item_id").agg(
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.count("*").alias("events"),
        F.count_if(F.col("behavior") == "pv").alias("page_views"),
        F.count_if(F.col("behavior") == "buy").alias("purchases"),
    )
    active = cells.groupBy("user_id", "half_hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("half_hour")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(F.coalesce(gap > duration_us(VISIT_GAP), F.lit(True)), F.col("first"))
    visits = active.withColumn("begins", begins).select(
        "user_id", "half_hour", F.last("begins", ignorenulls=True).over(in_order).alias("session_start")
    )
    return (
        cells.join(visits, ["user_id", "half_hour"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("page_views").alias("page_views"),
            F.sum("purchases").alias("purchases"),
            F.count_distinct("item_id").alias("items"),
        )
    )
