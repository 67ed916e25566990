"""Leaderboards of items, categories and behaviour counts.

The flagship job ranks the most viewed items per sliding hour.  All jobs
read ``user_behavior`` (``user_id, item_id, category_id, behavior, ts``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.behavior import page_views, purchases
from eventlens.operators.heavy_hitters import frequent_items
from eventlens.operators.ranking import leaders, top_n
from eventlens.operators.ranking_changes import ranking_changes
from eventlens.operators.reports import leaderboard_report
from eventlens.operators.sliding_top import sliding_leaders
from eventlens.operators.windows import pane_counts, sliding_count, tumbling_count
from eventlens.functions.timeexpr import utc_date
from eventlens.sources.sinks import written_report
from eventlens.sources.tables import event_view, read_table, read_table_stream, table_path
from eventlens.streaming.closing import rankings_on_close
from eventlens.streaming.incremental import Nearby, followed, kept_rows
from eventlens.streaming.runner import appended_root


def _behavior(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "user_behavior", list(columns))


def hot_items(views: DataFrame, size: str = "1 hour", slide: str = "5 minutes", n: int = 3) -> DataFrame:
    """Most viewed items per sliding window: ``window_end, item_id, cnt, rnk``.

    Ties go to the smaller item id.  Items that provably cannot reach a
    window's top ``n`` are not counted in that window (see
    :mod:`eventlens.operators.sliding_top`), which spares most of the
    per-window copies of a long tail of rarely viewed items.
    """
    return sliding_leaders(views, "item_id", size, slide, n)


def item_view_counts_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """View count of every item in every hour-long window sliding every 5 minutes."""
    views = page_views(_behavior(spark, folder, "item_id", "behavior", "ts"))
    return sliding_count(views, ["item_id"], "1 hour", "5 minutes").select(
        "window_start", "window_end", "item_id", "cnt"
    )


def hot_items_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """The three most viewed items per hour-long window sliding every 5 minutes."""
    views = page_views(_behavior(spark, folder, "item_id", "behavior", "ts"))
    return hot_items(views)


def hot_items_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each sliding window's top three items as one readable text block.

    The reports are written to a new labelled table of the job, one row per
    window, and returned from there.
    """
    report = leaderboard_report(hot_items_sliding(spark, folder), "item_id", "item", count_label="views")
    return written_report(report, "hot_items_report", table_path(folder, "user_behavior"), "hot items")


def hot_categories_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """The three most viewed categories per sliding hour (null categories left out)."""
    views = page_views(_behavior(spark, folder, "category_id", "behavior", "ts"))
    views = views.filter(F.col("category_id").isNotNull())
    return sliding_leaders(views, "category_id", "1 hour", "5 minutes", 3)


def hot_items_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The five most viewed items per hourly tumbling window, with item ids."""
    views = page_views(_behavior(spark, folder, "item_id", "behavior", "ts"))
    counts = tumbling_count(views, ["item_id"], "1 hour", count_col="icount")
    ranked = top_n(counts, ["window_end"], [F.desc("icount"), F.asc("item_id")], 5, "row_num", "bigint")
    return ranked.select("item_id", "icount", "window_end", "row_num")


def hot_items_per_category_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The three most viewed items within each category per hourly window."""
    views = page_views(_behavior(spark, folder, "item_id", "category_id", "behavior", "ts"))
    views = views.filter(F.col("category_id").isNotNull())
    counts = tumbling_count(views, ["category_id", "item_id"], "1 hour")
    ranked = top_n(counts, ["window_end", "category_id"], [F.desc("cnt"), F.asc("item_id")], 3)
    return ranked.select("window_end", "category_id", "item_id", "cnt", "rnk")


def top_bought_items_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most bought items per UTC calendar day."""
    buys = purchases(_behavior(spark, folder, "item_id", "behavior", "ts"))
    counts = buys.groupBy(utc_date("ts").alias("day"), "item_id").agg(F.count(F.lit(1)).alias("cnt"))
    return leaders(counts, "day", "item_id", 10)


def behavior_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per hourly window and verbatim behaviour value (null is a group)."""
    rows = _behavior(spark, folder, "behavior", "ts")
    return tumbling_count(rows, ["behavior"], "1 hour").select("window_end", "behavior", "cnt")


def approx_hot_items_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Items holding at least 1% of a day's page views, with approximate counts.

    Uses a bounded-memory frequent-items summary per day; see
    :func:`eventlens.operators.heavy_hitters.frequent_items`.
    """
    views = page_views(_behavior(spark, folder, "item_id", "behavior", "ts"))
    return frequent_items(
        views.select(utc_date("ts").alias("day"), "item_id"), "day", "item_id", support=0.01, error=0.001
    )


# ---------------------------------------------------------------------------
# Leaderboards on the behaviour table read as a stream.

#: How long a window waits for late views where the input keeps growing.
STREAM_DISORDER = "1 minute"


#: An hour's ranking, by its end, depends on the views of that hour.
HOURLY = Nearby("window_end", before="1 hour")


def _hot_items_of_stream(
    views: DataFrame, root: str, form: Callable[[DataFrame], DataFrame] = lambda ranked: ranked
) -> DataFrame:
    """The three most viewed items per sliding hour of a stream of ``item_id, ts`` page views, in the given ``form``."""
    panes = kept_rows(views, root, lambda batch: pane_counts(batch, ["item_id"], "5 minutes"))

    def ranked(rows: DataFrame) -> DataFrame:
        return form(sliding_leaders(rows, "item_id", "1 hour", "5 minutes", 3, weight="n"))

    return followed(panes, ranked, root, HOURLY, STREAM_DISORDER)


def hot_items_stream(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`hot_items_sliding` on ``user_behavior`` read as a stream that can stop and resume.

    Every micro-batch keeps its view counts per item and five minutes, and the
    windows are ranked from those of all batches.
    """
    root = appended_root(spark, "hot_items_stream", [table_path(folder, "user_behavior")])
    return _hot_items_of_stream(_view_stream(spark, folder), root)


def hot_items_report_stream(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`hot_items_report` on ``user_behavior`` read as a stream; each window's report is written once."""
    root = appended_root(spark, "hot_items_report_stream", [table_path(folder, "user_behavior")])
    return _hot_items_of_stream(_view_stream(spark, folder), root, _report)


def _report(ranked: DataFrame) -> DataFrame:
    return leaderboard_report(ranked, "item_id", "item", count_label="views")


def _view_stream(spark: SparkSession, folder: str) -> DataFrame:
    events = read_table_stream(spark, folder, "user_behavior", ["item_id", "behavior", "ts"])
    return page_views(events).select("item_id", "ts")


def hot_items_on_close(spark: SparkSession, folder: str) -> DataFrame:
    """The three most viewed items per sliding hour, published by the hand-over that closes the hour.

    Reads ``behavior_deliveries`` as a stream.  A window closes with the first
    hand-over that brings a view from its end or later.  Its ranking is then
    final, and views of it that come later don't count.  Returns ``emitted_at,
    window_end, item_id, cnt, rnk``.
    """
    root = appended_root(spark, "hot_items_on_close", [table_path(folder, "behavior_deliveries")])
    events = read_table_stream(spark, folder, "behavior_deliveries", ["delivered_at", "item_id", "behavior", "ts"])
    views = events.withColumn("ts", F.when(F.col("behavior") == "pv", F.col("ts"))).drop("behavior")
    return rankings_on_close(views, "item_id", "1 hour", "5 minutes", 3, root)


def hot_items_changelog(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The hourly top ``n`` items of a stream, folded from the changes that each micro-batch made.

    Returns ``item_id, icount, window_end, row_num``: the rows inserted more
    often than retracted, which is the ranking after the whole input.
    """
    root = appended_root(spark, "hot_items_changelog", [table_path(folder, "user_behavior")])
    hours = kept_rows(_view_stream(spark, folder), root, lambda batch: pane_counts(batch, ["item_id"], "1 hour"))

    def changes(rows: DataFrame) -> DataFrame:
        return ranking_changes(tumbling_count(rows, ["item_id", "batch_id"], "1 hour", weight="n"), "item_id", n)

    log = followed(hours, changes, root, HOURLY, STREAM_DISORDER)
    folded = log.groupBy("item_id", "icount", "window_end", "row_num").agg(
        F.sum(F.when(F.col("is_insert"), 1).otherwise(-1)).alias("_net")
    )
    return folded.filter("_net > 0").drop("_net")


def hot_items_change_log(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Insertions and retractions of the hourly top ``n`` items, hand-over by hand-over of ``behavior_deliveries``.

    Returns ``batch_id, is_insert, item_id, icount, window_end, row_num``;
    ``batch_id`` numbers the hand-overs from 0, also those that change nothing.
    """
    root = appended_root(spark, "hot_items_change_log", [table_path(folder, "behavior_deliveries")])
    events = read_table_stream(spark, folder, "behavior_deliveries", ["delivered_at", "item_id", "behavior", "ts"])
    views = events.withColumn("item_id", F.when(F.col("behavior") == "pv", F.col("item_id")))
    hours = kept_rows(views, root, lambda batch: pane_counts(batch, ["delivered_at", "item_id"], "1 hour"))

    def changes(rows: DataFrame) -> DataFrame:
        counts = tumbling_count(rows.filter("item_id is not null"), ["item_id", "delivered_at"], "1 hour", weight="n")
        return ranking_changes(counts, "item_id", n, "delivered_at")

    log = followed(hours, changes, root, HOURLY, STREAM_DISORDER)
    # One row per hand-over.
    numbers = hours.select("delivered_at").distinct()
    numbers = numbers.withColumn("batch_id", F.row_number().over(Window.orderBy("delivered_at")).cast("long") - 1)
    numbered = log.join(numbers, "delivered_at")
    return numbered.select("batch_id", "is_insert", "item_id", "icount", "window_end", "row_num")


# ---------------------------------------------------------------------------
# Leaderboards written as SQL over a registered view of page views.

PAGE_VIEWS_VIEW = "page_views"

# Views are counted per five minutes first; each count then goes to the twelve hours that hold it.
HOT_ITEMS_HOP_STATEMENT = """
WITH panes AS (
  SELECT item_id, window.end AS first_end, count(*) AS views
  FROM {view}
  GROUP BY window(ts, '5 minutes'), item_id
), hours AS (
  SELECT item_id, window_end, sum(views) AS icount
  FROM panes, LATERAL explode(sequence(first_end, first_end + INTERVAL 55 MINUTES, INTERVAL 5 MINUTES)) AS ends(window_end)
  GROUP BY item_id, window_end
)
SELECT icount, window_end, row_num
FROM (
  SELECT icount, window_end,
         CAST(row_number() OVER (PARTITION BY window_end ORDER BY icount DESC) AS BIGINT) AS row_num
  FROM hours
)
WHERE row_num <= {n}
"""

HOT_ITEMS_TUMBLE_STATEMENT = """
SELECT icount, window_start, row_num
FROM (
  SELECT icount, window_start,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY icount DESC) AS BIGINT) AS row_num
  FROM (
    SELECT count(*) AS icount, window.start AS window_start
    FROM {view}
    GROUP BY window(ts, '1 hour'), item_id
  )
)
WHERE row_num <= {n}
"""


def register_page_views(spark: SparkSession, folder: str, name: str = PAGE_VIEWS_VIEW) -> str:
    """Register page views (``user_id, item_id, category_id, ts``) as a temp view."""
    views = page_views(_behavior(spark, folder, "user_id", "item_id", "category_id", "behavior", "ts"))
    columns = {c: c for c in ("user_id", "item_id", "category_id", "ts")}
    return event_view(views, name, columns, "ts")


def hot_items_sql_hop(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Top view counts per sliding hour as SQL over a view; no item ids."""
    view = register_page_views(spark, folder)
    return spark.sql(HOT_ITEMS_HOP_STATEMENT.format(view=view, n=int(n)))


def hot_items_hourly_sql(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Top view counts per hourly window as SQL over a view, by window start."""
    view = register_page_views(spark, folder)
    return spark.sql(HOT_ITEMS_TUMBLE_STATEMENT.format(view=view, n=int(n)))
