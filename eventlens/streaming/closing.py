"""Rankings that are final once their window has closed.

Rows come in hand-overs, told apart by ``delivered_at`` and taken in that order.  A
watermark follows the newest event time handed over so far, less an allowance
for disorder, and a window closes once the watermark has reached its end.  The
hand-over that brings it there publishes the window's ranking.  Rows for a closed
window that come later don't count in it, so nothing published ever changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.timeexpr import duration_us, epoch_us, floor_to, from_epoch_us
from eventlens.operators.span_leaders import span_leaders
from eventlens.operators.windows import within_time_range
from eventlens.streaming.runner import read_batches, run_batches, write_batch
from eventlens.streaming.watermarks import watermarks

_DAY_US = duration_us("1 day")
_HANDOVERS = "delivered_at long, before long, after long"


def delivered_panes(
    stream: DataFrame,
    keys: Sequence[str],
    slide: str,
    root: str,
    then: Callable[[DataFrame, int], None] = lambda panes, batch_id: None,
) -> DataFrame:
    """Rows of each hand-over per key and stretch of ``slide``.

    ``stream`` has ``delivered_at``, ``keys`` and ``ts``; a row without a time counts for
    nothing but the hand-over's presence.  Returns ``delivered_at, end, keys, n,
    newest, day, batch_id``: ``end`` is where the stretch ends and ``newest`` its
    newest time; times are in microseconds.  ``then`` gets the table and the number of
    each micro-batch that was added.
    """
    spark, table, slide_us = stream.sparkSession, f"{root}/panes", duration_us(slide)

    def summary(batch: DataFrame) -> DataFrame:
        us = epoch_us(F.when(within_time_range("ts", _DAY_US), F.col("ts")))
        end = (floor_to(us, slide_us) + 1) * F.lit(slide_us)
        delivered_at = epoch_us("delivered_at").alias("delivered_at")
        panes = batch.groupBy(delivered_at, end.alias("end"), *keys).agg(F.count(us).alias("n"), F.max(us).alias("newest"))
        return panes.withColumn("day", floor_to(F.col("end"), _DAY_US))

    def keep(batch: DataFrame, batch_id: int) -> None:
        summary(batch).write.mode("overwrite").partitionBy("day").parquet(f"{table}/batch_id={int(batch_id)}")
        if batch_id >= 0:
            then(read(), batch_id)

    def read() -> DataFrame:
        return read_batches(spark, table, nothing.schema)

    nothing = summary(spark.createDataFrame([], stream.schema))
    keep(spark.createDataFrame([], stream.schema), -1)
    run_batches(stream, keep, f"{root}/checkpoint")
    return read()


def rankings_on_close(
    stream: DataFrame, key: str, size: str, slide: str, n: int, root: str, disorder: str = "0 seconds"
) -> DataFrame:
    """Top ``n`` values of ``key`` per sliding window, each published when its window closes.

    ``stream`` has ``delivered_at``, ``key`` and ``ts`` (see :func:`delivered_panes`).
    Returns ``emitted_at``, the hand-over that closed the window, ``window_end``,
    ``key``, ``cnt`` and ``rnk``; ties go to the smaller key.  Windows that are still open are
    returned as the last hand-over would publish them, but not stored.
    """
    spark, size_us, slide_us = stream.sparkSession, duration_us(size), duration_us(slide)
    published = f"emitted_at timestamp, window_end timestamp, {key} {stream.schema[key].dataType.simpleString()}, cnt long, rnk int"
    write_batch(spark.createDataFrame([], _HANDOVERS), f"{root}/handovers", -1)
    write_batch(spark.createDataFrame([], published), f"{root}/published", -1)

    def handovers(before_batch: int | None = None) -> DataFrame:
        found = read_batches(spark, f"{root}/handovers", spark.createDataFrame([], _HANDOVERS).schema)
        return found if before_batch is None else found.where(F.col("batch_id") < before_batch)

    def ranked(panes: DataFrame, above: int | None, upto: int | None) -> DataFrame:
        """Windows that end after ``above`` and up to ``upto``, from the rows that came while they were open."""
        if above is not None:
            panes = panes.where(F.col("day") >= (above - size_us) // _DAY_US)
        if upto is not None:
            panes = panes.where((F.col("day") <= upto // _DAY_US) & (F.col("end") <= upto))
        known = F.broadcast(handovers().select("batch_id", "delivered_at", "before"))  # one row per hand-over
        panes = panes.where("n > 0").join(known, ["batch_id", "delivered_at"])
        # The first and last end of the windows that hold a pane and still count it.
        lowest = F.greatest("before", F.lit(above).cast("long"))
        skipped = F.greatest(floor_to(lowest - F.col("end"), slide_us) + 1, F.lit(0)) * F.lit(slide_us)
        first = F.col("end") + F.coalesce(skipped, F.lit(0))
        last = F.least(F.col("end") + F.lit(size_us - slide_us), F.lit(upto).cast("long"))
        spans = panes.select(floor_to(first, slide_us).alias("first"), floor_to(last, slide_us).alias("last"), key, "n")
        leading = span_leaders(spans, key, n, size_us // slide_us)
        return leading.select(from_epoch_us(F.col("step") * F.lit(slide_us)).alias("window_end"), key, "cnt", "rnk")

    def publish(panes: DataFrame, batch_id: int) -> None:
        panes = panes.where(F.col("batch_id") <= batch_id)
        closed = handovers(batch_id).agg(F.max("after")).first()[0]
        # One row per hand-over.
        own = panes.where(F.col("batch_id") == batch_id).groupBy("delivered_at").agg(F.max("newest")).collect()
        marks = watermarks(sorted(map(tuple, own)), closed, disorder)
        write_batch(spark.createDataFrame(marks, _HANDOVERS), f"{root}/handovers", batch_id)
        upto = marks[-1][2] if marks else closed
        if upto is None or upto == closed:
            final = spark.createDataFrame([], published)
        else:
            # The first of these hand-overs whose watermark reaches a window's end closes it.
            after = F.array(*[F.lit(mark[2]).cast("long") for mark in marks])
            place = F.size(F.filter(after, lambda mark: mark.isNull() | (mark < epoch_us("window_end")))) + 1
            closing = F.element_at(F.array(*[F.lit(mark[0]) for mark in marks]), place)
            final = ranked(panes, closed, upto).withColumn("emitted_at", from_epoch_us(closing))
        write_batch(final, f"{root}/published", batch_id)

    panes = delivered_panes(stream, [key], slide, root, publish)
    columns = ["emitted_at", "window_end", key, "cnt", "rnk"]
    final = read_batches(spark, f"{root}/published", spark.createDataFrame([], published).schema).select(*columns)
    last, closed = handovers().agg(F.max("delivered_at"), F.max("after")).first()
    return final.unionByName(ranked(panes, closed, None).withColumn("emitted_at", from_epoch_us(F.lit(last).cast("long"))))
