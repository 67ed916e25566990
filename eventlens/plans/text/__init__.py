"""Word counts over the received text feed.

All jobs read ``text_lines`` (``line_id, arrived_at, value``) and tokenize
each value by splitting at single whitespace characters, keeping empty
tokens the way a plain split does (see
:func:`eventlens.functions.parsing.word_tokens`).  Tokens keep their case,
punctuation and Unicode text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.ranking import top_n
from eventlens.operators.text import explode_tokens
from eventlens.operators.windows import pane_counts, tumbling_count
from eventlens.sources.tables import read_table, read_table_stream, table_path
from eventlens.streaming.incremental import Nearby, followed, kept_rows
from eventlens.streaming.runner import appended_root
from eventlens.streaming.watermarks import with_processing_time


def _lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "text_lines", list(columns))


def explode_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token: ``line_id, pos, word``."""
    return explode_tokens(_lines(spark, folder, "line_id", "value"), "value", keep=["line_id"])


def _streamed_words(spark: SparkSession, folder: str, job: str, size: str, clock: bool) -> DataFrame:
    """Words per window of ``size``, by the time of receipt or by the job's own clock, on the feed read as a stream."""
    root = appended_root(spark, job, [table_path(folder, "text_lines")])
    lines = read_table_stream(spark, folder, "text_lines", ["arrived_at", "value"])
    lines = lines.withColumnRenamed("arrived_at", "ts")
    if clock:
        lines = with_processing_time(lines, "ts")
    words = kept_rows(
        lines, root, lambda batch: pane_counts(explode_tokens(batch, "value", keep=["ts"]), ["word"], size)
    )

    def counts(rows: DataFrame) -> DataFrame:
        return tumbling_count(rows, ["word"], size, weight="n").select("window_start", "window_end", "word", "cnt")

    return followed(words, counts, root, Nearby("window_end", before=size))


def word_count_windowed(spark: SparkSession, folder: str, size: str = "5 seconds") -> DataFrame:
    """Words per five-second window of receive time, counted on the feed read as a stream."""
    return _streamed_words(spark, folder, "word_count_windowed", size, clock=False)


def top_words_hourly(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-empty words per hour of receive time."""
    words = explode_tokens(_lines(spark, folder, "arrived_at", "value"), "value", keep=["arrived_at"])
    words = words.filter(F.col("word") != F.lit(""))
    counts = tumbling_count(words, ["word"], "1 hour", ts="arrived_at")
    ranked = top_n(counts, ["window_end"], [F.desc("cnt"), F.asc("word")], n)
    return ranked.select("window_end", "word", "cnt", "rnk")


def word_count_windows(spark: SparkSession, folder: str, size: str = "5 seconds") -> DataFrame:
    """Words per five-second window of the job's own clock, as lines arrive.

    Each micro-batch stamps its tokens with the time at which it reads them, so
    which window holds a token depends on when it was read.  Every token counts
    in one window.  A later run over the same feed adds only new lines.
    """
    return _streamed_words(spark, folder, "word_count_windows", size, clock=True)


def word_count_totals(spark: SparkSession, folder: str, size: str = "5 seconds") -> DataFrame:
    """Each word's number over all windows of :func:`word_count_windows`: ``word, cnt``."""
    return word_count_windows(spark, folder, size).groupBy("word").agg(F.sum("cnt").alias("cnt"))
