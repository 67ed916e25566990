"""Leaderboards over the raw web server access log.

Lines are decoded once with :func:`eventlens.operators.ingest.decode_access_lines`;
lines that do not parse are skipped here (ingestion keeps them in its
quarantine).  Every method counts and URLs are compared verbatim, so case and
query strings matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.timeexpr import duration_us
from eventlens.operators.ranking import leaders
from eventlens.operators.reports import leaderboard_report
from eventlens.operators.span_leaders import running_leaders
from eventlens.operators.windows import pane_counts, tumbling_count
from eventlens.sources.tables import read_table, read_table_stream, table_path
from eventlens.streaming.closing import delivered_panes, rankings_on_close
from eventlens.streaming.incremental import Nearby, followed, kept_rows
from eventlens.streaming.runner import appended_root

#: Sliding window of the URL leaderboard: ten minutes, a new window every five seconds.
URL_WINDOW = "10 minutes"
URL_SLIDE = "5 seconds"


def hot_urls_of(events: DataFrame, size: str = URL_WINDOW, slide: str = URL_SLIDE, n: int = 5) -> DataFrame:
    """Most requested URLs per sliding window: ``window_end, url, cnt, rnk``; ties to the smaller URL."""
    return running_leaders(events.select("url", "ts"), "url", size, slide, n)


#: Disorder that the URL ranking on a stream allows for.
URL_STREAM_DISORDER = "1 second"
