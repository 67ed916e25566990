"""Readable text reports of per-window leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.timeexpr import utc_text


def leaderboard_report(
    ranked: DataFrame,
    key: str,
    label: str,
    window_col: str = "window_end",
    count_col: str = "cnt",
    rank_col: str = "rnk",
    count_label: str = "count",
) -> DataFrame:
    """One text block per window: its end in UTC, then one line per rank.

    ``ranked`` holds at most n rows per window (a top-n result), so each
    group collected here is bounded by n.  Returns ``window_col, report``.
    """
    lines = F.transform(
        F.sort_array(F.collect_list(F.struct(rank_col, key, count_col))),
        lambda r: F.format_string(
            f"No.%d  {label}=%s  {count_label}=%d", r[rank_col], r[key].cast("string"), r[count_col]
        ),
    )
    grouped = ranked.groupBy(window_col).agg(lines.alias("_lines"))
    header = F.concat(F.lit("Window end: "), utc_text(window_col), F.lit(" UTC"))
    return grouped.select(
        window_col,
        F.array_join(F.concat(F.array(header), F.col("_lines")), "\n").alias("report"),
    )
