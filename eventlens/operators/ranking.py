"""Per-partition top-n ranking.

Ranking uses ``row_number`` over a window with a ``<= n`` filter.  Spark turns
that pattern into a ``WindowGroupLimit``: each task keeps only its local top
n per partition value before the shuffle, so the exchange carries at most
``n`` rows per window and task, however many keys a window holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    partition: Sequence[str | Column],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rnk",
    rank_type: str = "int",
) -> DataFrame:
    """Keep the first ``n`` rows of each partition by ``order``, numbered from 1.

    ``order`` must be total (end it with a unique tie-break) for the result
    to be deterministic; ties are then broken by the last sort keys.
    """
    spec = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(spec))
    ranked = ranked.filter(F.col(rank_col) <= F.lit(n))
    if rank_type != "int":
        ranked = ranked.withColumn(rank_col, F.col(rank_col).cast(rank_type))
    return ranked


def leaders(
    counts: DataFrame,
    window_col: str,
    key: str,
    n: int,
    count_col: str = "cnt",
    rank_col: str = "rnk",
) -> DataFrame:
    """Top ``n`` keys per window by count descending, ties to the smaller key.

    Returns ``window_col, key, count_col, rank_col``.
    """
    ranked = top_n(counts, [window_col], [F.desc(count_col), F.asc(key)], n, rank_col)
    return ranked.select(window_col, key, count_col, rank_col)
