"""Frequent items per group in bounded memory (Misra-Gries summaries).

Each task folds its rows, one Arrow batch at a time, into a Misra-Gries
summary of at most ``k`` counters per group (Misra and Gries, 1982; merge rule
from Agarwal et al., *Mergeable Summaries*, 2012).  Only the summaries are
shuffled: at most ``k`` rows per group and task, however skewed the items
are.  Spark then adds the counters of all tasks per group and item with an
ordinary distributed aggregate.

Every counter undercounts its item by at most ``N / (k + 1)``, where ``N`` is
the group's row count, and never overcounts.  With ``k >= 1 / error`` an
estimate is within ``error * N`` of the truth, and reporting counters of at
least ``(support - 1 / (k + 1)) * N`` returns every item holding ``support``
of the group and none below ``support - error``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def _shrink(summary: pd.DataFrame, group: str, k: int) -> pd.DataFrame:
    """Cut each group's summary to at most ``k`` counters (Misra-Gries merge step)."""
    sizes = summary.groupby(group, sort=False)["c"].transform("size")
    if (sizes <= k).all():
        return summary
    ordered = summary.sort_values([group, "c"], ascending=[True, False], kind="stable")
    position = ordered.groupby(group, sort=False).cumcount()
    cut = ordered.loc[position == k, [group, "c"]].rename(columns={"c": "_cut"})
    merged = ordered.merge(cut, on=group, how="left")
    merged["c"] = merged["c"] - merged["_cut"].fillna(0).astype("int64")
    return merged.loc[merged["c"] > 0, [group, "_item", "c"]]


def _summarise(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    summary = pd.DataFrame({"_group": pd.Series(dtype="object"), "_item": pd.Series(dtype="int64"),
                            "c": pd.Series(dtype="int64")})
    totals: dict = {}
    for batch in batches:
        if batch.empty:
            continue
        counts = batch.groupby(["_group", "_item"], sort=False).size().rename("c").reset_index()
        for group, n in batch.groupby("_group", sort=False).size().items():
            totals[group] = totals.get(group, 0) + int(n)
        summary = pd.concat([summary, counts], ignore_index=True)
        summary = summary.groupby(["_group", "_item"], sort=False)["c"].sum().reset_index()
        summary = _shrink(summary, "_group", k)
    out = summary.assign(_total=False)
    rows = pd.DataFrame({"_group": list(totals), "_item": 0, "c": list(totals.values()), "_total": True})
    yield pd.concat([out, rows], ignore_index=True)[["_group", "_item", "c", "_total"]]


def frequent_items(
    df: DataFrame, group: str, item: str, support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Items holding at least ``support`` of their group's rows, with estimates.

    Returns ``group, item, est_cnt``: every item with at least ``support * N``
    rows in its group, none with fewer than ``(support - error) * N``, and
    ``est_cnt`` within ``error * N`` of the true count (never above it).
    ``item`` must be a non-null long column.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    k = math.ceil(1 / error)
    group_type = df.schema[group].dataType
    schema = T.StructType(
        [
            T.StructField("_group", group_type),
            T.StructField("_item", T.LongType()),
            T.StructField("c", T.LongType()),
            T.StructField("_total", T.BooleanType()),
        ]
    )
    rows = df.select(F.col(group).alias("_group"), F.col(item).cast("long").alias("_item"))
    summaries = rows.mapInPandas(lambda it: _summarise(it, k), schema)
    merged = summaries.groupBy("_group", "_item", "_total").agg(F.sum("c").alias("c"))
    # Few rows are left, so a window hands each group's total on; a join would run the summaries twice.
    total = F.max(F.when(F.col("_total"), F.col("c"))).over(Window.partitionBy("_group"))
    cutoff = (F.lit(support) - F.lit(1.0 / (k + 1))) * F.col("_n")
    found = merged.withColumn("_n", total).filter(~F.col("_total") & (F.col("c") >= cutoff))
    return found.select(
        F.col("_group").alias(group), F.col("_item").alias(item), F.col("c").cast("long").alias("est_cnt")
    )
