"""Connected components of a table of links, as a series of joins.

Links are rewired in alternating steps: every node links its larger neighbours
to its smallest one, then its smaller neighbours and itself to the smallest.
Components keep together throughout and end as stars around their smallest
node, after a number of steps that grows with the logarithm of their size.
Aggregates find the smallest neighbour and a join hands it on, so a node with
very many links is never one task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.scratch import written


def _rewired(links: DataFrame, larger: bool) -> DataFrame:
    """One step over links with ``a`` > ``b``.

    For the larger neighbours of a node the smallest one may lie on either side
    of it; for the smaller ones it is among them.
    """
    if larger:
        sides = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = sides.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        moved = links.join(least, links.b == least.node).select("a", F.col("least").alias("b"))
    else:
        least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        moved = (
            links.join(least, links.a == least.node)
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        )
    return moved.where("a > b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether all components are stars: each node has one smaller neighbour or only larger ones."""
    ends = links.select("a", F.lit(1)).union(links.select("b", F.lit(0))).toDF("node", "larger")
    nodes = ends.groupBy("node").agg(F.sum("larger").alias("smaller_ones"), F.min("larger").alias("no_larger_one"))
    return not nodes.agg(F.bool_or(F.expr("smaller_ones > 1 or smaller_ones = 1 and no_larger_one = 0"))).first()[0]


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """Smallest reachable node of every node that is not the smallest itself.

    ``links`` has long columns ``first`` and ``second``; direction, repeated
    rows, nulls and links of a node with itself don't matter.  Returns ``node``
    and ``component``.  Every node of ``links`` that is missing in the result
    is the smallest of its component.
    """
    pair = links.select(
        F.greatest(first, second).alias("a"), F.least(first, second).alias("b"), F.col(first) + F.col(second)
    ).where(f"`({first} + {second})` is not null and a > b")
    links = written(pair.select("a", "b").distinct(), "links")
    while not _settled(links):
        links = written(_rewired(_rewired(links, larger=True), larger=False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
