"""The vectors of highest inner product with each query, by a Voronoi join.

A few vectors serve as pivots, and every vector belongs to the cell of its
nearest one.  For a query ``q`` in the cell of pivot ``p``, a row ``x`` scores
between ``p.x - r|x|`` and ``p.x + r|x|``, where ``r`` is the largest distance
of such a query from ``p``.  Two summaries follow from that:

* for each query cell a score that the ``k`` best rows of all its queries reach;
* for each pair of cells a score that no row of the one exceeds for a query of
  the other.

A cell's rows are copied only to those blocks of queries where the second
reaches the first, and the exact scores are computed there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm import vectors
from eventlens.llm.scratch import written

PIVOTS = 64


def _in_cells(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``rows`` with ``cell``, the nearest pivot, and ``radius``, the distance from it."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = (pivots.astype(np.float64) ** 2).sum(axis=1) / 2
        for batch in batches:
            own = vectors.matrix(batch.column("vector"), pivots.shape[1])
            cell = np.argmax(own @ pivots.T.astype(np.float64) - half, axis=1)
            radius = vectors.lengths(own - pivots[cell])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(radius)], names=[*batch.schema.names, "cell", "radius"]
            )

    return rows.mapInArrow(assign, "vec_id long, vector array<long>, is_query boolean, cell int, radius double")


def _bounds(rows: DataFrame, pivots: np.ndarray, radii: np.ndarray, k: int) -> np.ndarray:
    """Which cells of rows the queries of each cell need, as a matrix of query cells by cells."""
    n = len(pivots)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = np.full((n, n), -np.inf)
        floors = np.full((n, k), -np.inf)
        for batch in batches:
            own = vectors.matrix(batch.column("vector"), pivots.shape[1])
            cell = batch.column("cell").to_numpy()
            scores, slack = pivots.astype(np.float64) @ own.T, radii[:, None] * vectors.lengths(own)
            for c in np.unique(cell):
                inside = cell == c
                most[:, c] = np.maximum(most[:, c], (scores[:, inside] + slack[:, inside]).max(axis=1))
            floors = np.sort(np.concatenate([floors, scores - slack], axis=1), axis=1)[:, -k:]
        query, cell = np.nonzero(np.isfinite(most))
        at, _ = np.nonzero(np.isfinite(floors))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([query, at]).astype(np.int32)),
                pa.array(np.concatenate([cell, np.full(len(at), -1)]).astype(np.int32)),
                pa.array(np.concatenate([most[query, cell], floors[np.isfinite(floors)]])),
            ],
            names=["query_cell", "cell", "score"],
        )

    found = written(
        rows.select("vector", "cell").mapInArrow(summarise, "query_cell int, cell int, score double"), "cell_bounds"
    )
    reach, floor = np.full((n, n), -np.inf), np.full(n, -np.inf)
    for row in found.where("cell >= 0").groupBy("query_cell", "cell").agg(F.max("score")).collect():
        reach[row[0], row[1]] = row[2]
    place = F.row_number().over(Window.partitionBy("query_cell").orderBy(F.desc("score")))
    for row in found.where("cell < 0").withColumn("place", place).where(F.col("place") == k).collect():
        floor[row["query_cell"]] = row["score"]
    # Bounds are rounded, so a cell that misses the score by a hair is needed too.
    return reach + 1 + 1e-9 * np.abs(np.nan_to_num(reach, neginf=0)) >= floor[:, None]


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int, scale: int = 256, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` other rows of highest score for every row that ``is_query`` accepts.

    ``embeddings`` has ``vec_id`` and ``embedding``; each component counts as a
    whole number, ``scale`` times itself rounded down, and a score is the inner
    product, which must fit in 64 bits.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores are ranked by ascending ``vec_id``.

    Rows take no part if their id or vector is null or a component is null or
    not finite.  Vectors of different lengths are compared as if the shorter
    one ended in zeros.  Rows that share a ``vec_id`` are never neighbours of each
    other; as queries, equal ones count once, and different ones share a ranking.
    """
    spark = embeddings.sparkSession
    rows = embeddings.where(F.col("vec_id").isNotNull() & vectors.usable("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        vectors.whole_numbers("embedding", scale).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    chosen = [row.vector for row in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").collect()]
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    centres = np.array([vector + [0] * (width - len(vector)) for vector in chosen], dtype=np.int64).reshape(len(chosen), width)
    rows = written(_in_cells(rows, centres), "cells")

    sizes = rows.groupBy("cell").agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries"), F.max(F.when(F.col("is_query"), F.col("radius"))))
    sizes = {row[0]: row[1:] for row in sizes.collect()}
    radii = np.array([sizes.get(c, (0, 0, None))[2] or 0.0 for c in range(len(centres))])
    # A query is a row itself, so one more row than asked for has to reach the score.
    needed = _bounds(rows, centres, radii, k + 1) if len(centres) else np.zeros((0, 0), dtype=bool)

    # Cells with few queries share a block; one with many has several.
    homes, needs, block, room = [], [], 0, 0
    for c in sorted(c for c, size in sizes.items() if size[1]):
        parts = vectors.blocks(sizes[c][1], vectors.QUERIES_A_BLOCK)
        if sizes[c][1] > room:
            block, room = block + 1, parts * vectors.QUERIES_A_BLOCK
        homes.append((c, block, parts))
        needs += [(int(other), block + part) for other in np.flatnonzero(needed[c]) for part in range(parts)]
        room, block = (room - sizes[c][1], block) if parts == 1 else (0, block + parts - 1)
    home = spark.createDataFrame(homes, "cell int, block int, parts int")
    need = spark.createDataFrame(sorted(set(needs)), "cell int, block int")
    slices = vectors.blocks(sum(size[0] for size in sizes.values()), vectors.ROWS_A_BLOCK, spark.sparkContext.defaultParallelism)

    def compare(queries: pa.Table, others: pa.Table) -> pa.Table:
        asked, ids = queries["query_id"].to_numpy(), others["vec_id"].to_numpy()
        left, right = vectors.matrix(queries["vector"], width), vectors.matrix(others["vector"], width)
        cells, at = others["cell"].to_numpy(), queries["cell"].to_numpy()
        out = []
        for c in np.unique(at):
            near = np.flatnonzero(needed[c][cells])
            own, near_ids = np.flatnonzero(at == c), ids[near]
            step = max(1, vectors.SCORES_AT_ONCE // max(1, len(near)))
            for begin in range(0, len(own), step):
                part = own[begin : begin + step]
                for query, scores in zip(asked[part], vectors.products(left[part], right[near]), strict=True):
                    other = near_ids != query
                    scores, other = scores[other], near_ids[other]
                    first = vectors.best(scores, other, k)
                    out.append((np.full(len(first), query), other[first], scores[first]))
        columns = [np.concatenate(column) for column in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    queries = rows.where("is_query").select(F.col("vec_id").alias("query_id"), "vector", "cell").distinct()
    queries = queries.join(F.broadcast(home), "cell").select(
        "query_id", "vector", "cell", (F.col("block") + F.pmod(F.xxhash64("query_id"), "parts")).cast("int").alias("block")
    )
    others = rows.select("vec_id", "vector", "cell").join(F.broadcast(need), "cell").withColumn("slice", vectors.dealt("vec_id", slices))
    found = vectors.compare_blocks(queries, others, slices, compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
