"""Integer vectors as numpy matrices, and searches that meet in blocks.

A search compares every query with every row.  Both are dealt into blocks of
bounded size, and each task gets one block of either side, so that neither
side passes through the driver or one task as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most queries and most rows that one task compares with each other.
QUERIES_A_BLOCK = 1 << 15
ROWS_A_BLOCK = 1 << 17
#: Most scores that a task holds at once.
SCORES_AT_ONCE = 1 << 22


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.col(vector).isNotNull() & finite


def whole_numbers(vector: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A column of integer lists as rows of a matrix; short lists end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def lengths(rows: np.ndarray) -> np.ndarray:
    """Euclidean length of each row."""
    return np.sqrt(np.einsum("ij,ij->i", rows, rows, dtype=np.float64))


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices.

    No partial sum exceeds the product of the longest rows.  Where a float
    type holds all whole numbers up to there, it gives the same result faster.
    """
    most = lengths(left).max(initial=0) * lengths(right).max(initial=0)
    kind = np.float32 if most < 1 << 23 else np.float64 if most < 1 << 52 else np.int64
    return (left.astype(kind) @ right.astype(kind).T).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by ascending id."""
    if len(scores) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def blocks(rows: int, most: int, least: int = 1) -> int:
    """How many blocks of about ``most`` rows there are, ``least`` at the fewest."""
    return max(least, -(-rows // most))


def dealt(key: str, parts: int) -> Column:
    """Block of a row by a hash of its key."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def compare_blocks(
    queries: DataFrame, rows: DataFrame, slices: int, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``compare`` to each block of ``queries`` with each slice of ``rows`` that has its ``block``.

    ``rows`` has a column ``slice`` too, from 0 to ``slices`` - 1.
    """
    copies = queries.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    copies = copies.toDF(*copies.columns)  # new columns, as both sides may come from one table
    return copies.groupBy("block", "slice").cogroup(rows.groupBy("block", "slice")).applyInArrow(compare, schema)
