"""Intermediate tables on the shared storage that the session names.

Operators that read an intermediate result more than once write it as
Parquet first.  The written table cuts the lineage, so a lost executor costs
the tasks it ran and not the steps before them, and later reads fetch only
the columns they need.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from eventlens.sources.workspace import work_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name on shared storage that no other run uses."""
    return f"{work_root(spark)}/eventlens/corpus/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder on shared storage and read back."""
    spark = df.sparkSession
    folder = new_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def in_parts(items: DataFrame, most_bytes: int, most_items: int) -> Iterator[list[tuple]]:
    """Distinct rows ``(id, text)`` in lists of bounded size; a text longer than ``most_bytes`` is a list of its own.

    The driver holds one list at a time.  Rows without a text are left out.
    """
    part, size = [], 0
    # Few files, so that going through them takes few jobs.
    rows = written(items.where(f"`{items.columns[1]}` is not null").distinct(), "items")
    for row in rows.toLocalIterator():
        own = len(row[1].encode())
        if part and (size + own > most_bytes or len(part) == most_items):
            yield part
            part, size = [], 0
        part.append(tuple(row))
        size += own
    if part:
        yield part


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The storage that ``uri`` lies on and its path there, for tasks that read or write plain files."""
    path = uri.removeprefix("file:")
    if path != uri or "://" not in uri:
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(uri)
