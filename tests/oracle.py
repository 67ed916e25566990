"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = (
    "user_behavior",
    "behavior_records",
    "access_lines",
    "marketing_events",
    "login_events",
    "order_events",
    "pay_events",
    "text_lines",
    "behavior_deliveries",
    "access_deliveries",
    "order_deliveries",
    "pay_deliveries",
)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` on DuckDB with each table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    projections = []
    for column, kind in zip(rel.columns, rel.types):
        quoted = '"' + column.replace('"', '""') + '"'
        text = str(kind).upper()
        if text.startswith("TIMESTAMP"):
            projections.append(f"epoch_us({quoted}) AS {quoted}")
        elif text == "DATE":
            projections.append(f"CAST({quoted} AS VARCHAR) AS {quoted}")
        else:
            projections.append(quoted)
    rows = con.sql(f"SELECT {', '.join(projections)} FROM ({sql})").fetchall()
    return list(rel.columns), rows


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    """Collect ``df`` with timestamps as epoch microseconds and dates as text."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(field.name)).alias(field.name))
        elif isinstance(field.dataType, T.DateType):
            cols.append(F.col(field.name).cast("string").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return list(df.columns), [tuple(r) for r in df.select(*cols).collect()]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def assert_same_rows(df: DataFrame, folder: str, sql: str) -> int:
    """Assert ``df`` and ``sql`` give the same columns and the same multiset of rows."""
    got_cols, got = spark_rows(df)
    want_cols, want = duck_rows(folder, sql)
    assert got_cols == want_cols, (got_cols, want_cols)
    got_c = Counter(tuple(_norm(v) for v in r) for r in got)
    want_c = Counter(tuple(_norm(v) for v in r) for r in want)
    if got_c != want_c:
        extra = list((got_c - want_c).items())[:5]
        missing = list((want_c - got_c).items())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}"
        )
    return len(got)
