"""Row selections on user behaviour and marketing events.

Values are compared exactly: case and blanks matter and null never equals a
value, so dirty spellings such as ``PV`` or ``' pv'`` are not page views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_behavior(df: DataFrame, value: str = "pv", column: str = "behavior") -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (null rows are dropped)."""
    return df.filter(F.col(column) == F.lit(value))


def page_views(df: DataFrame) -> DataFrame:
    """User behaviour rows that are page views (``behavior = 'pv'``)."""
    return keep_behavior(df, "pv")


def purchases(df: DataFrame) -> DataFrame:
    """User behaviour rows that are purchases (``behavior = 'buy'``)."""
    return keep_behavior(df, "buy")


def drop_behavior(df: DataFrame, value: str = "UNINSTALL", column: str = "behavior") -> DataFrame:
    """Rows whose ``column`` is not exactly ``value``; nulls are kept."""
    return df.filter(~F.col(column).eqNullSafe(F.lit(value)))
