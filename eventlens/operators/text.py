"""Tokenizing text columns into one row per token."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.parsing import word_tokens


def explode_tokens(df: DataFrame, column: str, keep: Sequence[str] = (), keep_empty: bool = True) -> DataFrame:
    """One row per whitespace token of ``column``: ``keep..., pos, word``.

    ``pos`` is the 0-based token index in its line.  Empty tokens (from runs
    of separators, or an empty line) stay unless ``keep_empty`` is false.
    """
    out = df.select(*keep, F.posexplode(word_tokens(column)).alias("pos", "word"))
    if not keep_empty:
        out = out.filter(F.col("word") != F.lit(""))
    return out
