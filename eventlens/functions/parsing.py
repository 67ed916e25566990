"""Line decoding as Spark column expressions.

The event feeds arrive as delimited text.  Splitting follows the rule the
producers' readers use (Java's ``String.split``): every separator starts a
new field, so runs of separators give empty fields and a leading separator
gives a leading empty field, but trailing empty fields are dropped.  An empty
string is one empty field; a string of separators only has no fields.

Everything here is a built-in expression (``split``, ``regexp_replace``,
``rlike``, ``try_cast``, ``try_to_timestamp``), so decoding stays inside
whole-stage code generation and costs one pass over the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The whitespace characters a word split breaks at: space, tab, line feed,
#: vertical tab, form feed and carriage return.  No-break and ideographic
#: spaces are ordinary characters.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

#: An integer field: an optional sign, then ASCII digits only.
INTEGER_TEXT = "^[+-]?[0-9]+\\z"

#: An access log time, ``dd/MM/yyyy:HH:mm:ss``, two-digit fields exactly.
LOG_TIME_TEXT = "^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\\z"
LOG_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"

#: Largest whole number of seconds a microsecond timestamp can hold.
MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000

#: Fields of a behaviour line, in order.
BEHAVIOR_FIELDS = ("user_id", "item_id", "category_id", "behavior", "ts")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text: Column | str, separator: str) -> Column:
    """Split ``text`` at each match of ``separator`` (a regex matching one character).

    Trailing empty fields are dropped, an empty string gives one empty field
    and a string of separators only gives an empty array; null stays null.
    """
    text = _col(text)
    plain = separator in (",", " ")  # not a pattern, and trimmed without one
    trimmed = F.rtrim(text, F.lit(separator)) if plain else F.regexp_replace(text, f"{separator}+\\z", "")
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, separator, -1))
    )


def word_tokens(text: Column | str) -> Column:
    """Tokens of a text line split at each whitespace character (see module notes)."""
    return split_fields(text, WHITESPACE_CLASS)


def _integer(field: Column, kind: str) -> Column:
    """``field`` as an integer of ``kind`` if it is sign-and-digits text in range, else null."""
    return F.when(field.rlike(INTEGER_TEXT), field.try_cast(kind))


def _with_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with ``value`` as column ``name``, worked out once per row.

    The value goes through ``explode`` of a single element, below which Spark
    pushes no filter: each filter on decoded values would work it out again.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def decode_behavior_lines(df: DataFrame, column: str) -> DataFrame:
    """Decode the ``user_id,item_id,category_id,behavior,seconds`` lines in ``column``.

    Adds ``user_id, item_id, category_id, behavior, ts, reason`` to ``df``.  A
    line is valid when it has at least five comma-separated fields, fields 1, 2
    and 5 are 64-bit and field 3 a 32-bit integer (optional sign, digits only),
    and the seconds fit a timestamp; ``reason`` is then null.  Field 4 is kept
    verbatim and fields after the fifth are ignored.  On an invalid line every
    decoded column is null and ``reason`` says what is wrong.

    The fields and then the parsed values are columns of their own, so that
    each line is split once however many columns are read from it.
    """
    text = F.col(column)
    split = _with_value(df, "_fields", split_fields(column, ","))
    parsed = split.select(
        "*",
        _integer(F.get("_fields", 0), "bigint").alias("_user"),
        _integer(F.get("_fields", 1), "bigint").alias("_item"),
        _integer(F.get("_fields", 2), "int").alias("_category"),
        _integer(F.get("_fields", 4), "bigint").alias("_seconds"),
    )
    in_range = F.col("_seconds").between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    reason = (
        F.when(text.isNull(), F.lit("no value"))
        .when(F.size("_fields") < 5, F.lit("fewer than five fields"))
        .when(F.col("_user").isNull(), F.lit("user_id is not a 64-bit integer"))
        .when(F.col("_item").isNull(), F.lit("item_id is not a 64-bit integer"))
        .when(F.col("_category").isNull(), F.lit("category_id is not a 32-bit integer"))
        .when(F.col("_seconds").isNull(), F.lit("time is not whole seconds"))
        .when(~in_range, F.lit("time out of range"))
    )
    judged = parsed.select("*", reason.alias("reason"))
    valid = F.col("reason").isNull()
    return judged.select(
        *df.columns,
        F.when(valid, F.col("_user")).alias("user_id"),
        F.when(valid, F.col("_item")).alias("item_id"),
        F.when(valid, F.col("_category")).alias("category_id"),
        F.when(valid, F.get("_fields", 3)).alias("behavior"),
        F.when(valid & in_range, F.timestamp_seconds("_seconds")).alias("ts"),
        "reason",
    )


def decode_access_log(df: DataFrame, column: str) -> DataFrame:
    """Decode the ``IP - USER dd/MM/yyyy:HH:mm:ss ZONE METHOD URL`` lines in ``column``.

    Adds ``ip, user_id, ts, method, url, reason`` to ``df``.  The line is split
    at each single space (trailing empty fields dropped); it is valid with at
    least seven fields and a field 3 that is exactly ``dd/MM/yyyy:HH:mm:ss``
    naming a real calendar time, read as UTC.  Field 4 (the zone) and fields
    after 6 are ignored.  Fields are kept verbatim.  On an invalid line every
    decoded column is null and ``reason`` says what is wrong.

    Reading the time costs more than all the rest, so it is done once per line.
    """
    text = F.col(column)
    split = _with_value(df, "_fields", split_fields(column, " "))
    when = F.get("_fields", 3)
    ts = F.try_to_timestamp(F.concat(when, F.lit(" +0000")), F.lit(f"{LOG_TIME_PATTERN} xx"))
    parsed = _with_value(split, "_time", F.when(when.rlike(LOG_TIME_TEXT), ts))
    reason = (
        F.when(text.isNull(), F.lit("no line"))
        .when(F.size("_fields") < 7, F.lit("fewer than seven fields"))
        .when(F.col("_time").isNotNull(), F.lit(None))
        .when(~when.rlike(LOG_TIME_TEXT), F.lit(f"time is not {LOG_TIME_PATTERN}"))
        .otherwise(F.lit("no such calendar time"))
    )
    judged = parsed.select("*", reason.alias("reason"))
    valid = F.col("reason").isNull()
    return judged.select(
        *df.columns,
        F.when(valid, F.get("_fields", 0)).alias("ip"),
        F.when(valid, F.get("_fields", 2)).alias("user_id"),
        F.when(valid, F.col("_time")).alias("ts"),
        F.when(valid, F.get("_fields", 5)).alias("method"),
        F.when(valid, F.get("_fields", 6)).alias("url"),
        "reason",
    )


def encode_behavior_line(
    user_id: Column | str = "user_id",
    item_id: Column | str = "item_id",
    category_id: Column | str = "category_id",
    behavior: Column | str = "behavior",
    ts: Column | str = "ts",
) -> Column:
    """A behaviour row as one ``user_id,item_id,category_id,behavior,seconds`` line.

    Null fields are written empty, so the field count stays five; seconds are
    whole seconds since 1970-01-01 UTC.
    """
    parts = [_col(user_id), _col(item_id), _col(category_id), _col(behavior), F.unix_seconds(_col(ts))]
    return F.concat_ws(",", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
