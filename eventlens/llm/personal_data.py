"""Find and sanitise personal data, and the terms that give it away.

Addresses and numbers are found by their form.  Words near them may still say
whom they belong to.  How much a term reveals is measured on the corpus: the
pointwise mutual information of the term and the protected value, as a share
of the value's own information.  A term that occurs only beside one value
reveals all of it, and one that occurs everywhere nothing.  Terms above a first
threshold are generalised, and above a second one removed.

Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.scratch import written

_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """A form of personal data.

    ``pattern`` is written so that a search takes time in proportion to the
    text: a match can only begin where its first run of characters begins, or
    right after the match before it (``\\G``), and runs are not given back.
    """

    name: str
    pattern: str

    def valid(self, found: Column) -> Column:
        digits = F.regexp_replace(found, "[^0-9]", "")
        if self.name == "ip":
            return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
        if self.name == "card":
            return F.call_function("luhn_check", digits)
        if self.name == "phone":
            return F.length(digits).between(10, 15)
        return F.lit(True)


#: In the order in which spans that begin together are listed.
KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
)
GENERALISED, REMOVED = len(KINDS), len(KINDS) + 1
#: Names of all kinds of spans; the last two are revealing terms.
NAMES = (*(kind.name for kind in KINDS), "generalised", "removed")


@dataclass(frozen=True)
class Disclosure:
    """When a term beside a protected value is sanitised."""

    generalise: float = 0.7
    remove: float = 0.9
    #: Different surroundings in which term and value stand together, so that chance and copies don't count.
    support: int = 3
    #: Characters on either side of a value that are searched for terms.
    reach: int = 60
    #: Rows up to which the few revealing spans are sent to all executors instead of being joined by a shuffle.
    broadcast_rows: int = 200_000


#: Stands for each character of personal data where terms are searched.
_MASK = "\x00"
#: A word, with the signs inside it and without those around it, that doesn't touch personal data.
_SIGNS = r"[\p{L}\p{M}\p{N}]"
_WORD = rf"(?<![\x00\p{{L}}\p{{M}}\p{{N}}]){_SIGNS}++(?:['’._/&+-]{_SIGNS}++)*+(?!\x00)"
_SPAN = "array<struct<start:int,kind:int,end:int,found:string>>"
#: Items of a long array that are gone through together, and characters of a text that are cut together.
_BLOCK, _CUT = 256, 1024


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` needs it."""
    return F.transform(F.array(value), use)[0]


def _walk(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Go through an array with a place in mind; gives the last place ``at`` and all outputs ``out``.

    ``step`` gets the place, from 0, and an item, and gives the next place and an array
    of type ``kind``.  Outputs are put together block by block, so that a long array isn't copied for
    each of its items.
    """

    def through(at: Column, block: Column) -> Column:
        def one(state: Column, item: Column) -> Column:
            next_at, out = step(state["at"], item)
            return F.struct(next_at.cast("int").alias("at"), F.concat(state["out"], out).cast(kind).alias("out"))

        return F.aggregate(block, F.struct(at.alias("at"), F.array().cast(kind).alias("out")), one)

    def all_of(state: Column, block: Column) -> Column:
        return _let(
            through(state["at"], block),
            lambda own: F.struct(own["at"].alias("at"), F.array_append(state["out"], own["out"]).alias("out")),
        )

    blocks = _let(
        items,
        lambda own: F.transform(
            F.sequence(F.lit(0), F.floor((F.size(own) - 1) / _BLOCK).cast("int")),
            lambda block: F.slice(own, block * _BLOCK + 1, F.lit(_BLOCK)),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("out"))
    walked = F.aggregate(F.when(F.size(items) > 0, blocks).otherwise(F.array()), start, all_of)
    return _let(walked, lambda end: F.struct(end["at"].alias("at"), F.flatten(end["out"]).alias("out")))


def _matches(text: Column, pattern: str, kind, keep) -> Column:
    """Matches of ``pattern`` that ``keep`` accepts, with their places in code points and the ``kind`` of each."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    none = F.array().cast(_SPAN)

    def step(at: Column, piece: Column) -> tuple[Column, Column]:
        start = at + F.length(piece["before"])
        end = start + F.length(piece["found"])
        span = F.struct(
            start.cast("int").alias("start"), kind(piece["found"]).alias("kind"), end.cast("int").alias("end"), piece["found"].alias("found")
        )
        found = F.when(piece["found"].isNotNull() & keep(piece["found"]), F.array(span).cast(_SPAN)).otherwise(none)
        return F.coalesce(end, start), found

    return F.when(text.rlike(pattern), _walk(pieces, _SPAN, step)["out"]).otherwise(none)


def _cuttable(text: Column) -> Column:
    """A text in parts, from which :func:`_cut` takes pieces without going through it from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CUT}}}"), F.lit(0))


def _cut(parts: Column, begin: Column, end: Column) -> Column:
    """Characters from ``begin`` to before ``end``; none if these are the wrong way round."""
    first = F.floor(begin / _CUT).cast("int")
    near = F.slice(parts, first + 1, F.greatest(F.floor(end / _CUT).cast("int") - first + 1, F.lit(1)))
    return F.substring(F.array_join(near, ""), begin - first * _CUT + 1, F.greatest(end - begin, F.lit(0)))


def _replaced(text: Column, spans: Column, label: Callable[[Column, Column], Column]) -> Column:
    """``text`` with ``label`` of the place before it and the span in the place of every span."""

    def whole(parts: Column) -> Column:
        def step(at: Column, span: Column) -> tuple[Column, Column]:
            return F.greatest(at, span["end"]), F.array(_cut(parts, at, span["start"]), label(at, span))

        rest = F.lit(2**31 - _CUT)
        return _let(
            _walk(spans, "array<string>", step),
            lambda done: F.concat(F.array_join(done["out"], ""), _cut(parts, done["at"], rest)),
        )

    return _let(_cuttable(text), whole)


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with a mask for each character of ``spans``."""

    def masks(at: Column, span: Column) -> Column:
        return F.repeat(F.lit(_MASK), F.greatest(span["end"] - F.greatest(at, span["start"]), F.lit(0)))

    return F.when(F.size(spans) > 0, _replaced(text, spans, masks)).otherwise(text)


def _spans(text: Column) -> Column:
    """All personal data in ``text`` by its form, ordered by start and kind."""
    digit = text.rlike("[0-9]")
    none = F.array().cast(_SPAN)
    found = [
        F.when(F.contains(text, F.lit("@")) if kind.name == "email" else digit, _matches(text, kind.pattern, lambda _, k=k: F.lit(k), kind.valid)).otherwise(none)
        for k, kind in enumerate(KINDS)
    ]
    return F.array_sort(F.concat(*found))


def _with_spans(documents: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("spans", _spans(F.col("text")))


def _neighbours(found: DataFrame, reach: int) -> DataFrame:
    """Terms near each span of ``found``: ``text_key``, ``value``, ``surroundings`` (equal for copies) and ``term``."""
    joined = rf"(?:{_SIGNS}|['’._/&+-])+"

    def around(parts: Column, length: Column) -> Column:
        def of_span(span: Column) -> Column:
            # One masked character of the span itself shows which words touch it.
            begin, end = F.greatest(span["start"] - reach, F.lit(0)), span["end"] + reach
            left, right = _cut(parts, begin, span["start"] + 1), _cut(parts, span["end"] - 1, end)
            return F.struct(
                F.lower(span["found"]).alias("value"),
                # A word that the ends cut off is no term.
                F.when(begin > 0, F.regexp_replace(left, f"^{joined}", "")).otherwise(left).alias("left"),
                F.when(end < length, F.regexp_replace(right, f"{joined}$", "")).otherwise(right).alias("right"),
            )

        return F.transform("spans", of_span)

    masked = _masked(F.col("text"), F.col("spans"))
    pieces = _let(_cuttable(masked), lambda parts: _let(F.length("text"), lambda length: around(parts, length)))
    near = found.where(F.size("spans") > 0).select("text_key", F.inline(pieces))
    terms = F.flatten(F.array(*[F.regexp_extract_all(F.lower(side), F.lit(_WORD), F.lit(0)) for side in ("left", "right")]))
    surroundings = F.xxhash64("left", "value", "right").alias("surroundings")
    return near.select("text_key", "value", surroundings, F.explode(F.array_distinct(terms)).alias("term")).distinct()


def _revealing(documents: DataFrame, found: DataFrame, limits: Disclosure) -> DataFrame:
    """Spans of revealing terms, wherever they stand in ``documents``: ``text_key`` and ``terms``, an array of spans.

    ``found`` has the ``text_key`` of every row of ``documents``.  Copies of a
    text count once everywhere.
    """
    near = written(_neighbours(found, limits.reach), "neighbours")
    copies = written(found.groupBy("text_key").agg(F.count("*").alias("copies")), "copies")
    total = F.lit(float(copies.count()))
    together = near.groupBy("value", "term").agg(
        F.countDistinct("text_key").alias("together"), F.countDistinct("surroundings").alias("different")
    )
    values = near.groupBy("value").agg(F.countDistinct("text_key").alias("value_count"))
    beside = near.groupBy("term").agg(F.countDistinct("text_key").alias("beside"))

    def share(count: str) -> Column:
        """Mutual information of term and value over the value's information, with the term in ``count`` texts."""
        shared = F.log(F.col("together") * total / (F.col(count) * F.col("value_count")))
        return F.try_divide(shared, F.log(total / F.col("value_count")))

    # A term is in at least as many texts as stand beside a value, and its share falls with that number: most terms
    # are out before the corpus is searched for them.
    pairs = together.where(F.col("different") >= limits.support).join(values, "value").join(beside, "term")
    pairs = written(pairs.where(share("beside") >= limits.generalise), "pairs")
    if pairs.isEmpty():
        return near.limit(0).select("text_key", F.array().cast(_SPAN).alias("terms"))
    terms = pairs.select("term").distinct()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select(text.alias("text")).withColumn("text_key", F.xxhash64("text"))
    repeated = _sent(copies.where("copies > 1"), limits)
    own_words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0)))
    words = texts.select("text_key", F.explode(own_words).alias("term"))
    # The copies of a text weigh one together.  Words are counted before the join, so that it meets each once and not
    # once for every text.
    weighted = texts.join(repeated, "text_key", "left").select(
        (1 / F.coalesce("copies", F.lit(1))).alias("weight"), F.explode(own_words).alias("term")
    )
    counts = weighted.groupBy("term").agg(F.sum("weight").alias("count")).join(terms, "term")
    scored = pairs.join(counts, "term").groupBy("term").agg(F.max(share("count")).alias("share"))
    kind = F.when(F.col("share") >= limits.remove, F.lit(REMOVED)).otherwise(F.lit(GENERALISED))
    chosen = written(scored.where(F.col("share") >= limits.generalise).select("term", kind.alias("kind")), "terms")
    # Texts that hold a chosen term, and then the places in these texts only.
    holders = words.join(_sent(chosen, limits), "term").groupBy("text_key")
    holders = written(holders.agg(F.map_from_entries(F.collect_set(F.struct("term", "kind"))).alias("kinds")), "holders")
    held = texts.join(_sent(holders, limits), "text_key").withColumn("spans", _spans(F.col("text")))
    places = _let(
        _masked(F.col("text"), F.col("spans")),
        lambda masked: _matches(
            masked,
            _WORD,
            lambda word: F.col("kinds")[F.lower(word)],
            lambda word: F.map_contains_key(F.col("kinds"), F.lower(word)),
        ),
    )
    return held.select("text_key", places.alias("terms")).groupBy("text_key").agg(F.first("terms").alias("terms"))


def _sent(table: DataFrame, limits: Disclosure) -> DataFrame:
    """``table``, sent to all executors by a join if it is small."""
    return F.broadcast(table) if table.count() <= limits.broadcast_rows else table


def _all_spans(spans: Column, terms: Column) -> Column:
    """``spans`` and those of ``terms``, which lie outside them."""
    return F.array_sort(F.concat(spans, F.coalesce(terms, F.array().cast(_SPAN))))


def find_personal_data(documents: DataFrame, limits: Disclosure = Disclosure()) -> DataFrame:
    """Personal data and revealing terms in every text.

    Returns ``doc_id``, ``spans`` (found by form) and ``all_spans`` (with the
    revealing terms), both arrays of ``start``, ``kind`` (a position in
    :data:`NAMES`), ``end`` and ``found``, ordered by start and kind.  Places
    count code points, and the end is exclusive.

    Null and empty texts have no spans.  A null ``doc_id`` stays null, repeated
    rows are searched each, other columns are ignored, and an empty table gives
    no rows.
    """
    keyed = _with_spans(documents).withColumn("text_key", F.xxhash64("text"))
    # Only texts with personal data are kept for the search of their surroundings.
    found = written(
        keyed.withColumn("text", F.when(F.size("spans") > 0, F.col("text"))), "personal_data"
    )
    own = found.select("doc_id", "spans", "text_key").join(_revealing(documents, found, limits), "text_key", "left")
    return own.select("doc_id", "spans", _all_spans(F.col("spans"), F.col("terms")).alias("all_spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, NAMES))
    return F.array_join(
        F.transform(spans, lambda span: F.concat_ws(":", names[span["kind"]], span["start"], span["end"])), ","
    )


def _rewritten(text: Column, spans: Column) -> Column:
    """``text`` with a label in the place of every span; removed terms leave nothing."""
    labels = F.array(*[F.lit("" if name == "removed" else f"[{name.upper()}]") for name in NAMES])
    return _replaced(text, spans, lambda at, span: F.when(span["start"] >= at, labels[span["kind"]]).otherwise(""))


def sanitised_documents(documents: DataFrame, limits: Disclosure = Disclosure()) -> DataFrame:
    """``documents`` with personal data and revealing terms taken out of ``text``; all other columns unchanged.

    Texts without any stay as they are, null ones too.
    """
    keyed = _with_spans(documents).withColumn("text_key", F.xxhash64("text"))
    found = written(keyed.withColumn("text", F.when(F.size("spans") > 0, F.col("text"))).drop("doc_id"), "personal_data")
    terms = written(_revealing(documents, found, limits), "revealing")
    # The given columns stay in one, so that none can be taken for another.
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    rows = documents.select(F.struct("*").alias("row")).withColumn("text_key", F.xxhash64(text))
    rows = rows.join(_sent(terms, limits), "text_key", "left")
    rows = rows.select("row", _all_spans(_spans(text), F.col("terms")).alias("spans"))
    changed = F.when(F.size("spans") > 0, _rewritten(text, F.col("spans"))).otherwise(F.col("row.text"))
    return rows.select(*[changed.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])
