"""Finding personal data: fixed formats first, then identifiers found by the company they keep.

E-mail addresses, IP addresses, card and phone numbers are found by format.
They are the seeds of a bootstrap: the word before a seed is a lexical pattern,
and whatever else follows such a word may be an identifier too.  Patterns and
the values they introduce form a graph, on which scores spread from the seeds:
a pattern is as good as the values behind it, a value as good as its best
pattern.  Values behind trusted patterns are reported as further identifiers,
whatever their form, but not words that mostly stand elsewhere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.common import SPACES, ascii_lower, keep, read_documents, text_of

# Formats.  Runs are matched possessively from where they begin (or where the last match ended), which
# finds the leftmost matches without trying every later start inside a long run.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
PATTERNS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

# Between a word with the white space after it, and the next word.
NEXT_WORD = r"(?<=\s)(?=\S)"
# Punctuation around a value.
OPENING = "\"'([{<" + SPACES
CLOSING = "\"')]}>.,;:!?" + SPACES
# Stands for every character of a span found by format.
MASK = "\0"

# Kinds in the order in which spans are listed; "id" are the identifiers found by context.
KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start:int,end:int,value:string,gap:string>>"
# Positions are added up in blocks of so many values.
BLOCK = 128

ROUNDS = 3
# A pattern needs so many different seeds, and they must be at least this share of all that follows it.
MIN_SEEDS = 5
MIN_SEED_SHARE = 0.05
MIN_CONFIDENCE = 0.8
# A value with at least this share of its occurrences behind trusted patterns is an identifier everywhere.
MIN_INTRODUCED_SHARE = 0.5


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _placed(pairs: Column) -> Column:
    """An array of (gap, value), which follow each other in a text, as (start, end, value, gap) in code points.

    Positions are added up block by block, so the time hardly grows faster than the number of pairs.
    """
    none = F.array().cast("array<struct<start:int,end:int,value:string,gap:string>>")

    def step(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + F.char_length(pair["gap"])
        end = begin + F.char_length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"), pair["gap"].alias("gap"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    def all_blocks(pairs: Column) -> Column:
        def block(acc: Column, number: Column) -> Column:
            own = F.slice(pairs, number * BLOCK + 1, F.lit(BLOCK))
            placed = F.aggregate(own, F.struct(acc["at"].alias("at"), none.alias("spans")), step)
            return _bound(placed, lambda p: F.struct(
                p["at"].alias("at"), F.concat(acc["blocks"], F.array(p["spans"])).alias("blocks")
            ))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
        blocks = F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / BLOCK).cast("int"))
        return F.when(F.size(pairs) > 0, F.flatten(F.aggregate(blocks, start, block)["blocks"])).otherwise(none)

    return _bound(pairs, all_blocks)


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches, each with the text since the match before it as ``gap``."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.zip_with(gaps, values, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    return _placed(F.filter(pairs, lambda pair: pair["value"].isNotNull()))


def _masked(text: Column, kind: str) -> Column:
    """The text with a mask over the values of one kind, as long as before."""
    values = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))

    def covered(gap: Column, value: Column) -> Column:
        mask = F.when(_valid(kind, value), F.repeat(F.lit(MASK), F.char_length(value))).otherwise(value)
        return F.concat(gap, F.coalesce(mask, F.lit("")))

    return F.array_join(F.zip_with(F.split(text, PATTERNS[kind], -1), values, covered), "")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(IP_PARTS)
    if kind == "card":
        return F.char_length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    return F.lit(True)


def _is_valid(kind: str):
    return lambda span: _valid(kind, span["value"])


def _is_kind(kind: str):
    return lambda span: span["kind"] == kind


def located(documents: DataFrame) -> DataFrame:
    """Per row: doc_id, spans of the four formats, and the text with those spans masked (``rest``)."""
    text = documents.select("doc_id", text_of().alias("text"))
    needs = {"email": F.col("text").contains("@"), "phone": F.col("text").contains("+")}
    none = F.array().cast(SPANS)
    for kind in KINDS:
        found = F.filter(_matches(F.col("text"), PATTERNS[kind]), _is_valid(kind))
        text = text.withColumn(f"_{kind}", F.when(needs.get(kind, F.lit(True)), found).otherwise(none))

    def labelled(kind: str):
        return lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
            # The last whole word before the value.
            ascii_lower(F.coalesce(F.try_element_at(F.split(s["gap"], r"\s+"), F.lit(-2)), F.lit(""))).alias("pattern"),
        )

    def without(kind: str):
        return lambda rest: F.when(F.size(f"_{kind}") > 0, _masked(rest, kind)).otherwise(rest)

    base, rest = F.concat(*[F.transform(f"_{kind}", labelled(kind)) for kind in KINDS]), F.col("text")
    for kind in KINDS:
        rest = _bound(rest, without(kind))
    return text.select("doc_id", base.alias("base"), rest.alias("rest"))


def _value(word: Column) -> Column:
    return F.rtrim(F.ltrim(word, F.lit(OPENING)), F.lit(CLOSING))


def words_behind(spans: DataFrame, patterns: DataFrame) -> DataFrame:
    """(row, place, pattern, value) of the words behind ``patterns``, outside the spans found by format.

    Words are trimmed only after the others have been left out.
    """
    words = F.col("words")
    pairs = F.arrays_zip(words, F.slice(words, F.lit(2), F.size(words))).cast("array<struct<before:string,word:string>>")
    rows = (
        spans.select("row", F.split("rest", NEXT_WORD, -1).alias("words"))
        .select("row", F.posexplode(pairs).alias("at", "pair"))
        .select("row", (F.col("at") + 1).alias("place"), _pattern(F.col("pair.before")).alias("pattern"), "pair.word")
    )
    behind = keep(rows.join(patterns, "pattern", "left_semi"), "words-behind-patterns")
    return (
        behind.where(~F.col("word").contains(MASK))
        .select("row", "place", "pattern", _value(F.col("word")).alias("value")).where("value != ''")
    )


def _pattern(word: Column) -> Column:
    return ascii_lower(F.btrim(word, F.lit(SPACES)))


def word_uses(spans: DataFrame, wanted: DataFrame) -> DataFrame:
    """(pattern, uses): how often the ``wanted`` patterns stand in the texts."""
    words = spans.select(F.explode(F.split("rest", NEXT_WORD, -1)).alias("word"))
    words = words.select(_pattern(F.col("word")).alias("pattern"))
    return words.join(wanted, "pattern", "left_semi").groupBy("pattern").agg(F.count(F.lit(1)).alias("uses"))


def seeded_patterns(spans: DataFrame, seeds: DataFrame) -> DataFrame:
    """The patterns that may be learnt from ``seeds`` (pattern, value).

    Words that seeds follow by chance only are left out before the graph is
    built: most of what follows them is no identifier, so they could never be
    trusted, and with more text nearly every common word is one of them.
    """
    frequent = keep(
        seeds.where("pattern != ''").groupBy("pattern")
        .agg(F.count_distinct("value").alias("different"), F.count(F.lit(1)).alias("seeds"))
        .where(F.col("different") >= MIN_SEEDS),
        "frequent-patterns",
    )
    return keep(
        frequent.join(word_uses(spans, frequent), "pattern", "left")
        .where(F.col("seeds") >= MIN_SEED_SHARE * F.coalesce("uses", "seeds")).select("pattern"),
        "seeded-patterns",
    )


def trusted_values(seeds: DataFrame, candidates: DataFrame) -> DataFrame:
    """The (pattern, value) pairs of ``candidates`` whose pattern is trusted, judged from the ``seeds`` behind it."""
    both = seeds.select("pattern", "value", F.lit(1.0).alias("seed")).unionByName(
        candidates.select("pattern", "value", F.lit(0.0).alias("seed"))
    )
    edges = keep(
        both.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "pattern-graph"
    )
    scores = edges.groupBy("value").agg(F.max("seed").alias("score"))
    for _ in range(ROUNDS):
        patterns = keep(
            edges.join(scores, "value")
            .groupBy("pattern")
            .agg((F.sum("score") / (F.count(F.lit(1)) + 1)).alias("confidence")),
            "pattern-scores",
        )
        scores = edges.join(patterns, "pattern").groupBy("value").agg(
            F.greatest(F.max("seed"), F.max("confidence")).alias("score")
        )
    trusted = patterns.where(F.col("confidence") >= MIN_CONFIDENCE)
    return keep(
        edges.where("seed = 0").join(trusted, "pattern", "left_semi").select("pattern", "value"), "trusted-values"
    )


def identifiers(spans: DataFrame, behind: DataFrame, trusted: DataFrame) -> DataFrame:
    """The places (row, place) of trusted values among the words of ``spans``.

    A value that mostly stands behind trusted patterns, or has a long number, is
    reported wherever it stands.  Any other value with a digit is reported only
    behind a trusted pattern, and a word without digits not at all.
    """
    words = spans.select("row", F.posexplode(F.split("rest", NEXT_WORD, -1)).alias("place", "word"))
    words = words.select("row", "place", _value(F.col("word")).alias("value")).join(trusted.select("value"), "value", "left_semi")
    introduced = behind.join(trusted.select("pattern"), "pattern", "left_semi").select("row", "place", F.lit(1).alias("introduced"))
    places = keep(words.join(introduced, ["row", "place"], "left").fillna(0, ["introduced"]), "value-places")
    own = keep(
        places.groupBy("value").agg(F.avg("introduced").alias("share")).where(F.col("share") >= MIN_INTRODUCED_SHARE),
        "own-values",
    )
    anywhere = F.col("share").isNotNull() | F.col("value").rlike("[0-9]{6}")
    following = (F.col("introduced") == 1) & F.col("value").rlike("[0-9]")
    return places.join(own, "value", "left").where(anywhere | following).select("row", "place")


def personal_spans(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``base`` spans of the four formats and ``found`` spans from contexts.

    Both are arrays of (kind, start, end, value) ordered by kind and start;
    positions are code points with an exclusive end.  NULL and empty texts
    have no spans; repeated rows are reported separately.
    """
    spans = keep(located(documents).withColumn("row", F.monotonically_increasing_id()), "personal-spans")
    seeds = spans.select(F.explode("base").alias("s")).select("s.pattern", "s.value")
    patterns = seeded_patterns(spans, seeds)
    behind = words_behind(spans, patterns)
    places = identifiers(spans, behind, trusted_values(seeds.join(patterns, "pattern", "left_semi"), behind))
    places = keep(places.groupBy("row").agg(F.collect_list("place").alias("places")), "identifier-places")

    def word_of(word: Column) -> Column:
        return F.struct(F.lit("").alias("gap"), word.alias("value"))

    # Words are placed in the documents that need it only.
    needed = spans.join(places, "row", "left_semi")
    placed = needed.select("row", _placed(F.transform(F.split("rest", NEXT_WORD, -1), word_of)).alias("words"))
    found = places.join(placed, "row")

    def span(place: Column) -> Column:
        return _bound(F.get("words", place), lambda word: F.struct(
            F.lit("id").alias("kind"),
            (word["end"] - F.char_length(F.ltrim(word["value"], F.lit(OPENING)))).alias("start"),
            (word["end"] - F.char_length(F.ltrim(word["value"], F.lit(OPENING))) + F.char_length(_value(word["value"]))).alias("end"),
            _value(word["value"]).alias("value"),
        ))

    found = found.select("row", F.transform("places", span).alias("found"))
    plain = F.transform("base", lambda s: F.struct(s["kind"], s["start"], s["end"], s["value"]))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    return spans.join(found, "row", "left").select(
        "doc_id", plain.cast("array<struct<kind:string,start:int,end:int,value:string>>").alias("base"),
        F.coalesce(F.sort_array("found"), none).alias("found"),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    spans = personal_spans(read_documents(spark, folder))
    counts = [
        F.size(F.filter("base", _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS
    ]
    return spans.select(
        "doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat("base", "found")).alias("spans"),
    )
