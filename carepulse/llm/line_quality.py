"""Quality rules: statistics of a text, and lines that many documents of a host share.

Lines such as menus, notices and templates say nothing about the document they
stand in.  Every normalised line is hashed, the documents that hold it are
counted per host, and lines that too large a share of them hold are taken out.
A document that is left with too little of its text is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.common import SPACES, WORD, ascii_lower, keep, read_documents, text_of, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line is boilerplate in more than this share of a host's documents, if these are more than a few.
MAX_HOST_PERCENT = 1
MAX_DOCUMENTS_PER_HOST = 5
# Rejected if boilerplate lines hold more than this share of a document's words, or leave too few of them.
MAX_REMOVED_SHARE = 0.8


def _repeated_words(tokens: Column) -> Column:
    """Words that stand in a three-word window found twice or more, from the array of words."""
    windows = F.transform(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2)).alias("h"), i.alias("i")),
    )
    return F.sort_array(windows)


def _starts(windows: Column) -> Column:
    """Positions, in order, of the windows that have an equal neighbour in sorted order."""
    same = lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False))
    marked = F.transform(
        windows, lambda x, k: F.when(same(x, F.get(windows, k + 1)) | (same(x, F.get(windows, k - 1)) & (k > 0)), x["i"])
    )
    return F.sort_array(F.filter(marked, lambda i: i.isNotNull()))


def _covered(starts: Column) -> Column:
    """Words covered by three-word windows at these positions."""
    steps = F.transform(starts, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - p, F.lit(3))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)


def text_statistics(documents: DataFrame, host: str = "source") -> DataFrame:
    """Per row: doc_id, host, the base statistics, and its distinct lines as (hash, words in them)."""
    text = documents.select("doc_id", F.col(host).alias("host"), text_of().alias("text"))
    split = text.select(
        "*",
        words(F.col("text")).alias("tokens"),
        F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD)).alias("lines"),
    )
    windows = split.withColumn("windows", _repeated_words(F.col("tokens")))
    found = windows.withColumn("starts", _starts(F.col("windows")))
    keyed = F.transform(
        "lines",
        lambda line: F.struct(
            F.xxhash64(ascii_lower(F.btrim(line, F.lit(SPACES)))).alias("line"),
            F.regexp_count(line, F.lit(WORD)).cast("long").alias("words"),
        ),
    )
    return found.select(
        "doc_id",
        "host",
        F.size("tokens").cast("long").alias("n_words"),
        F.char_length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _covered(F.col("starts")).alias("n_repeat_words"),
        keyed.alias("lines"),
    )


def judged(
    documents: DataFrame,
    host: str = "source",
    max_documents: int = MAX_DOCUMENTS_PER_HOST,
    max_removed: float = MAX_REMOVED_SHARE,
) -> DataFrame:
    """One row per document with its statistics, ``base_failed``, ``removed_words`` and ``kept``.

    A line stays if at most ``max_documents`` or ``MAX_HOST_PERCENT`` of its
    host's documents hold it.  A NULL text has no words and fails; documents with a NULL host form a host
    of their own.  Repeated rows are judged like separate documents.
    """
    stats = keep(
        text_statistics(documents, host).withColumn("row", F.monotonically_increasing_id()), "text-statistics"
    )
    lines = stats.select("row", "host", F.explode("lines").alias("line")).select("row", "host", "line.*")
    per_document = stats.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: x["line"]))).alias("line"))
    hosts = keep(
        stats.groupBy(F.col("host").alias("common_host")).agg(F.count(F.lit(1)).alias("host_documents")), "host-sizes"
    )
    shared = (
        per_document.groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") > max_documents)
    )
    common = keep(
        shared.join(hosts, F.col("host").eqNullSafe(F.col("common_host")))
        .where(100 * F.col("documents") > MAX_HOST_PERCENT * F.col("host_documents"))
        .select("common_host", F.col("line").alias("common_line")),
        "common-lines",
    )
    removed = (
        lines.join(common, (F.col("line") == F.col("common_line")) & F.col("host").eqNullSafe(F.col("common_host")))
        .groupBy("row")
        .agg(F.sum("words").alias("removed_words"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    removed_words = F.coalesce("removed_words", F.lit(0))
    depleted = (F.col("removed_words") > max_removed * F.col("n_words")) | (F.col("n_words") - F.col("removed_words") < MIN_WORDS)
    return (
        stats.drop("lines")
        .join(removed, "row", "left")
        .withColumn("removed_words", removed_words)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~depleted)
        .drop("row", "host")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The base statistics and the verdict for every document, with its source as the host."""
    return judged(read_documents(spark, folder)).drop("removed_words")
