"""How far the sources of a language differ in their vocabulary, and by which terms.

One translate table lower-cases A-Z and blanks everything that separates terms,
so a text becomes terms in two passes over its bytes.  Each document is counted
on its own, which gives a term's occurrences and the documents that hold it;
only the terms a group of documents really has are stored and summed.

A group's term probabilities p are smoothed by one occurrence of every term and
kept as whole numbers of billionths; groups are compared by the sum over all
terms of (p - q)^2 / q.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.common import keep, read_documents, text_of

# Tasks carry this module's functions with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Letters A-Z become small ones; every other ASCII character but a-z becomes a space.
TERM_BYTES = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))

MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Counted terms held by one task before they are handed on.
HELD_TERMS = 500_000

GROUP = ["lang", "source"]


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents), partly summed: a term may have several rows in a group."""

    def rows(counted: dict[tuple, tuple[Counter, Counter]]) -> Iterator[pd.DataFrame]:
        for (lang, source), (uses, holders) in counted.items():
            if uses:
                found = [term.decode() for term in uses]
                yield pd.DataFrame({
                    "lang": lang, "source": source, "term": found,
                    "n": list(uses.values()), "documents": [holders[term] for term in uses],
                })

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counted, held = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            for lang, source, text in zip(batch.lang, batch.source, batch.text, strict=True):
                own = Counter(terms(text))
                uses, holders = counted[lang, source]
                held -= len(uses)
                uses.update(own)
                holders.update(own.keys())
                held += len(uses)
                if held > HELD_TERMS:
                    yield from rows(counted)
                    counted.clear()
                    held = 0
        yield from rows(counted)

    texts = documents.select(*[text_of(c).alias(c) for c in GROUP], text_of().cast("binary").alias("text"))
    return texts.mapInPandas(count, "lang string, source string, term string, n long, documents long")


def billionths(part: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
    """floor(10^9 * part / whole) for 0 <= part <= whole < 9 * 10^15, by long division in three steps of 1000."""
    part, result = np.asarray(part, np.int64), 0
    for _ in range(3):
        part = part * 1000
        result = result * 1000 + part // whole
        part = part % whole
    return result


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _probability(count: Column, total: Column, size: Column) -> Column:
    """1 + floor(10^9 * (count + 1) / (total + size)) in decimals, which hold any count."""
    share = (F.lit(10**9).cast("decimal(10,0)") * (count + 1).cast("decimal(19,0)"))
    return 1 + F.call_function("div", share, (total + size).cast("decimal(19,0)"))


def _source_pairs(kept: DataFrame, groups: dict[str, list[tuple[str, int]]], sizes: dict[str, int]) -> DataFrame:
    """(lang, source, item, value), partly summed over the terms that any source of the language has."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                place = {source: i for i, (source, _) in enumerate(groups[lang])}
                totals = np.array([total for _, total in groups[lang]], np.int64) + sizes[lang]
                counts = np.zeros((len(place), len(rows)), np.int64)
                owners = [place[s] for own in rows.sources for s in own]
                counts[owners, np.repeat(np.arange(len(rows)), rows.sources.map(len))] = np.concatenate(rows.counts.to_list())
                p = 1 + billionths(counts + 1, totals[:, None])
                own = sums.setdefault(lang, np.zeros((len(place), len(place)), np.int64))
                for i in range(len(place)):
                    own[i] += distance(p[i], p).sum(axis=1)
        for lang, total in sums.items():
            if len(total) < 2:
                continue
            names = np.array([source for source, _ in groups[lang]], object)
            first, second = np.nonzero(~np.eye(len(names), dtype=bool))
            yield pd.DataFrame({"lang": lang, "source": names[first], "item": names[second], "value": total[first, second]})

    return kept.select("lang", "sources", "counts").mapInPandas(compare, "lang string, source string, item string, value long")


def divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Ranked rows (lang, source, part, item, value, rank) for every (lang, source) of ``documents``.

    Part ``pair`` lists the other sources of the language by their distance,
    part ``term`` the ``top`` terms that the source uses more than its language
    does.  Terms in fewer than ``min_documents`` documents of a language are
    left out; a source without terms still has its pairs, and all distances of
    a language without terms are 0.  NULL in lang, source or text counts as
    empty, and repeated rows count each time.  Other columns are not read.
    """
    counts = (
        # One shuffle by term serves both sums: a term's rows are at most one per source and task.
        term_counts(documents).repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .groupBy("lang", "term")
        .agg(
            F.sum("n").alias("total"), F.sum("documents").alias("documents"),
            F.collect_list(F.struct("source", "n")).alias("uses"),
        )
    )
    kept = keep(
        counts.where(F.col("documents") >= min_documents).select(
            "lang", "term", "total", F.col("uses.source").alias("sources"), F.col("uses.n").alias("counts")
        ),
        "kept-terms",
    )
    uses = kept.select("lang", "term", "total", F.explode(F.arrays_zip("sources", "counts")).alias("use")).select(
        "lang", F.col("use.sources").alias("source"), "term", F.col("use.counts").alias("n"), "total"
    )
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("size"), F.sum("total").alias("lang_total"))
    named = documents.select(*[text_of(c).alias(c) for c in GROUP]).distinct()
    groups = keep(
        named.join(uses.groupBy(*GROUP).agg(F.sum("n").alias("source_total")), GROUP, "left")
        .join(sizes, "lang", "left").fillna(0, ["source_total", "size", "lang_total"]),
        "term-totals",
    )

    # One row per source of a language.  The result has a row for every pair of them, so they are few.
    by_lang, size_of = defaultdict(list), {}
    for row in groups.sort(*GROUP).toLocalIterator():
        by_lang[row.lang].append((row.source, row.source_total))
        size_of[row.lang] = row.size
    shared = _source_pairs(kept, dict(by_lang), size_of).groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
    pairs = others.where("source != item").join(shared, [*GROUP, "item"], "left").fillna(0, ["value"])

    p, q = F.col("p"), F.col("q")
    distinctive = (
        uses.join(groups, GROUP)
        .withColumn("p", _probability(F.col("n"), F.col("source_total"), F.col("size")))
        .withColumn("q", _probability(F.col("total"), F.col("lang_total"), F.col("size")))
        .where(p > q)
        .select(*GROUP, F.col("term").alias("item"), F.call_function("div", (p - q) * (p - q), q).alias("value"))
    )
    best = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", F.row_number().over(best).alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(distinctive, "term").where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The sources of each language against each other, and the terms that set each of them apart."""
    return divergence(read_documents(spark, folder))
