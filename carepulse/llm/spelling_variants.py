"""Groups of spelling variants: words that differ by one letter, led by the commonest spelling.

Every word is marked with a terminator and written in all its rotations.  A
rotation that begins behind an edited letter has that letter at its very end,
so two words that differ by a replacement share all of a rotation but the last
letter, and a word with one letter more shares it with a whole rotation of the
shorter word.  Sorting the rotations by what stands before the last letter
therefore brings all neighbours together, and a group holds one word per letter
of the alphabet at most.

Words are handled as numbers in order of frequency, so the best neighbour of a
word is simply the smallest.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.llm.common import keep, text_of

# Tasks carry this module's functions with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Letters of words; only A-Z are lower-cased.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
TERMINATOR = "$"

MIN_LETTERS = 5
MIN_USES = 3
# A spelling leads another if it is used at least so many times as often.
DOMINANCE = 2

# Counted words held by one task before they are handed on, and rotations handed on at once.
HELD_WORDS = 50_000
HELD_ROTATIONS = 50_000

# Longer rotations are named by two hashes modulo this prime, so that a word's rotations take linear room.
LONG = 64
PRIME = 2**127 - 1
BASE = 0x9E3779B97F4A7C15F39CC0605CEDC835

# What a rotation without its last letter stands for: the whole rotation of a shorter word, a letter that is the
# first of its run of equal letters, or any other letter.
WHOLE, FIRST, OTHER = 0, 1, 2


def lower(word: str) -> str:
    return word.lower() if word.isascii() else word.translate(_LOWER)


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n) of all words in ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses: Counter[str] = Counter()
        for batch in batches:
            for text in batch.text:
                uses.update(RUN.findall(text))
                if len(uses) > HELD_WORDS:
                    yield pd.DataFrame({"word": map(lower, uses), "n": uses.values()})
                    uses.clear()
        if uses:
            yield pd.DataFrame({"word": map(lower, uses), "n": uses.values()})

    found = documents.select(text_of().alias("text")).mapInPandas(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _long_names(word: str, gaps: range, skip: int) -> list[str]:
    """Names of the rotations that leave out ``skip`` letters at each gap."""
    sums = list(accumulate(map(ord, word), lambda h, c: (h * BASE + c) % PRIME, initial=0))
    powers = list(accumulate(word, lambda p, _: p * BASE % PRIME, initial=1))
    end = len(word)
    return [f"{end - skip}:{i}:{sums[i]:x}:{(sums[end] - sums[i + skip] * powers[end - i - skip]) % PRIME:x}" for i in gaps]


def rotations(word: str) -> tuple[list[str], list[int]]:
    """All rotations of the marked word, whole and without their last letter, and what each stands for."""
    gaps, letters = range(len(word) + 1), range(len(word))
    whole = (
        _long_names(word, gaps, 0) if len(word) > LONG
        else [word[i:] + TERMINATOR + word[:i] for i in gaps]
    )
    without = (
        _long_names(word, letters, 1) if len(word) > LONG + 1
        else [word[i + 1 :] + TERMINATOR + word[:i] for i in letters]
    )
    kinds = [OTHER if i and word[i] == word[i - 1] else FIRST for i in letters]
    return whole + without, [WHOLE] * len(gaps) + kinds


def _rotated(words: DataFrame) -> DataFrame:
    def rotate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, kinds, ids = [], [], []
            for own, word in zip(batch.id, batch.word, strict=True):
                name, kind = rotations(word)
                names += name
                kinds += kind
                ids += [own] * len(kind)
                if len(names) > HELD_ROTATIONS:
                    yield pd.DataFrame({"rotation": names, "kind": np.array(kinds, np.int8), "id": ids})
                    names, kinds, ids = [], [], []
            if names:
                yield pd.DataFrame({"rotation": names, "kind": np.array(kinds, np.int8), "id": ids})

    return words.select("id", "word").mapInPandas(rotate, "rotation string, kind byte, id long")


def _neighbours(words: DataFrame) -> DataFrame:
    """(id, n_near, best): how many words are one edit away from each, and the smallest of their ids.

    Equal letters in a row can each be left out with the same result, so a
    longer word counts as the neighbour of a shorter one by the first only.
    """
    group = Window.partitionBy("rotation").orderBy(F.col("kind") == WHOLE, "id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    own, kind = F.col("id"), F.col("kind")

    def when(condition, value):
        return F.when(condition, value)

    scanned = _rotated(words).select(
        "id", "kind",
        F.count(F.lit(1)).over(group).alias("rows"),
        F.count(when(kind != WHOLE, 1)).over(group).alias("alike"),
        F.count(when(kind == FIRST, 1)).over(group).alias("longer"),
        F.min(when(kind != WHOLE, own)).over(group).alias("least"),
        F.nth_value("id", 2).over(group).alias("second"),
        F.min(when(kind == FIRST, own)).over(group).alias("least_longer"),
        F.min(when(kind == WHOLE, own)).over(group).alias("shorter"),
    ).where("rows > 1")
    replaced = when(F.col("alike") > 1, when(own == F.col("least"), F.col("second")).otherwise(F.col("least")))
    shorter = when(kind == FIRST, F.col("shorter"))
    found = scanned.select(
        "id",
        when(kind == WHOLE, F.col("longer")).otherwise(F.col("alike") - 1 + shorter.isNotNull().cast("long")).alias("near"),
        when(kind == WHOLE, F.col("least_longer")).otherwise(F.least(replaced, shorter)).alias("best"),
    )
    return found.where("near > 0").groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(id, root) for rows (id, form): the last word reached by following forms.

    Each step doubles the length of the paths followed; a form is used at least
    twice as often as its word, so paths are short.
    """
    roots = keep(forms.select("id", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        further = keep(roots.join(ahead, "root", "left").select("id", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        if further.where("next IS NOT NULL").isEmpty():
            return further.select("id", "root")
        roots = further.drop("next")


def spelling_groups(documents: DataFrame, min_letters: int = MIN_LETTERS, min_uses: int = MIN_USES) -> DataFrame:
    """One row per word of ``documents``: word, form, root, n, n_near and form_n.

    A word's form is the most frequent word one inserted, deleted or replaced
    letter away (of equally frequent ones the first in code-point order), if it
    is used ``DOMINANCE`` times as often; else NULL.  The root is the end of the
    chain of forms.  Words shorter than ``min_letters`` or used less than
    ``min_uses`` times are left out.  NULL and empty texts have no words;
    repeated rows count each time; only ``text`` is read.
    """
    counted = word_counts(documents).where((F.length("word") >= min_letters) & (F.col("n") >= min_uses))
    # The beginning of a word is all that the range boundaries need to hold.
    ordered = counted.repartitionByRange(F.desc("n"), F.substring("word", 1, 32)).sortWithinPartitions(F.desc("n"), "word")
    words = keep(ordered.withColumn("id", F.monotonically_increasing_id()), "numbered-words")

    near = keep(_neighbours(words), "near-words")
    best = words.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    leads = F.col("form_n") >= DOMINANCE * F.col("n")
    known = words.join(near, "id", "left").join(best, "best", "left")
    known = keep(
        known.select(
            "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best")).alias("best"),
            F.when(leads, F.col("form")).alias("form"), F.when(leads, F.col("form_n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(known.where("best IS NOT NULL").select("id", F.col("best").alias("form")))
    ends = words.select(F.col("id").alias("root"), F.col("word").alias("end"))
    return (
        known.join(roots.join(ends, "root").select("id", "end"), "id", "left")
        .select("word", "form", F.coalesce("end", "word").alias("root"), "n", "n_near", "form_n")
    )
