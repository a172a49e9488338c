"""Scoring texts with a subword language model.

The model draws pieces of a public tokenizer's vocabulary one after another,
each with its own probability.  A word can be cut into pieces in many ways; its
probability is the sum over all of them, which a forward recursion over the
word's lattice computes in log space.  The vocabulary's ranks give every piece
a first score, and the training texts refine it.

Every different word is scored once.  The most frequent words travel to the
documents in a table of fixed size; the others are joined.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.common import keep, read_documents, text_of
from carepulse.llm.packing import encoder, read_ranks, read_vocabulary

# Tasks carry these functions with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# So many words, the most frequent ones, are sent to every task: under 6 MB.
CARRIED_WORDS = 200_000
# The vocabulary's ranks count as much as so many training pieces.
PRIOR_PIECES = 10_000.0
LONGEST_IN_BATCH = 40

_BASE = np.uint64(0x100000001B3)
_WORDS_KEPT = 300_000


class Lattice:
    """Log10 probability of words, summed over all ways to cut them into pieces."""

    def __init__(self, pieces: dict[bytes, float]) -> None:
        """``pieces`` maps each piece to its natural-log probability."""
        self.pieces = pieces
        self.by_length = {}
        for length in sorted({len(p) for p in pieces}):
            own = [p for p in pieces if len(p) == length]
            letters = np.frombuffer(b"".join(own), np.uint8).reshape(-1, length)
            keys = self._prefixes(letters)[-1]
            order = np.argsort(keys)
            self.by_length[length] = keys[order], np.array([pieces[p] for p in own])[order]

    @staticmethod
    def _prefixes(letters: np.ndarray) -> np.ndarray:
        """Rolling hashes of the first 0, 1, ... letters of every row."""
        hashes = np.zeros((letters.shape[1] + 1, len(letters)), np.uint64)
        for j in range(letters.shape[1]):
            hashes[j + 1] = hashes[j] * _BASE + letters[:, j] + np.uint64(1)
        return hashes

    def _equally_long(self, letters: np.ndarray) -> np.ndarray:
        hashes, size = self._prefixes(letters), letters.shape[1]
        forward = np.full((size + 1, len(letters)), -np.inf)
        forward[0] = 0
        for end in range(1, size + 1):
            for length, (keys, scores) in self.by_length.items():
                if length > end:
                    break
                part = hashes[end] - hashes[end - length] * _BASE ** np.uint64(length)
                at = np.minimum(np.searchsorted(keys, part), len(keys) - 1)
                hit = np.flatnonzero(keys[at] == part)
                forward[end, hit] = np.logaddexp(forward[end, hit], forward[end - length, hit] + scores[at[hit]])
        return forward[size]

    def _long(self, word: bytes) -> float:
        forward = [0.0] + [-math.inf] * len(word)
        for end in range(1, len(word) + 1):
            terms = [
                forward[end - k] + self.pieces[part]
                for k in self.by_length
                if k <= end and (part := word[end - k : end]) in self.pieces
            ]
            top = max(terms)
            forward[end] = top + math.log(sum(math.exp(t - top) for t in terms))
        return forward[-1]

    def score(self, words: list[bytes]) -> np.ndarray:
        sizes, out = np.array([len(w) for w in words], np.int64), np.zeros(len(words))
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            if size > LONGEST_IN_BATCH:
                out[own] = [self._long(words[i]) for i in own.tolist()]
            elif size:
                letters = np.frombuffer(b"".join([words[i] for i in own.tolist()]), np.uint8)
                out[own] = self._equally_long(letters.reshape(-1, size))
        return out / math.log(10)


def _tokens(text: str) -> list[bytes]:
    return text.encode().lower().split()


def count_words(documents: DataFrame) -> DataFrame:
    """(word, trained, uses): its count in training documents and in all; needs text and ``held_out``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            trained, other = Counter(), Counter()
            for text, held_out in zip(batch.text, batch.held_out, strict=True):
                (other if held_out else trained).update(_tokens(text))
            words = list(trained.keys() | other.keys())
            counts = [trained[w] for w in words]
            yield pd.DataFrame({"word": words, "trained": counts, "uses": [c + other[w] for c, w in zip(counts, words)]})

    rows = documents.select("text", "held_out").mapInPandas(run, "word binary, trained long, uses long")
    return rows.groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("uses").alias("uses"))


def piece_scores(words: DataFrame, ends: int, vocabulary: bytes) -> tuple[dict[bytes, float], float]:
    """Natural-log probability of every piece and of the end of a text, from the words of training texts.

    A word's pieces are counted as the tokenizer cuts it.  The result has the
    size of the vocabulary.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = encoder(vocabulary)
        for batch in batches:
            cut = [tokenizer.encode_ordinary(" " + word.decode("utf-8", "replace")) for word in batch.word]
            weights = np.repeat(batch.trained.to_numpy(np.float64), [len(c) for c in cut])
            counts = np.bincount(np.concatenate([np.zeros(0, np.int64), *cut]).astype(np.int64), weights)
            found = np.flatnonzero(counts)
            yield pd.DataFrame({"piece": found, "uses": counts[found]})

    rows = words.where("trained > 0").select("word", "trained").mapInPandas(run, "piece long, uses double")
    counts = {row.piece: row.uses for row in rows.groupBy("piece").agg(F.sum("uses").alias("uses")).collect()}
    ranks = read_ranks(vocabulary)
    harmonic = sum(1 / (rank + 10) for rank in ranks.values())
    uses = {p: counts.get(rank, 0.0) + PRIOR_PIECES / (rank + 10) / harmonic for p, rank in ranks.items()}
    total = sum(uses.values()) + ends + 1
    return {p: math.log(n / total) for p, n in uses.items()}, math.log((ends + 1) / total)


def frequent_words(scored: DataFrame, most: int) -> pd.DataFrame:
    """The most frequent words, ``most`` at the most.

    A histogram over the counts, with eight steps per doubling, gives the
    count from which so few words are left; nothing is sorted or cut off.
    """
    level = F.floor(8 * F.log2("uses"))
    fewest, words = None, 0
    for row in sorted(scored.groupBy(level.alias("level")).count().collect(), key=lambda r: -r.level):
        words += row["count"]
        if words > most:
            break
        fewest = row.level
    chosen = scored.where(level >= fewest if fewest is not None else F.lit(False))
    return chosen.toPandas().sort_values("key")


def score_texts(documents: DataFrame, held_out: Column, vocabulary: bytes) -> DataFrame:
    """Scores every row of ``documents`` with models learnt from the rows that are not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (a
    word model with one added to every count) and score (the subword model),
    both log10 probabilities of the whole text and its end.  A-Z is
    lower-cased; a NULL text is empty and has the end only.  Without training
    rows the subword model rests on the vocabulary's ranks.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"), held_out.alias("held_out")
    )
    words = keep(count_words(texts), "word-counts")
    ends = texts.where(~F.col("held_out")).count()
    seen = words.agg(F.coalesce(F.sum("trained"), F.lit(0)).alias("n"), F.count_if(F.col("trained") > 0).alias("v")).first()
    train_tokens, distinct = seen.n + ends, seen.v + (ends > 0)
    pieces, end_score = piece_scores(words, ends, vocabulary)
    weight = math.log10(train_tokens + distinct + 1)

    def score_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(pieces)
        for batch in batches:
            yield pd.DataFrame(
                {
                    "key": np.array([xxhash.xxh3_64_intdigest(w) for w in batch.word], np.uint64).view(np.int64),
                    "trained": batch.trained,
                    "uses": batch.uses,
                    "score": lattice.score([b" " + w for w in batch.word]),
                }
            )

    scored = keep(words.mapInPandas(score_words, "key long, trained long, uses long, score double"), "word-scores")
    carried = frequent_words(scored, CARRIED_WORDS)
    keys, known = carried.key.to_numpy(), (carried.trained > 0).to_numpy()
    base, score = np.log10(carried.trained.to_numpy() + 1.0), carried.score.to_numpy()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes: dict[bytes, int] = {}
        for batch in batches:
            out = []
            for text in batch.text:
                if len(hashes) > _WORDS_KEPT:
                    hashes.clear()
                own = _tokens(text)
                for word in own:
                    if word not in hashes:
                        hashes[word] = xxhash.xxh3_64_intdigest(word)
                found = np.fromiter(map(hashes.__getitem__, own), np.uint64, len(own)).view(np.int64)
                at = np.minimum(np.searchsorted(keys, found), max(len(keys) - 1, 0))
                hit = keys[at] == found if len(keys) else np.zeros(len(found), bool)
                at = at[hit]
                rest, times = np.unique(found[~hit], return_counts=True)
                out.append((len(own) + 1, int(known[at].sum()), base[at].sum(), score[at].sum(), rest, times))
            columns = ["n_tokens", "n_known", "base", "score", "rest", "times"]
            yield pd.DataFrame(out, columns=columns).assign(doc_id=batch.doc_id.array, held_out=batch.held_out.array)

    rows = texts.mapInPandas(
        read,
        "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, "
        "rest array<long>, times array<long>",
    )
    rows = keep(rows.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    others = rows.select("row", F.explode(F.arrays_zip("rest", "times")).alias("word"))
    others = others.select("row", F.col("word.rest").alias("key"), "word.times")
    values = scored.select("key", "trained", F.col("score").alias("word_score"))
    sums = others.join(values, "key").groupBy("row").agg(
        F.sum(F.when(F.col("trained") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.col("trained") + 1)).alias("more_base"),
        F.sum(F.col("times") * F.col("word_score")).alias("more_score"),
    )

    def plus(name: str, constant: float) -> Column:
        return F.col(name) + F.coalesce(f"more_{name}", F.lit(0)) + F.lit(constant)

    return (
        rows.withColumnRenamed("n_known", "known")
        .join(sums, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            plus("known", int(ends > 0)).cast("long").alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (plus("base", math.log10(ends + 1)) - F.col("n_tokens") * F.lit(weight)).alias("base_score"),
            plus("score", end_score / math.log(10)).alias("score"),
        )
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; one document in seven, by its id, is held out from training."""
    share = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    return score_texts(read_documents(spark, folder), share == 2, read_vocabulary())
