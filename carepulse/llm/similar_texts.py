"""Near-duplicate documents: an exact Jaccard join of their word shingles.

The join never compares documents that share nothing rare.  Two sets as
similar as asked may differ in a few elements only (the allowance), so

* a document with more shingles of its own than its allowance has no partner
  and leaves at once.  A fixed part of all possible shingles is counted for
  this, in every document;
* the others are indexed by a prefix of their shingles, rare ones first.  Rare
  shingles are indexed singly.  Frequent ones are dealt into small classes and
  indexed in pairs; the prefix is extended until, whatever the allowance takes
  away, one single or one pair must be common to both documents;
* in every list of the index, the document with the fewest rare shingles, most
  likely the one that the others were copied from, is compared with all others.
  What it connects needs no comparison with each other.  The rest of the list
  is compared with everything it is not yet connected to.

Before two documents are compared in full, 64 bytes of each rule out most
pairs: for 512 classes of shingles they tell whether a document has an odd
number of them.  Every class in which two documents differ stands for at least
one shingle that only one of them has, so no similar pair is ever ruled out.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.common import in_parts, keep, read_documents, text_of
from carepulse.llm.components import connected

# Tasks carry this module's functions with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A shingle in so many of the indexed documents is frequent.
FREQUENT = 20
# Longer lists of the index are compared in blocks of about this many documents.
BLOCK = 4096
PARITIES = [f"odd{k}" for k in range(8)]

_MIX = np.uint64(0x9E3779B97F4A7C15)
_WORDS_KEPT = 150_000


class _Hashes(dict):
    """Hash of each word, remembered while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _WORDS_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def shingles(text: str, width: int, hashes: dict) -> np.ndarray:
    """Sorted 64-bit hashes of the different ``width``-word shingles; of all words if there are fewer."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(width, len(own))
    total = np.full(len(own) - size + 1, size, np.uint64)
    for k in range(size):
        total = _mixed(total + own[k : len(own) - size + 1 + k])
    return np.unique(total)


def _allowance(n: int, percent: int) -> int:
    """How many of n elements can be missing from a set that is at least ``percent`` similar."""
    return n * (100 - percent) // 100


def _counted(percent: int) -> int:
    """Shingles with a hash below this bound are counted: 1.7 times the allowance, as a part of all."""
    return int(min(1.0, 1.7 * (100 - percent) / 100) * (2**64 - 1))


def entries(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The document's entries in the index.

    With prefixes ordered alike (rare before frequent, then by hash), two
    similar documents share an entry: dropping fewer elements than a prefix
    has guarantees leaves a rare element, or two of one class, in common.  A
    class with p elements in the prefix guarantees p - 1 of them.  The number
    of classes follows the document's size; documents near the next size step
    use both numbers.
    """
    n = len(tokens)
    need = _allowance(n, percent) + 1
    common = np.isin(tokens, frequent, assume_unique=True)
    rare = tokens[~common][:need]
    if len(rare) == need:
        return rare
    often, found = tokens[common], [rare]
    for step in {n.bit_length(), (n * 100 // percent).bit_length()}:
        classes = np.uint64(max(1, (1 << step) // 16))
        members: dict[int, list[int]] = {}
        left = need - len(rare)
        for token, own in zip(often.tolist(), (_mixed(often) % classes).tolist(), strict=True):
            members.setdefault(own, []).append(token)
            left -= len(members[own]) > 1
            if not left:
                break
        pairs = [pair for own in members.values() for pair in combinations(own, 2)]
        if pairs:
            first, second = np.array(pairs, np.uint64).T
            found.append(_mixed(_mixed(first) + second))
    return np.unique(np.concatenate(found))


def parities(tokens: np.ndarray) -> np.ndarray:
    """One bit for each of 512 classes of shingles: whether the document has an odd number of them."""
    counts = np.bincount((tokens % np.uint64(512)).astype(np.int64), minlength=512)
    return np.packbits((counts % 2).astype(np.uint8)).view(np.int64)


def _sets(documents: DataFrame, width: int, percent: int, whole: bool) -> DataFrame:
    """Name and size of each document's shingle set, with its counted shingles or with all of them."""
    bound = np.uint64(_counted(percent))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _Hashes()
        for batch in in_parts(batches):
            sets = [shingles(text, width, hashes) for text in batch.text]
            node = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
            n = np.array([len(s) for s in sets], np.int64)
            if not whole:
                counted = [s[: np.searchsorted(s, bound)].view(np.int64) for s in sets]
                yield pd.DataFrame({"doc_id": batch.doc_id, "text_hash": batch.text_hash, "node": node, "n": n, "counted": counted})
            else:
                odd = np.array([parities(s) for s in sets], np.int64).reshape(-1, len(PARITIES))
                rows = pd.DataFrame({"node": node, "n": n, "tokens": [s.view(np.int64) for s in sets]})
                yield rows.assign(**dict(zip(PARITIES, odd.T, strict=True)))

    counted = "doc_id long, text_hash long, node long, n long, counted array<long>"
    full = "node long, n long, tokens array<long>, " + ", ".join(f"{name} long" for name in PARITIES)
    return documents.mapInPandas(run, full if whole else counted)


def _side(sets: DataFrame, name: str) -> DataFrame:
    """Size and parities of all sets, for one side of a pair."""
    return sets.select(F.col("node").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("n", *PARITIES)])


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether sizes and parities allow two sets to be similar."""
    sizes = F.col(f"{a}_n"), F.col(f"{b}_n")
    apart = reduce(add, [F.bit_count(F.col(f"{a}_{c}").bitwiseXOR(F.col(f"{b}_{c}"))) for c in PARITIES])
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (
        (100 + percent) * apart <= (100 - percent) * (sizes[0] + sizes[1])
    )


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of similar sets among ``pairs``, by their exact similarity."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            shared = np.array(
                [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(batch.x, batch.y, strict=True)], np.int64
            )
            union = batch.x.map(len).to_numpy(np.int64) + batch.y.map(len).to_numpy(np.int64) - shared
            yield batch.loc[100 * shared >= percent * union, ["a", "b"]]

    left = sets.select(F.col("node").alias("a"), F.col("tokens").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("tokens").alias("y"))
    both = pairs.join(right, "b").join(left, "a").select("a", "b", "x", "y")
    return both.mapInPandas(compare, "a long, b long")


def _connected_sets(index: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, root) for all sets that have a similar one."""
    ends = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    leading = index.groupBy("entry").agg(
        F.min_by("node", F.struct("rare", "node")).alias("lead"),
        F.count(F.lit(1)).alias("members"),
        F.min("node").alias("low"),
        F.max("node").alias("high"),
    )
    leading = leading.where("low != high").drop("low", "high")
    lists = keep(index.drop("rare").join(leading, "entry"), "index-lists")
    tests = lists.where("node != lead").select(F.col("node").alias("a"), F.col("lead").alias("b")).select(*ends).distinct()
    tests = tests.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b").where(_possible("a", "b", percent))
    groups = connected(_linked(tests.select("a", "b"), sets, percent))

    of_lead = groups.select(F.col("node").alias("lead"), F.col("root").alias("lead_root"))
    rows = lists.join(groups, "node", "left").join(of_lead, "lead", "left")
    root = F.coalesce("root", "node")
    rows = rows.select("entry", "node", "members", root.alias("root"), (root != F.coalesce("lead_root", "lead")).alias("open"))
    rows = keep(rows, "index-groups")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    loose = rows.where("open").select(
        "entry", F.col("node").alias("a"), F.col("root").alias("a_root"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block")
    )
    others = rows.join(rows.where("open").select("entry").distinct(), "entry", "left_semi").select(
        "entry", F.col("node").alias("b"), F.col("root").alias("b_root"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block")
    )
    pairs = loose.join(_side(sets, "a"), "a").join(others.join(_side(sets, "b"), "b"), ["entry", "block"])
    pairs = pairs.where((F.col("a_root") != F.col("b_root")) & _possible("a", "b", percent)).select(*ends).distinct()
    more = keep(_linked(pairs, sets, percent), "similar-pairs")
    if more.isEmpty():
        return groups
    return connected(more.unionByName(groups.select(F.col("node").alias("a"), F.col("root").alias("b"))))


def similar_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``documents``: doc_id, n_shingles, component_id, text_hash and component.

    Documents are linked if ``percent`` of their joint shingles are common to
    both; the component is the smallest doc_id reached through links.  Case
    (A-Z) is ignored.  A text with fewer than ``width`` words is one shingle;
    one without words, or NULL, is linked with nothing.  Repeated rows belong to
    one component.  Where different texts have the same doc_id, their hashes tell
    them apart, and ``component``, NULL for texts without words, tells the components apart.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"), F.xxhash64(text_of()).alias("text_hash"))
    sketches = keep(_sets(texts, width, percent, whole=False), "shingle-sets")
    names = sketches.drop("counted")

    # Shingles that only one set has, counted per set.
    owners = sketches.select("node", F.explode("counted").alias("token")).groupBy("token").agg(
        F.min("node").alias("node"), F.max("node").alias("other")
    )
    alone = owners.where("node = other").groupBy("node").agg(F.count(F.lit(1)).alias("own"))
    distinct = names.where("n > 0").groupBy("node", "n").agg(F.min("doc_id").alias("doc_id"))
    allowed = F.floor(F.col("n") * (100 - percent) / 100)
    partners = keep(
        distinct.join(alone, "node", "left").where(F.coalesce("own", F.lit(0)) <= allowed).select(
            F.col("doc_id").alias("wanted")
        ),
        "documents-to-index",
    )
    wanted = texts.drop("text_hash").join(partners, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    sets = keep(_sets(wanted, width, percent, whole=True).where("n > 0"), "indexed-sets")

    tokens = sets.select("node", F.explode("tokens").alias("token"))
    often = keep(
        tokens.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where(F.col("sets") >= FREQUENT).select("token"),
        "frequent-shingles",
    )
    frequent = tokens.join(often, "token").groupBy("node").agg(F.collect_list("token").alias("frequent"))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.zeros(0, np.int64)
        for batch in in_parts(batches):
            found = [
                entries(t.view(np.uint64), (none if f is None else f).view(np.uint64), percent)
                for t, f in zip(batch.tokens, batch.frequent, strict=True)
            ]
            rows = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            times = [len(f) for f in found]
            rare = [len(t) - (0 if f is None else len(f)) for t, f in zip(batch.tokens, batch.frequent, strict=True)]
            yield pd.DataFrame(
                {"entry": rows, "node": np.repeat(batch.node.to_numpy(), times), "rare": np.repeat(np.array(rare, np.int64), times)}
            )

    indexed = sets.join(frequent, "node", "left").select("node", "tokens", "frequent")
    entries_of = keep(indexed.mapInPandas(index, "entry long, node long, rare long"), "shingle-index")
    connections = _connected_sets(entries_of, sets, percent)
    names = names.join(connections, "node", "left").withColumn("node", F.coalesce("root", "node"))
    groups = names.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("component_id"))
    return names.join(groups, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "text_hash", F.when(F.col("n") > 0, F.col("node")).alias("component"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    groups = similar_groups(read_documents(spark, folder), width=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")
