"""Exact duplicates by deterministic block naming.

A text is cut into blocks of a fixed size.  The blocks that occur more than
once are sorted and numbered, so equal blocks, and only those, share a name.
Names of adjacent blocks are then paired and the pairs named in the same way,
halving each document's sequence until one name is left.  Documents are equal
exactly if they have equally many blocks and the same last name; no
fingerprint can collide.  A document with a block or pair that occurs once has
no copy and needs no further names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.common import ascii_lower, keep, read_documents, text_of

BLOCK_CHARS = 4096

# Stands where the last block of an odd sequence has no neighbour; names count from 0.
_NOBODY = -1


def _names(items: DataFrame, *keys: str) -> DataFrame:
    """Integer names of the keys that occur more than once, in sorted order.

    The order is by hash and then by the keys themselves: the hash is all that
    the range boundaries need to hold.
    """
    repeated = items.groupBy(*keys).agg(F.count(F.lit(1)).alias("uses")).where("uses > 1").drop("uses")
    ranges = repeated.withColumn("hash", F.xxhash64(*keys)).repartitionByRange("hash")
    ordered = ranges.sortWithinPartitions("hash", *keys).drop("hash")
    return keep(ordered.withColumn("name", F.monotonically_increasing_id()), "block-names")


def _sequences(named: DataFrame) -> DataFrame:
    """Rows of (row, at, of, name) as one array of names per row, for rows whose items all have a name."""
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("at", "name"))), lambda x: x["name"])
    return (
        named.groupBy("row")
        .agg(ordered.alias("names"), F.count("name").alias("known"), F.count(F.lit(1)).alias("of"))
        .where("known = of")
        .select("row", "names")
    )


def copy_groups(documents: DataFrame, text: Column | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``documents``: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are compared after lower-casing A-Z, or as given in ``text``.  Of
    equal texts the largest doc_id stays (a NULL one only if there is no
    other); of repeated rows with that doc_id exactly one is marked as kept.
    NULL texts count as empty ones, which are copies of each other.
    """
    text = ascii_lower(text_of()) if text is None else text
    pieces = F.regexp_extract_all("_text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = F.when(F.col("_text") == "", F.array(F.lit(""))).otherwise(pieces)
    texts = documents.select("doc_id", text.alias("_text"))

    names = _names(texts.select(F.explode(blocks).alias("block")), "block")
    cut = texts.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        F.sha2("_text", 256).alias("text_sha256"),
        blocks.alias("blocks"),
    ).select("doc_id", "row", "text_sha256", F.size("blocks").alias("of"), F.posexplode("blocks").alias("at", "block"))
    first = F.col("at") == 0
    cut = cut.withColumn("text_sha256", F.when(first, F.col("text_sha256")))
    named = keep(cut.join(names, "block", "left").drop("block"), "named-blocks")

    short = named.where("of = 1 AND name IS NOT NULL").select("row", "of", "name")
    done = [short]
    longer = keep(
        _sequences(named.where("of > 1")).withColumn("of", F.size("names")), "block-sequences"
    )
    while not longer.isEmpty():
        pairs = longer.select(
            "row",
            "of",
            F.posexplode(
                F.transform(
                    F.sequence(F.lit(0), F.size("names") - 1, F.lit(2)),
                    lambda i: F.struct(
                        F.get("names", i).alias("left"),
                        F.coalesce(F.get("names", i + 1), F.lit(_NOBODY)).alias("right"),
                    ),
                )
            ).alias("at", "pair"),
        ).select("row", "of", "at", "pair.*")
        names = _names(pairs, "left", "right")
        halved = _sequences(pairs.join(names, ["left", "right"], "left"))
        longer = keep(longer.select("row", "of").join(halved, "row"), "block-sequences")
        done.append(longer.where("size(names) = 1").select("row", "of", F.col("names")[0].alias("name")))
        longer = longer.where("size(names) > 1")

    identity = done[0]
    for part in done[1:]:
        identity = identity.unionByName(part)
    heads = named.where(first).select("doc_id", "row", "text_sha256")
    known = keep(heads.join(identity, "row", "left"), "text-identities")
    copies = known.where("name IS NOT NULL")
    groups = keep(
        copies.groupBy("of", "name").agg(
            F.max(F.struct("doc_id", "row")).alias("best"), F.count(F.lit(1)).alias("group_size")
        ),
        "copy-groups",
    )
    shared = copies.join(groups, ["of", "name"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )
    single = known.where("name IS NULL").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256",
    )
    return shared.unionByName(single)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of each other, and which of them stays."""
    return copy_groups(read_documents(spark, folder))


EXACT_DUPLICATES_SQL = """
WITH t AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
         AS text_sha256
  FROM documents
)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256)
"""
