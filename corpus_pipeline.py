"""The corpus pipeline: from raw documents to packed training sequences.

Toxic documents go, then exact copies, then near duplicates; the sources are
mixed to their target weights, and the mixture is packed.  Every stage reads
the documents its predecessor kept from a table on shared storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import exact_copies, mixing, packing, similar_texts, toxicity
from carepulse.llm.common import ascii_lower, keep, read_documents, text_of


def _without_dropped(docs: DataFrame, text_hash: Column, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judged`` (doc_id, text_hash, kept) keeps; of rows equal in both just one.

    Only the few dropped rows are listed, so whole texts are neither sorted nor
    shuffled while that list is small enough for Spark to send it around.  The
    documents travel as one column, so none of theirs can clash.
    """
    listed = keep(
        judged.groupBy("doc_id", "text_hash").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
        .where("NOT kept OR rows > 1")
        .select(F.col("doc_id").alias("listed_id"), F.col("text_hash").alias("listed_hash"), "kept"),
        "dropped-documents",
    )
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("own_id"), text_hash.alias("own_hash"))
    same = F.col("own_id").eqNullSafe(F.col("listed_id")) & (F.col("own_hash") == F.col("listed_hash"))
    left = rows.join(listed, same, "left_anti")
    repeated = listed.where("kept")
    if not repeated.isEmpty():
        left = left.unionByName(rows.join(repeated, same, "left_semi").dropDuplicates(["own_id", "own_hash"]))
    return left.select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold.

    NULL and empty texts are scored like any other, and repeated rows stay or go together.
    """
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scores = toxicity.scored(docs.select(F.struct("*").alias("document"), "text"), model)
    return scores.where(F.col("_toxicity.score") < toxicity.THRESHOLD).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest doc_id.

    NULL and empty texts are copies of each other; of repeated rows one stays.
    """
    groups = exact_copies.copy_groups(docs).select("doc_id", F.xxhash64("text_sha256").alias("text_hash"), "kept")
    return _without_dropped(docs, F.xxhash64(F.sha2(ascii_lower(text_of()), 256)), groups)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near duplicates, the one with the smallest doc_id.

    Texts without words have no near duplicates and stay; of repeated rows one stays.
    """
    groups = keep(similar_texts.similar_groups(docs), "near-copies")
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = groups.where("component IS NOT NULL").groupBy(F.col("component").alias("of")).agg(F.min(name).alias("first"))
    judged = groups.join(first, F.col("component") == F.col("of"), "left").select(
        "doc_id", "text_hash", F.coalesce(name == F.col("first"), F.lit(True)).alias("kept")
    )
    return _without_dropped(docs, F.xxhash64(text_of()), judged)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated, or left out, so that the sources reach their target weights.

    NULL is a source of its own, texts without words are left out or taken with
    their source, and repeated rows are taken equally often.
    """
    return mixing.repeated(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture as pieces of packed token sequences; a NULL text is an empty one, and repeated rows are packed each."""
    return packing.pack(docs, packing.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``; each one's result is written and read again."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
