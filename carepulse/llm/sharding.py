"""Shuffling a corpus into shards in two passes.

The first pass scatters the records into buckets that fit in a task's memory,
by a seeded hash.  The second shuffles every bucket (Spark's ``shuffle`` is a
Fisher-Yates shuffle) and writes it.  The written buckets, one after another,
are a random order of the whole corpus; shards are equal ranges of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.common import keep, read_documents, text_of

BUCKET_BYTES = 32 << 20


def shuffled_shards(documents: DataFrame, shards: int, bucket_bytes: int = BUCKET_BYTES, seed: int = 29) -> DataFrame:
    """Writes ``documents`` in random order and returns them with ``shard`` and ``slot`` in a struct ``_place``.

    Shard sizes differ by one row at most; slots count from 0 within a shard.
    With fewer rows than shards some shards stay empty.  NULL and repeated
    rows are records like all others.  A column named ``_place`` is replaced.
    """
    kept = [c for c in documents.columns if c != "_place"]
    total = documents.agg(F.sum(F.octet_length(text_of()) + 8)).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    # The row's own number spreads rows that are equal in every column.
    scatter = F.xxhash64(F.lit(seed), F.col("doc_id"), F.monotonically_increasing_id())
    record = F.struct(*[F.col(c) for c in kept])
    scattered = documents.select(F.pmod(scatter, F.lit(buckets)).alias("bucket"), record.alias("record"))
    written = keep(
        scattered.repartition(buckets, "bucket")
        .groupBy("bucket")
        .agg(F.collect_list("record").alias("records"))
        .select("bucket", F.posexplode(F.shuffle("records", seed)).alias("position", "record")),
        "shards",
    )
    # One row per bucket: where it starts in the order of the whole corpus.  Written first, this table has a
    # known small size, so the records are not shuffled again to meet it.
    sizes = written.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = keep(sizes.select("bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")), "bucket-starts")
    rows = max(written.count(), 1)
    return (
        written.join(starts, "bucket")
        .withColumn("place", F.col("start") + F.col("position"))
        .withColumn("shard", F.expr(f"CAST(place * {shards} DIV {rows} AS INT)"))
        .withColumn("first", F.expr(f"(shard * {rows}L + {shards - 1}) DIV {shards}"))
        .withColumn("_place", F.struct("shard", (F.col("place") - F.col("first")).alias("slot")))
        .select(*[F.col(f"record.`{c}`").alias(c) for c in kept], "_place")
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in 24 shards with equal row counts."""
    placed = shuffled_shards(read_documents(spark, folder), shards=24)
    text = text_of()
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("_place.shard").alias("shard"),
        F.col("_place.slot").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
