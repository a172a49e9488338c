"""A monthly visit trend kept current while delivered visit files stream in.

The stream types visit lines exactly as the batch load does and keeps, per
calendar month, the visit count, billed value and the score sum and count in
Spark's state store.  No watermark is set: months are few and bounded, and a
line arriving months after its visit must still revise that month.  Each
micro-batch emits the complete table (``complete`` output mode) and writes it
as a new snapshot folder; readers take the newest snapshot.  The checkpoint
holds both source progress and aggregation state, so a restart continues
without losing or double-counting a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepulse.functions import measures as M
from carepulse.streaming.visit_stream import typed_visit_lines

SNAPSHOT = "snapshot"
SHUFFLE_TASKS = "spark.sql.shuffle.partitions"
# The state is one row per month, however many lines arrive: more tasks would only write more, mostly empty, state files.
STATE_TASKS = 4


def monthly_state(lines: DataFrame) -> DataFrame:
    """Running per-month sums over typed, dated visit lines (a streaming aggregation)."""
    cost = M.visit_cost()
    dated = typed_visit_lines(lines).where(F.col("date_of_visit").isNotNull())
    return dated.groupBy(M.first_of_month("date_of_visit").alias("visit_month")).agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.sum(cost).alias("total_billed"),
        F.sum(F.col("satisfaction_score").cast("long")).alias("score_sum"),
        F.count("satisfaction_score").alias("scored"),
    )


def monthly_table(state: DataFrame) -> DataFrame:
    return state.select(
        "visit_month", "total_visits", "total_billed", M.mean("score_sum", "scored").alias("avg_satisfaction")
    )


def snapshot_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        monthly_table(batch).write.mode("overwrite").parquet(f"{table}/{SNAPSHOT}={batch_id:012d}")

    return write


def start_monthly_trend(lines: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Starts the stream that keeps ``table`` current.

    A stream copies the session's settings when it starts, so the number of
    state tasks is set for that moment alone.
    """
    writer = (
        monthly_state(lines)
        .writeStream.outputMode("complete")
        .foreachBatch(snapshot_writer(table))
        .option("checkpointLocation", checkpoint)
        .queryName("monthly_trend")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    settings = lines.sparkSession.conf
    usual = settings.get(SHUFFLE_TASKS)
    settings.set(SHUFFLE_TASKS, STATE_TASKS)
    try:
        return writer.start()
    finally:
        settings.set(SHUFFLE_TASKS, usual)


def read_monthly_trend(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete snapshot of the streamed monthly table."""
    snapshots = spark.read.parquet(table)
    newest = snapshots.agg(F.max(SNAPSHOT)).first()[0]
    return snapshots.where(F.col(SNAPSHOT) == newest).drop(SNAPSHOT).orderBy("visit_month")
