"""Continuous ingestion of delivered visit files with Structured Streaming.

Delivered lines land in a folder as Parquet files (one or more per delivered
CSV file).  A file stream source picks them up oldest first, and each
micro-batch is typed exactly like the batch load and appended to the visit
table by ``foreachBatch``:

* progress (which files were taken into which batch) is kept in the
  checkpoint folder, so a restart resumes after the last committed batch and
  neither loses nor repeats a line;
* a batch replayed after a failure rewrites its own output folder
  (``batch_id=<n>``) with identical content, so the append is idempotent;
* visit ids are ``batch_id * 2**40 + a dense number within the batch``,
  unique across batches without any coordination;
* lines with the wrong field count go to a quarantine folder per batch;
* no watermark is set, so late lines (visits months older than others
  already seen) are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepulse import model
from carepulse.operators import loading
from carepulse.operators.ids import with_dense_ids
from carepulse.sources.extracts import in_folder, split_lines

BATCH_ID_SHIFT = 40
VISIT_FOLDER = loading.FOLDER_OF[model.VISITS]


def delivered_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivered lines as a stream over Parquet files landing under ``landing`` (sub-folders included)."""
    reader = spark.readStream.schema(model.EXTRACT_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def typed_visit_lines(lines: DataFrame) -> DataFrame:
    """Well-formed visit lines typed into visit columns (no id); works on streams and batches."""
    visits_only = lines.where(in_folder(VISIT_FOLDER))
    return loading.typed_lines(split_lines(visits_only), model.VISITS)


def visit_batch_writer(table: str, quarantine: str):
    """The ``foreachBatch`` function appending one micro-batch of lines to the visit table."""
    expected = len(model.FILE_COLUMNS[model.VISITS])

    def write(batch: DataFrame, batch_id: int) -> None:
        split = split_lines(batch.where(in_folder(VISIT_FOLDER)))
        split = split.where(F.col("target_table") == VISIT_FOLDER).persist()
        try:
            typed = loading.typed_lines(split, model.VISITS)
            numbered = with_dense_ids(typed, "visit_id", start=batch_id * 2**BATCH_ID_SHIFT + 1)
            columns = ["file_name", "line_no", *model.SCHEMAS[model.VISITS].fieldNames()]
            numbered.select(*columns).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
            bad = split.where(F.col("field_count") != expected).select(
                "file_name", "line_no", "field_count", F.col("text").alias("line"), "received_at"
            )
            bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        finally:
            split.unpersist()

    return write


def start_visit_ingest(
    lines: DataFrame, table: str, quarantine: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Starts appending typed visits from a delivered-line stream to ``table``."""
    writer = (
        lines.writeStream.foreachBatch(visit_batch_writer(table, quarantine))
        .option("checkpointLocation", checkpoint)
        .queryName("visit_ingest")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested_visits(spark: SparkSession, table: str) -> DataFrame:
    """The visit table written by the ingest stream, without the batch folder column."""
    columns = ["file_name", "line_no", *model.SCHEMAS[model.VISITS].fieldNames()]
    return spark.read.parquet(table).select(*columns)
