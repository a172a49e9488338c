"""Staging delivered CSV files straight from storage.

A delivery folder holds one sub-folder per target table (``visits/``,
``patients/``, ..., ``insurance/``), each with comma-separated files that
have one header line, no quoting, and LF or CRLF line endings.  Staging reads
every file of a table as lines of text:

* the first line of every file is skipped, whatever its spelling;
* only a line feed ends a line; one carriage return before it is removed, any other stays in its field;
* blank lines are data lines with a wrong field count, not noise to drop;
* the line is then split at every comma and bound by position exactly like a
  stored delivered line, so a blank field and a missing field stay
  distinguishable and a line with the wrong field count is recognised.

Reading is split by file and by block, so a delivery loads in parallel.
"""

from __future__ import annotations

from urllib.parse import quote, urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse import model
from carepulse.functions.parsing import strip_carriage_return
from carepulse.operators.loading import typed_columns

TABLE_FOLDERS = {table: folder for folder, table in model.EXTRACT_FOLDERS.items()}


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines (headers skipped) of the CSV file(s) at ``path``, with their source file."""
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        strip_carriage_return("value").alias("line"),
    )
    # The header is the first line of a file's first block.
    headers = lines.where(F.col("block") == 0).groupBy("source_file").agg(F.min("place").alias("place"))
    return lines.join(headers, ["source_file", "place"], "left_anti").select("source_file", "line")


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of all files in a delivery folder: file_name within it, line_no, line and received_at.

    Lines are numbered from 1 in each file, headers and blank lines included.
    Only the line counts of input blocks are summed for this, so a file of any
    size is read in parallel.  A table without files has no lines.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy("path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("own"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("own").over(earlier), F.lit(0))).drop("own")
    root = quote(f"/{urlsplit(folder).path.strip('/')}/", safe="/=+,()'!*&$;:@~")
    at = F.instr("path", F.lit(root))
    outside = F.raise_error(F.concat(F.lit(f"not below {root}: "), "path"))
    return lines.join(blocks, ["path", "block"]).select(
        F.when(at > 0, F.substring("path", at + len(root), F.length("path"))).otherwise(outside).alias("file_name"),
        (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"),
        "line",
        "received_at",
    )


def stage_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Raw text fields of ``table`` from the CSV file(s) at ``path``, bound by position, untyped.

    Columns: source_file, field_count, fields (all of them), then one text
    column per expected field (NULL where the line is too short).
    """
    lines = read_csv_lines(spark, path).withColumn("fields", F.split("line", ",", -1))
    named = [F.get(F.col("fields"), i).alias(name) for i, name in enumerate(model.FILE_COLUMNS[table])]
    return lines.select("source_file", F.size("fields").alias("field_count"), "fields", *named)


def stage_all(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every table's raw text rows from a delivery folder; all eight sub-folders must exist."""
    root = folder.rstrip("/")
    return {table: stage_csv(spark, f"{root}/{TABLE_FOLDERS[table]}", table) for table in model.TABLES}


def type_staged(staged: DataFrame, table: str) -> DataFrame:
    """Typed rows of ``table`` from staged lines with exactly the table's field count."""
    expected = len(model.FILE_COLUMNS[table])
    return staged.where(F.col("field_count") == expected).select("source_file", *typed_columns(table))


def malformed_rows(staged: DataFrame, table: str) -> DataFrame:
    """Staged lines whose field count does not match the table."""
    expected = len(model.FILE_COLUMNS[table])
    return staged.where(F.col("field_count") != expected).select(
        "source_file", F.lit(expected).alias("expected_fields"), F.col("field_count").alias("found_fields"),
        F.concat_ws(",", "fields").alias("line"),
    )
