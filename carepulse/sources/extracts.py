"""Delivered CSV extracts: raw lines, their split fields, and malformed lines.

A delivery is a set of comma-separated files without quoting, each with a
header line whose spelling is not reliable.  Lines are stored one row per
line (file name, 1-based line number, text, arrival time); the folder part of
the file name names the target table.  Fields bind by position only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import model
from carepulse.functions.parsing import strip_carriage_return

def read_extract_lines(spark: SparkSession, path: str) -> DataFrame:
    """Delivered lines stored as Parquet (file_name, line_no, line, received_at)."""
    return spark.read.schema(model.EXTRACT_SCHEMA).parquet(path)


def in_order(lines: DataFrame) -> DataFrame:
    """Lines in the order of file and line number, dealt evenly over tasks.

    Typing delivered text is CPU-bound, and a compact table can arrive as a
    single row group that one task would read alone.  The order makes visit
    ids depend on the delivery only, not on how the table is stored or read.
    """
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ("file_name", "line_no")
    return lines.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)


def target_folder(file_name: str | Column = "file_name") -> Column:
    """The part of the file name before the first '/'."""
    return F.substring_index(F.col(file_name) if isinstance(file_name, str) else file_name, "/", 1)


def in_folder(folder: str) -> Column:
    """Lines whose target folder is ``folder``, stated so Parquet can skip other folders' row groups."""
    name = F.col("file_name")
    return name.startswith(folder + "/") | (name == folder)


def expected_fields() -> Column:
    """Field count expected for the line's target folder; NULL for other folders."""
    pairs = [item for folder, n in model.EXPECTED_FIELDS.items() for item in (F.lit(folder), F.lit(n))]
    return F.element_at(F.create_map(*pairs), target_folder())


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line_no > 1) split at every comma after removing one trailing CR."""
    text = strip_carriage_return("line")
    return lines.where(F.col("line_no") > 1).select(
        "file_name",
        "line_no",
        target_folder().alias("target_table"),
        F.split(text, ",", -1).alias("fields"),
        text.alias("text"),
        "received_at",
    ).withColumn("field_count", F.size("fields"))


def stage_extract(lines: DataFrame) -> DataFrame:
    """The staging step: raw text fields per data line, untyped, nothing trimmed."""
    return split_lines(lines).select("file_name", "line_no", "target_table", "field_count", "fields")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines of known folders whose field count differs from their table's."""
    split = split_lines(lines).withColumn("expected_fields", expected_fields())
    return split.where(
        F.col("expected_fields").isNotNull() & (F.col("field_count") != F.col("expected_fields"))
    ).select(
        "file_name",
        "line_no",
        "target_table",
        "expected_fields",
        F.col("field_count").alias("found_fields"),
        F.col("text").alias("line"),
    )


# Reference SQL (DuckDB) stating what the staging and malformed-line checks return.
STAGE_EXTRACT_SQL = """
SELECT file_name, line_no, split_part(file_name, '/', 1) AS target_table,
       len(string_split(regexp_replace(line, '\\r$', ''), ','))::INTEGER AS field_count,
       string_split(regexp_replace(line, '\\r$', ''), ',') AS fields
FROM extract_lines WHERE line_no > 1
"""

MALFORMED_LINES_SQL = """
WITH s AS (
  SELECT file_name, line_no, split_part(file_name, '/', 1) AS target_table,
         regexp_replace(line, '\\r$', '') AS text
  FROM extract_lines WHERE line_no > 1
), e AS (
  SELECT *, CASE target_table WHEN 'visits' THEN 20 WHEN 'patients' THEN 6 WHEN 'providers' THEN 6
              WHEN 'cities' THEN 3 WHEN 'departments' THEN 2 WHEN 'diagnoses' THEN 2
              WHEN 'procedures' THEN 2 WHEN 'insurance' THEN 2 END AS expected_fields,
         len(string_split(text, ','))::INTEGER AS found_fields
  FROM s
)
SELECT file_name, line_no, target_table, expected_fields::INTEGER AS expected_fields, found_fields, text AS line
FROM e WHERE expected_fields IS NOT NULL AND found_fields <> expected_fields
"""
