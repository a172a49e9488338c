"""Full refresh of the typed star from delivered lines, with quarantine and an atomic switch.

Every delivered data line ends up in exactly one place: its typed table, or
the quarantine with the reason it was held back (wrong field count, NULL key,
repeated key, over-width text).  The
per-line dispositions are kept in the version folder as an audit trail.  Tables are written into a new version folder;
only after all eight are written is the version recorded in ``_commits``, and
readers always open the newest committed version.  A run that stops midway
leaves an uncommitted folder that readers ignore, and a rerun writes a fresh
version with the same rows and the same visit ids, because ids are assigned
from a deterministic scan of the delivered lines.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse import model
from carepulse.operators import loading, reports
from carepulse.operators.ids import with_dense_ids
from carepulse.sources.extracts import in_folder, split_lines
from carepulse.sources.warehouse import Warehouse

COMMITS = "_commits"
QUARANTINE = "_quarantine"
DISPOSITIONS = "_dispositions"
REPORTS = "_reports"
COMMIT_SCHEMA = T.StructType(
    [T.StructField("version", T.StringType(), False), T.StructField("committed_at", T.TimestampType(), False)]
)


def _new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("v%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def table_lines(lines: DataFrame, table: str) -> DataFrame:
    """Data lines of one table, with a prefix filter Parquet can use to skip other tables' rows."""
    folder = loading.FOLDER_OF[table]
    return split_lines(lines.where(in_folder(folder))).where(F.col("target_table") == folder)


def dispositions(lines: DataFrame, table: str) -> DataFrame:
    """Every data line of one table with its typed columns and ``reason`` (NULL when publishable).

    Lines with the wrong field count keep NULL typed columns and reason
    ``field_count``; typed lines get ``null_key``, ``duplicate_key`` or
    ``over_width`` when held back.
    """
    split = table_lines(lines, table)
    expected = len(model.FILE_COLUMNS[table])
    reasoned = loading.with_quarantine_reason(loading.typed_lines(split, table), table)
    malformed = split.where(F.col("field_count") != expected).select(
        "file_name",
        "line_no",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in model.SCHEMAS[table].fields if f.name in model.FILE_COLUMNS[table]],
        F.lit("field_count").alias("reason"),
    )
    return reasoned.unionByName(malformed)


def build_warehouse(
    spark: SparkSession, lines: DataFrame, target: str, reports_as_of: dt.date | None = None
) -> DataFrame:
    """Types every delivered line, publishes the eight tables as a new version, returns counts.

    Each table's lines are typed once into a dispositions table inside the
    version folder (cutting the lineage back to the text), and the published
    table and the quarantine are split from it.  The result has one row per
    table: data lines read, rows published and rows quarantined
    (lines_read = rows_published + rows_quarantined).  With ``reports_as_of``
    the three reports, as of that day, are published together with the tables.
    """
    version = _new_version()
    base = f"{target.rstrip('/')}/{version}"
    for table in model.TABLES:
        staged_path = f"{base}/{DISPOSITIONS}/{table}"
        dispositions(lines, table).write.parquet(staged_path)
        staged = spark.read.parquet(staged_path)
        good = staged.where(F.col("reason").isNull())
        if table == model.VISITS:
            good = with_dense_ids(good, "visit_id")
        good.select(*model.SCHEMAS[table].fieldNames()).write.parquet(f"{base}/{table}.parquet")
        held = staged.where(F.col("reason").isNotNull()).select(
            "file_name", "line_no", "reason", F.lit(table).alias("table_name")
        )
        held.write.mode("append").parquet(f"{base}/{QUARANTINE}")
    if reports_as_of is not None:
        wh = _open_version(spark, base)
        for name, report in (
            (reports.PATIENT_REPORT, reports.report_patients(wh, reports_as_of)),
            (reports.PROVIDER_REPORT, reports.report_providers(wh)),
            (reports.DEPARTMENT_REPORT, reports.report_departments(wh)),
        ):
            report.write.parquet(f"{base}/{REPORTS}/{name}")
    record = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc))], COMMIT_SCHEMA)
    record.write.mode("append").parquet(f"{target.rstrip('/')}/{COMMITS}")
    return load_counts(spark, base)


def publish_tables(spark: SparkSession, target: str, tables: dict[str, DataFrame]) -> str:
    """Writes ``tables`` as a new version under ``target`` and commits it; returns the version's folder."""
    version = _new_version()
    for name, table in tables.items():
        table.write.parquet(f"{target.rstrip('/')}/{version}/{name}.parquet")
    record = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc))], COMMIT_SCHEMA)
    record.write.mode("append").parquet(f"{target.rstrip('/')}/{COMMITS}")
    return f"{target.rstrip('/')}/{version}"


def load_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per-table lines read, rows published and rows quarantined for one written version."""
    quarantine = spark.read.parquet(f"{base}/{QUARANTINE}")
    parts = []
    for table in model.TABLES:
        read = spark.read.parquet(f"{base}/{DISPOSITIONS}/{table}").agg(F.count(F.lit(1)).alias("lines_read"))
        published = spark.read.parquet(f"{base}/{table}.parquet").agg(F.count(F.lit(1)).alias("rows_published"))
        held = quarantine.where(F.col("table_name") == table).agg(F.count(F.lit(1)).alias("rows_quarantined"))
        for df, metric in ((read, "lines_read"), (published, "rows_published"), (held, "rows_quarantined")):
            parts.append(df.select(F.lit(table).alias("table_name"), F.lit(metric).alias("metric"), F.col(metric).alias("n")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("table_name").agg(
        *[F.sum(F.when(F.col("metric") == m, F.col("n"))).alias(m) for m in ("lines_read", "rows_published", "rows_quarantined")]
    )


def latest_version(spark: SparkSession, target: str) -> str | None:
    """The newest committed version under ``target``, or None before the first build."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{target.rstrip('/')}/{COMMITS}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return commits.agg(F.max("version")).first()[0]


def _published_folder(spark: SparkSession, target: str) -> str:
    version = latest_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"no committed build under {target}")
    return f"{target.rstrip('/')}/{version}"


def open_published(spark: SparkSession, target: str) -> Warehouse:
    """The star as of the newest committed build under ``target``."""
    return _open_version(spark, _published_folder(spark, target))


def published_report(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A report saved with the newest committed build, for sessions that did not build it."""
    return spark.read.parquet(f"{_published_folder(spark, target)}/{REPORTS}/{name}")


def _open_version(spark: SparkSession, base: str) -> Warehouse:
    return Warehouse(
        **{
            name: spark.read.schema(model.SCHEMAS[name]).parquet(f"{base}/{name}.parquet")
            for name in model.TABLES
        }
    )


def quarantined_rows(spark: SparkSession, target: str) -> DataFrame:
    """Lines held back by the newest committed build, with table and reason."""
    return spark.read.parquet(f"{target.rstrip('/')}/{latest_version(spark, target)}/{QUARANTINE}")


def _published_sql(table: str) -> str:
    """The typed rows of ``table`` that a build publishes."""
    typed = loading.TYPED_VISIT_LINES_SQL if table == model.VISITS else loading.typed_table_sql(table)
    wide = " OR ".join(f"coalesce(length({c}) > {w}, false)" for c, w in model.WIDTHS[table].items())
    if table == model.VISITS:
        publishable = f"NOT ({wide})"
    else:
        key = model.KEYS[table]
        publishable = (
            f"{key} IS NOT NULL AND NOT ({wide}) AND {key} IN "
            f"(SELECT {key} FROM ({typed}) WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) = 1)"
        )
    return f"SELECT * FROM ({typed}) WHERE {publishable}"


def _build_counts_sql() -> str:
    parts = []
    for table in model.TABLES:
        folder = loading.FOLDER_OF[table]
        read = (
            f"(SELECT count(*) FROM extract_lines WHERE line_no > 1 "
            f"AND split_part(file_name, '/', 1) = '{folder}')"
        )
        published = f"(SELECT count(*) FROM ({_published_sql(table)}))"
        parts.append(
            f"SELECT '{table}' AS table_name, {read}::BIGINT AS lines_read, {published}::BIGINT AS rows_published, "
            f"({read} - {published})::BIGINT AS rows_quarantined"
        )
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB) for the per-table counts of a full refresh.
BUILD_WAREHOUSE_COUNTS_SQL = _build_counts_sql()

# Reference SQL (DuckDB) for the department report over the published tables.
PUBLISHED_DEPARTMENTS_SQL = f"""
WITH visits AS ({_published_sql(model.VISITS)}), departments AS ({_published_sql(model.DEPARTMENTS)})
SELECT * FROM ({reports.REPORT_DEPARTMENTS_SQL})
"""
