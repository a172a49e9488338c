"""The three reports, kept current as visit files are delivered.

The state is a set of parts, each holding the sums of some deliveries, and a
log with one row per update.  An update reads the new files only, writes their
sums as a new part and then appends its row to the log.  Until that row is
written nothing has changed for readers, and a restart applies the same files
again; afterwards the files are known and never applied twice.  When there are
many parts, an update also merges them into one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import model
from carepulse.operators import loading, report_sums, reports
from carepulse.plans.analyses import REPORT_AS_OF
from carepulse.plans.loading import EXTRACT_TABLE
from carepulse.session import table_folder, written
from carepulse.sources.extracts import in_folder, read_extract_lines, split_lines
from carepulse.sources.warehouse import Warehouse, open_warehouse, table_path

LOG = "_updates"
LOG_SCHEMA = "part string, replaces array<string>, files array<string>, updated_at timestamp"
MAX_PARTS = 12
# Stored visits come before any delivery.
BEFORE_DELIVERIES = dt.date(1900, 1, 1)


class ReportState:
    """The stored sums of the three reports under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def log(self) -> DataFrame:
        """One row per update, none before the first."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.folder}/{LOG}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def parts(self) -> list[str]:
        """The parts that make up the current state."""
        rows = self.log().select("part", "replaces").collect()
        replaced = {part for row in rows for part in row.replaces}
        return sorted(row.part for row in rows if row.part not in replaced)

    def applied_files(self) -> DataFrame:
        return self.log().select(F.explode("files").alias("file_name"))

    def sums(self, report: str) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.folder}/{part}/{report}" for part in self.parts()])

    def report(self, report: str, wh: Warehouse, as_of: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
        """A report over all visits so far, or over those delivered up to the month ``until``.

        Merging parts gives up older months as separate points in time.
        """
        sums = self.sums(report)
        return report_sums.report_of(sums if until is None else sums.where(F.col("delivery") <= until), report, wh, as_of)

    def _add(self, tables: dict[str, DataFrame], files: list[str], replaces: list[str]) -> None:
        part = dt.datetime.now(dt.timezone.utc).strftime("p%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        for report, sums in tables.items():
            sums.write.parquet(f"{self.folder}/{part}/{report}")
        row = (part, replaces, files, dt.datetime.now(dt.timezone.utc))
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder}/{LOG}")

    def start(self, visits: DataFrame) -> None:
        """Begins the state with stored visits."""
        rows = visits.withColumn("delivery", F.lit(BEFORE_DELIVERIES))
        self._add({report: report_sums.sums_of(rows, report, "delivery") for report in report_sums.KEYS}, [], [])

    def apply(self, lines: DataFrame) -> list[str]:
        """Adds the visit files among ``lines`` that were not applied before; returns their names.

        Sums are kept apart per delivery, which is a calendar month of arrival
        (UTC), so the reports after each delivery can be read even if several
        are applied at once.  A file that arrives twice counts as it came first.
        """
        arrived = lines.where(in_folder(loading.FOLDER_OF[model.VISITS]))
        new = arrived.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
        new = written(new.join(self.applied_files(), "file_name", "left_anti"), "new-visit-files")
        files = [row.file_name for row in new.select("file_name").sort("file_name").toLocalIterator()]
        if not files:
            return files
        typed = loading.typed_lines(split_lines(arrived.join(new, ["file_name", "received_at"], "left_semi")), model.VISITS, ("received_at",))
        month = F.trunc(F.to_utc_timestamp("received_at", F.current_timezone()), "month")
        visits = written(typed.withColumn("delivery", month).drop("received_at"), "new-visits")
        self._add({report: report_sums.sums_of(visits, report, "delivery") for report in report_sums.KEYS}, files, [])
        if len(self.parts()) > MAX_PARTS:
            self.merge_parts()
        return files

    def merge_parts(self) -> None:
        """Replaces all parts by one with the same sums."""
        tables = {}
        for report in report_sums.KEYS:
            sums = self.sums(report)
            tables[report] = report_sums.merged(sums, report).withColumn("delivery", F.lit(sums.agg(F.max("delivery")).first()[0]))
        self._add(tables, [], self.parts())


def incremental_reports(spark: SparkSession, root: str) -> DataFrame:
    """Applies the visit files under ``root`` that are new; returns the provider report.

    The first run starts from the stored visits.  All three reports are then
    defined as views over the stored sums.
    """
    state, wh = ReportState(spark, table_folder(spark, "report_sums", root)), open_warehouse(spark, root)
    if not state.parts():
        state.start(wh.visits)
    state.apply(read_extract_lines(spark, table_path(root, EXTRACT_TABLE)))
    for report in report_sums.KEYS:
        state.report(report, wh, REPORT_AS_OF).createOrReplaceTempView(f"current_{report}")
    return spark.table(f"current_{reports.PROVIDER_REPORT}")


# Reference SQL (DuckDB) for the provider report over stored and delivered visits.
ALL_VISITS_PROVIDERS_SQL = f"""
WITH all_visits AS (
  SELECT * EXCLUDE (visit_id) FROM visits UNION ALL BY NAME
  SELECT * EXCLUDE (file_name, line_no) FROM ({loading.TYPED_VISIT_LINES_SQL})
)
SELECT * FROM ({reports.REPORT_PROVIDERS_SQL.replace("FROM visits v", "FROM all_visits v")})
"""
