"""Runnable jobs that write: the warehouse refresh, the patient upsert, the domain report.

Each takes a session and the folder holding the typed star and the delivered
lines, and writes inside the session's shared work folder
(``spark.checkpoint.dir``), never into the input folder.  The warehouse and the
patient table have one lasting place per input folder, where each run's version
replaces the one before.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import model
from carepulse.operators import (
    billing_audit,
    forecast,
    loading,
    merge,
    patient_history as history,
    profiling,
    reports,
    research_data,
    visit_cleaning,
)
from carepulse.plans import warehouse_build
from carepulse.plans.analyses import REPORT_AS_OF
from carepulse.plans.loading import EXTRACT_TABLE, delivered_lines
from carepulse.session import run_folder, table_folder, written
from carepulse.sources import csv_files, extracts
from carepulse.sources.extracts import split_lines
from carepulse.sources.warehouse import Warehouse, open_warehouse, read_table, table_path


PATIENT_CHANGES = "patient_changes"
PATIENT_HISTORY = "patient_history"
# The held-out year of the forecast.
FORECAST_YEAR = 2024
# Discharges from the first day on are scored; the last day is the last one on record.
SCORED_DISCHARGES = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the star from the delivered lines under ``root``; per-table counts.

    Each run becomes the version that ``published_warehouse`` opens.
    """
    target = table_folder(spark, "warehouse", root)
    lines = extracts.read_extract_lines(spark, table_path(root, EXTRACT_TABLE))
    return warehouse_build.build_warehouse(spark, lines, target)


def published_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The newest warehouse built from the delivered lines under ``root``."""
    return warehouse_build.open_published(spark, table_folder(spark, "warehouse", root))


def report_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the warehouse from a folder of delivered CSV files; returns its department report.

    The files' lines are stored once, numbered, and loaded like any delivery.
    The three reports are saved with the build; ``saved_report`` opens them.
    """
    stored = f"{run_folder(spark, 'delivered_files')}/{EXTRACT_TABLE}.parquet"
    csv_files.read_delivery(spark, folder).write.parquet(stored)
    lines = extracts.read_extract_lines(spark, stored)
    warehouse_build.build_warehouse(spark, lines, table_folder(spark, "files", folder), REPORT_AS_OF)
    return saved_report(spark, folder, reports.DEPARTMENT_REPORT)


def saved_report(spark: SparkSession, folder: str, name: str = reports.DEPARTMENT_REPORT) -> DataFrame:
    """A report of the newest warehouse built from the CSV files in ``folder``."""
    return warehouse_build.published_report(spark, table_folder(spark, "files", folder), name)


def delivered_patients(lines: DataFrame) -> DataFrame:
    """Typed patient rows of the delivered lines with their delivery time."""
    return loading.typed_lines(split_lines(lines), model.PATIENTS, keep=("received_at",))


def publish_patient_merge(spark: SparkSession, existing: DataFrame, lines: DataFrame, target: str) -> str:
    """Writes the merged patient table and the conflict report as a new committed version.

    The merged table replaces the old one for readers once the version is
    recorded; the input table is never overwritten while it is being read.
    """
    merged, conflicts = merge.merge_patients(existing, delivered_patients(lines))
    version = dt.datetime.now(dt.timezone.utc).strftime("v%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    base = f"{target.rstrip('/')}/{version}"
    merged.write.parquet(f"{base}/{PATIENT_CHANGES}.parquet")
    merged = spark.read.parquet(f"{base}/{PATIENT_CHANGES}.parquet")
    merged.drop("change").write.parquet(f"{base}/{model.PATIENTS}.parquet")
    conflicts.write.parquet(f"{base}/patient_conflicts.parquet")
    record = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc))], warehouse_build.COMMIT_SCHEMA)
    record.write.mode("append").parquet(f"{target.rstrip('/')}/{warehouse_build.COMMITS}")
    return base


def merge_patient_extract(spark: SparkSession, root: str) -> DataFrame:
    """Upserts delivered patients into the patient table; returns the merged table with each row's change.

    The first run starts from the patients under ``root``, later ones from the
    table that the last run left.
    """
    target = table_folder(spark, "patients", root)
    version = warehouse_build.latest_version(spark, target)
    existing = (
        read_table(spark, root, model.PATIENTS)
        if version is None
        else spark.read.schema(model.SCHEMAS[model.PATIENTS]).parquet(f"{target}/{version}/{model.PATIENTS}.parquet")
    )
    base = publish_patient_merge(spark, existing, delivered_lines(spark, root), target)
    return spark.read.parquet(f"{base}/{PATIENT_CHANGES}.parquet")


def patient_history(spark: SparkSession, root: str) -> DataFrame:
    """Applies the delivered patient records to the patient history, publishes it and returns it.

    The first run starts from the patients under ``root``, later ones from the
    history that the last run left.  Keys that were ignored because a delivery
    holds several rows for them are published beside it.
    """
    target = table_folder(spark, "patient_history", root)
    version = warehouse_build.latest_version(spark, target)
    records = (
        history.stored_records(read_table(spark, root, model.PATIENTS))
        if version is None
        else spark.read.parquet(f"{target}/{version}/{PATIENT_HISTORY}.parquet")
    )
    lines = extracts.read_extract_lines(spark, table_path(root, EXTRACT_TABLE))
    single, ignored = history.single_records(delivered_patients(lines))
    tables = {PATIENT_HISTORY: history.with_deliveries(records, single), "ignored_keys": ignored}
    base = warehouse_build.publish_tables(spark, target, tables)
    return spark.read.parquet(f"{base}/{PATIENT_HISTORY}.parquet")


def visits_as_recorded(spark: SparkSession, root: str) -> DataFrame:
    """Each visit with the patient details valid on its day, after bringing the patient history up to date."""
    wh = open_warehouse(spark, root)
    return history.visits_as_recorded(wh.visits, patient_history(spark, root), wh.cities)


def clean_visits(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned visits, published as a table and read back."""
    tables = {model.VISITS: visit_cleaning.clean_visits(read_table(spark, root, model.VISITS))}
    base = warehouse_build.publish_tables(spark, table_folder(spark, "clean_visits", root), tables)
    return spark.read.parquet(f"{base}/{model.VISITS}.parquet")


def visit_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Monthly visits per department in ``FORECAST_YEAR``, forecast from earlier years, beside those that came.

    The forecast's error and that of repeating the year before are written
    beside it.
    """
    monthly = written(forecast.monthly_visits(open_warehouse(spark, root)), "monthly-visits")
    rows = written(forecast.compared(monthly, forecast.forecast(monthly, FORECAST_YEAR)), "visit-forecast")
    forecast.errors(rows).write.parquet(f"{run_folder(spark, 'visit-forecast-errors')}/errors.parquet")
    return rows.select("department", "visit_month", "actual_visits", "predicted_visits")


def check_visit_domains(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-domain visit values, written as a report table and read back."""
    path = f"{run_folder(spark, 'visit_domains')}/visit_domain_violations.parquet"
    profiling.check_visit_domains(open_warehouse(spark, root)).write.parquet(path)
    return spark.read.parquet(path).select("column_name", "value", F.col("rows").cast("long").alias("rows"))


def pending_payment_model(spark: SparkSession, root: str) -> DataFrame:
    """Fits the pending-payment model, saves it with its held-out AUC, and returns held-out scores."""
    from carepulse.operators import payment_model

    folder = run_folder(spark, "pending_model")
    fitted = payment_model.fit_and_score(open_warehouse(spark, root))
    fitted.model.write().overwrite().save(f"{folder}/model")
    metrics = spark.createDataFrame([("held_out_auc", float(fitted.held_out_auc))], "metric string, value double")
    metrics.write.parquet(f"{folder}/metrics.parquet")
    fitted.scores.write.parquet(f"{folder}/scores.parquet")
    return spark.read.parquet(f"{folder}/scores.parquet")


def readmission_risk(spark: SparkSession, root: str) -> DataFrame:
    """Learns from earlier discharges who comes back within 30 days; returns the scored later ones.

    The model, the scores and their held-out area under the ROC curve are saved.
    """
    from carepulse.operators import readmission_model

    folder = run_folder(spark, "readmission_risk")
    wh = open_warehouse(spark, root)
    since, until = SCORED_DISCHARGES
    model = readmission_model.fit(written(readmission_model.past_discharges(wh, before=since), "past-discharges"))
    model.write().save(f"{folder}/model")
    readmission_model.score(wh, model, since, until).write.parquet(f"{folder}/scores.parquet")
    scores = spark.read.parquet(f"{folder}/scores.parquet")
    quality = [("held_out_auc", readmission_model.ranking_quality(scores))]
    spark.createDataFrame(quality, "metric string, value double").write.parquet(f"{folder}/metrics.parquet")
    return scores


def unusual_bills(spark: SparkSession, root: str) -> DataFrame:
    """Visits billed far above what is usual; the limits are written first, so Spark knows how few they are."""
    wh = open_warehouse(spark, root)
    return billing_audit.unusual_bills(wh, written(billing_audit.cost_limits(wh), "cost-limits"))


def research_release(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the visits that researchers may see, and beside them how many were withheld.

    Each run draws a new secret for the patients' keys and forgets it, so
    nobody can lead keys back to patients or link two releases.
    """
    wh = open_warehouse(spark, root)
    details = research_data.patient_details(wh)
    common = written(research_data.common_details(details), "common-details")
    release = research_data.releasable_visits(wh, details, common, secrets.token_bytes(32))
    folder = run_folder(spark, "research_release")
    release.write.parquet(f"{folder}/visits.parquet")
    released = spark.read.parquet(f"{folder}/visits.parquet")
    counts = [("released", released.count()), ("withheld", wh.visits.count() - released.count())]
    spark.createDataFrame(counts, "outcome string, visits long").write.parquet(f"{folder}/counts.parquet")
    return released


def eda_batch(spark: SparkSession, root: str) -> DataFrame:
    """Runs the whole exploratory analysis, writing every result; returns the manifest."""
    from carepulse.plans import eda

    return eda.run_eda(spark, open_warehouse(spark, root), run_folder(spark, "eda"), REPORT_AS_OF)


def _merge_sql() -> str:
    attrs = ", ".join(
        f"CASE WHEN c.patient_id IS NOT NULL THEN c.{a} ELSE p.{a} END AS {a}" for a in merge.ATTRIBUTES
    )
    return f"""
WITH d AS (
  SELECT l.*, e.received_at FROM ({loading.LOAD_PATIENTS_SQL}) l
  JOIN extract_lines e ON e.file_name = l.file_name AND e.line_no = l.line_no
  WHERE l.patient_id IS NOT NULL
), n AS (
  SELECT *, max(received_at) OVER (PARTITION BY patient_id) AS newest FROM d
), m AS (
  SELECT *, count(*) OVER (PARTITION BY patient_id) AS copies FROM n WHERE received_at = newest
), c AS (SELECT * FROM m WHERE copies = 1)
SELECT coalesce(p.patient_id, c.patient_id) AS patient_id, {attrs},
       CASE WHEN c.patient_id IS NOT NULL AND p.patient_id IS NOT NULL THEN 'updated'
            WHEN c.patient_id IS NOT NULL THEN 'inserted' ELSE 'unchanged' END AS change
FROM patients p FULL OUTER JOIN c ON p.patient_id = c.patient_id
"""


# Reference SQL (DuckDB) for the merged patient table after the upsert.
MERGE_PATIENT_EXTRACT_SQL = _merge_sql()
