"""Runnable load steps over delivered lines stored under a folder as ``extract_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse import model
from carepulse.operators import loading
from carepulse.sources import extracts
from carepulse.sources.warehouse import table_path

EXTRACT_TABLE = "extract_lines"


def delivered_lines(spark: SparkSession, root: str) -> DataFrame:
    """The delivered lines as stored."""
    return extracts.read_extract_lines(spark, table_path(root, EXTRACT_TABLE))


def stage_extract(spark: SparkSession, root: str) -> DataFrame:
    return extracts.stage_extract(delivered_lines(spark, root))


def malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    return extracts.malformed_lines(delivered_lines(spark, root))


def load_visits(spark: SparkSession, root: str) -> DataFrame:
    # Visits are numbered in the order of their lines.
    return loading.load_visits(extracts.in_order(delivered_lines(spark, root)))


def load_patients(spark: SparkSession, root: str) -> DataFrame:
    return loading.load_table(delivered_lines(spark, root), model.PATIENTS)


def load_providers(spark: SparkSession, root: str) -> DataFrame:
    return loading.load_table(delivered_lines(spark, root), model.PROVIDERS)


def load_cities(spark: SparkSession, root: str) -> DataFrame:
    return loading.load_table(delivered_lines(spark, root), model.CITIES)


def load_departments(spark: SparkSession, root: str) -> DataFrame:
    return loading.load_table(delivered_lines(spark, root), model.DEPARTMENTS)


def load_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    return loading.load_table(delivered_lines(spark, root), model.DIAGNOSES)


def load_procedures(spark: SparkSession, root: str) -> DataFrame:
    return loading.load_table(delivered_lines(spark, root), model.PROCEDURES)


def load_insurers(spark: SparkSession, root: str) -> DataFrame:
    return loading.load_table(delivered_lines(spark, root), model.INSURERS)


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    return loading.check_columns(delivered_lines(spark, root))


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return loading.check_primary_keys(delivered_lines(spark, root))
