"""Typing of delivered lines agrees with reference SQL; visit ids are dense."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carepulse.operators import loading
from carepulse.plans import loading as L
from carepulse.sources import extracts
from tests.conftest import scale_dir
from tests.helpers import assert_same

CASES = {
    "load_patients": (L.load_patients, loading.LOAD_PATIENTS_SQL, False),
    "load_providers": (L.load_providers, loading.LOAD_PROVIDERS_SQL, False),
    "load_cities": (L.load_cities, loading.LOAD_CITIES_SQL, False),
    "load_departments": (L.load_departments, loading.LOAD_DEPARTMENTS_SQL, False),
    "load_diagnoses": (L.load_diagnoses, loading.LOAD_DIAGNOSES_SQL, False),
    "load_procedures": (L.load_procedures, loading.LOAD_PROCEDURES_SQL, False),
    "load_insurers": (L.load_insurers, loading.LOAD_INSURERS_SQL, False),
    "check_columns": (L.check_columns, loading.CHECK_COLUMNS_SQL, False),
    "check_primary_keys": (L.check_primary_keys, loading.CHECK_PRIMARY_KEYS_SQL, False),
    "malformed_lines": (L.malformed_lines, extracts.MALFORMED_LINES_SQL, False),
    "stage_extract": (L.stage_extract, extracts.STAGE_EXTRACT_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql, ordered = CASES[name]
    root = scale_dir(folder)
    assert_same(job(spark, root), sql, root, ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_visit_lines_typed_like_reference(spark, folder):
    root = scale_dir(folder)
    assert_same(L.load_visits(spark, root).drop("visit_id"), loading.TYPED_VISIT_LINES_SQL, root, False)


def test_visit_ids_are_dense_and_unique(spark):
    visits = L.load_visits(spark, scale_dir("sf0.01"))
    stats = visits.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("visit_id").alias("ids"),
        F.min("visit_id").alias("lo"),
        F.max("visit_id").alias("hi"),
    ).first()
    assert stats.n == stats.ids == stats.hi and stats.lo == 1


def test_visit_ids_do_not_depend_on_the_number_of_input_tasks(spark):
    lines = spark.read.parquet(f"{scale_dir('sf0.001')}/extract_lines.parquet")
    few, many = (
        loading.load_visits(extracts.in_order(part)).select("file_name", "line_no", "visit_id")
        for part in (lines.coalesce(1), lines.repartition(7))
    )
    assert few.exceptAll(many).isEmpty() and few.count() == many.count()
