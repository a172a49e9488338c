"""Dimension exploration: distinct members, regional city counts, the provider roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.sources.warehouse import Warehouse


def distinct_values(df: DataFrame, column: str, sort: bool = True) -> DataFrame:
    """Distinct values of one column exactly as stored; NULL is one value and sorts first."""
    members = df.select(column).distinct()
    return members.orderBy(F.col(column).asc_nulls_first()) if sort else members


def distinct_departments(wh: Warehouse) -> DataFrame:
    return distinct_values(wh.departments, "department")


def distinct_diagnoses(wh: Warehouse) -> DataFrame:
    return distinct_values(wh.diagnoses, "diagnosis")


def distinct_procedures(wh: Warehouse) -> DataFrame:
    return distinct_values(wh.procedures, "procedure_name")


def distinct_insurers(wh: Warehouse) -> DataFrame:
    return distinct_values(wh.insurers, "insurance_provider", sort=False)


def distinct_service_types(wh: Warehouse) -> DataFrame:
    return distinct_values(wh.visits, "service_type")


def distinct_referral_sources(wh: Warehouse) -> DataFrame:
    return distinct_values(wh.visits, "referral_source")


def distinct_genders(wh: Warehouse) -> DataFrame:
    return distinct_values(wh.patients, "gender", sort=False)


def distinct_races(wh: Warehouse) -> DataFrame:
    return distinct_values(wh.patients, "race")


def cities_per_region(wh: Warehouse) -> DataFrame:
    """City rows per region; cities sharing a name count separately."""
    return (
        wh.cities.groupBy("region")
        .agg(F.count(F.lit(1)).alias("cities_in_region"))
        .orderBy(F.col("region").asc_nulls_first())
    )


def provider_roster(wh: Warehouse) -> DataFrame:
    """Every provider, visits or not, by name (ties by id so the order is stable)."""
    return wh.providers.select("provider_id", "provider_name", "gender", "nationality", "age").orderBy(
        F.col("provider_name").asc_nulls_first(), F.col("provider_id")
    )


def _distinct_sql(table: str, column: str, sort: bool = True) -> str:
    order = f" ORDER BY {column} ASC NULLS FIRST" if sort else ""
    return f"SELECT DISTINCT {column} FROM {table}{order}"


# Reference SQL (DuckDB) stating what each exploration returns.
DISTINCT_DEPARTMENTS_SQL = _distinct_sql("departments", "department")
DISTINCT_DIAGNOSES_SQL = _distinct_sql("diagnoses", "diagnosis")
DISTINCT_PROCEDURES_SQL = _distinct_sql("procedures", "procedure_name")
DISTINCT_INSURERS_SQL = _distinct_sql("insurers", "insurance_provider", sort=False)
DISTINCT_SERVICE_TYPES_SQL = _distinct_sql("visits", "service_type")
DISTINCT_REFERRAL_SOURCES_SQL = _distinct_sql("visits", "referral_source")
DISTINCT_GENDERS_SQL = _distinct_sql("patients", "gender", sort=False)
DISTINCT_RACES_SQL = _distinct_sql("patients", "race")

CITIES_PER_REGION_SQL = """
SELECT region, count(*)::BIGINT AS cities_in_region
FROM cities GROUP BY region ORDER BY region ASC NULLS FIRST
"""

PROVIDER_ROSTER_SQL = """
SELECT provider_id, provider_name, gender, nationality, age
FROM providers ORDER BY provider_name ASC NULLS FIRST, provider_id
"""
