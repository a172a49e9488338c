"""The three reporting views: patients, providers and departments.

Each report starts from visits, so a patient, provider or department without
visits has no row.  The patient and provider reports group by the visit's id
(ids without a lookup row stay apart) and are aggregated before the lookup
join, which is exact because lookup keys are unique.  The department report
groups by the lookup's id, so all NULL or unmatched department ids merge into
one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions import bands
from carepulse.functions import measures as M
from carepulse.functions.lookup import lookup_join
from carepulse.operators.rollup import PARTIALS, with_patients
from carepulse.operators.shares import share_of_total
from carepulse.sources.warehouse import Warehouse

PATIENT_REPORT = "report_patients"
PROVIDER_REPORT = "report_providers"
DEPARTMENT_REPORT = "report_departments"


def _as_of_column(as_of: dt.date | None):
    return F.lit(as_of) if as_of is not None else F.current_date()


def code_count(column: str):
    """Distinct non-NULL values of a code-list column within a group.

    Departments and diagnoses are fixed code lists (tens to hundreds of ids),
    so each group's set is bounded by the code list, whatever the group's
    size, and sets merge map-side.  This avoids the row expansion Spark uses
    for several exact distinct counts in one aggregation.
    """
    return F.size(F.collect_set(column)).cast("long")


def report_patients(wh: Warehouse, as_of: dt.date | None = None) -> DataFrame:
    """Lifetime metrics, recency, age band and value tier per patient, over dated visits."""
    cost = M.visit_cost()
    per_patient = (
        wh.visits.where(F.col("date_of_visit").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("total_visits"),
            F.sum(cost).alias("total_spend"),
            PARTIALS["score_sum"]().alias("score_sum"),
            PARTIALS["scored"]().alias("scored"),
            code_count("department_id").alias("distinct_departments"),
            code_count("diagnosis_id").alias("distinct_diagnoses"),
            F.min("date_of_visit").alias("first_visit"),
            F.max("date_of_visit").alias("last_visit"),
        )
    )
    return finish_patients(per_patient, wh.patients, as_of)


def finish_patients(per_patient: DataFrame, patients: DataFrame, as_of: dt.date | None) -> DataFrame:
    """The patient report from sums per patient."""
    people = patients.select("patient_id", "patient_name", "gender", "age", "race")
    joined = per_patient.join(people, on="patient_id", how="left")
    return joined.select(
        "patient_id",
        "patient_name",
        "gender",
        "age",
        bands.age_group("age").alias("age_group"),
        "race",
        "total_visits",
        "total_spend",
        M.mean("score_sum", "scored").alias("avg_satisfaction"),
        "distinct_departments",
        "distinct_diagnoses",
        "first_visit",
        "last_visit",
        M.month_diff("last_visit", _as_of_column(as_of)).alias("recency_months"),
        M.int_div("total_spend", "total_visits").alias("avg_cost_per_visit"),
        bands.value_segment("total_spend").alias("value_segment"),
    )


def report_providers(wh: Warehouse) -> DataFrame:
    """Workload, value, quality and case mix per provider id of the visits."""
    cost = M.visit_cost()
    stay = M.stay_days()
    per_provider = wh.visits.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.sum(cost).alias("total_billed"),
        PARTIALS["score_sum"]().alias("score_sum"),
        PARTIALS["scored"]().alias("scored"),
        PARTIALS["emergencies"]().alias("emergencies"),
        M.count_if(M.flag_is("service_type", "Inpatient")).alias("inpatient_visits"),
        F.sum(stay.cast("long")).alias("stay_sum"),
        F.count(stay).alias("stays"),
    )
    return finish_providers(with_patients(per_provider, wh.visits, "provider_id", "unique_patients"), wh.providers)


def finish_providers(per_provider: DataFrame, providers: DataFrame) -> DataFrame:
    """The provider report from sums per provider."""
    staff = providers.select("provider_id", "provider_name", "nationality", F.col("age").alias("provider_age"))
    joined = per_provider.join(staff, on="provider_id", how="left")
    return joined.select(
        "provider_id",
        "provider_name",
        "nationality",
        "provider_age",
        "total_visits",
        "unique_patients",
        "total_billed",
        M.int_div("total_billed", "total_visits").alias("avg_billed_per_visit"),
        M.rounded_ratio("score_sum", "scored", 2, 4).alias("avg_satisfaction"),
        M.percent("emergencies", "total_visits", 1).alias("emergency_pct"),
        "inpatient_visits",
        M.int_mean("stay_sum", "stays").cast("int").alias("avg_los_days"),
        bands.quality_tier(M.mean("score_sum", "scored")).alias("quality_tier"),
    )


def report_departments(wh: Warehouse) -> DataFrame:
    """Demand, value, quality, payment risk and share of billing per department row."""
    sums = wh.visits.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.sum(M.visit_cost()).alias("total_billed"),
        *[PARTIALS[name]().alias(name) for name in ("score_sum", "scored", "emergencies", "pending")],
    )
    return finish_departments(sums, wh.visits, wh.departments)


def finish_departments(sums: DataFrame, seen: DataFrame, departments: DataFrame) -> DataFrame:
    """The department report from sums per department id, and the patients ``seen`` under each id.

    Patients are counted apart from the sums, so that a task holds no more
    than the two ids of each patient of a department.
    """
    lookup = departments.select(F.col("department_id").alias("dept_key"), F.col("department").alias("dept_name"))
    names = ("total_visits", "total_billed", "score_sum", "scored", "emergencies", "pending")
    totals = lookup_join(sums, lookup, "department_id", "dept_key").groupBy("dept_key", "dept_name").agg(
        *[F.sum(name).alias(name) for name in names]
    )
    pairs = lookup_join(seen.select("department_id", "patient_id"), lookup.select("dept_key"), "department_id", "dept_key")
    patients = pairs.select(F.col("dept_key").alias("department_id"), "patient_id").distinct().groupBy("department_id").agg(
        F.count("patient_id").alias("unique_patients")
    )
    per_department = totals.join(patients, F.col("dept_key").eqNullSafe(F.col("department_id"))).withColumnRenamed("dept_name", "department")
    shared = share_of_total(per_department, "total_billed", None, "pct_of_total_billed", 2)
    return shared.select(
        "department_id",
        "department",
        "total_visits",
        "unique_patients",
        "total_billed",
        M.int_div("total_billed", "total_visits").alias("avg_billed_per_visit"),
        M.rounded_ratio("score_sum", "scored", 2, 4).alias("avg_satisfaction"),
        M.percent("emergencies", "total_visits", 1).alias("emergency_pct"),
        M.percent("pending", "total_visits", 1).alias("pending_payment_pct"),
        "pct_of_total_billed",
    )


def register_reports(spark: SparkSession, wh: Warehouse, as_of: dt.date | None = None) -> None:
    """Define the three reports as named views; every read recomputes them from the tables."""
    report_patients(wh, as_of).createOrReplaceTempView(PATIENT_REPORT)
    report_providers(wh).createOrReplaceTempView(PROVIDER_REPORT)
    report_departments(wh).createOrReplaceTempView(DEPARTMENT_REPORT)


def top_patients(report: DataFrame, n: int = 20) -> DataFrame:
    """The n highest spenders of a patient report (NULL spend lowest, ties by id)."""
    return report.orderBy(F.col("total_spend").desc_nulls_last(), F.col("patient_id").asc_nulls_first()).limit(n)


def providers_by_volume(report: DataFrame) -> DataFrame:
    return report.orderBy(F.col("total_visits").desc_nulls_last(), F.col("provider_id").asc_nulls_first())


def departments_by_billed(report: DataFrame) -> DataFrame:
    return report.orderBy(F.col("total_billed").desc_nulls_last(), F.col("department_id").asc_nulls_first())


_COST = "(v.treatment_cost::BIGINT + v.medication_cost::BIGINT)"


def _half_up(k: str, n: str, scale: int, factor: int = 1) -> str:
    m = factor * 10**scale
    return f"CASE WHEN {n} > 0 THEN ((2 * {m} * ({k})::HUGEINT + {n}) // (2 * {n}))::DECIMAL(38,0) / {10**scale} END"


# Reference SQL (DuckDB) stating what each report returns; the patient report
# is evaluated as of 2025-01-01.
REPORT_PATIENTS_SQL = f"""
WITH a AS (
  SELECT v.patient_id, count(*) AS total_visits, sum({_COST}) AS total_spend,
         avg(v.satisfaction_score::DOUBLE) AS avg_satisfaction,
         count(DISTINCT v.department_id) AS distinct_departments,
         count(DISTINCT v.diagnosis_id) AS distinct_diagnoses,
         min(v.date_of_visit) AS first_visit, max(v.date_of_visit) AS last_visit
  FROM visits v WHERE v.date_of_visit IS NOT NULL GROUP BY v.patient_id
)
SELECT a.patient_id, p.patient_name, p.gender, p.age,
       CASE WHEN p.age < 30 THEN '18-29' WHEN p.age < 40 THEN '30-39' WHEN p.age < 50 THEN '40-49'
            WHEN p.age < 60 THEN '50-59' ELSE '60+' END AS age_group,
       p.race, a.total_visits::BIGINT AS total_visits, a.total_spend::BIGINT AS total_spend, a.avg_satisfaction,
       a.distinct_departments::BIGINT AS distinct_departments, a.distinct_diagnoses::BIGINT AS distinct_diagnoses,
       a.first_visit, a.last_visit,
       (12 * (2025 - year(a.last_visit)) + 1 - month(a.last_visit))::INTEGER AS recency_months,
       (a.total_spend // a.total_visits)::BIGINT AS avg_cost_per_visit,
       CASE WHEN a.total_spend >= 1500 THEN 'High value' WHEN a.total_spend >= 750 THEN 'Mid value'
            ELSE 'Low value' END AS value_segment
FROM a LEFT JOIN patients p ON a.patient_id = p.patient_id
"""

REPORT_PROVIDERS_SQL = f"""
WITH a AS (
  SELECT v.provider_id, count(*) AS total_visits, count(DISTINCT v.patient_id) AS unique_patients,
         sum({_COST}) AS total_billed, sum(v.satisfaction_score) AS score_sum,
         count(v.satisfaction_score) AS scored, avg(v.satisfaction_score::DOUBLE) AS mean_score,
         count(*) FILTER (WHERE lower(rtrim(v.emergency_visit)) = 'yes') AS emergencies,
         count(*) FILTER (WHERE lower(rtrim(v.service_type)) = 'inpatient') AS inpatient_visits,
         sum(v.discharge_date - v.admitted_date) AS stay_sum,
         count(v.discharge_date - v.admitted_date) AS stays
  FROM visits v GROUP BY v.provider_id
)
SELECT a.provider_id, p.provider_name, p.nationality, p.age AS provider_age,
       a.total_visits::BIGINT AS total_visits, a.unique_patients::BIGINT AS unique_patients,
       a.total_billed::BIGINT AS total_billed, (a.total_billed // a.total_visits)::BIGINT AS avg_billed_per_visit,
       TRY_CAST({_half_up("a.score_sum", "a.scored", 2)} AS DECIMAL(4,2)) AS avg_satisfaction,
       ({_half_up("a.emergencies", "a.total_visits", 1, 100)})::DECIMAL(5,1) AS emergency_pct,
       a.inpatient_visits::BIGINT AS inpatient_visits,
       (a.stay_sum // a.stays)::INTEGER AS avg_los_days,
       CASE WHEN a.mean_score >= 4.5 THEN 'High satisfaction' WHEN a.mean_score >= 3.0 THEN 'Mid satisfaction'
            ELSE 'Low satisfaction' END AS quality_tier
FROM a LEFT JOIN providers p ON a.provider_id = p.provider_id
"""

REPORT_DEPARTMENTS_SQL = f"""
WITH a AS (
  SELECT d.department_id, d.department, count(*) AS total_visits,
         count(DISTINCT v.patient_id) AS unique_patients, sum({_COST}) AS total_billed,
         sum(v.satisfaction_score) AS score_sum, count(v.satisfaction_score) AS scored,
         count(*) FILTER (WHERE lower(rtrim(v.emergency_visit)) = 'yes') AS emergencies,
         count(*) FILTER (WHERE lower(rtrim(v.payment_status)) = 'pending') AS pending
  FROM visits v LEFT JOIN departments d ON v.department_id = d.department_id
  GROUP BY d.department_id, d.department
)
SELECT department_id, department, total_visits::BIGINT AS total_visits,
       unique_patients::BIGINT AS unique_patients, total_billed::BIGINT AS total_billed,
       (total_billed // total_visits)::BIGINT AS avg_billed_per_visit,
       TRY_CAST({_half_up("score_sum", "scored", 2)} AS DECIMAL(4,2)) AS avg_satisfaction,
       ({_half_up("emergencies", "total_visits", 1, 100)})::DECIMAL(5,1) AS emergency_pct,
       ({_half_up("pending", "total_visits", 1, 100)})::DECIMAL(5,1) AS pending_payment_pct,
       concat_ws('', (CASE WHEN sum(total_billed) OVER () <> 0 THEN
          ((20000 * total_billed::HUGEINT + sum(total_billed) OVER ()) // (2 * sum(total_billed) OVER ()))
          ::DECIMAL(38,0) / 100 END)::DECIMAL(38,2)::VARCHAR, ' %') AS pct_of_total_billed
FROM a
"""

TOP_PATIENTS_SQL = f"""
SELECT * FROM ({REPORT_PATIENTS_SQL})
ORDER BY total_spend DESC NULLS LAST, patient_id ASC NULLS FIRST LIMIT 20
"""

PROVIDERS_BY_VOLUME_SQL = f"""
SELECT * FROM ({REPORT_PROVIDERS_SQL}) ORDER BY total_visits DESC NULLS LAST, provider_id ASC NULLS FIRST
"""

DEPARTMENTS_BY_BILLED_SQL = f"""
SELECT * FROM ({REPORT_DEPARTMENTS_SQL}) ORDER BY total_billed DESC NULLS LAST, department_id ASC NULLS FIRST
"""
