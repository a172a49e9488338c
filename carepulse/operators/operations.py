"""Operational views: provider workload per month, length of stay and 30-day readmissions.

The workload and stay views aggregate visits per foreign key first (map-side
combined, so a busy provider or department never funnels raw visit rows into
one task) and only then meet the lookup table for names.  Readmissions need
each patient's days in order; visits are combined per patient and day first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import measures as M
from carepulse.sources.warehouse import Warehouse


def provider_monthly_workload(wh: Warehouse) -> DataFrame:
    """Visits, distinct patients, billed value, emergencies and inpatients per provider id and month.

    Dated visits only; provider ids without a provider row keep their id and a
    NULL name, and visits with a NULL provider id form their own rows.
    """
    per_month = (
        wh.visits.where(F.col("date_of_visit").isNotNull())
        .groupBy("provider_id", M.first_of_month("date_of_visit").alias("visit_month"))
        .agg(
            F.count(F.lit(1)).alias("total_visits"),
            F.count_distinct("patient_id").alias("unique_patients"),
            F.sum(M.visit_cost()).alias("total_billed"),
            M.count_if(M.flag_is("emergency_visit", "Yes")).alias("emergency_visits"),
            M.count_if(M.flag_is("service_type", "Inpatient")).alias("inpatient_visits"),
        )
    )
    names = wh.providers.select("provider_id", "provider_name")
    return (
        per_month.join(names, on="provider_id", how="left")
        .select(
            "provider_id",
            "provider_name",
            "visit_month",
            "total_visits",
            "unique_patients",
            "total_billed",
            "emergency_visits",
            "inpatient_visits",
        )
        .orderBy("visit_month", F.col("provider_id").asc_nulls_first())
    )


def department_length_of_stay(wh: Warehouse) -> DataFrame:
    """Stays per department name over visits with both admission and discharge dates.

    stays counts them; avg_stay_days is the integer mean (truncated toward
    zero); max_stay_days the longest; negative_stays those discharged before
    admission.  Unmatched or NULL department ids form the NULL group.
    """
    stay = M.stay_days()
    per_id = (
        wh.visits.where(F.col("admitted_date").isNotNull() & F.col("discharge_date").isNotNull())
        .groupBy("department_id")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.sum(stay.cast("long")).alias("stay_sum"),
            F.max(stay).alias("max_stay_days"),
            M.count_if(stay < 0).alias("negative_stays"),
        )
    )
    names = wh.departments.select("department_id", "department")
    per_name = (
        per_id.join(names, on="department_id", how="left")
        .groupBy("department")
        .agg(
            F.sum("stays").alias("stays"),
            F.sum("stay_sum").alias("stay_sum"),
            F.max("max_stay_days").alias("max_stay_days"),
            F.sum("negative_stays").alias("negative_stays"),
        )
    )
    return per_name.select(
        "department",
        "stays",
        M.int_mean("stay_sum", "stays").cast("int").alias("avg_stay_days"),
        "max_stay_days",
        "negative_stays",
    ).orderBy(F.col("stays").desc(), F.col("department").asc_nulls_first())


READMISSION_DAYS = 30


def readmission_counts(wh: Warehouse, days: int = READMISSION_DAYS) -> DataFrame:
    """Dated visits and readmissions per date and department.

    A visit is a readmission if another visit of the same patient was
    discharged 1 to ``days`` days before; only visits with both admission and
    discharge dates have a discharge.  Visits are first combined per patient
    and day, so the window over a patient's days has one row per day however
    many visits there are.  Visits without a patient id are no readmissions.
    """
    discharged = F.col("admitted_date").isNotNull() & F.col("discharge_date").isNotNull()
    own = discharged & F.datediff("date_of_visit", "discharge_date").between(1, days)
    dated = wh.visits.where(F.col("date_of_visit").isNotNull())
    keys = ["patient_id", "date_of_visit", "department_id"]
    visits = dated.groupBy(*keys, F.coalesce(own, F.lit(False)).cast("int").alias("own")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    discharges = wh.visits.where(F.col("patient_id").isNotNull() & discharged).select(
        "patient_id", F.col("discharge_date").alias("day"), F.lit(1).alias("discharges")
    )
    visited = visits.where(F.col("patient_id").isNotNull()).select(
        "patient_id", F.col("date_of_visit").alias("day"), F.lit(0).alias("discharges")
    )
    daily = discharges.unionByName(visited).groupBy("patient_id", "day").agg(F.sum("discharges").alias("discharges"))
    before = Window.partitionBy("patient_id").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    recent = daily.select("patient_id", F.col("day").alias("date_of_visit"), F.sum("discharges").over(before).alias("recent"))
    others = F.coalesce("recent", F.lit(0)) - F.col("own")
    return (
        visits.join(recent, ["patient_id", "date_of_visit"], "left")
        .groupBy("date_of_visit", "department_id")
        .agg(
            F.sum("visits").alias("visits"),
            F.sum(F.when(F.col("patient_id").isNotNull() & (others > 0), F.col("visits")).otherwise(0)).alias("readmitted"),
        )
    )


def readmissions_30d(wh: Warehouse, days: int = READMISSION_DAYS) -> DataFrame:
    """Dated visits, readmissions within ``days`` days of a discharge, and their rate, per month and department."""
    counts = readmission_counts(wh, days)
    per_id = counts.groupBy(M.first_of_month("date_of_visit").alias("visit_month"), "department_id").agg(
        F.sum("visits").alias("total_visits"), F.sum("readmitted").alias("readmissions")
    )
    names = wh.departments.select("department_id", "department")
    per_name = (
        per_id.join(names, on="department_id", how="left")
        .groupBy("visit_month", "department")
        .agg(F.sum("total_visits").alias("total_visits"), F.sum("readmissions").alias("readmissions"))
    )
    return per_name.select(
        "visit_month",
        "department",
        "total_visits",
        "readmissions",
        M.percent("readmissions", "total_visits", 1).alias("readmission_pct"),
    ).orderBy("visit_month", F.col("department").asc_nulls_first())


# Reference SQL (DuckDB) stating what each operational view returns.
PROVIDER_MONTHLY_WORKLOAD_SQL = """
WITH m AS (
  SELECT provider_id, date_trunc('month', date_of_visit)::DATE AS visit_month, count(*) AS total_visits,
         count(DISTINCT patient_id) AS unique_patients,
         sum(treatment_cost::BIGINT + medication_cost::BIGINT) AS total_billed,
         count(*) FILTER (WHERE lower(rtrim(emergency_visit)) = 'yes') AS emergency_visits,
         count(*) FILTER (WHERE lower(rtrim(service_type)) = 'inpatient') AS inpatient_visits
  FROM visits WHERE date_of_visit IS NOT NULL GROUP BY 1, 2
)
SELECT m.provider_id, p.provider_name, m.visit_month, m.total_visits::BIGINT AS total_visits,
       m.unique_patients::BIGINT AS unique_patients, m.total_billed::BIGINT AS total_billed,
       m.emergency_visits::BIGINT AS emergency_visits, m.inpatient_visits::BIGINT AS inpatient_visits
FROM m LEFT JOIN providers p ON m.provider_id = p.provider_id
ORDER BY m.visit_month, m.provider_id ASC NULLS FIRST
"""

DEPARTMENT_LENGTH_OF_STAY_SQL = """
SELECT d.department, count(*)::BIGINT AS stays,
       (sum(v.discharge_date - v.admitted_date) // count(*))::INTEGER AS avg_stay_days,
       max(v.discharge_date - v.admitted_date)::INTEGER AS max_stay_days,
       count(*) FILTER (WHERE v.discharge_date < v.admitted_date)::BIGINT AS negative_stays
FROM visits v LEFT JOIN departments d ON v.department_id = d.department_id
WHERE v.admitted_date IS NOT NULL AND v.discharge_date IS NOT NULL
GROUP BY d.department
ORDER BY stays DESC, d.department ASC NULLS FIRST
"""

READMISSIONS_30D_SQL = """
WITH v AS (
  SELECT visit_id, patient_id, department_id, date_of_visit FROM visits WHERE date_of_visit IS NOT NULL
), d AS (
  SELECT visit_id, patient_id, discharge_date FROM visits
  WHERE patient_id IS NOT NULL AND admitted_date IS NOT NULL AND discharge_date IS NOT NULL
), f AS (
  SELECT v.*, EXISTS (
    SELECT 1 FROM d WHERE d.patient_id = v.patient_id AND d.visit_id <> v.visit_id
      AND v.date_of_visit - d.discharge_date BETWEEN 1 AND 30
  ) AS readmitted FROM v
), g AS (
  SELECT date_trunc('month', f.date_of_visit)::DATE AS visit_month, x.department,
         count(*) AS total_visits, count(*) FILTER (WHERE readmitted) AS readmissions
  FROM f LEFT JOIN departments x ON f.department_id = x.department_id
  GROUP BY 1, 2
)
SELECT visit_month, department, total_visits::BIGINT AS total_visits, readmissions::BIGINT AS readmissions,
       (((2000 * readmissions::HUGEINT + total_visits) // (2 * total_visits))::DECIMAL(38,0) / 10)::DECIMAL(5,1)
         AS readmission_pct
FROM g ORDER BY visit_month, department ASC NULLS FIRST
"""
