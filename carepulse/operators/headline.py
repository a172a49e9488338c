"""Ranges and headline measures: global aggregates over visits or patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.functions import measures as M
from carepulse.operators.rollup import measure_all
from carepulse.sources.warehouse import Warehouse


def visit_date_range(wh: Warehouse) -> DataFrame:
    """First and last visit and the month boundaries between them."""
    return wh.visits.agg(
        F.min("date_of_visit").alias("first_visit"), F.max("date_of_visit").alias("last_visit")
    ).select("first_visit", "last_visit", M.month_diff("first_visit", "last_visit").alias("activity_span_months"))


def patient_age_range(wh: Warehouse) -> DataFrame:
    """Age span over every patient row, with or without visits; integer mean age."""
    return wh.patients.agg(
        F.min("age").alias("youngest_patient"),
        F.max("age").alias("oldest_patient"),
        F.sum(F.col("age").cast("long")).alias("age_sum"),
        F.count("age").alias("aged"),
    ).select("youngest_patient", "oldest_patient", M.int_mean("age_sum", "aged").cast("int").alias("average_age"))


def admission_window(wh: Warehouse) -> DataFrame:
    """Earliest admission, latest discharge (independently), and dated admissions."""
    return wh.visits.agg(
        F.min("admitted_date").alias("first_admission"),
        F.max("discharge_date").alias("last_discharge"),
        F.count("admitted_date").alias("admissions_with_dates"),
    )


def total_billed(wh: Warehouse) -> DataFrame:
    return measure_all(wh, ["total_billed"])


def total_visits(wh: Warehouse) -> DataFrame:
    return measure_all(wh, ["total_visits"])


def total_patients_seen(wh: Warehouse) -> DataFrame:
    """Exact distinct non-NULL patient ids, ids without a patient row included."""
    return wh.visits.agg(F.count_distinct("patient_id").alias("total_patients_seen"))


def avg_visit_cost(wh: Warehouse) -> DataFrame:
    return measure_all(wh, ["avg_visit_cost"])


def avg_satisfaction(wh: Warehouse) -> DataFrame:
    return measure_all(wh, ["avg_satisfaction"])


def avg_length_of_stay(wh: Warehouse) -> DataFrame:
    """Integer mean stay over visits with both dates, whatever the service type."""
    stays = wh.visits.where(F.col("admitted_date").isNotNull() & F.col("discharge_date").isNotNull())
    return stays.agg(
        F.sum(M.stay_days().cast("long")).alias("stay_sum"), F.count(F.lit(1)).alias("stays")
    ).select(M.int_mean("stay_sum", "stays").cast("int").alias("avg_length_of_stay_days"))


# Labels of the headline measures, in report order.
KPI_LABELS = (
    "Total Visits",
    "Total Patients Seen",
    "Total Billed (Treat+Med)",
    "Avg Visit Cost",
    "Avg Satisfaction (1-10)",
    "Emergency Visits",
    "Pending Payments",
)


def kpi_summary(wh: Warehouse) -> DataFrame:
    """Seven headline measures as (measure_name, decimal(18,2)), from one scan of visits."""
    money = T.DecimalType(18, 2)
    cost = M.visit_cost()
    wide = wh.visits.agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("patient_id").alias("patients"),
        F.sum(cost).alias("billed"),
        F.count(cost).alias("costed"),
        F.sum(F.col("satisfaction_score").cast("long")).alias("score_sum"),
        F.count("satisfaction_score").alias("scored"),
        M.count_if(M.flag_is("emergency_visit", "Yes")).alias("emergencies"),
        M.count_if(M.flag_is("payment_status", "Pending")).alias("pending"),
    )
    values = [
        F.col("visits").cast(money),
        F.col("patients").cast(money),
        F.col("billed").cast(money),
        M.int_mean("billed", "costed").cast(money),
        M.rounded_ratio("score_sum", "scored", 2, 18),
        F.col("emergencies").cast(money),
        F.col("pending").cast(money),
    ]
    rows = F.array(
        *[
            F.struct(F.lit(label).alias("measure_name"), value.alias("measure_value"))
            for label, value in zip(KPI_LABELS, values)
        ]
    )
    return wide.select(F.inline(rows))


_COST = "(v.treatment_cost::BIGINT + v.medication_cost::BIGINT)"

# Reference SQL (DuckDB) stating what each headline measure returns.
VISIT_DATE_RANGE_SQL = """
SELECT min(date_of_visit) AS first_visit, max(date_of_visit) AS last_visit,
       (12 * (year(max(date_of_visit)) - year(min(date_of_visit)))
        + month(max(date_of_visit)) - month(min(date_of_visit)))::INTEGER AS activity_span_months
FROM visits
"""

PATIENT_AGE_RANGE_SQL = """
SELECT min(age) AS youngest_patient, max(age) AS oldest_patient,
       (sum(age::BIGINT) // count(age))::INTEGER AS average_age
FROM patients
"""

ADMISSION_WINDOW_SQL = """
SELECT min(admitted_date) AS first_admission, max(discharge_date) AS last_discharge,
       count(admitted_date)::BIGINT AS admissions_with_dates
FROM visits
"""

TOTAL_BILLED_SQL = f"SELECT sum({_COST})::BIGINT AS total_billed FROM visits v"

TOTAL_VISITS_SQL = "SELECT count(*)::BIGINT AS total_visits FROM visits"

TOTAL_PATIENTS_SEEN_SQL = "SELECT count(DISTINCT patient_id)::BIGINT AS total_patients_seen FROM visits"

AVG_VISIT_COST_SQL = f"SELECT (sum({_COST}) // count({_COST}))::BIGINT AS avg_visit_cost FROM visits v"

AVG_SATISFACTION_SQL = "SELECT avg(satisfaction_score::DOUBLE) AS avg_satisfaction FROM visits"

AVG_LENGTH_OF_STAY_SQL = """
SELECT (sum(discharge_date - admitted_date) // count(*))::INTEGER AS avg_length_of_stay_days
FROM visits WHERE admitted_date IS NOT NULL AND discharge_date IS NOT NULL
"""

KPI_SUMMARY_SQL = f"""
WITH k AS (
  SELECT count(*) AS visits, count(DISTINCT patient_id) AS patients,
         sum({_COST}) AS billed, count({_COST}) AS costed,
         sum(satisfaction_score) AS score_sum, count(satisfaction_score) AS scored,
         count(*) FILTER (WHERE lower(rtrim(emergency_visit)) = 'yes') AS emergencies,
         count(*) FILTER (WHERE lower(rtrim(payment_status)) = 'pending') AS pending
  FROM visits v
)
SELECT measure_name, measure_value FROM (
  SELECT 1 AS o, 'Total Visits' AS measure_name, visits::DECIMAL(18,2) AS measure_value FROM k
  UNION ALL SELECT 2, 'Total Patients Seen', patients::DECIMAL(18,2) FROM k
  UNION ALL SELECT 3, 'Total Billed (Treat+Med)', billed::DECIMAL(18,2) FROM k
  UNION ALL SELECT 4, 'Avg Visit Cost', (billed // costed)::DECIMAL(18,2) FROM k
  UNION ALL SELECT 5, 'Avg Satisfaction (1-10)',
         (((200 * score_sum + scored) // (2 * scored))::DECIMAL(38,0) / 100)::DECIMAL(18,2) FROM k
  UNION ALL SELECT 6, 'Emergency Visits', emergencies::DECIMAL(18,2) FROM k
  UNION ALL SELECT 7, 'Pending Payments', pending::DECIMAL(18,2) FROM k
) ORDER BY o
"""
