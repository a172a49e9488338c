"""Patients over time: diagnoses that go together, episodes of care, time until return, overlapping stays.

Every analysis combines visits per patient and day (or diagnosis) first.  A
patient then has a few thousand rows at most, one per calendar day, however
many visits are recorded, so ordering a patient's days is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import measures as M
from carepulse.functions.lookup import lookup_join
from carepulse.sources.warehouse import Warehouse

EPISODE_GAP_DAYS = 30


def comorbid_diagnoses(wh: Warehouse) -> DataFrame:
    """Pairs of diagnoses of the same patients, with lift: how much more often than by chance.

    Patients with equal sets of diagnoses are counted together before their
    sets are taken apart into pairs.  Diagnoses are a fixed code list, which
    bounds a set.
    """
    recorded = wh.visits.where(F.col("patient_id").isNotNull() & F.col("diagnosis_id").isNotNull())
    per_patient = recorded.groupBy("patient_id").agg(F.array_sort(F.collect_set("diagnosis_id")).alias("diagnoses"))
    alike = per_patient.groupBy("diagnoses").agg(F.count(F.lit(1)).alias("patients"))
    place = F.sequence(F.lit(1), F.size("diagnoses"))
    # A diagnosis paired with itself counts its patients.
    pairs = F.flatten(
        F.transform(place, lambda i: F.transform(
            F.slice("diagnoses", i, F.size("diagnoses")),
            lambda other: F.struct(F.element_at("diagnoses", i).alias("a"), other.alias("b")),
        ))
    )
    both = alike.select("patients", F.inline(pairs)).groupBy("a", "b").agg(F.sum("patients").alias("patients"))
    totals = alike.agg(F.sum("patients").alias("n"))
    single = both.where("a = b")
    names = wh.diagnoses.select("diagnosis_id", "diagnosis")

    def side(name: str) -> DataFrame:
        named = lookup_join(single.select(F.col("a").alias("diagnosis_id"), "patients"), names, "diagnosis_id")
        return named.select(
            F.col("diagnosis_id").alias(name), F.col("diagnosis").alias(f"diagnosis_{name}"),
            F.col("patients").alias(f"patients_{name}"),
        )

    found = both.where("a < b").join(side("a"), "a").join(side("b"), "b")
    n = F.lit(totals.first().n or 0).cast("double")
    return found.select(
        F.col("a").alias("diagnosis_id_a"), F.col("b").alias("diagnosis_id_b"), "diagnosis_a", "diagnosis_b",
        "patients_a", "patients_b", F.col("patients").alias("patients_both"),
        (F.col("patients") * n / (F.col("patients_a").cast("double") * F.col("patients_b"))).alias("lift"),
    )


def _dated(wh: Warehouse) -> DataFrame:
    return wh.visits.where(F.col("patient_id").isNotNull() & F.col("date_of_visit").isNotNull())


def care_episodes(wh: Warehouse, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Visits of a patient at most ``gap_days`` after the one before, as one episode."""
    days = _dated(wh).groupBy("patient_id", "date_of_visit").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum(M.visit_cost()).alias("billed"),
        F.collect_set("department_id").alias("departments"),
    )
    in_time = Window.partitionBy("patient_id").orderBy("date_of_visit")
    apart = F.datediff("date_of_visit", F.lag("date_of_visit").over(in_time))
    starts = days.withColumn("starts", F.coalesce(apart > gap_days, F.lit(True)).cast("int"))
    return (
        starts.withColumn("episode", F.sum("starts").over(in_time).cast("int"))
        .groupBy("patient_id", "episode")
        .agg(
            F.min("date_of_visit").alias("first_visit"),
            F.max("date_of_visit").alias("last_visit"),
            F.sum("visits").alias("total_visits"),
            F.size(F.array_distinct(F.flatten(F.collect_list("departments")))).cast("long").alias("distinct_departments"),
            F.sum("billed").alias("total_billed"),
        )
    )


def time_to_return(wh: Warehouse) -> DataFrame:
    """Share of visits whose patients are still away after so many days, per department name.

    This is the product-limit estimate: patients who have not come back by the
    latest recorded visit count as away for as long as they were followed.
    """
    visits = _dated(wh)
    latest = wh.visits.agg(F.max("date_of_visit")).first()[0]
    per_day = (
        visits.groupBy("patient_id", "date_of_visit", "department_id").agg(F.count(F.lit(1)).alias("visits"))
        .groupBy("patient_id", "date_of_visit").agg(F.collect_list(F.struct("department_id", "visits")).alias("at"))
    )
    following = F.lead("date_of_visit").over(Window.partitionBy("patient_id").orderBy("date_of_visit"))
    followed = per_day.select("date_of_visit", "at", following.alias("next")).select(
        F.datediff(F.coalesce("next", F.lit(latest)), "date_of_visit").alias("days"),
        F.col("next").isNotNull().alias("back"), F.inline("at"),
    )
    counted = followed.groupBy("department_id", "days").agg(
        F.sum("visits").alias("visits"), F.sum(F.when(F.col("back"), F.col("visits")).otherwise(0)).alias("returned")
    )
    named = lookup_join(counted, wh.departments.select("department_id", "department"), "department_id")
    per_name = named.groupBy("department", "days").agg(F.sum("visits").alias("visits"), F.sum("returned").alias("returned"))
    # One row per department and number of days.
    longer = Window.partitionBy("department").orderBy(F.desc("days"))
    shorter = Window.partitionBy("department").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = per_name.withColumn("at_risk", F.sum("visits").over(longer)).where("returned > 0")
    return at_risk.select(
        "department", "days", "at_risk", "returned",
        F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter).alias("still_away"),
    )


def stay_overlaps(wh: Warehouse) -> DataFrame:
    """Periods in which a patient is recorded in several beds at once.

    A stay begins a new period if every earlier one has ended by then; that
    takes one ordered pass with the latest end so far, and no stay is compared
    with another.
    """
    stays = wh.visits.where(F.col("patient_id").isNotNull() & (F.col("admitted_date") < F.col("discharge_date")))
    per_day = stays.groupBy("patient_id", "admitted_date").agg(
        F.count(F.lit(1)).alias("stays"), F.sum(M.stay_days().cast("long")).alias("nights"), F.max("discharge_date").alias("end")
    )
    in_time = Window.partitionBy("patient_id").orderBy("admitted_date")
    ended = F.max("end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = per_day.withColumn("starts", F.coalesce(F.col("admitted_date") >= ended, F.lit(True)).cast("int"))
    periods = starts.withColumn("period", F.sum("starts").over(in_time)).groupBy("patient_id", "period").agg(
        F.min("admitted_date").alias("period_start"), F.max("end").alias("period_end"),
        F.sum("stays").alias("stays"), F.sum("nights").alias("nights"),
    )
    return periods.where("stays > 1").select(
        "patient_id", "period_start", "period_end", "stays",
        (F.col("nights") - F.datediff("period_end", "period_start")).alias("double_nights"),
    )


# Reference SQL (DuckDB).
COMORBID_DIAGNOSES_SQL = """
WITH p AS (SELECT DISTINCT patient_id, diagnosis_id FROM visits WHERE patient_id IS NOT NULL AND diagnosis_id IS NOT NULL),
s AS (SELECT diagnosis_id, count(*) AS patients FROM p GROUP BY diagnosis_id),
b AS (SELECT x.diagnosis_id AS a, y.diagnosis_id AS b, count(*) AS patients
      FROM p x JOIN p y ON x.patient_id = y.patient_id AND x.diagnosis_id < y.diagnosis_id GROUP BY 1, 2)
SELECT b.a AS diagnosis_id_a, b.b AS diagnosis_id_b, da.diagnosis AS diagnosis_a, db.diagnosis AS diagnosis_b,
       sa.patients AS patients_a, sb.patients AS patients_b, b.patients AS patients_both,
       b.patients::DOUBLE * (SELECT count(DISTINCT patient_id) FROM p) / (sa.patients::DOUBLE * sb.patients) AS lift
FROM b JOIN s sa ON sa.diagnosis_id = b.a JOIN s sb ON sb.diagnosis_id = b.b
LEFT JOIN diagnoses da ON da.diagnosis_id = b.a LEFT JOIN diagnoses db ON db.diagnosis_id = b.b
"""

CARE_EPISODES_SQL = """
WITH v AS (
  SELECT *, lag(date_of_visit) OVER (PARTITION BY patient_id ORDER BY date_of_visit, visit_id) AS before
  FROM visits WHERE patient_id IS NOT NULL AND date_of_visit IS NOT NULL
), e AS (
  SELECT *, sum(CASE WHEN date_of_visit - before <= 30 THEN 0 ELSE 1 END)
    OVER (PARTITION BY patient_id ORDER BY date_of_visit, visit_id ROWS UNBOUNDED PRECEDING)::INTEGER AS episode
  FROM v
)
SELECT patient_id, episode, min(date_of_visit) AS first_visit, max(date_of_visit) AS last_visit, count(*) AS total_visits,
       count(DISTINCT department_id) AS distinct_departments,
       sum(treatment_cost::BIGINT + medication_cost::BIGINT)::BIGINT AS total_billed
FROM e GROUP BY patient_id, episode
"""

TIME_TO_RETURN_SQL = """
WITH v AS (
  SELECT patient_id, date_of_visit, department_id FROM visits WHERE patient_id IS NOT NULL AND date_of_visit IS NOT NULL
), d AS (
  SELECT patient_id, date_of_visit, lead(date_of_visit) OVER (PARTITION BY patient_id ORDER BY date_of_visit) AS next
  FROM (SELECT DISTINCT patient_id, date_of_visit FROM v)
), f AS (
  SELECT p.department, coalesce(d.next, (SELECT max(date_of_visit) FROM visits)) - v.date_of_visit AS days,
         d.next IS NOT NULL AS back
  FROM v JOIN d USING (patient_id, date_of_visit) LEFT JOIN departments p ON p.department_id = v.department_id
), g AS (
  SELECT department, days, count(*) AS visits, count(*) FILTER (WHERE back) AS returned FROM f GROUP BY department, days
), r AS (
  SELECT *, sum(visits) OVER (PARTITION BY department ORDER BY days DESC) AS at_risk FROM g
)
SELECT department, days::INTEGER AS days, at_risk::BIGINT AS at_risk, returned,
       product(1 - returned / at_risk::DOUBLE) OVER (PARTITION BY department ORDER BY days) AS still_away
FROM r WHERE returned > 0
"""

STAY_OVERLAPS_SQL = """
WITH s AS (
  SELECT patient_id, admitted_date AS a, discharge_date AS b,
         max(discharge_date) OVER (PARTITION BY patient_id ORDER BY admitted_date, visit_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended
  FROM visits WHERE patient_id IS NOT NULL AND admitted_date < discharge_date
), p AS (
  SELECT *, sum(CASE WHEN a < ended THEN 0 ELSE 1 END)
    OVER (PARTITION BY patient_id ORDER BY a, ended NULLS FIRST ROWS UNBOUNDED PRECEDING) AS period
  FROM s
)
SELECT patient_id, min(a) AS period_start, max(b) AS period_end, count(*) AS stays,
       (sum(b - a) - (max(b) - min(a)))::BIGINT AS double_nights
FROM p GROUP BY patient_id, period HAVING count(*) > 1
"""
