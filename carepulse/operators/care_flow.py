"""How patients and payers move through the hospital: cover, follow-ups, beds, cohorts and case mix.

Visits are combined per foreign key, or per patient and day, before any lookup
or window, so busy departments and patients with very many visits stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import measures as M
from carepulse.sources.warehouse import Warehouse


def payer_coverage_ratio(wh: Warehouse) -> DataFrame:
    """Insurance coverage as a share of billed value per insurer name and year of the visit.

    Visits without a cost count in total_visits only.  Visits whose insurer is
    missing or unnamed form the NULL group.  The ratio may exceed 1.
    """
    costed = M.visit_cost().isNotNull()
    per_id = (
        wh.visits.where(F.col("date_of_visit").isNotNull())
        .groupBy("insurance_id", F.year("date_of_visit").alias("visit_year"))
        .agg(
            F.count(F.lit(1)).alias("total_visits"),
            F.sum(M.visit_cost()).alias("total_billed"),
            F.sum(F.when(costed, F.coalesce("insurance_coverage", F.lit(0)))).alias("total_covered"),
        )
    )
    ratio = F.when(F.col("total_billed") != 0, F.col("total_covered").cast("double") / F.col("total_billed"))
    return (
        per_id.join(wh.insurers.select("insurance_id", "insurance_provider"), "insurance_id", "left")
        .groupBy("insurance_provider", "visit_year")
        .agg(
            F.sum("total_visits").alias("total_visits"),
            F.sum("total_billed").alias("total_billed"),
            F.sum("total_covered").cast("decimal(20,2)").alias("total_covered"),
        )
        .withColumn("coverage_ratio", ratio)
    )


def follow_up_compliance(wh: Warehouse) -> DataFrame:
    """Share of visits with a follow-up date whose patient came back by then, per department and month.

    Any later visit of the patient up to the follow-up date counts, in any
    department; one on the same day does not.  The patient's next day with a
    visit decides, so the window holds one row per patient and day.
    """
    dated = wh.visits.where(F.col("date_of_visit").isNotNull())
    days = dated.where(F.col("patient_id").isNotNull()).select("patient_id", "date_of_visit").distinct()
    following = F.lead("date_of_visit").over(Window.partitionBy("patient_id").orderBy("date_of_visit"))
    due = (
        dated.where(F.col("follow_up_date").isNotNull())
        .groupBy("patient_id", "date_of_visit", "follow_up_date", "department_id")
        .agg(F.count(F.lit(1)).alias("due"))
        .join(days.withColumn("next_visit", following), ["patient_id", "date_of_visit"], "left")
    )
    per_id = due.groupBy("department_id", M.first_of_month("date_of_visit").alias("visit_month")).agg(
        F.sum("due").alias("due"),
        F.sum(F.when(F.col("next_visit") <= F.col("follow_up_date"), F.col("due")).otherwise(0)).alias("kept"),
    )
    return (
        per_id.join(wh.departments.select("department_id", "department"), "department_id", "left")
        .groupBy("department", "visit_month")
        .agg(F.sum("due").alias("due_visits"), F.sum("kept").alias("kept_visits"))
        .withColumn("compliance", M.mean("kept_visits", "due_visits"))
    )


def bed_census(wh: Warehouse) -> DataFrame:
    """Occupied beds and room charges per department name and night.

    A stay occupies a bed from its admission to the night before its
    discharge.  Stays with the same dates are counted together before they are
    spread over their nights.
    """
    stays = (
        wh.visits.where(F.col("discharge_date") > F.col("admitted_date"))
        .groupBy("department_id", "admitted_date", "discharge_date")
        .agg(F.count(F.lit(1)).alias("beds"), F.sum(F.col("room_daily_charge").cast("long")).alias("charges"))
    )
    nights = F.explode(F.sequence("admitted_date", F.date_sub("discharge_date", 1)))
    per_id = (
        stays.select("department_id", "beds", "charges", nights.alias("night"))
        .groupBy("department_id", "night")
        .agg(F.sum("beds").alias("beds"), F.sum("charges").alias("charges"))
    )
    return (
        per_id.join(wh.departments.select("department_id", "department"), "department_id", "left")
        .groupBy("department", "night")
        .agg(F.sum("beds").alias("beds"), F.sum("charges").alias("room_charges"))
    )


def patient_cohorts(wh: Warehouse) -> DataFrame:
    """How many patients of each first-visit month come back in each later month."""
    active = (
        wh.visits.where(F.col("patient_id").isNotNull() & F.col("date_of_visit").isNotNull())
        .select("patient_id", M.first_of_month("date_of_visit").alias("month"))
        .distinct()
    )
    cohort = F.min("month").over(Window.partitionBy("patient_id"))
    months = F.months_between("month", "cohort_month").cast("int")
    counts = (
        active.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", months.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_patients"))
    )
    # All patients of a cohort are active in its first month.
    everyone = F.max("active_patients").over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month",
        "months_since",
        everyone.alias("cohort_patients"),
        "active_patients",
        (F.col("active_patients") / everyone).alias("return_rate"),
    )


def provider_case_mix(wh: Warehouse) -> DataFrame:
    """Each provider's mean satisfaction against the mean expected from their departments and service types.

    The expected score of a visit is the mean over all visits with its
    department and service type (ignoring case and trailing spaces).
    """
    stratum = ["department_id", "service"]
    own = (
        wh.visits.where(F.col("provider_id").isNotNull() & F.col("satisfaction_score").isNotNull())
        .groupBy("provider_id", "department_id", F.lower(F.rtrim("service_type")).alias("service"))
        .agg(F.count(F.lit(1)).alias("visits"), F.sum("satisfaction_score").alias("score"))
    )
    overall = own.groupBy(*stratum).agg((F.sum("score") / F.sum("visits")).alias("expected")).alias("o")
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"o.{c}")) for c in stratum]
    per_provider = (
        own.alias("v")
        .join(overall, same)
        .groupBy("provider_id")
        .agg(
            F.sum("visits").alias("scored_visits"),
            F.sum("score").alias("score"),
            F.sum(F.col("visits") * F.col("expected")).alias("expected"),
        )
    )
    ratio = F.when(F.col("expected_satisfaction") != 0, F.col("avg_satisfaction") / F.col("expected_satisfaction"))
    return (
        per_provider.join(wh.providers.select("provider_id", "provider_name"), "provider_id", "left")
        .select(
            "provider_id",
            "provider_name",
            "scored_visits",
            M.mean("score", "scored_visits").alias("avg_satisfaction"),
            M.mean("expected", "scored_visits").alias("expected_satisfaction"),
        )
        .withColumn("ratio", ratio)
    )


PAYER_COVERAGE_RATIO_SQL = """
SELECT i.insurance_provider, CAST(year(v.date_of_visit) AS INTEGER) AS visit_year, count(*) AS total_visits,
       CAST(sum(v.cost) AS BIGINT) AS total_billed,
       CAST(sum(CASE WHEN v.cost IS NOT NULL THEN coalesce(v.insurance_coverage, 0) END) AS DECIMAL(20,2)) AS total_covered,
       CAST(sum(CASE WHEN v.cost IS NOT NULL THEN coalesce(v.insurance_coverage, 0) END) AS DOUBLE) / nullif(sum(v.cost), 0)
           AS coverage_ratio
FROM (SELECT *, CAST(treatment_cost AS BIGINT) + medication_cost AS cost FROM visits) v
LEFT JOIN insurers i USING (insurance_id)
WHERE v.date_of_visit IS NOT NULL
GROUP BY 1, 2
"""

FOLLOW_UP_COMPLIANCE_SQL = """
WITH due AS (
    SELECT department_id, date_of_visit, EXISTS (
        SELECT 1 FROM visits r WHERE r.patient_id = v.patient_id
        AND r.date_of_visit > v.date_of_visit AND r.date_of_visit <= v.follow_up_date) AS kept
    FROM visits v WHERE date_of_visit IS NOT NULL AND follow_up_date IS NOT NULL)
SELECT d.department, CAST(date_trunc('month', date_of_visit) AS DATE) AS visit_month, count(*) AS due_visits,
       count(*) FILTER (kept) AS kept_visits, count(*) FILTER (kept) / count(*) AS compliance
FROM due LEFT JOIN departments d USING (department_id)
GROUP BY 1, 2
"""

BED_CENSUS_SQL = """
WITH nights AS (
    SELECT department_id, room_daily_charge,
           CAST(unnest(generate_series(admitted_date, discharge_date - 1, INTERVAL 1 DAY)) AS DATE) AS night
    FROM visits WHERE admitted_date < discharge_date)
SELECT d.department, night, count(*) AS beds, CAST(sum(room_daily_charge) AS BIGINT) AS room_charges
FROM nights LEFT JOIN departments d USING (department_id)
GROUP BY 1, 2
"""

PATIENT_COHORTS_SQL = """
WITH dated AS (SELECT patient_id, date_of_visit FROM visits WHERE patient_id IS NOT NULL AND date_of_visit IS NOT NULL),
first AS (SELECT patient_id, CAST(date_trunc('month', min(date_of_visit)) AS DATE) AS cohort_month FROM dated GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_patients FROM first GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, date_of_visit) AS INTEGER) AS months_since, cohort_patients,
       count(DISTINCT patient_id) AS active_patients, count(DISTINCT patient_id) / cohort_patients AS return_rate
FROM dated JOIN first USING (patient_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
"""

PROVIDER_CASE_MIX_SQL = """
WITH scored AS (
    SELECT provider_id, satisfaction_score AS score,
           avg(satisfaction_score) OVER (PARTITION BY department_id, lower(rtrim(service_type, ' '))) AS expected
    FROM visits WHERE provider_id IS NOT NULL AND satisfaction_score IS NOT NULL),
means AS (
    SELECT provider_id, count(*) AS scored_visits, avg(score) AS avg_satisfaction, avg(expected) AS expected_satisfaction
    FROM scored GROUP BY 1)
SELECT provider_id, provider_name, scored_visits, avg_satisfaction, expected_satisfaction,
       avg_satisfaction / nullif(expected_satisfaction, 0) AS ratio
FROM means LEFT JOIN providers USING (provider_id)
"""
