"""Segmentation: visits by cost band, patients by lifetime value, visits by age band."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import bands
from carepulse.functions import measures as M
from carepulse.operators.rollup import Hop, finish, measure_by, partials_through
from carepulse.sources.warehouse import Warehouse


def cost_bands(wh: Warehouse) -> DataFrame:
    """Visits per cost band; a NULL cost falls in the top band; empty bands have no row."""
    return measure_by(
        wh, ["cost_band"], ["visit_count"], derived={"cost_band": bands.cost_band(M.visit_cost())}
    ).orderBy("cost_band")


def patient_spend(visits: DataFrame) -> DataFrame:
    """Lifetime spend per patient id of the visits; all NULL-id visits form one patient."""
    return visits.groupBy("patient_id").agg(F.sum(M.visit_cost()).alias("total_spend"))


def patient_value_segments(wh: Warehouse) -> DataFrame:
    """Patients and their spend per value tier, over all visits, dated or not."""
    tiers = patient_spend(wh.visits).withColumn("patient_segment", bands.value_segment("total_spend"))
    return (
        tiers.groupBy("patient_segment")
        .agg(F.count(F.lit(1)).alias("patient_count"), F.sum("total_spend").alias("segment_spend"))
        .orderBy(F.col("segment_spend").desc_nulls_last(), F.col("patient_segment"))
    )


def age_groups(wh: Warehouse) -> DataFrame:
    """Visits, integer mean cost and mean score per patient age band.

    Visits are aggregated per patient first and then per band of the
    patient's age, so only one partial row per patient meets the patient
    table; visits whose patient is unknown take the band of an unknown age.
    """
    outputs = ["total_visits", "avg_visit_cost", "avg_satisfaction"]
    banded = wh.patients.select("patient_id", bands.age_group("age").alias("age_group"))
    hop = Hop("patient_id", banded, ("age_group",), unmatched={"age_group": bands.age_group(F.lit(None))})
    by_band = partials_through(wh, [hop], outputs)
    return finish(by_band, ["age_group"], outputs).orderBy("age_group")


_COST = "(v.treatment_cost::BIGINT + v.medication_cost::BIGINT)"

# Reference SQL (DuckDB) stating what each segmentation returns.
COST_BANDS_SQL = f"""
SELECT CASE WHEN {_COST} < 250 THEN 'A. Under 250' WHEN {_COST} < 500 THEN 'B. 250-499'
            WHEN {_COST} < 750 THEN 'C. 500-749' WHEN {_COST} < 1000 THEN 'D. 750-999'
            ELSE 'E. 1000+' END AS cost_band,
       count(*)::BIGINT AS visit_count
FROM visits v GROUP BY 1 ORDER BY 1
"""

PATIENT_VALUE_SEGMENTS_SQL = f"""
WITH s AS (SELECT v.patient_id, sum({_COST}) AS total_spend FROM visits v GROUP BY v.patient_id)
SELECT CASE WHEN total_spend >= 1500 THEN 'High value' WHEN total_spend >= 750 THEN 'Mid value'
            ELSE 'Low value' END AS patient_segment,
       count(*)::BIGINT AS patient_count, sum(total_spend)::BIGINT AS segment_spend
FROM s GROUP BY 1 ORDER BY segment_spend DESC NULLS LAST, patient_segment
"""

AGE_GROUPS_SQL = f"""
SELECT CASE WHEN p.age < 30 THEN '18-29' WHEN p.age < 40 THEN '30-39' WHEN p.age < 50 THEN '40-49'
            WHEN p.age < 60 THEN '50-59' ELSE '60+' END AS age_group,
       count(*)::BIGINT AS total_visits,
       (sum({_COST}) // count({_COST}))::BIGINT AS avg_visit_cost,
       avg(v.satisfaction_score::DOUBLE) AS avg_satisfaction
FROM visits v LEFT JOIN patients p ON v.patient_id = p.patient_id
GROUP BY 1 ORDER BY 1
"""
