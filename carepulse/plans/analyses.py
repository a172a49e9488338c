"""Runnable analyses: each takes a session and the folder holding the typed star.

These are the entry points a scheduler or notebook calls; each opens the
star lazily and returns the analysis as a DataFrame for the caller to show,
write or collect.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carepulse.operators import (
    approximate,
    breakdowns,
    care_flow,
    explore,
    headline,
    operations,
    patient_paths,
    person_matching,
    profiling,
    ranking,
    reports,
    segments,
    shares,
    trends,
)
from carepulse.sources.warehouse import open_warehouse

# Recency in the patient report is measured from this day unless told otherwise.
REPORT_AS_OF = dt.date(2025, 1, 1)


def _on(fn):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return fn(open_warehouse(spark, root))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


distinct_departments = _on(explore.distinct_departments)
distinct_diagnoses = _on(explore.distinct_diagnoses)
distinct_procedures = _on(explore.distinct_procedures)
distinct_insurers = _on(explore.distinct_insurers)
distinct_service_types = _on(explore.distinct_service_types)
distinct_referral_sources = _on(explore.distinct_referral_sources)
distinct_genders = _on(explore.distinct_genders)
distinct_races = _on(explore.distinct_races)
cities_per_region = _on(explore.cities_per_region)
provider_roster = _on(explore.provider_roster)

visit_date_range = _on(headline.visit_date_range)
patient_age_range = _on(headline.patient_age_range)
admission_window = _on(headline.admission_window)
total_billed = _on(headline.total_billed)
total_visits = _on(headline.total_visits)
total_patients_seen = _on(headline.total_patients_seen)
avg_visit_cost = _on(headline.avg_visit_cost)
avg_satisfaction = _on(headline.avg_satisfaction)
avg_length_of_stay = _on(headline.avg_length_of_stay)
kpi_summary = _on(headline.kpi_summary)

by_department = _on(breakdowns.by_department)
by_diagnosis = _on(breakdowns.by_diagnosis)
by_procedure = _on(breakdowns.by_procedure)
by_service_type = _on(breakdowns.by_service_type)
by_region = _on(breakdowns.by_region)
by_gender = _on(breakdowns.by_gender)
by_race = _on(breakdowns.by_race)
by_insurer = _on(breakdowns.by_insurer)
by_referral_source = _on(breakdowns.by_referral_source)
payment_status_share = _on(breakdowns.payment_status_share)

top_diagnoses = _on(ranking.top_diagnoses)
ranked_diagnoses = _on(ranking.ranked_diagnoses)
provider_league = _on(ranking.provider_league)
best_provider = _on(ranking.best_provider)
worst_provider = _on(ranking.worst_provider)
top_cities = _on(ranking.top_cities)

yearly_trend = _on(trends.yearly_trend)
monthly_trend = _on(trends.monthly_trend)
seasonality = _on(trends.seasonality)
running_and_moving = _on(trends.running_and_moving)
month_on_month = _on(trends.month_on_month)

department_vs_average = _on(shares.department_vs_average)
department_share = _on(shares.department_share)
service_type_share = _on(shares.service_type_share)

cost_bands = _on(segments.cost_bands)
patient_value_segments = _on(segments.patient_value_segments)
age_groups = _on(segments.age_groups)

table_inventory = _on(profiling.table_inventory)
load_row_counts = _on(profiling.load_row_counts)
profile_visit_columns = _on(profiling.profile_visit_columns)
profile_patient_columns = _on(profiling.profile_patient_columns)
orphan_references = _on(profiling.orphan_references)
orphan_reference_values = _on(profiling.orphan_reference_values)

provider_monthly_workload = _on(operations.provider_monthly_workload)
department_length_of_stay = _on(operations.department_length_of_stay)
readmissions_30d = _on(operations.readmissions_30d)

payer_coverage_ratio = _on(care_flow.payer_coverage_ratio)
follow_up_compliance = _on(care_flow.follow_up_compliance)
bed_census = _on(care_flow.bed_census)
patient_cohorts = _on(care_flow.patient_cohorts)
provider_case_mix = _on(care_flow.provider_case_mix)

comorbid_diagnoses = _on(patient_paths.comorbid_diagnoses)
care_episodes = _on(patient_paths.care_episodes)
time_to_return = _on(patient_paths.time_to_return)
stay_overlaps = _on(patient_paths.stay_overlaps)

approx_patients_seen = _on(approximate.approx_patients_seen)
approx_monthly_patients = _on(approximate.approx_monthly_patients)
cost_quantiles = _on(approximate.cost_quantiles)


def patient_matches(spark: SparkSession, root: str) -> DataFrame:
    """Which patient ids belong to one person."""
    return person_matching.patient_matches(open_warehouse(spark, root).patients)


def report_patients(spark: SparkSession, root: str) -> DataFrame:
    """The patient report, defined as the view ``report_patients`` and read back from it."""
    reports.report_patients(open_warehouse(spark, root), REPORT_AS_OF).createOrReplaceTempView(
        reports.PATIENT_REPORT
    )
    return spark.table(reports.PATIENT_REPORT)


def report_providers(spark: SparkSession, root: str) -> DataFrame:
    """The provider report, defined as the view ``report_providers`` and read back from it."""
    reports.report_providers(open_warehouse(spark, root)).createOrReplaceTempView(reports.PROVIDER_REPORT)
    return spark.table(reports.PROVIDER_REPORT)


def report_departments(spark: SparkSession, root: str) -> DataFrame:
    """The department scorecard, defined as the view ``report_departments`` and read back from it."""
    reports.report_departments(open_warehouse(spark, root)).createOrReplaceTempView(reports.DEPARTMENT_REPORT)
    return spark.table(reports.DEPARTMENT_REPORT)


def top_patients(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_patients(report_patients(spark, root))


def providers_by_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.providers_by_volume(report_providers(spark, root))


def departments_by_billed(spark: SparkSession, root: str) -> DataFrame:
    return reports.departments_by_billed(report_departments(spark, root))
