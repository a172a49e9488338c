"""Every exact analysis agrees with its reference SQL, at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from carepulse.operators import (
    breakdowns,
    care_flow,
    explore,
    headline,
    operations,
    profiling,
    ranking,
    reports,
    segments,
    shares,
    trends,
)
from carepulse.plans import analyses as A
from tests.conftest import scale_dir
from tests.helpers import assert_same

# (job, reference SQL, whether row order is part of the result)
CASES = {
    "distinct_departments": (A.distinct_departments, explore.DISTINCT_DEPARTMENTS_SQL, True),
    "distinct_diagnoses": (A.distinct_diagnoses, explore.DISTINCT_DIAGNOSES_SQL, True),
    "distinct_procedures": (A.distinct_procedures, explore.DISTINCT_PROCEDURES_SQL, True),
    "distinct_insurers": (A.distinct_insurers, explore.DISTINCT_INSURERS_SQL, False),
    "distinct_service_types": (A.distinct_service_types, explore.DISTINCT_SERVICE_TYPES_SQL, True),
    "distinct_referral_sources": (A.distinct_referral_sources, explore.DISTINCT_REFERRAL_SOURCES_SQL, True),
    "distinct_genders": (A.distinct_genders, explore.DISTINCT_GENDERS_SQL, False),
    "distinct_races": (A.distinct_races, explore.DISTINCT_RACES_SQL, True),
    "cities_per_region": (A.cities_per_region, explore.CITIES_PER_REGION_SQL, True),
    "provider_roster": (A.provider_roster, explore.PROVIDER_ROSTER_SQL, True),
    "visit_date_range": (A.visit_date_range, headline.VISIT_DATE_RANGE_SQL, True),
    "patient_age_range": (A.patient_age_range, headline.PATIENT_AGE_RANGE_SQL, True),
    "admission_window": (A.admission_window, headline.ADMISSION_WINDOW_SQL, True),
    "total_billed": (A.total_billed, headline.TOTAL_BILLED_SQL, True),
    "total_visits": (A.total_visits, headline.TOTAL_VISITS_SQL, True),
    "total_patients_seen": (A.total_patients_seen, headline.TOTAL_PATIENTS_SEEN_SQL, True),
    "avg_visit_cost": (A.avg_visit_cost, headline.AVG_VISIT_COST_SQL, True),
    "avg_satisfaction": (A.avg_satisfaction, headline.AVG_SATISFACTION_SQL, True),
    "avg_length_of_stay": (A.avg_length_of_stay, headline.AVG_LENGTH_OF_STAY_SQL, True),
    "kpi_summary": (A.kpi_summary, headline.KPI_SUMMARY_SQL, True),
    "by_department": (A.by_department, breakdowns.VISITS_BY_DEPARTMENT_SQL, True),
    "by_diagnosis": (A.by_diagnosis, breakdowns.VISITS_BY_DIAGNOSIS_SQL, True),
    "by_procedure": (A.by_procedure, breakdowns.VISITS_BY_PROCEDURE_SQL, True),
    "by_service_type": (A.by_service_type, breakdowns.VISITS_BY_SERVICE_TYPE_SQL, True),
    "by_region": (A.by_region, breakdowns.VISITS_BY_REGION_SQL, True),
    "by_gender": (A.by_gender, breakdowns.VISITS_BY_GENDER_SQL, False),
    "by_race": (A.by_race, breakdowns.VISITS_BY_RACE_SQL, True),
    "by_insurer": (A.by_insurer, breakdowns.VISITS_BY_INSURER_SQL, True),
    "by_referral_source": (A.by_referral_source, breakdowns.VISITS_BY_REFERRAL_SOURCE_SQL, True),
    "payment_status_share": (A.payment_status_share, breakdowns.PAYMENT_STATUS_SHARE_SQL, False),
    "top_diagnoses": (A.top_diagnoses, ranking.TOP_DIAGNOSES_SQL, True),
    "ranked_diagnoses": (A.ranked_diagnoses, ranking.RANKED_DIAGNOSES_SQL, True),
    "provider_league": (A.provider_league, ranking.PROVIDER_LEAGUE_SQL, True),
    "best_provider": (A.best_provider, ranking.BEST_PROVIDER_SQL, True),
    "worst_provider": (A.worst_provider, ranking.WORST_PROVIDER_SQL, True),
    "top_cities": (A.top_cities, ranking.TOP_CITIES_SQL, True),
    "yearly_trend": (A.yearly_trend, trends.YEARLY_TREND_SQL, True),
    "monthly_trend": (A.monthly_trend, trends.MONTHLY_TREND_SQL, True),
    "seasonality": (A.seasonality, trends.SEASONALITY_SQL, True),
    "running_and_moving": (A.running_and_moving, trends.RUNNING_AND_MOVING_SQL, True),
    "month_on_month": (A.month_on_month, trends.MONTH_ON_MONTH_SQL, True),
    "department_vs_average": (A.department_vs_average, shares.DEPARTMENT_VS_AVERAGE_SQL, True),
    "department_share": (A.department_share, shares.DEPARTMENT_SHARE_SQL, True),
    "service_type_share": (A.service_type_share, shares.SERVICE_TYPE_SHARE_SQL, True),
    "cost_bands": (A.cost_bands, segments.COST_BANDS_SQL, True),
    "patient_value_segments": (A.patient_value_segments, segments.PATIENT_VALUE_SEGMENTS_SQL, True),
    "age_groups": (A.age_groups, segments.AGE_GROUPS_SQL, True),
    "table_inventory": (A.table_inventory, profiling.TABLE_INVENTORY_SQL, False),
    "load_row_counts": (A.load_row_counts, profiling.LOAD_ROW_COUNTS_SQL, False),
    "profile_visit_columns": (A.profile_visit_columns, profiling.PROFILE_VISIT_COLUMNS_SQL, False),
    "profile_patient_columns": (A.profile_patient_columns, profiling.PROFILE_PATIENT_COLUMNS_SQL, False),
    "orphan_references": (A.orphan_references, profiling.ORPHAN_REFERENCES_SQL, False),
    "report_patients": (A.report_patients, reports.REPORT_PATIENTS_SQL, False),
    "report_providers": (A.report_providers, reports.REPORT_PROVIDERS_SQL, False),
    "report_departments": (A.report_departments, reports.REPORT_DEPARTMENTS_SQL, False),
    "top_patients": (A.top_patients, reports.TOP_PATIENTS_SQL, True),
    "providers_by_volume": (A.providers_by_volume, reports.PROVIDERS_BY_VOLUME_SQL, True),
    "departments_by_billed": (A.departments_by_billed, reports.DEPARTMENTS_BY_BILLED_SQL, True),
    "provider_monthly_workload": (A.provider_monthly_workload, operations.PROVIDER_MONTHLY_WORKLOAD_SQL, True),
    "department_length_of_stay": (A.department_length_of_stay, operations.DEPARTMENT_LENGTH_OF_STAY_SQL, True),
    "readmissions_30d": (A.readmissions_30d, operations.READMISSIONS_30D_SQL, True),
    "payer_coverage_ratio": (A.payer_coverage_ratio, care_flow.PAYER_COVERAGE_RATIO_SQL, False),
    "follow_up_compliance": (A.follow_up_compliance, care_flow.FOLLOW_UP_COMPLIANCE_SQL, False),
    "bed_census": (A.bed_census, care_flow.BED_CENSUS_SQL, False),
    "patient_cohorts": (A.patient_cohorts, care_flow.PATIENT_COHORTS_SQL, False),
    "provider_case_mix": (A.provider_case_mix, care_flow.PROVIDER_CASE_MIX_SQL, False),
    "orphan_reference_values": (A.orphan_reference_values, profiling.ORPHAN_REFERENCE_VALUES_SQL, True),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql, ordered = CASES[name]
    root = scale_dir(folder)
    assert_same(job(spark, root), sql, root, ordered)
