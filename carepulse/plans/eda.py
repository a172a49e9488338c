"""The whole exploratory analysis in one batch: every result written, one manifest returned.

The steps run in the order an analyst works through the data: understanding
the tables, exploring dimensions and dates, headline measures, magnitude
breakdowns, rankings, change over time, cumulative and comparative analysis,
part-to-whole shares, segmentation, and the three reports with their
example reads.  Each
result is written as its own Parquet table; the writes are submitted from a
small thread pool so that many small Spark jobs share the cluster instead of
running one after another.

Before the analyses run, the visit table is read once to compute the partial
aggregates of every single grouping key the breakdowns start from (grouping
sets, combined map-side), and that small table is written; the breakdowns,
rankings, shares and segments then read it instead of scanning the visits
again, so the batch reads the fact table a handful of times rather than once
per analysis.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators import (
    breakdowns,
    rollup,
    explore,
    headline,
    profiling,
    ranking,
    reports,
    segments,
    shares,
    trends,
)
from carepulse.sources.warehouse import Warehouse

Step = tuple[str, str, Callable[[Warehouse], DataFrame]]


def steps(as_of: dt.date | None = None) -> list[Step]:
    """(stage, result name, analysis) in script order."""
    return [
        ("1 understanding", "table_inventory", profiling.table_inventory),
        ("1 understanding", "profile_visit_columns", profiling.profile_visit_columns),
        ("1 understanding", "profile_patient_columns", profiling.profile_patient_columns),
        ("2 dimensions", "distinct_departments", explore.distinct_departments),
        ("2 dimensions", "distinct_diagnoses", explore.distinct_diagnoses),
        ("2 dimensions", "distinct_procedures", explore.distinct_procedures),
        ("2 dimensions", "distinct_insurers", explore.distinct_insurers),
        ("2 dimensions", "distinct_service_types", explore.distinct_service_types),
        ("2 dimensions", "distinct_referral_sources", explore.distinct_referral_sources),
        ("2 dimensions", "cities_per_region", explore.cities_per_region),
        ("2 dimensions", "distinct_genders", explore.distinct_genders),
        ("2 dimensions", "distinct_races", explore.distinct_races),
        ("2 dimensions", "provider_roster", explore.provider_roster),
        ("3 dates", "visit_date_range", headline.visit_date_range),
        ("3 dates", "patient_age_range", headline.patient_age_range),
        ("3 dates", "admission_window", headline.admission_window),
        ("4 measures", "total_billed", headline.total_billed),
        ("4 measures", "total_visits", headline.total_visits),
        ("4 measures", "total_patients_seen", headline.total_patients_seen),
        ("4 measures", "avg_visit_cost", headline.avg_visit_cost),
        ("4 measures", "avg_satisfaction", headline.avg_satisfaction),
        ("4 measures", "avg_length_of_stay", headline.avg_length_of_stay),
        ("4 measures", "kpi_summary", headline.kpi_summary),
        ("5 magnitude", "by_department", breakdowns.by_department),
        ("5 magnitude", "by_diagnosis", breakdowns.by_diagnosis),
        ("5 magnitude", "by_procedure", breakdowns.by_procedure),
        ("5 magnitude", "by_service_type", breakdowns.by_service_type),
        ("5 magnitude", "by_region", breakdowns.by_region),
        ("5 magnitude", "by_gender", breakdowns.by_gender),
        ("5 magnitude", "by_race", breakdowns.by_race),
        ("5 magnitude", "by_insurer", breakdowns.by_insurer),
        ("5 magnitude", "by_referral_source", breakdowns.by_referral_source),
        ("5 magnitude", "payment_status_share", breakdowns.payment_status_share),
        ("6 ranking", "top_diagnoses", ranking.top_diagnoses),
        ("6 ranking", "ranked_diagnoses", ranking.ranked_diagnoses),
        ("6 ranking", "provider_league", ranking.provider_league),
        ("6 ranking", "best_provider", ranking.best_provider),
        ("6 ranking", "worst_provider", ranking.worst_provider),
        ("6 ranking", "top_cities", ranking.top_cities),
        ("7 change over time", "yearly_trend", trends.yearly_trend),
        ("7 change over time", "monthly_trend", trends.monthly_trend),
        ("7 change over time", "seasonality", trends.seasonality),
        ("7 cumulative", "running_and_moving", trends.running_and_moving),
        ("7 performance", "month_on_month", trends.month_on_month),
        ("7 performance", "department_vs_average", shares.department_vs_average),
        ("7 part-to-whole", "department_share", shares.department_share),
        ("7 part-to-whole", "service_type_share", shares.service_type_share),
        ("7 segmentation", "cost_bands", segments.cost_bands),
        ("7 segmentation", "patient_value_segments", segments.patient_value_segments),
        ("7 segmentation", "age_groups", segments.age_groups),
        ("8 reports", "top_patients", lambda wh: reports.top_patients(reports.report_patients(wh, as_of))),
        ("8 reports", "providers_by_volume", lambda wh: reports.providers_by_volume(reports.report_providers(wh))),
        (
            "8 reports",
            "departments_by_billed",
            lambda wh: reports.departments_by_billed(reports.report_departments(wh)),
        ),
    ]


def run_eda(
    spark: SparkSession, wh: Warehouse, out: str, as_of: dt.date | None = None, parallel_jobs: int = 4
) -> DataFrame:
    """Writes every result under ``out/<name>.parquet``; returns (stage, result_name, rows, path).

    The three reports are also defined as session views, so they can be
    queried by name after the batch.
    """
    plan = steps(as_of)
    reports.register_reports(spark, wh, as_of)
    rollup.shared_partials(wh.visits).write.parquet(f"{out}/_shared_partials")
    wh = wh.with_visit_partials(rollup.split_shared(spark.read.parquet(f"{out}/_shared_partials")))

    def write(step: Step) -> None:
        _, name, analysis = step
        analysis(wh).write.parquet(f"{out}/{name}.parquet")

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        list(pool.map(write, plan))
    manifest = [
        spark.read.parquet(f"{out}/{name}.parquet")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit(stage).alias("stage"),
            F.lit(name).alias("result_name"),
            "rows",
            F.lit(f"{out}/{name}.parquet").alias("path"),
        )
        for stage, name, _ in plan
    ]
    out_df = manifest[0]
    for part in manifest[1:]:
        out_df = out_df.unionByName(part)
    return out_df
