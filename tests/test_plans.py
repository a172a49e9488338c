"""Physical plans stay JVM-side, avoid all-pairs joins, prune columns and push filters."""

from __future__ import annotations

import pytest

from carepulse.operators import reports, trends
from carepulse.plans import analyses as A
from carepulse.plans import loading as L
from carepulse.sources.warehouse import open_warehouse
from tests.conftest import scale_dir

JOBS = {name: getattr(A, name) for name in dir(A) if callable(getattr(A, name)) and not name.startswith("_")}
JOBS = {n: j for n, j in JOBS.items() if n not in {"DataFrame", "SparkSession", "open_warehouse"}}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation_and_no_all_pairs_join(spark, name):
    text = plan_text(JOBS[name](spark, scale_dir("sf0.001")))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in text


def test_kpi_summary_reads_visits_once(spark):
    text = plan_text(A.kpi_summary(spark, scale_dir("sf0.001")))
    assert text.count("visits.parquet") == 1


def test_dated_analyses_push_the_date_filter_to_the_scan(spark):
    for job in (A.monthly_trend, A.yearly_trend, A.report_patients):
        text = plan_text(job(spark, scale_dir("sf0.001")))
        assert "IsNotNull(date_of_visit)" in text


def test_breakdowns_read_only_the_columns_they_use(spark):
    text = plan_text(A.by_region(spark, scale_dir("sf0.001")))
    assert "ReadSchema: struct<patient_id:bigint,treatment_cost:int,medication_cost:int>" in text


def test_typing_reads_only_one_tables_lines(spark):
    text = plan_text(L.load_patients(spark, scale_dir("sf0.001")))
    assert "StartsWith(file_name" in text and "PushedFilters" in text


PASS_THROUGH = {"Project", "Filter", "ColumnarToRow", "InputAdapter", "WholeStageCodegen", "Expand", "Generate"}
AGGREGATES = {"HashAggregate", "ObjectHashAggregate", "SortAggregate"}


def _name(node) -> str:
    return node.nodeName().split(" ")[0].lstrip("*")


def _children(node) -> list:
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def raw_visit_shuffles(node) -> list[str]:
    """Exchanges whose input is visit rows that no aggregate has combined first."""
    found = []
    if _name(node) in {"Exchange", "ShuffleExchange"}:
        stack = _children(node)
        while stack:
            child = stack.pop()
            name = _name(child)
            if name in AGGREGATES or name.startswith("Exchange"):
                continue
            if "Scan" in name and "visits.parquet" in child.toString():
                found.append(node.toString().splitlines()[0])
            elif name in PASS_THROUGH or "Join" in name or name.startswith("Broadcast"):
                stack.extend(_children(child))
    for child in _children(node):
        found.extend(raw_visit_shuffles(child))
    return found


# Ordering each patient's visits needs the rows themselves; they are spread by
# (patient, 30-day bucket), so no patient's whole history lands in one task.
ORDERED_PER_PATIENT = {"readmissions_30d"}


@pytest.mark.parametrize("name", sorted(set(JOBS) - ORDERED_PER_PATIENT))
def test_visit_rows_are_combined_before_any_shuffle(spark, name):
    plan = JOBS[name](spark, scale_dir("sf0.001"))._jdf.queryExecution().executedPlan()
    if _name(plan) == "AdaptiveSparkPlan":
        plan = plan.inputPlan()
    assert raw_visit_shuffles(plan) == []


def test_raw_shuffle_detection_flags_a_plain_repartition(spark):
    visits = spark.read.parquet(f"{scale_dir('sf0.001')}/visits.parquet")
    plan = visits.repartition(4, "patient_id")._jdf.queryExecution().executedPlan()
    if _name(plan) == "AdaptiveSparkPlan":
        plan = plan.inputPlan()
    assert raw_visit_shuffles(plan) != []


def test_patients_of_a_department_are_held_by_their_ids_alone(spark):
    plan = plan_text(reports.report_departments(open_warehouse(spark, scale_dir("sf0.001"))))
    per_patient = [line for line in plan.splitlines() if "HashAggregate(keys=[" in line and "patient_id" in line.split("functions=")[0]]
    assert per_patient and all("functions=[]" in line for line in per_patient)


@pytest.mark.parametrize("report", [reports.report_providers, trends.yearly_trend])
def test_patients_are_counted_apart_from_the_sums(spark, report):
    plan = plan_text(report(open_warehouse(spark, scale_dir("sf0.001"))))
    keys = [line for line in plan.splitlines() if "HashAggregate(keys=[" in line and "patient_id" in line.split("functions=")[0]]
    assert keys and all("functions=[]" in line for line in keys)
