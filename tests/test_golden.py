"""Hand-checked results on the golden star: integer means, exact rounding, ties, gaps, NULL groups."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carepulse.functions import measures as M
from carepulse.operators import headline, ranking, reports, segments, shares, trends
from tests import golden


@pytest.fixture(scope="module")
def wh(spark):
    return golden.warehouse(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_activity_span_counts_month_boundaries(wh):
    assert rows(headline.visit_date_range(wh)) == [(golden.d(1, 15), golden.d(5, 1), 4)]


def test_length_of_stay_truncates(wh):
    assert rows(headline.avg_length_of_stay(wh)) == [(3,)]


def test_kpi_summary(wh):
    values = [r.measure_value for r in headline.kpi_summary(wh).collect()]
    expected = ["8.00", "5.00", "3749.00", "535.00", "3.29", "2.00", "2.00"]
    assert values == [Decimal(v) for v in expected]


def test_top_and_ranked_diagnoses_differ_on_ties(wh):
    assert rows(ranking.top_diagnoses(wh)) == [("Diag A", 1499), ("Diag B", 750), ("Diag C", 750)]
    ranked = rows(ranking.ranked_diagnoses(wh))
    assert ranked == [("Diag A", 1499, 1), ("Diag B", 750, 2), ("Diag C", 750, 2), ("Diag D", 750, 2)]


def test_provider_league_merges_namesakes(wh):
    league = {r.provider_name: r for r in ranking.provider_league(wh).collect()}
    assert set(league) == {"Dr Lee", "Dr Roy"}
    assert (league["Dr Lee"].total_visits, league["Dr Lee"].total_billed) == (6, 2499)


def test_best_and_worst_need_enough_visits(wh):
    assert ranking.best_provider(wh).count() == 0
    assert ranking.worst_provider(wh).count() == 0
    assert rows(ranking.worst_provider(wh, min_visits=2)) == [("Dr Roy", 1.5, "Worst")]
    assert rows(ranking.best_provider(wh, min_visits=2)) == [("Dr Lee", 4.0, "Best")]


def test_running_and_moving_skip_gap_months(wh):
    got = rows(trends.running_and_moving(wh))
    assert [r[0].month for r in got] == [1, 2, 4, 5]
    assert [r[3] for r in got] == [750, 1500, 2499, 2749]
    assert [round(r[4], 6) for r in got] == [375.0, 562.5, 541.5, round(1499.5 / 3, 6)]


def test_month_on_month_labels(wh):
    got = rows(trends.month_on_month(wh))
    assert [(r[3], r[4]) for r in got] == [(None, "First Month"), (0, "Flat"), (249, "Up"), (-749, "Down")]


def test_department_vs_average_includes_the_null_group(wh):
    got = {r.department: (r.total_billed, r.avg_dept_billed, r.performance) for r in shares.department_vs_average(wh).collect()}
    assert got == {
        "Dept Two": (1500, 1249, "Above Average"),
        "Dept One": (1249, 1249, "Average"),
        None: (1000, 1249, "Below Average"),
    }


def test_department_share_text(wh):
    assert [r.pct_of_total for r in shares.department_share(wh).collect()] == ["40.01 %", "33.32 %", "26.67 %"]


def test_cost_bands_put_null_cost_on_top(wh):
    assert rows(segments.cost_bands(wh)) == [
        ("A. Under 250", 2),
        ("B. 250-499", 1),
        ("C. 500-749", 1),
        ("D. 750-999", 2),
        ("E. 1000+", 2),
    ]


def test_patient_value_segments(wh):
    assert rows(segments.patient_value_segments(wh)) == [
        ("Mid value", 2, 1999),
        ("High value", 1, 1500),
        ("Low value", 2, 250),
    ]


def test_age_groups(wh):
    assert rows(segments.age_groups(wh)) == [("18-29", 2, 375, 4.5), ("30-39", 2, 750, 3.0), ("60+", 4, 499, 8 / 3)]


def test_patient_report(wh):
    report = {r.patient_id: r for r in reports.report_patients(wh, golden.AS_OF).collect()}
    assert 5 not in report
    assert (report[4].total_spend, report[4].value_segment) == (249, "Low value")
    assert report[1].recency_months == 5
    assert report[9].patient_name is None and report[9].age_group == "60+"


def test_provider_report(wh):
    report = {r.provider_id: r for r in reports.report_providers(wh).collect()}
    assert [report[i].avg_billed_per_visit for i in (1, 2, 3)] == [249, 750, 625]
    assert [report[i].avg_satisfaction for i in (1, 2, 3)] == [Decimal("4.67"), Decimal("3.00"), Decimal("1.50")]
    assert [report[i].quality_tier for i in (1, 2, 3)] == ["High satisfaction", "Mid satisfaction", "Low satisfaction"]
    assert [report[i].avg_los_days for i in (1, 2, 3)] == [3, 4, None]


def test_department_report_merges_unmatched_ids(wh):
    report = {r.department_id: r for r in reports.report_departments(wh).collect()}
    assert set(report) == {1, 2, None}
    assert (report[None].total_visits, report[None].avg_billed_per_visit) == (2, 500)


def test_rates_round_once_and_half_up(spark):
    df = spark.createDataFrame([(96, 101), (1, 8), (-1, 8), (0, 0)], "k long, n long")
    got = [r[0] for r in df.select(M.percent("k", "n", 1)).collect()]
    assert got == [Decimal("95.0"), Decimal("12.5"), Decimal("-12.5"), None]
    text = [r[0] for r in df.select(M.percent_text("k", "n", 2)).collect()]
    assert text == ["95.05 %", "12.50 %", "-12.50 %", " %"]


def test_integer_means_truncate_toward_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (-1, 2), (5, 0)], "s long, n long")
    assert [r[0] for r in df.select(M.int_mean("s", "n")).collect()] == [3, -3, 0, None]


def test_empty_fact_gives_null_measures(spark):
    empty = golden.warehouse(spark, visits=[])
    assert rows(headline.total_billed(empty)) == [(None,)]
    assert rows(headline.total_visits(empty)) == [(0,)]
    assert rows(headline.avg_length_of_stay(empty)) == [(None,)]
    assert trends.monthly_trend(empty).count() == 0


def test_negative_stay_counts(spark):
    visits = [(1, golden.d(3, 1), 1, 1, 1, 1, "Inpatient", 1, 1, 5, "No", "Paid", golden.d(3, 5), golden.d(3, 1))]
    assert rows(headline.avg_length_of_stay(golden.warehouse(spark, visits))) == [(-4,)]


def test_threshold_is_inclusive(spark):
    base = (golden.d(1, 1), 1, 3, 1, 1, "Outpatient", 1, 1, 2, "No", "Paid", None, None)
    visits = [(i, *base) for i in range(1, 101)]
    assert ranking.best_provider(golden.warehouse(spark, visits)).count() == 1
    assert ranking.best_provider(golden.warehouse(spark, visits[:99])).count() == 0


def test_zero_grand_total_gives_blank_share(spark):
    base = (golden.d(1, 1), 1, 1, 1, 1, "Outpatient", 0, 0, 2, "No", "Paid", None, None)
    got = shares.department_share(golden.warehouse(spark, [(1, *base)])).collect()
    assert [r.pct_of_total for r in got] == [" %"]


def test_recency_uses_as_of(wh):
    later = reports.report_patients(wh, dt.date(2025, 1, 1)).where(F.col("patient_id") == 1).first()
    assert later.recency_months == 12
