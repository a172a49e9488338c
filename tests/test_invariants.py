"""Invariants: breakdowns add up to the totals, and results ignore how visits are partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carepulse.operators import breakdowns, headline, ranking, reports, segments, shares, trends
from carepulse.sources.warehouse import Warehouse, open_warehouse
from tests.conftest import scale_dir


@pytest.fixture(scope="module")
def wh(spark):
    return open_warehouse(spark, scale_dir("odd"))


def totals(wh):
    return headline.total_visits(wh).first()[0], headline.total_billed(wh).first()[0]


@pytest.mark.parametrize(
    "analysis",
    [
        breakdowns.by_department,
        breakdowns.by_diagnosis,
        breakdowns.by_service_type,
        breakdowns.by_region,
        breakdowns.by_insurer,
        ranking.provider_league,
        reports.report_providers,
        reports.report_departments,
    ],
)
def test_breakdowns_add_up_to_the_totals(wh, analysis):
    visits, billed = totals(wh)
    sums = analysis(wh).agg(F.sum("total_visits"), F.sum("total_billed")).first()
    assert sums[0] == visits and sums[1] == billed


@pytest.mark.parametrize("analysis", [breakdowns.by_procedure, breakdowns.by_gender, breakdowns.by_race, breakdowns.by_referral_source, segments.age_groups])
def test_visit_counts_add_up(wh, analysis):
    assert analysis(wh).agg(F.sum("total_visits")).first()[0] == totals(wh)[0]


def test_cost_bands_and_segments_cover_every_visit_and_patient(wh):
    assert segments.cost_bands(wh).agg(F.sum("visit_count")).first()[0] == totals(wh)[0]
    patients = wh.visits.select("patient_id").distinct().count()
    assert segments.patient_value_segments(wh).agg(F.sum("patient_count")).first()[0] == patients


def test_last_running_total_is_the_dated_total(wh):
    dated = wh.visits.where(F.col("date_of_visit").isNotNull())
    dated_total = dated.agg(F.sum(F.col("treatment_cost").cast("long") + F.col("medication_cost"))).first()[0]
    last = trends.running_and_moving(wh).orderBy(F.col("visit_month").desc()).first()
    assert last.running_total_billed == dated_total


def test_department_shares_use_one_denominator(wh):
    rows = shares.department_share(wh).collect()
    assert len({r.overall_billed for r in rows}) == 1
    assert rows[0].overall_billed == sum(r.total_billed or 0 for r in rows)


@pytest.mark.parametrize(
    "analysis",
    [breakdowns.by_region, ranking.top_cities, segments.age_groups, reports.report_departments, trends.month_on_month],
)
def test_results_ignore_partitioning(wh, analysis):
    base = sorted(map(tuple, analysis(wh).collect()), key=str)
    for visits in (wh.visits.repartition(1), wh.visits.repartition(17, "patient_id")):
        moved = Warehouse(**{**wh.__dict__, "visits": visits})
        assert sorted(map(tuple, analysis(moved).collect()), key=str) == base
