"""Approximate distinct counts and quantiles stay within their stated error."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carepulse.operators import approximate
from carepulse.sources.warehouse import Warehouse, open_warehouse
from tests.conftest import scale_dir


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_patients_seen_within_two_percent(spark, folder):
    wh = open_warehouse(spark, scale_dir(folder))
    exact = wh.visits.agg(F.count_distinct("patient_id")).first()[0]
    estimate = approximate.approx_patients_seen(wh).first()[0]
    assert abs(estimate - exact) <= 0.02 * exact


def test_patients_seen_ignores_partitioning(spark):
    wh = open_warehouse(spark, scale_dir("sf0.01"))
    estimates = set()
    for visits in (wh.visits, wh.visits.repartition(1), wh.visits.repartition(13), wh.visits.orderBy(F.rand(7))):
        moved = Warehouse(**{**wh.__dict__, "visits": visits})
        estimates.add(approximate.approx_patients_seen(moved).first()[0])
    assert len(estimates) == 1


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_monthly_patients_within_two_percent(spark, folder):
    wh = open_warehouse(spark, scale_dir(folder))
    dated = wh.visits.where(F.col("date_of_visit").isNotNull())
    exact = dated.groupBy(F.trunc("date_of_visit", "month").alias("visit_month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("patient_id").alias("e")
    )
    got = approximate.approx_monthly_patients(wh).join(exact, "visit_month", "full_outer").collect()
    for r in got:
        assert r.total_visits == r.n
        assert abs(r.patients - r.e) <= 0.02 * r.e


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cost_quantiles_within_rank_error(spark, folder):
    wh = open_warehouse(spark, scale_dir(folder))
    costs = sorted(
        r[0]
        for r in wh.visits.select((F.col("treatment_cost").cast("long") + F.col("medication_cost")).alias("c"))
        .where("c IS NOT NULL")
        .collect()
    )
    n = len(costs)
    got = approximate.cost_quantiles(wh).collect()
    assert [r.quantile for r in got] == list(approximate.QUANTILES)
    assert [r.cost for r in got] == sorted(r.cost for r in got)
    for r in got:
        lo, hi = max(1, int(r.quantile * n - 0.01 * n)), min(n, int(r.quantile * n + 0.01 * n) + 1)
        assert r.cost in costs[lo - 1 : hi]


def test_estimates_of_an_empty_table(spark):
    wh = open_warehouse(spark, scale_dir("sf0.001"))
    empty = Warehouse(**{**wh.__dict__, "visits": wh.visits.limit(0)})
    assert approximate.approx_patients_seen(empty).first()[0] == 0
    assert approximate.approx_monthly_patients(empty).count() == 0
    assert [tuple(r) for r in approximate.cost_quantiles(empty).collect()] == [(q, None) for q in approximate.QUANTILES]
