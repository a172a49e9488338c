"""Unusual bills, visits released to researchers, and the readmission model.

All patients, names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from carepulse import model
from carepulse.operators import billing_audit, readmission_model, research_data
from carepulse.plans import maintenance
from carepulse.sources.warehouse import Warehouse, open_warehouse
from tests import golden
from tests.conftest import scale_dir
from tests.helpers import assert_same, duckdb_result, normalize

SECRET = b"made up for the test"


def star(spark, **tables: list[dict]) -> Warehouse:
    """The golden star with some tables replaced; fields that a row leaves out are NULL."""
    own = {}
    for name, rows in tables.items():
        fields = model.SCHEMAS[name].fieldNames()
        own[name] = spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows], model.SCHEMAS[name])
    return Warehouse(**{**golden.warehouse(spark).tables(), **own})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unusual_bills_equal_the_reference_sql(spark, folder):
    root = scale_dir(folder)
    assert_same(maintenance.unusual_bills(spark, root), billing_audit.UNUSUAL_BILLS_SQL, root, False)


def test_a_cost_equal_to_the_limit_is_usual(spark):
    # Quartiles 10, 20 and 30 put the limit at 90.
    costs = [10, 10, 20, 30, 90]
    rows = [dict(visit_id=i, procedure_id=-1, service_type="Emergency ", treatment_cost=c, medication_cost=0) for i, c in enumerate(costs)]
    wh = star(spark, visits=rows)
    limits = billing_audit.cost_limits(wh)
    assert [(r.procedure_name, r.service, r.usual_cost, r.cost_limit) for r in limits.collect()] == [(None, "emergency", 20.0, 90.0)]
    assert billing_audit.unusual_bills(wh, limits).count() == 0
    dearer = star(spark, visits=[*rows[:-1], {**rows[-1], "treatment_cost": 91}])
    assert [r.visit_id for r in billing_audit.unusual_bills(dearer, billing_audit.cost_limits(dearer)).collect()] == [4]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_released_visits_equal_the_reference_sql_under_their_keys(spark, folder):
    wh = open_warehouse(spark, scale_dir(folder))
    details = research_data.patient_details(wh)
    released = research_data.releasable_visits(wh, details, research_data.common_details(details), SECRET)
    keys = wh.patients.select("patient_id", research_data.keyed_by(SECRET)("patient_id").alias("patient_key"))
    assert keys.select("patient_key").distinct().count() == keys.count()
    columns, expected = duckdb_result(research_data.RELEASED_VISITS_SQL, scale_dir(folder))
    got = released.join(keys, "patient_key").select(*columns).collect()
    assert expected and normalize(got, False) == normalize(expected, False)


def test_rare_details_and_unknown_patients_are_withheld(spark):
    patients = [dict(patient_id=i, gender="Female", age=41) for i in range(12)]
    patients[10]["age"] = 30
    visits = [dict(visit_id=i, patient_id=i) for i in range(11)] + [dict(visit_id=20, patient_id=77), dict(visit_id=21)]
    wh = star(spark, patients=patients, visits=visits)
    details = research_data.patient_details(wh)
    common = research_data.common_details(details)
    released = research_data.releasable_visits(wh, details, common, SECRET).collect()
    assert len(released) == 10 and {r.age_group for r in released} == {"40-49"}
    # The twelfth patient has no visit and does not make the details more common.
    assert research_data.common_details(details, 11).count() == 0


def test_each_release_has_its_own_keys_and_counts_withheld_visits(spark):
    root = scale_dir("sf0.001")
    first, second = (maintenance.research_release(spark, root) for _ in range(2))
    assert first.count() == second.count() > 0
    assert first.join(second, "patient_key").count() == 0
    folder = first.inputFiles()[0].rsplit("/visits.parquet", 1)[0]
    counts = {r.outcome: r.visits for r in spark.read.parquet(f"{folder}/counts.parquet").collect()}
    assert counts["released"] == first.count()
    assert sum(counts.values()) == open_warehouse(spark, root).visits.count()


def random_visits(seed: int, count: int = 400) -> list[dict]:
    rng = random.Random(seed)

    def day():
        return None if rng.random() < 0.05 else dt.date(2023, 10, 1) + dt.timedelta(days=rng.randrange(200))

    rows = []
    for i in range(count):
        start = day()
        end = None if start is None or rng.random() < 0.4 else start + dt.timedelta(days=rng.randrange(-3, 15))
        rows.append(dict(visit_id=i, patient_id=rng.choice([None, *range(40)]), date_of_visit=start, discharge_date=end))
    return rows


def test_returns_and_earlier_visits_equal_a_plain_search(spark):
    rows = random_visits(1)
    wh = star(spark, visits=rows)
    got = {r.visit_id: r for r in readmission_model.discharges(wh, wh.visits).collect()}
    left = [r for r in rows if r["patient_id"] is not None and r["discharge_date"]]
    assert set(got) == {r["visit_id"] for r in left}
    for row in left:
        days = [r["date_of_visit"] for r in rows if r["patient_id"] == row["patient_id"] and r["date_of_visit"]]
        end = row["discharge_date"]
        returned = any(1 <= (d - end).days <= 30 and d > row["date_of_visit"] for d in days)
        assert got[row["visit_id"]].returned == returned
        recent = sum(0 <= (end - d).days < 30 for d in days)
        assert round(2.718281828459045 ** got[row["visit_id"]].visits_30 - 1) == recent


def test_later_visits_never_change_what_the_model_knows(spark):
    rows = random_visits(2)
    cut = dt.date(2024, 1, 15)
    early = [r for r in rows if (r["date_of_visit"] or cut) <= cut]
    all_rows, early_rows = (star(spark, visits=v) for v in (rows, early))
    inputs = ["visit_id", *readmission_model.CATEGORIES, *readmission_model.NUMBERS]
    known = [
        readmission_model.discharges(wh, wh.visits).where(F.col("discharge_date") <= cut).select(*inputs)
        for wh in (all_rows, early_rows)
    ]
    visited = known[0].join(early_rows.visits.select("visit_id"), "visit_id", "left_semi")
    assert normalize(visited.collect(), False) == normalize(known[1].collect(), False) != []


def test_the_model_learns_only_from_the_past_and_ranks_later_discharges(spark):
    wh = open_warehouse(spark, scale_dir("sf0.01"))
    since = maintenance.SCORED_DISCHARGES[0]
    known = readmission_model.past_discharges(wh, since)
    assert known.agg(F.max("discharge_date")).first()[0] <= dt.date(2023, 12, 1)
    scores = maintenance.readmission_risk(spark, scale_dir("sf0.01"))
    assert readmission_model.ranking_quality(scores) >= 0.6
    due = wh.visits.where("patient_id IS NOT NULL AND date_of_visit IS NOT NULL").where(F.col("discharge_date") >= since)
    assert scores.count() == scores.select("visit_id").distinct().count() == due.count()
    assert scores.where("return_probability IS NULL OR return_probability NOT BETWEEN 0 AND 1").count() == 0
    assert scores.where((F.col("discharge_date") > "2024-12-01") != F.col("returned").isNull()).count() == 0
