"""Patient versions, updated reports, cleaned visits, forecasts and matched persons, on small hand-checked tables.

All patients, names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from carepulse import model
from carepulse.operators import forecast, patient_history, patient_paths, report_sums, reports, visit_cleaning
from carepulse.plans import analyses, maintenance, report_updates, warehouse_build
from carepulse.session import table_folder
from carepulse.sources.warehouse import Warehouse, open_warehouse
from tests import golden
from tests.conftest import scale_dir
from tests.helpers import assert_same

CASES = {
    "patient_history": (maintenance.patient_history, patient_history.PATIENT_HISTORY_SQL),
    "visits_as_recorded": (maintenance.visits_as_recorded, patient_history.VISITS_AS_RECORDED_SQL),
    "clean_visits": (maintenance.clean_visits, visit_cleaning.CLEAN_VISITS_SQL),
    "comorbid_diagnoses": (analyses.comorbid_diagnoses, patient_paths.COMORBID_DIAGNOSES_SQL),
    "care_episodes": (analyses.care_episodes, patient_paths.CARE_EPISODES_SQL),
    "time_to_return": (analyses.time_to_return, patient_paths.TIME_TO_RETURN_SQL),
    "stay_overlaps": (analyses.stay_overlaps, patient_paths.STAY_OVERLAPS_SQL),
    "incremental_reports": (report_updates.incremental_reports, report_updates.ALL_VISITS_PROVIDERS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    assert_same(job(spark, scale_dir(folder)), sql, scale_dir(folder), False)


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def at(month: int) -> dt.datetime:
    return dt.datetime(2024, month, 1, 12)


def visits(spark, rows: list[dict]):
    fields = model.SCHEMAS[model.VISITS].fieldNames()
    return spark.createDataFrame([tuple({"visit_id": i, **row}.get(f) for f in fields) for i, row in enumerate(rows)], model.SCHEMAS[model.VISITS])


def star(spark, rows: list[dict]) -> Warehouse:
    wh = golden.warehouse(spark)
    return Warehouse(**{**wh.tables(), "visits": visits(spark, rows)})


def delivered(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "patient_id long, patient_name string, gender string, age int, city_id long, race string, received_at timestamp")


def test_values_may_return_and_deliveries_may_be_repeated(spark):
    a, b = ("Ann", "F", 30, 1, None), ("Ann", "F", 31, 1, None)
    stored = spark.createDataFrame([(1, *a), (2, *a)], model.SCHEMAS[model.PATIENTS])
    rows = [(1, *b, at(2)), (1, *b, at(3)), (1, *a, at(4)), (2, *b, at(2)), (2, *b, at(2)), (3, *a, at(3)), (None, *a, at(3))]
    single, ignored = patient_history.single_records(delivered(spark, rows))
    history = patient_history.with_deliveries(patient_history.stored_records(stored), single)
    got = [(r.patient_id, r.version, r.age, r.valid_from, r.valid_to, r.is_current) for r in history.sort("patient_id", "version").collect()]
    assert got == [
        (1, 1, 30, None, at(2), False), (1, 2, 31, at(2), at(4), False), (1, 3, 30, at(4), None, True),
        (2, 1, 30, None, None, True), (3, 1, 30, at(3), None, True),
    ]
    assert [tuple(row) for row in ignored.collect()] == [(2, at(2), 2)]
    again = patient_history.with_deliveries(history, single)
    assert sorted(again.collect()) == sorted(history.collect())


def test_a_visit_takes_the_version_that_begins_on_its_day(spark):
    stored = spark.createDataFrame([(1, "Ann", "F", 30, 1, None)], model.SCHEMAS[model.PATIENTS])
    new = delivered(spark, [(1, "Ann", "F", 31, 2, None, at(2)), (7, "Bo", "M", 5, 9, None, at(2))])
    history = patient_history.with_deliveries(patient_history.stored_records(stored), patient_history.single_records(new)[0])
    days = [(1, day(30)), (1, day(31)), (7, day(30)), (7, day(31)), (8, day(1)), (1, None), (None, day(1))]
    rows = visits(spark, [{"patient_id": p, "date_of_visit": d} for p, d in days])
    got = patient_history.visits_as_recorded(rows, history, golden.warehouse(spark).cities).sort("visit_id").collect()
    assert [(r.version, r.age, r.region) for r in got] == [
        (1, 30, "North"), (2, 31, "South"), (None, None, None), (1, 5, None), (None,) * 3, (None,) * 3, (None,) * 3,
    ]


def test_episodes_end_after_more_than_30_days(spark):
    days = [0, 30, 30, 60, 91, 121]
    costs = [10, 20, None, 5, None, None]
    wh = star(spark, [{"patient_id": 1, "date_of_visit": day(d), "department_id": d % 4, "treatment_cost": c, "medication_cost": 1} for d, c in zip(days, costs)])
    got = patient_paths.care_episodes(wh).sort("episode").collect()
    assert [tuple(row) for row in got] == [(1, 1, day(0), day(60), 4, 2, 38), (1, 2, day(91), day(121), 2, 2, None)]


def test_nested_and_chained_stays_are_one_period(spark):
    stays = [(0, 10), (1, 2), (4, 6), (9, 12), (12, 14), (20, 25), (25, 26), (30, 29)]
    wh = star(spark, [{"patient_id": 1, "admitted_date": day(a), "discharge_date": day(b)} for a, b in stays])
    assert [tuple(row) for row in patient_paths.stay_overlaps(wh).collect()] == [(1, day(0), day(12), 4, 4)]


def test_patients_not_back_yet_count_while_they_are_followed(spark):
    # Patient 1 is back after 5 and 10 days, patient 2 is followed for 15 days, patient 3 for 3.
    seen = [(1, 0), (1, 5), (1, 15), (2, 0), (3, 12)]
    wh = star(spark, [{"patient_id": p, "date_of_visit": day(d), "department_id": 1} for p, d in seen])
    got = patient_paths.time_to_return(wh).sort("days").collect()
    assert [(r.days, r.at_risk, r.returned) for r in got] == [(5, 3, 1), (10, 2, 1)]
    assert [r.still_away for r in got] == pytest.approx([2 / 3, 1 / 3])


def test_a_patient_with_very_many_visits_counts_once_per_pair(spark):
    rows = [{"patient_id": 1, "diagnosis_id": i % 3 + 1} for i in range(3000)] + [{"patient_id": 2, "diagnosis_id": 1}]
    got = {(r.diagnosis_id_a, r.diagnosis_id_b): r for r in patient_paths.comorbid_diagnoses(star(spark, rows)).collect()}
    assert set(got) == {(1, 2), (1, 3), (2, 3)}
    assert (got[2, 3].patients_both, got[2, 3].lift, got[1, 2].patients_a, got[1, 2].lift) == (1, 2.0, 2, 1.0)


def test_cleaning_twice_changes_nothing(spark):
    rows = open_warehouse(spark, scale_dir("odd")).visits
    once = visit_cleaning.clean_visits(rows)
    assert once.agg(F.sum("copies")).first()[0] == rows.count()
    twice = visit_cleaning.clean_visits(once)
    assert twice.where("copies > 1").isEmpty()
    assert once.drop("copies").exceptAll(twice.drop("copies")).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_the_forecast_beats_repeating_last_year(spark, folder):
    monthly = forecast.monthly_visits(open_warehouse(spark, scale_dir(folder))).cache()
    predicted = forecast.forecast(monthly, 2024)
    rows = forecast.compared(monthly, predicted)
    wrong = {row.method: row.absolute_error for row in forecast.errors(rows).collect()}
    assert wrong["forecast"] < 0.9 * wrong["last year repeated"]
    assert rows.where("predicted_visits < 0 OR isnan(predicted_visits) OR predicted_visits IS NULL").isEmpty()
    assert rows.groupBy("department").count().where("count != 12").isEmpty()
    # Later visits never change it.
    early = forecast.forecast(monthly.where("visit_month < '2024-01-01'"), 2024)
    assert sorted(early.collect(), key=str) == sorted(predicted.collect(), key=str)


def test_forecasts_of_few_and_no_visits(spark):
    monthly = spark.createDataFrame([("A", dt.date(2023, 5, 1), 6)], "department string, visit_month date, visits long")
    got = {row.visit_month.month: row.predicted_visits for row in forecast.forecast(monthly, 2024).collect()}
    assert len(got) == 12 and got[5] == 6.0 and got[1] == 0.0
    assert forecast.forecast(monthly, 2023).isEmpty()


def visit_lines(spark, files: dict[str, tuple[dt.datetime, list[tuple]]]):
    rows = []
    for name, (received, entries) in files.items():
        rows.append((name, 1, "header", received))
        for i, (when, patient, provider, cost) in enumerate(entries, 2):
            rows.append((name, i, f"{when},{patient},{provider},1,2,1,1,Inpatient,{cost},1,,7,GP,Yes,Paid,,,,,", received))
    return spark.createDataFrame(rows, model.EXTRACT_SCHEMA)


def test_reports_equal_a_full_rebuild_after_each_delivery(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(report_updates, "MAX_PARTS", 3)
    wh = golden.warehouse(spark)
    state = report_updates.ReportState(spark, str(tmp_path / "state"))
    assert state.parts() == []
    state.start(wh.visits)
    deliveries = [
        {"visits/a.csv": (at(6), [("5/2/2024", 1, 1, 90), ("5/2/2024", 1, 1, 90), ("", 9, 3, "abc")])},
        {"visits/a.csv": (at(7), [("5/2/2024", 5, 1, 1)]), "visits/b.csv": (at(7), [("1/9/2019", 5, 2, 7)])},
        {"visits/c.csv": (at(8), [("6/1/2024", 5, 2, 8)])},
        {"visits/d.csv": (at(9), [("6/1/2024", 1, 3, 8)])},
    ]
    everything = wh.visits.drop("visit_id")
    for delivery, new in zip(deliveries, ["a", "b", "c", "d"]):
        lines = visit_lines(spark, delivery)
        assert state.apply(lines) == [f"visits/{new}.csv"]
        assert state.apply(lines) == []
        typed = report_updates.loading.load_visits(lines.where(F.col("file_name") == f"visits/{new}.csv"))
        everything = everything.unionByName(typed.drop("visit_id", "file_name", "line_no"))
        whole = Warehouse(**{**wh.tables(), "visits": everything})
        for report, full in (
            (reports.PATIENT_REPORT, reports.report_patients(whole, golden.AS_OF)),
            (reports.PROVIDER_REPORT, reports.report_providers(whole)),
            (reports.DEPARTMENT_REPORT, reports.report_departments(whole)),
        ):
            got = state.report(report, wh, golden.AS_OF)
            assert got.columns == full.columns
            assert sorted(map(str, got.collect())) == sorted(map(str, full.collect()))
    assert len(state.parts()) <= 3


def test_reports_after_earlier_deliveries_stay_readable(spark, tmp_path):
    wh = golden.warehouse(spark)
    state = report_updates.ReportState(spark, str(tmp_path / "state"))
    state.start(wh.visits)
    state.apply(visit_lines(spark, {f"visits/{m}.csv": (at(m), [("5/2/2024", 1, 1, 1)]) for m in (6, 7, 8)}))
    totals = [
        state.report(reports.PROVIDER_REPORT, wh, until=until).agg(F.sum("total_visits")).first()[0]
        for until in (dt.date(2024, 5, 1), dt.date(2024, 6, 1), dt.date(2024, 7, 1), None)
    ]
    assert totals == [8, 9, 10, 11]


def test_an_update_that_stopped_midway_is_applied_again(spark, tmp_path, monkeypatch):
    wh = golden.warehouse(spark)
    state = report_updates.ReportState(spark, str(tmp_path / "state"))
    state.start(wh.visits)
    lines = visit_lines(spark, {"visits/a.csv": (at(6), [("5/2/2024", 1, 1, 1)])})
    real = report_sums.sums_of

    def stops(visits, report, *keys):
        if report == reports.DEPARTMENT_REPORT:
            raise RuntimeError("stopped")
        return real(visits, report, *keys)

    monkeypatch.setattr(report_sums, "sums_of", stops)
    with pytest.raises(RuntimeError):
        state.apply(lines)
    monkeypatch.setattr(report_sums, "sums_of", real)
    assert state.report(reports.PROVIDER_REPORT, wh).agg(F.sum("total_visits")).first()[0] == 8
    assert state.apply(lines) == ["visits/a.csv"]
    assert state.report(reports.PROVIDER_REPORT, wh).agg(F.sum("total_visits")).first()[0] == 9


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_visits_are_cleaned_in_as_many_tasks_as_asked_for(spark):
    visits = spark.read.parquet(f"{scale_dir('sf0.001')}/visits.parquet").coalesce(1)
    cleaned = visit_cleaning.clean_visits(visits)
    cleaned.collect()
    assert cleaned.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_ignored_keys_are_published(spark):
    root = scale_dir("sf0.001")
    maintenance.patient_history(spark, root)
    target = table_folder(spark, "patient_history", root)
    version = warehouse_build.latest_version(spark, target)
    assert spark.read.parquet(f"{target}/{version}/ignored_keys.parquet").where("rows < 2").isEmpty()
