"""Jobs that replace their tables, blank delivered lines, and rules checked by hand."""

from __future__ import annotations

import datetime as dt
import os

from carepulse import model
from carepulse.operators import operations, profiling
from carepulse.plans import maintenance, warehouse_build
from carepulse.session import table_folder
from carepulse.sources import csv_files
from carepulse.sources.warehouse import Warehouse
from tests.conftest import scale_dir


def star(spark, visits: list[dict]) -> Warehouse:
    """A star made up for one test: these visits and empty lookups."""
    tables = {name: spark.createDataFrame([], model.SCHEMAS[name]) for name in model.TABLES}
    columns = model.SCHEMAS[model.VISITS].fieldNames()
    rows = [tuple(v.get(c) for c in columns) for v in visits]
    tables[model.VISITS] = spark.createDataFrame(rows, model.SCHEMAS[model.VISITS])
    return Warehouse(**tables)


def day(n: int) -> dt.date:
    return dt.date(2024, 3, 1) + dt.timedelta(days=n)


def visit(number: int, on: int, admitted: int | None = None, discharged: int | None = None) -> dict:
    dates = {"admitted_date": admitted, "discharge_date": discharged}
    return {"visit_id": number, "patient_id": 7, "date_of_visit": day(on)} | {
        k: None if v is None else day(v) for k, v in dates.items()
    }


def readmissions(spark, *visits: dict) -> int:
    return sum(row.readmissions for row in operations.readmissions_30d(star(spark, list(visits))).collect())


def test_a_visit_is_no_readmission_after_its_own_discharge(spark):
    assert readmissions(spark, visit(1, 10, 0, 5)) == 0


def test_a_visit_after_another_discharge_is_a_readmission(spark):
    assert readmissions(spark, visit(1, 0, 0, 3), visit(2, 15, 15, 16)) == 1
    assert readmissions(spark, visit(1, 0, 0, 3), visit(2, 34)) == 0


def test_every_reference_is_listed_for_empty_tables(spark):
    assert profiling.orphan_references(star(spark, [])).count() == len(profiling.REFERENCES)


def test_blank_lines_are_staged_and_malformed(spark, tmp_path):
    folder = tmp_path / "cities"
    folder.mkdir()
    (folder / "a.csv").write_text("id,city,region\r\n1,York,North\r\n\r\n2,Bath,West\r\n\r\n")
    (folder / "b.csv").write_text("id,city,region\n3,Hull,North")
    staged = csv_files.stage_csv(spark, str(folder), model.CITIES)
    assert staged.count() == 5
    assert csv_files.malformed_rows(staged, model.CITIES).count() == 2


def test_a_second_build_replaces_the_first(spark):
    root = scale_dir("sf0.001")
    target = table_folder(spark, "warehouse", root)
    maintenance.build_warehouse(spark, root)
    first = warehouse_build.latest_version(spark, target)
    maintenance.build_warehouse(spark, root)
    second = warehouse_build.latest_version(spark, target)
    assert second > first
    assert maintenance.published_warehouse(spark, root).visits.inputFiles()[0].split("/")[-3] == second


def test_a_second_merge_starts_from_the_merged_patients(spark, tmp_path):
    for name in ("patients", "extract_lines"):
        os.symlink(f"{scale_dir('sf0.001')}/{name}.parquet", tmp_path / f"{name}.parquet")
    first = maintenance.merge_patient_extract(spark, str(tmp_path))
    second = maintenance.merge_patient_extract(spark, str(tmp_path))
    assert first.where("change = 'inserted'").count() > 0
    assert second.where("change = 'inserted'").count() == 0
    assert first.drop("change").exceptAll(second.drop("change")).isEmpty()
