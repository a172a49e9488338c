"""Staging CSV files from storage: headers, line endings, quotes, blanks and wrong field counts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carepulse import model
from carepulse.operators import reports
from carepulse.plans import maintenance
from carepulse.sources import csv_files, extracts

# Made-up visit lines for the test: a CRLF file with a header spelled differently,
# a blank trailing field, a quote character, a short line and a long line.
VISITS_A = (
    "Visit Date,Patient,Provider,Dept,Diag,Proc,Ins,Service,Treat,Med,Follow,Score,Ref,Emerg,Pay,Dis,Adm,Room,Cov,Charge\r\n"
    "1/5/2024, 12 ,3,4,5,6,7,Outpatient,100,20,,7,GP,No,Paid,,,N/A,1.005,\r\n"
    '2/30/2024,13,3,4,5,6,7,"Inpatient",abc,20,1/20/2024,200,Self,yes,Pending,1/18/2024,1/15/2024,Ward,,50\r\n'
    "1/6/2024,14,3,4,5,6,7,Outpatient,100,20\r\n"
)
VISITS_B = (
    "date,p,pr,d,dg,pc,i,s,t,m,f,sc,r,e,pa,di,ad,ro,co,ch\n"
    "12/31/2023,15,3,4,5,6,7,Emergency,10,5,,256,GP,No,Paid,,,n/a,12.5,0,extra\n"
    "01/02/2024,16,3,4,5,6,7,Emergency,10,5,,-1,GP,No ,Paid,,,ICU,7,0\n"
)


def write(folder, name, text):
    path = folder / "visits" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode("utf-8"))


def test_stage_and_type_visit_files(spark, tmp_path):
    write(tmp_path, "2024-01/a.csv", VISITS_A)
    write(tmp_path, "2024-02/b.csv", VISITS_B)
    staged = csv_files.stage_csv(spark, str(tmp_path / "visits"), model.VISITS)
    assert staged.count() == 5
    typed = {r.patient_id: r for r in csv_files.type_staged(staged, model.VISITS).collect()}
    assert set(typed) == {12, 13, 16}
    first = typed[12]
    assert first.date_of_visit == dt.date(2024, 1, 5)
    assert first.room_type is None and first.room_daily_charge is None
    assert first.insurance_coverage == Decimal("1.01")
    second = typed[13]
    assert second.service_type == '"Inpatient"'
    assert second.date_of_visit is None and second.treatment_cost is None
    assert (second.admitted_date, second.discharge_date) == (dt.date(2024, 1, 15), dt.date(2024, 1, 18))
    assert second.satisfaction_score == 200 and second.emergency_visit == "yes"
    third = typed[16]
    assert third.date_of_visit == dt.date(2024, 1, 2) and third.satisfaction_score is None
    assert third.emergency_visit == "No " and third.insurance_coverage == Decimal("7.00")
    bad = csv_files.malformed_rows(staged, model.VISITS).collect()
    assert sorted(r.found_fields for r in bad) == [10, 21]


def test_short_lines_stage_with_null_fields(spark, tmp_path):
    write(tmp_path, "a.csv", "h1,h2\n1,2,3\n4\n")
    staged = csv_files.stage_csv(spark, str(tmp_path / "visits"), model.VISITS).collect()
    assert sorted(r.field_count for r in staged) == [1, 3]
    assert all(r.room_daily_charge is None for r in staged)


def test_a_carriage_return_inside_a_field_keeps_the_line_whole(spark, tmp_path):
    # A made-up city line with a stray carriage return.
    write(tmp_path, "a.csv", "id,city,region\r\n1,Yo\rrk,North\r\n2,Bath,\r\r\n")
    staged = csv_files.stage_csv(spark, str(tmp_path / "visits"), model.CITIES)
    assert sorted(r.fields for r in staged.collect()) == [["1", "Yo\rrk", "North"], ["2", "Bath", "\r"]]
    stored = csv_files.read_delivery(spark, str(tmp_path)).where("line_no > 1")
    whole = [r.fields for r in extracts.stage_extract(stored).collect()]
    assert sorted(whole) == sorted(r.fields for r in staged.collect())


def test_only_one_trailing_carriage_return_is_removed(spark):
    from carepulse.functions.parsing import strip_carriage_return

    # Made-up line endings for the test.
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("a",), ("\r",), ("",)], "line string")
    got = [r[0] for r in df.select(strip_carriage_return("line")).collect()]
    assert got == ["a", "a\r", "a", "", ""]


def test_a_file_read_in_many_splits_keeps_every_line_once(spark, tmp_path):
    # Made-up department lines, enough to span many small input splits.
    body = "".join(f"{i},Department {i}\r\n" for i in range(1, 3001))
    write(tmp_path, "departments.csv", "id,name\r\n" + body)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        staged = csv_files.stage_csv(spark, str(tmp_path / "visits"), model.DEPARTMENTS)
        typed = csv_files.type_staged(staged, model.DEPARTMENTS)
        assert staged.rdd.getNumPartitions() > 1
        ids = sorted(r.department_id for r in typed.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert ids == list(range(1, 3001))


def test_delivered_files_become_a_warehouse_and_reports(spark, tmp_path):
    folder = tmp_path / "delivery"
    # Made-up deliveries for the test: department 2 comes twice, one line is blank, no other table has files.
    write(folder, "2024 01/a.csv", VISITS_A.replace("\r\n1/6", "\r\n\r\n1/6"))
    (folder / "departments").mkdir()
    (folder / "departments" / "d.csv").write_text("id,name\n4,Cardiology\n2,Renal\n2,Kidney\n")

    lines = {(r.file_name, r.line_no): r.line for r in csv_files.read_delivery(spark, str(folder)).collect()}
    assert lines[("departments/d.csv", 1)] == "id,name"
    assert lines[("departments/d.csv", 4)] == "2,Kidney"
    assert len(lines) == 9 and [line for (name, no), line in lines.items() if "visits" in name and no == 4] == ["\r"]

    first = maintenance.report_from_files(spark, str(folder)).collect()
    assert [(r.department_id, r.department, r.total_visits, r.unique_patients) for r in first] == [(4, "Cardiology", 2, 2)]
    assert maintenance.report_from_files(spark, str(folder)).collect() == first
    write(folder, "b.csv", VISITS_B)
    assert maintenance.report_from_files(spark, str(folder)).first().total_visits == 3
    patients = maintenance.saved_report(spark, str(folder), reports.PATIENT_REPORT)
    assert {r.patient_id for r in patients.collect()} == {12, 16}


def test_lines_are_numbered_across_input_splits(spark, tmp_path):
    # Made-up department lines, enough to span many small input splits.
    write(tmp_path, "d.csv", "".join(f"{i},Department {i}\n" for i in range(1, 3001)))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = csv_files.read_delivery(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 3000 and all(r.line.startswith(f"{r.line_no},") for r in rows)
