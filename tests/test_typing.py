"""Typing of delivered text: every dirty-value rule on made-up lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carepulse import model
from carepulse.operators import loading

RECEIVED = dt.datetime(2024, 2, 1, 2, 0, 0)


def lines_frame(spark, file_name, texts):
    rows = [(file_name, 1, "any,header,spelling", RECEIVED)]
    rows += [(file_name, i + 2, text, RECEIVED) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, model.EXTRACT_SCHEMA)


def visit_line(**overrides):
    fields = dict(
        date_of_visit="1/5/2024", patient_id="1", provider_id="2", department_id="3", diagnosis_id="4",
        procedure_id="5", insurance_id="6", service_type="Outpatient", treatment_cost="100",
        medication_cost="20", follow_up_date="", satisfaction_score="7", referral_source="GP",
        emergency_visit="No", payment_status="Paid", discharge_date="", admitted_date="", room_type="",
        insurance_coverage="", room_daily_charge="0",
    )
    fields.update(overrides)
    return ",".join(fields[c] for c in model.FILE_COLUMNS[model.VISITS])


def typed_visit(spark, **overrides):
    df = loading.load_visits(lines_frame(spark, "visits/2024-01/v.csv", [visit_line(**overrides)]))
    return df.collect()[0]


def test_dates(spark):
    assert typed_visit(spark, date_of_visit="01/05/2024").date_of_visit == dt.date(2024, 1, 5)
    for bad in ("", "2/30/2024", "13/1/2024", "1/5/24", "2024-01-05"):
        assert typed_visit(spark, date_of_visit=bad).date_of_visit is None


def test_integers(spark):
    assert typed_visit(spark, treatment_cost=" 12 ").treatment_cost == 12
    assert typed_visit(spark, treatment_cost="+12").treatment_cost == 12
    for bad in ("", "12.5", "abc", "N/A", "2147483648"):
        assert typed_visit(spark, treatment_cost=bad).treatment_cost is None
    assert typed_visit(spark, patient_id="2147483648").patient_id == 2147483648


def test_scores_fit_a_byte(spark):
    assert typed_visit(spark, satisfaction_score="200").satisfaction_score == 200
    assert typed_visit(spark, satisfaction_score="0").satisfaction_score == 0
    for bad in ("256", "-1", "7.5"):
        assert typed_visit(spark, satisfaction_score=bad).satisfaction_score is None


def test_coverage_rounds_half_up_and_must_fit(spark):
    assert typed_visit(spark, insurance_coverage="1.005").insurance_coverage == Decimal("1.01")
    assert typed_visit(spark, insurance_coverage="88.125").insurance_coverage == Decimal("88.13")
    for bad in ("", "123456789", "1e3", "abc"):
        assert typed_visit(spark, insurance_coverage=bad).insurance_coverage is None


def test_room_type_and_other_text(spark):
    assert typed_visit(spark, room_type="N/A").room_type is None
    assert typed_visit(spark, room_type="n/a").room_type is None
    assert typed_visit(spark, room_type="Ward").room_type == "Ward"
    assert typed_visit(spark, referral_source="N/A").referral_source == "N/A"
    assert typed_visit(spark, service_type='"Inpatient"').service_type == '"Inpatient"'
    assert typed_visit(spark, emergency_visit="Maybe").emergency_visit == "Maybe"


def test_discharge_comes_before_admission_in_the_file(spark):
    row = typed_visit(spark, discharge_date="1/18/2024", admitted_date="1/15/2024")
    assert (row.admitted_date, row.discharge_date) == (dt.date(2024, 1, 15), dt.date(2024, 1, 18))


def test_trailing_carriage_return_and_wrong_field_counts(spark):
    texts = [visit_line(room_daily_charge="50") + "\r", visit_line() + ",extra", "1/5/2024,1,2"]
    df = loading.load_visits(lines_frame(spark, "visits/2024-01/v.csv", texts))
    rows = df.collect()
    assert len(rows) == 1 and rows[0].room_daily_charge == 50 and rows[0].visit_id == 1


def test_lookup_keys_and_repeats(spark):
    lines = lines_frame(spark, "departments/d.csv", ["1,Cardiology", " 2 ,Oncology ", "abc,Surgery", "1,Cardiology", ",Blank"])
    rows = loading.load_table(lines, model.DEPARTMENTS).orderBy("line_no").collect()
    assert [(r.department_id, r.department) for r in rows] == [
        (1, "Cardiology"),
        (2, "Oncology "),
        (None, "Surgery"),
        (1, "Cardiology"),
        (None, "Blank"),
    ]
    keys = loading.check_primary_keys(lines).collect()
    assert [(r.table_name, r.key_value, r.occurrences) for r in keys] == [("departments", 1, 2)]
    faults = {(r.column_name, r.rule): r.violations for r in loading.check_columns(lines).collect()}
    assert faults == {("department_id", "null_key"): 2}
