"""A tiny hand-checkable star built in the test session.

Eight visits in 2024 pin the numeric and NULL rules: a visit without a date,
one with a NULL cost part and no score, visits to departments 8 and 9 and by
patient 9 that have no lookup row, two providers sharing a name, and ties
between diagnoses.  All names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from carepulse import model
from carepulse.sources.warehouse import Warehouse


def d(month: int, day: int) -> dt.date:
    return dt.date(2024, month, day)


# id, date, patient, provider, dept, diag, service, treat, med, score, emergency, payment, admitted, discharged
VISITS = [
    (1, d(1, 31), 1, 1, 1, 1, "Outpatient", 200, 49, 5, "No", "Paid", None, None),
    (2, d(1, 15), 1, 1, 1, 2, "Inpatient", 400, 101, 4, "Yes", "Pending", d(1, 15), d(1, 18)),
    (3, d(2, 1), 2, 2, 2, 3, "Inpatient", 700, 50, 3, "No", "Paid", d(2, 1), d(2, 5)),
    (4, d(4, 10), 2, 2, 2, 4, "Emergency", 700, 50, 3, "Yes", "Paid", None, None),
    (5, d(4, 11), 3, 1, 8, 1, "Outpatient", 100, None, None, "No", "Pending", None, None),
    (6, None, 4, 3, 9, 1, "Outpatient", 900, 100, 2, "No", "Paid", None, None),
    (7, d(4, 20), 4, 1, 1, 2, "Outpatient", 200, 49, 5, "No", "Paid", None, None),
    (8, d(5, 1), 9, 3, 1, 1, "Outpatient", 200, 50, 1, "No", "Paid", None, None),
]

AS_OF = dt.date(2024, 6, 15)


def visit_rows(rows=VISITS):
    out = []
    for vid, date, pat, prov, dept, diag, svc, treat, med, score, emg, pay, adm, dis in rows:
        out.append(
            (vid, date, pat, prov, dept, diag, 1, 1, svc, treat, med, None, score, "GP", emg, pay, adm, dis, None, None, None)
        )
    return out


def warehouse(spark: SparkSession, visits=VISITS) -> Warehouse:
    s = model.SCHEMAS

    def frame(name, rows):
        return spark.createDataFrame(rows, s[name])

    return Warehouse(
        visits=frame(model.VISITS, visit_rows(visits)),
        patients=frame(
            model.PATIENTS,
            [
                (1, "Patient One", "F", 17, 1, "A"),
                (2, "Patient Two", "M", 30, 1, "B"),
                (3, "Patient Three", "F", None, 2, "A"),
                (4, "Patient Four", "M", 60, None, "B"),
                (5, "Patient Five", "F", 45, 1, "A"),
            ],
        ),
        providers=frame(
            model.PROVIDERS,
            [(1, "Dr Lee", "F", "X", 40, None), (2, "Dr Lee", "M", "Y", 50, None), (3, "Dr Roy", "M", "X", 60, None)],
        ),
        departments=frame(model.DEPARTMENTS, [(1, "Dept One"), (2, "Dept Two"), (3, "Dept Three")]),
        diagnoses=frame(model.DIAGNOSES, [(1, "Diag A"), (2, "Diag B"), (3, "Diag C"), (4, "Diag D")]),
        procedures=frame(model.PROCEDURES, [(1, "Proc")]),
        insurers=frame(model.INSURERS, [(1, "Insurer")]),
        cities=frame(model.CITIES, [(1, "Town", "North"), (2, "Town", "South")]),
    )
