"""Sums from which the three reports are made, and which later visits can simply be added to.

The sums of several sets of visits merge into those of all of them.  Providers
and departments are summed per patient, so distinct patients stay exact: a
patient seen in two deliveries is one row after merging.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import measures as M
from carepulse.operators import reports
from carepulse.operators.rollup import PARTIALS
from carepulse.sources.warehouse import Warehouse

# Per report: its keys, and what is summed per key.
KEYS = {
    reports.PATIENT_REPORT: ["patient_id"],
    reports.PROVIDER_REPORT: ["provider_id", "patient_id"],
    reports.DEPARTMENT_REPORT: ["department_id", "patient_id"],
}
_SETS = {"departments": "department_id", "diagnoses": "diagnosis_id"}


def sums_of(visits: DataFrame, report: str, *more_keys: str) -> DataFrame:
    """The sums of ``visits`` for one report, apart for each value of ``more_keys``."""
    shared = {
        "total_visits": F.count(F.lit(1)), "total_billed": F.sum(M.visit_cost()),
        "score_sum": PARTIALS["score_sum"](), "scored": PARTIALS["scored"](),
    }
    if report == reports.PATIENT_REPORT:
        visits = visits.where(F.col("date_of_visit").isNotNull())
        shared |= {name: F.collect_set(column) for name, column in _SETS.items()}
        shared |= {"first_visit": F.min("date_of_visit"), "last_visit": F.max("date_of_visit")}
    elif report == reports.PROVIDER_REPORT:
        shared |= {
            "emergencies": PARTIALS["emergencies"](),
            "inpatient_visits": M.count_if(M.flag_is("service_type", "Inpatient")),
            "stay_sum": F.sum(M.stay_days().cast("long")), "stays": F.count(M.stay_days()),
        }
    else:
        shared |= {name: PARTIALS[name]() for name in ("emergencies", "pending")}
    return visits.groupBy(*more_keys, *KEYS[report]).agg(*[value.alias(name) for name, value in shared.items()])


def merged(sums: DataFrame, report: str) -> DataFrame:
    """One row per key from the sums of several sets of visits."""

    def merge(name: str):
        if name in _SETS:
            return F.array_distinct(F.flatten(F.collect_list(name)))
        return {"first_visit": F.min, "last_visit": F.max}.get(name, F.sum)(name)

    keys = KEYS[report]
    values = [name for name in sums.columns if name not in keys and name != "delivery"]
    return sums.groupBy(*keys).agg(*[merge(name).alias(name) for name in values])


def report_of(sums: DataFrame, report: str, wh: Warehouse, as_of: dt.date | None = None) -> DataFrame:
    """The report that the visits behind ``sums`` give."""
    whole = merged(sums, report)
    if report == reports.PATIENT_REPORT:
        counts = {f"distinct_{name}": F.size(name).cast("long") for name in _SETS}
        return reports.finish_patients(whole.withColumns(counts).withColumnRenamed("total_billed", "total_spend"), wh.patients, as_of)
    if report == reports.DEPARTMENT_REPORT:
        return reports.finish_departments(whole, whole, wh.departments)
    values = [name for name in whole.columns if name not in KEYS[report]]
    # As in any distinct count, visits without a patient add none.
    per_provider = whole.groupBy("provider_id").agg(F.count("patient_id").alias("unique_patients"), *[F.sum(v).alias(v) for v in values])
    return reports.finish_providers(per_provider, wh.providers)
