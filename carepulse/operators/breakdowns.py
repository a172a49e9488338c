"""Breakdowns: visit measures per lookup attribute or per recorded visit value.

Groups are attribute values exactly as stored, so namesakes merge and case or
space variants stay apart.  Visits with a NULL or unmatched key land in the
attribute's NULL group.  See ``rollup`` for why lookups are joined to per-key
aggregates rather than to visit rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import measures as M
from carepulse.functions.lookup import lookup_join
from carepulse.operators.rollup import Hop, measure_by, measure_through
from carepulse.sources.warehouse import Warehouse


def by_lookup(wh: Warehouse, key: str, lookup: str, label: str, outputs: list[str]) -> DataFrame:
    """Visit measures per ``label`` of the lookup table reached by the visit column ``key``."""
    return measure_through(wh, [Hop(key, wh.table(lookup), (label,))], outputs)


def patient_hop(wh: Warehouse, *carry: str) -> Hop:
    return Hop("patient_id", wh.patients, tuple(carry))


def place_hop(wh: Warehouse, *carry: str) -> Hop:
    """Visits to the city and region of their patient, in one hop.

    Patients are joined to cities first (broadcast when the city table is
    provably small), so visits aggregated per patient meet one
    patient-to-place table instead of two lookups in turn.
    """
    places = lookup_join(wh.patients.select("patient_id", "city_id"), wh.cities, "city_id")
    return Hop("patient_id", places, tuple(carry))


def _desc(column: str, tie: str):
    return (F.col(column).desc_nulls_last(), F.col(tie).asc_nulls_first())


def by_department(wh: Warehouse) -> DataFrame:
    df = by_lookup(wh, "department_id", "departments", "department", ["total_visits", "total_billed", "avg_satisfaction"])
    return df.orderBy(*_desc("total_billed", "department"))


def by_diagnosis(wh: Warehouse) -> DataFrame:
    df = by_lookup(wh, "diagnosis_id", "diagnoses", "diagnosis", ["total_visits", "total_billed"])
    return df.orderBy(*_desc("total_visits", "diagnosis"))


def by_procedure(wh: Warehouse) -> DataFrame:
    df = by_lookup(wh, "procedure_id", "procedures", "procedure_name", ["total_visits"])
    return df.orderBy(*_desc("total_visits", "procedure_name"))


def by_service_type(wh: Warehouse) -> DataFrame:
    df = measure_by(wh, ["service_type"], ["total_visits", "total_billed", "avg_satisfaction"])
    return df.orderBy(*_desc("total_visits", "service_type"))


def by_region(wh: Warehouse) -> DataFrame:
    df = measure_through(wh, [place_hop(wh, "region")], ["total_visits", "total_billed"])
    return df.orderBy(*_desc("total_billed", "region"))


def by_gender(wh: Warehouse) -> DataFrame:
    return measure_through(wh, [patient_hop(wh, "gender")], ["total_visits"])


def by_race(wh: Warehouse) -> DataFrame:
    df = measure_through(wh, [patient_hop(wh, "race")], ["total_visits"])
    return df.orderBy(*_desc("total_visits", "race"))


def by_insurer(wh: Warehouse) -> DataFrame:
    df = by_lookup(
        wh, "insurance_id", "insurers", "insurance_provider", ["total_visits", "total_billed", "avg_coverage"]
    )
    return df.orderBy(*_desc("total_billed", "insurance_provider"))


def by_referral_source(wh: Warehouse) -> DataFrame:
    df = measure_by(wh, ["referral_source"], ["total_visits"])
    return df.orderBy(*_desc("total_visits", "referral_source"))


def payment_status_share(wh: Warehouse) -> DataFrame:
    """Visits per recorded payment status with a one-decimal percentage share."""
    counts = measure_by(wh, ["payment_status"], ["total_visits"])
    whole = F.sum("total_visits").over(Window.partitionBy())
    return counts.select("payment_status", "total_visits", M.percent_text("total_visits", whole, 1).alias("share"))


_COST = "(v.treatment_cost::BIGINT + v.medication_cost::BIGINT)"


def _lookup_sql(label: str, table: str, key: str, measures: str, order: str) -> str:
    return f"""
SELECT x.{label}, {measures}
FROM visits v LEFT JOIN {table} x ON v.{key} = x.{key}
GROUP BY x.{label}
ORDER BY {order} DESC NULLS LAST, x.{label} ASC NULLS FIRST
"""


_VISITS = "count(*)::BIGINT AS total_visits"
_BILLED = f"sum({_COST})::BIGINT AS total_billed"
_SAT = "avg(v.satisfaction_score::DOUBLE) AS avg_satisfaction"

# Reference SQL (DuckDB) stating what each breakdown returns.
VISITS_BY_DEPARTMENT_SQL = _lookup_sql(
    "department", "departments", "department_id", f"{_VISITS}, {_BILLED}, {_SAT}", "total_billed"
)
VISITS_BY_DIAGNOSIS_SQL = _lookup_sql("diagnosis", "diagnoses", "diagnosis_id", f"{_VISITS}, {_BILLED}", "total_visits")
VISITS_BY_PROCEDURE_SQL = _lookup_sql("procedure_name", "procedures", "procedure_id", _VISITS, "total_visits")
VISITS_BY_INSURER_SQL = _lookup_sql(
    "insurance_provider",
    "insurers",
    "insurance_id",
    f"""{_VISITS}, {_BILLED},
       CASE WHEN count(v.insurance_coverage) > 0 THEN
         ((sum((v.insurance_coverage * 100)::BIGINT) * 10000) // count(v.insurance_coverage))::DECIMAL(38,0)
         / 1000000 END::DECIMAL(38,6) AS avg_coverage""",
    "total_billed",
)

VISITS_BY_SERVICE_TYPE_SQL = f"""
SELECT service_type, {_VISITS}, {_BILLED}, {_SAT}
FROM visits v GROUP BY service_type
ORDER BY total_visits DESC NULLS LAST, service_type ASC NULLS FIRST
"""

VISITS_BY_REGION_SQL = f"""
SELECT c.region, {_VISITS}, {_BILLED}
FROM visits v LEFT JOIN patients p ON v.patient_id = p.patient_id
LEFT JOIN cities c ON p.city_id = c.city_id
GROUP BY c.region
ORDER BY total_billed DESC NULLS LAST, c.region ASC NULLS FIRST
"""

VISITS_BY_GENDER_SQL = f"""
SELECT p.gender, {_VISITS}
FROM visits v LEFT JOIN patients p ON v.patient_id = p.patient_id
GROUP BY p.gender
"""

VISITS_BY_RACE_SQL = f"""
SELECT p.race, {_VISITS}
FROM visits v LEFT JOIN patients p ON v.patient_id = p.patient_id
GROUP BY p.race
ORDER BY total_visits DESC NULLS LAST, p.race ASC NULLS FIRST
"""

VISITS_BY_REFERRAL_SOURCE_SQL = f"""
SELECT referral_source, {_VISITS}
FROM visits v GROUP BY referral_source
ORDER BY total_visits DESC NULLS LAST, referral_source ASC NULLS FIRST
"""

PAYMENT_STATUS_SHARE_SQL = """
WITH g AS (SELECT payment_status, count(*) AS n FROM visits GROUP BY payment_status)
SELECT payment_status, n::BIGINT AS total_visits,
       concat_ws('', (((2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()))::DECIMAL(38,0) / 10)
                       ::DECIMAL(38,1)::VARCHAR, ' %') AS share
FROM g
"""
