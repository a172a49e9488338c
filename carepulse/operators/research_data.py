"""Visits for researchers, without names, ids, exact ages or dates, and without patients of rare details."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions import bands
from carepulse.functions import measures as M
from carepulse.functions.lookup import lookup_join
from carepulse.sources.warehouse import Warehouse

DETAILS = ("gender", "age_group", "race", "region")
# Details shared by fewer patients than this are rare.
FEWEST_PATIENTS = 10


def patient_details(wh: Warehouse) -> DataFrame:
    """What a release tells about each patient who has visits."""
    seen = wh.visits.select("patient_id").distinct()
    patients = wh.patients.join(seen, "patient_id", "left_semi").withColumn("age_group", bands.age_group("age"))
    return lookup_join(patients, wh.cities.select("city_id", "region"), "city_id").select("patient_id", *DETAILS)


def common_details(details: DataFrame, fewest: int = FEWEST_PATIENTS) -> DataFrame:
    """The details that at least ``fewest`` patients share, NULLs being equal."""
    return details.groupBy(*DETAILS).agg(F.count(F.lit(1)).alias("sharing")).where(F.col("sharing") >= fewest).drop("sharing")


def keyed_by(secret: bytes) -> Callable[[Column], Column]:
    """A function that gives each patient id its key under ``secret``.

    Only who knows the secret can find the key of an id.  It travels inside the
    function, so neither query plans nor event logs show it.
    """

    @F.pandas_udf("string")
    def key(ids: pd.Series) -> pd.Series:
        return ids.map(lambda value: hmac.new(secret, str(int(value)).encode(), hashlib.sha256).hexdigest())

    return key


def releasable_visits(wh: Warehouse, details: DataFrame, common: DataFrame, secret: bytes) -> DataFrame:
    """The visits of patients with common details, described without identifying the patient.

    Rows are sorted by what they show, so that their order tells nothing about
    the ids either; all columns take part, which spreads a patient with very
    many visits over several tasks.
    """
    shared = common.select(*[F.col(name).alias(f"common_{name}") for name in DETAILS])
    same = [F.col(name).eqNullSafe(F.col(f"common_{name}")) for name in DETAILS]
    patients = details.join(shared, same, "left_semi").withColumn("patient_key", keyed_by(secret)("patient_id"))
    visits = lookup_join(wh.visits, wh.departments.select("department_id", "department"), "department_id")
    visits = lookup_join(visits, wh.diagnoses.select("diagnosis_id", "diagnosis"), "diagnosis_id")
    columns = ["patient_key", *DETAILS, "visit_month", "department", "diagnosis", "visit_cost"]
    described = visits.select(
        "patient_id",
        M.first_of_month("date_of_visit").alias("visit_month"),
        "department",
        "diagnosis",
        M.visit_cost().alias("visit_cost"),
    )
    return described.join(patients, "patient_id").select(*columns).orderBy(*columns)


# Reference SQL (DuckDB) for the released visits with the patient's id in place of the key.
RELEASED_VISITS_SQL = f"""
WITH d AS (
  SELECT patient_id, gender, race, region,
         CASE WHEN age < 30 THEN '18-29' WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49'
              WHEN age < 60 THEN '50-59' ELSE '60+' END AS age_group
  FROM patients LEFT JOIN cities USING (city_id)
  WHERE patient_id IN (SELECT patient_id FROM visits)
), s AS (SELECT *, count(*) OVER (PARTITION BY gender, age_group, race, region) AS sharing FROM d)
SELECT patient_id, gender, age_group, race, region, date_trunc('month', date_of_visit)::DATE AS visit_month,
       department, diagnosis, treatment_cost::BIGINT + medication_cost::BIGINT AS visit_cost
FROM visits JOIN s USING (patient_id)
LEFT JOIN departments USING (department_id) LEFT JOIN diagnoses USING (diagnosis_id)
WHERE sharing >= {FEWEST_PATIENTS}
"""
