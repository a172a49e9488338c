"""Which discharged patients are likely to come back soon: a Spark ML model of past discharges.

A discharge is a visit with a patient, a date and a discharge date.  The
patient returns if another visit follows within ``RETURN_DAYS`` days of the
discharge, later than the discharged visit itself.  The model knows the visit,
the patient's record and the patient's visits up to the day of discharge,
never later ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import measures as M
from carepulse.functions.lookup import lookup_join
from carepulse.sources.warehouse import Warehouse

RETURN_DAYS = 30
# Earlier visits are counted over each of these numbers of days up to the discharge.
LOOK_BACK = (30, 90, 365)

CATEGORIES = ("service", "room", "department", "diagnosis", "gender")
NUMBERS = (*[f"visits_{days}" for days in LOOK_BACK], "visits_before", "days_known", "stay", "cost", "age")


def patient_days(visits: DataFrame) -> DataFrame:
    """Per patient and day of a visit or discharge: visits up to that day, and the last one soon after it.

    Visits of one day are combined first, so a patient has at most one row a day.
    """
    visited = visits.select("patient_id", F.col("date_of_visit").alias("day"), F.lit(1).alias("visits"))
    left = visits.select("patient_id", F.col("discharge_date").alias("day"), F.lit(0).alias("visits"))
    days = (
        visited.unionByName(left)
        .where("patient_id IS NOT NULL AND day IS NOT NULL")
        .groupBy("patient_id", "day")
        .agg(F.sum("visits").alias("visits"))
    )
    by_day = Window.partitionBy("patient_id").orderBy(F.unix_date("day"))
    so_far = by_day.rangeBetween(Window.unboundedPreceding, 0)
    visit_day = F.when(F.col("visits") > 0, F.col("day"))
    return days.select(
        "patient_id",
        F.col("day").alias("discharge_date"),
        *[F.sum("visits").over(by_day.rangeBetween(1 - n, 0)).alias(f"visits_{n}") for n in LOOK_BACK],
        F.sum("visits").over(so_far).alias("visits_before"),
        F.datediff("day", F.min(visit_day).over(so_far)).alias("days_known"),
        F.max(visit_day).over(by_day.rangeBetween(1, RETURN_DAYS)).alias("last_return"),
    )


def discharges(wh: Warehouse, visits: DataFrame) -> DataFrame:
    """Every discharge among ``visits`` with its model inputs and whether the patient ``returned``."""
    rows = visits.where("patient_id IS NOT NULL AND date_of_visit IS NOT NULL AND discharge_date IS NOT NULL")
    rows = rows.join(patient_days(visits), ["patient_id", "discharge_date"])
    rows = lookup_join(rows, wh.patients.select("patient_id", "gender", "age"), "patient_id")
    rows = lookup_join(rows, wh.departments.select("department_id", "department"), "department_id")
    rows = lookup_join(rows, wh.diagnoses.select("diagnosis_id", "diagnosis"), "diagnosis_id")
    rows = rows.withColumns(
        {"service": F.col("service_type"), "room": F.col("room_type"), "stay": M.stay_days(), "cost": M.visit_cost()}
    )

    def amount(name: str):
        return F.log1p(F.greatest(F.coalesce(F.col(name), F.lit(0)), F.lit(0)).cast("double")).alias(name)

    return rows.select(
        "visit_id",
        "discharge_date",
        F.coalesce(F.col("last_return") > F.col("date_of_visit"), F.lit(False)).alias("returned"),
        *[F.coalesce(F.nullif(M.normalized(F.trim(name)), F.lit("")), F.lit("unknown")).alias(name) for name in CATEGORIES],
        *[amount(name) for name in NUMBERS],
    )


def past_discharges(wh: Warehouse, before: dt.date) -> DataFrame:
    """Discharges whose return would have been seen ``before`` that day, to learn from.

    Visits dated or discharged on that day or later are left out altogether.
    """
    past = [F.coalesce(F.col(name) < before, F.lit(True)) for name in ("date_of_visit", "discharge_date")]
    return discharges(wh, wh.visits.where(past[0] & past[1])).where(F.date_add("discharge_date", RETURN_DAYS) < before)


def fit(known: DataFrame) -> PipelineModel:
    """Learns from discharges with a known outcome; reads them several times, so they should be written first."""
    inputs = RFormula(formula=f"label ~ {' + '.join((*CATEGORIES, *NUMBERS))}", handleInvalid="keep")
    labelled = known.withColumn("label", F.col("returned").cast("double"))
    return Pipeline(stages=[inputs, LogisticRegression(maxIter=50, regParam=0.01)]).fit(labelled)


def score(wh: Warehouse, model: PipelineModel, since: dt.date, until: dt.date) -> DataFrame:
    """Each discharge ``since`` that day with the probability of a return and whether one came.

    ``until`` is the last day on record; returns that could come later are unknown.
    """
    scored = model.transform(discharges(wh, wh.visits).where(F.col("discharge_date") >= since))
    seen = F.date_add("discharge_date", RETURN_DAYS) <= until
    return scored.select(
        "visit_id",
        "discharge_date",
        F.when(seen, F.col("returned")).alias("returned"),
        vector_to_array("probability")[1].alias("return_probability"),
    )


def ranking_quality(scores: DataFrame) -> float:
    """Area under the ROC curve over the discharges whose outcome is known."""
    known = scores.where("returned IS NOT NULL").withColumn("label", F.col("returned").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="return_probability").evaluate(known)
