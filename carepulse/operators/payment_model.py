"""Which visits are likely to stay Pending: a Spark ML pipeline trained on settled visits.

Label: ``payment_status`` Pending is 1 and Paid is 0, ignoring case and
trailing spaces; any other status is unlabelled.  Visits whose id is a
multiple of five are held out: the model never trains on them and scores all
of them.  Features are visit attributes and lookup names (never the payment
status or the id): categorical values are normalised, indexed and one-hot
encoded, numbers get a missing-value indicator, and a logistic regression
is fitted, all JVM-side and distributed.  Identical inputs get identical
scores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import measures as M
from carepulse.functions.lookup import lookup_join
from carepulse.session import dealt
from carepulse.sources.warehouse import Warehouse

HOLD_OUT_EVERY = 5

CATEGORIES = (
    "insurer",
    "service",
    "emergency",
    "referral",
    "room",
    "department",
    "visit_year",
    "visit_month",
    "score_band",
)
NUMBERS = ("treatment", "medication", "coverage", "coverage_ratio", "score", "stay", "room_charge")


def labelled(visits: DataFrame) -> DataFrame:
    status = M.normalized("payment_status")
    return visits.withColumn(
        "label", F.when(status == "pending", F.lit(1.0)).when(status == "paid", F.lit(0.0))
    )


def is_held_out(visit_id: str = "visit_id"):
    return F.pmod(F.col(visit_id), F.lit(HOLD_OUT_EVERY)) == 0


def features(wh: Warehouse) -> DataFrame:
    """Model inputs per visit: normalised categories and numbers with missing-value flags."""
    insurers = wh.insurers.select("insurance_id", F.col("insurance_provider").alias("insurer_name"))
    departments = wh.departments.select("department_id", F.col("department").alias("department_name"))
    # Training reads a task's rows again in every step, so no task may hold a whole file's.
    visits = dealt(wh.visits, "visit_id")
    v = lookup_join(lookup_join(labelled(visits), insurers, "insurance_id"), departments, "department_id")

    def category(c):
        text = F.lower(F.trim(c.cast("string")))
        return F.when(text == "", F.lit("blank")).otherwise(F.coalesce(text, F.lit("missing")))

    cost = M.visit_cost()
    cols = {
        "insurer": category(F.concat_ws("|", F.col("insurance_id").cast("string"), F.col("insurer_name"))),
        "service": category(F.col("service_type")),
        "emergency": category(F.col("emergency_visit")),
        "referral": category(F.col("referral_source")),
        "room": category(F.col("room_type")),
        "department": category(F.col("department_name")),
        "visit_year": category(F.year("date_of_visit")),
        "visit_month": category(F.month("date_of_visit")),
        "score_band": category(F.col("satisfaction_score")),
        "treatment": F.col("treatment_cost").cast("double"),
        "medication": F.col("medication_cost").cast("double"),
        "coverage": F.col("insurance_coverage").cast("double"),
        "coverage_ratio": F.when(cost > 0, F.col("insurance_coverage").cast("double") / cost),
        "score": F.col("satisfaction_score").cast("double"),
        "stay": M.stay_days().cast("double"),
        "room_charge": F.col("room_daily_charge").cast("double"),
    }
    rows = v.select("visit_id", "label", *[expr.alias(name) for name, expr in cols.items()])
    filled = {n: F.coalesce(F.col(n), F.lit(0.0)) for n in NUMBERS}
    flags = {f"{n}_missing": F.col(n).isNull().cast("double") for n in NUMBERS}
    return rows.withColumns(flags).withColumns(filled)


def pipeline() -> Pipeline:
    indexed = [f"{c}_ix" for c in CATEGORIES]
    encoded = [f"{c}_vec" for c in CATEGORIES]
    numbers = [*NUMBERS, *[f"{n}_missing" for n in NUMBERS]]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=list(CATEGORIES), outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=[*encoded, *numbers], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001, standardization=True),
        ]
    )


@dataclass
class PendingModel:
    model: PipelineModel
    scores: DataFrame
    held_out_auc: float


def fit_and_score(wh: Warehouse) -> PendingModel:
    """Fits on labelled visits outside the hold-out and scores every held-out visit."""
    rows = features(wh)
    train = rows.where(F.col("label").isNotNull() & ~is_held_out()).persist()
    try:
        model = pipeline().fit(train)
    finally:
        train.unpersist()
    held = model.transform(rows.where(is_held_out()))
    scores = held.select("visit_id", vector_to_array("probability")[1].alias("pending_probability"), "label")
    auc = BinaryClassificationEvaluator(rawPredictionCol="pending_probability", labelCol="label").evaluate(
        scores.where(F.col("label").isNotNull())
    )
    return PendingModel(model, scores.select("visit_id", "pending_probability"), auc)
