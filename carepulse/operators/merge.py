"""Upsert of delivered patient records into the patient table.

For each delivered key only the rows of its newest delivery count.  A single
such row replaces the stored patient (``updated``) or adds a new one
(``inserted``).  Several rows for the key in that newest delivery are a
conflict: the key is left as it was, reported, and a new key is not added.
Patients not delivered stay ``unchanged``.  Applying the same delivery again
gives the same patient values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse import model

PATIENT_COLUMNS = model.SCHEMAS[model.PATIENTS].fieldNames()
ATTRIBUTES = PATIENT_COLUMNS[1:]


def newest_deliveries(delivered: DataFrame) -> DataFrame:
    """Per delivered key: its newest delivery time, how many rows that delivery holds, and one of them.

    Two aggregations, both combined map-side: rows are first counted per key
    and delivery time, then the newest delivery is picked per key with
    ``max_by``.  No window or join is needed, so a key delivered very many
    times never lands whole in one task.
    """
    per_delivery = (
        delivered.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id", "received_at")
        .agg(F.count(F.lit(1)).alias("rows"), F.first(F.struct(*ATTRIBUTES)).alias("record"))
    )
    newest = per_delivery.groupBy("patient_id").agg(
        F.max_by(F.struct("received_at", "rows", "record"), "received_at").alias("newest")
    )
    return newest.select(
        "patient_id",
        F.col("newest.received_at").alias("received_at"),
        F.col("newest.rows").alias("rows"),
        *[F.col(f"newest.record.{c}").alias(c) for c in ATTRIBUTES],
    )


def merge_patients(existing: DataFrame, delivered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged patient table with a ``change`` column, conflicting keys left unchanged).

    ``delivered`` holds typed patient rows with their delivery's ``received_at``.
    """
    newest = newest_deliveries(delivered)
    chosen = newest.where(F.col("rows") == 1).select(
        "patient_id", *[F.col(c).alias(f"_new_{c}") for c in ATTRIBUTES], F.lit(True).alias("_delivered")
    )
    conflicts = newest.where(F.col("rows") > 1).select(
        "patient_id", F.col("rows").alias("rows_in_newest_delivery"), "received_at"
    )
    current = existing.select(*PATIENT_COLUMNS, F.lit(True).alias("_stored"))
    both = current.join(chosen, on="patient_id", how="full_outer")
    change = (
        F.when(F.col("_delivered") & F.col("_stored"), "updated")
        .when(F.col("_delivered"), "inserted")
        .otherwise("unchanged")
    )
    merged = both.select(
        "patient_id",
        *[F.when(F.col("_delivered"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in ATTRIBUTES],
        change.alias("change"),
    )
    stored = existing.select("patient_id", F.lit(True).alias("stored"))
    reported = conflicts.join(stored, on="patient_id", how="left").select(
        "patient_id", "rows_in_newest_delivery", "received_at", F.coalesce("stored", F.lit(False)).alias("stored")
    )
    return merged, reported
