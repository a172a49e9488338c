"""Visits made fit for analysis: documented labels, possible scores, and each visit once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse import model
from carepulse.session import dealt

# The documented spelling of each label.
LABELS = {
    "service_type": ("Outpatient", "Inpatient", "Emergency"),
    "emergency_visit": ("Yes", "No"),
    "payment_status": ("Paid", "Pending"),
}
SCORES = (1, 10)


def documented_label(column: str) -> Column:
    """The documented spelling of a label that equals it but for case and outer spaces; NULL for any other value."""
    value = F.lower(F.trim(column))
    return F.coalesce(*[F.when(value == label.lower(), label) for label in LABELS[column]])


def clean_visits(visits: DataFrame) -> DataFrame:
    """One row per different visit, under the smallest of its ids, with the number of ``copies``.

    Grouping by all values treats NULLs as equal.  Few visits have copies, so
    they are dealt out first and grouped where they arrive: grouping them as
    they are read would hold whole files in memory.  Cleaned visits may be
    cleaned again: nothing changes but ``copies``, which then count the rows
    given.
    """
    fields = model.SCHEMAS[model.VISITS].fieldNames()
    key, values = fields[0], fields[1:]
    tidy = {name: documented_label(name) for name in LABELS}
    tidy["satisfaction_score"] = F.when(F.col("satisfaction_score").between(*SCORES), F.col("satisfaction_score"))
    rows = visits.select(key, *values).withColumns(tidy)
    return dealt(rows, *values).groupBy(*values).agg(F.min(key).alias(key), F.count(F.lit(1)).alias("copies")).select(*fields, "copies")


def _label_sql(column: str) -> str:
    cases = " ".join(f"WHEN '{label.lower()}' THEN '{label}'" for label in LABELS[column])
    return f"CASE lower(trim({column})) {cases} END AS {column}"


# Reference SQL (DuckDB).
CLEAN_VISITS_SQL = f"""
WITH c AS (
  SELECT * REPLACE ({", ".join(_label_sql(column) for column in LABELS)},
    CASE WHEN satisfaction_score BETWEEN 1 AND 10 THEN satisfaction_score END AS satisfaction_score)
  FROM visits
)
SELECT min(visit_id) AS visit_id, {", ".join(model.SCHEMAS[model.VISITS].fieldNames()[1:])}, count(*) AS copies
FROM c GROUP BY ALL
"""
