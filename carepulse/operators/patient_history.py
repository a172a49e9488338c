"""Every version of each patient record, and the version that held on the day of a visit.

A patient's first version is the stored record; deliveries follow in the order
of arrival, and one that changes a value starts a new version.  Deliveries can
be applied to an existing history, and applying one again changes nothing.
They must be applied in order of arrival, because a delivery that changes
nothing leaves no trace in the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.lookup import lookup_join
from carepulse.operators import loading
from carepulse.operators.merge import ATTRIBUTES

HISTORY_COLUMNS = ["patient_id", "version", *ATTRIBUTES, "valid_from", "valid_to", "is_current"]


def stored_records(patients: DataFrame) -> DataFrame:
    """Stored patients as records that have always been valid."""
    return patients.select("patient_id", *ATTRIBUTES, F.lit(None).cast("timestamp").alias("valid_from"))


def single_records(delivered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records delivered once at their time, keys ignored because that time has several rows for them).

    Rows are combined per patient and time before anything is compared, so a
    key repeated very often is no burden.
    """
    per_time = (
        delivered.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id", "received_at")
        .agg(F.count(F.lit(1)).alias("rows"), F.first(F.struct(*ATTRIBUTES)).alias("record"))
    )
    single = per_time.where("rows = 1").select("patient_id", "record.*", F.col("received_at").alias("valid_from"))
    return single, per_time.where("rows > 1").select("patient_id", "received_at", "rows")


def with_deliveries(records: DataFrame, delivered: DataFrame) -> DataFrame:
    """The history after applying ``delivered`` records to ``records``.

    ``records`` are stored patients or an earlier history; both sides have
    patient_id, the attributes and valid_from.  A patient has one row per
    delivery at most, so the window over a patient stays small.
    """
    columns = ["patient_id", *ATTRIBUTES, "valid_from"]
    rows = records.select(*columns, F.lit(0).alias("delivered")).unionByName(
        delivered.select(*columns, F.lit(1).alias("delivered"))
    )
    in_time = Window.partitionBy("patient_id").orderBy(F.col("valid_from").asc_nulls_first(), "delivered")
    values = F.struct(*ATTRIBUTES)
    changes = rows.withColumn("before", F.lag(values).over(in_time)).where(
        F.col("before").isNull() | ~F.col("before").eqNullSafe(values)
    )
    following = F.lead("valid_from").over(in_time)
    return changes.select(
        "patient_id", F.row_number().over(in_time).alias("version"), *ATTRIBUTES, "valid_from",
        following.alias("valid_to"), following.isNull().alias("is_current"),
    )


def _utc_date(instant: str):
    return F.to_date(F.to_utc_timestamp(instant, F.current_timezone()))


def visits_as_recorded(visits: DataFrame, history: DataFrame, cities: DataFrame) -> DataFrame:
    """Each visit with the patient details that were valid on its day.

    The versions of a patient travel as one short array, so visits meet them
    through a join on the patient alone, and the last one that had begun by
    the day of the visit is picked within the row.
    """
    details = ["version", "gender", "age", "race", "city_id"]
    begun = F.struct(F.coalesce(_utc_date("valid_from"), F.lit("0001-01-01").cast("date")).alias("day"), *details)
    versions = history.groupBy("patient_id").agg(F.sort_array(F.collect_list(begun)).alias("versions"))
    joined = lookup_join(visits.select("visit_id", "patient_id", "date_of_visit"), versions, "patient_id")
    valid = F.filter("versions", lambda v: v["day"] <= F.col("date_of_visit"))
    found = joined.select("visit_id", "patient_id", "date_of_visit", F.try_element_at(valid, F.lit(-1)).alias("valid"))
    rows = found.select("visit_id", "patient_id", "date_of_visit", *[F.col(f"valid.{c}").alias(c) for c in details])
    return lookup_join(rows, cities.select("city_id", "region"), "city_id").select(
        "visit_id", "patient_id", "date_of_visit", *details, "region"
    )


# Reference SQL (DuckDB).
PATIENT_HISTORY_SQL = f"""
WITH d AS (
  SELECT l.*, e.received_at FROM ({loading.LOAD_PATIENTS_SQL}) l
  JOIN extract_lines e ON e.file_name = l.file_name AND e.line_no = l.line_no
  WHERE l.patient_id IS NOT NULL
), r AS (
  SELECT patient_id, {", ".join(ATTRIBUTES)}, NULL::TIMESTAMPTZ AS valid_from FROM patients
  UNION ALL
  SELECT patient_id, {", ".join(ATTRIBUTES)}, received_at FROM d
  QUALIFY count(*) OVER (PARTITION BY patient_id, received_at) = 1
), c AS (
  SELECT * FROM r WINDOW w AS (PARTITION BY patient_id ORDER BY valid_from NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR {" OR ".join(f"{a} IS DISTINCT FROM lag({a}) OVER w" for a in ATTRIBUTES)}
)
SELECT patient_id, (row_number() OVER w)::INTEGER AS version, {", ".join(ATTRIBUTES)}, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM c WINDOW w AS (PARTITION BY patient_id ORDER BY valid_from NULLS FIRST)
"""

VISITS_AS_RECORDED_SQL = f"""
WITH h AS ({PATIENT_HISTORY_SQL})
SELECT v.visit_id, v.patient_id, v.date_of_visit, h.version, h.gender, h.age, h.race, h.city_id, c.region
FROM visits v
LEFT JOIN h ON h.patient_id = v.patient_id
  AND (h.valid_from IS NULL OR (h.valid_from AT TIME ZONE 'UTC')::DATE <= v.date_of_visit)
LEFT JOIN cities c ON c.city_id = h.city_id
WHERE v.date_of_visit IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY v.visit_id ORDER BY h.version DESC NULLS LAST) = 1
UNION ALL
SELECT visit_id, patient_id, date_of_visit, NULL, NULL, NULL, NULL, NULL, NULL FROM visits WHERE date_of_visit IS NULL
"""
