"""Table inventory, column profiles, load counts, referential integrity and value domains.

These replace catalog lookups and constraint checks with jobs that measure
the data: one scan per table, aggregates only, no row reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse import model
from carepulse.sources.warehouse import Warehouse


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def table_inventory(wh: Warehouse) -> DataFrame:
    """One row per typed table with its row count."""
    return _union(
        [
            wh.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit("BASE TABLE").alias("table_type"), "row_count"
            )
            for name in model.TABLES
        ]
    )


def load_row_counts(wh: Warehouse) -> DataFrame:
    """Quick load check: rows of the patient, provider, city and visit tables."""
    return _union(
        [
            wh.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(label).alias("tbl"), "rows")
            for name, label in model.LOAD_CHECK_LABELS.items()
        ]
    )


def profile_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Declared type and nullability of each column, with its NULL count, from one scan."""
    counts = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f.name) for f in schema.fields])
    rows = [
        F.struct(
            F.lit(i).alias("ordinal_position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit("YES" if f.nullable else "NO").alias("is_nullable"),
            F.col(f.name).alias("null_count"),
        )
        for i, f in enumerate(schema.fields, start=1)
    ]
    return counts.select(F.inline(F.array(*rows)))


def profile_visit_columns(wh: Warehouse) -> DataFrame:
    return profile_columns(wh.visits, model.SCHEMAS[model.VISITS])


def profile_patient_columns(wh: Warehouse) -> DataFrame:
    return profile_columns(wh.patients, model.SCHEMAS[model.PATIENTS])


# References of the star: referring table, column, and the lookup it points to.
REFERENCES = (
    (model.VISITS, "patient_id", model.PATIENTS),
    (model.VISITS, "provider_id", model.PROVIDERS),
    (model.VISITS, "department_id", model.DEPARTMENTS),
    (model.VISITS, "diagnosis_id", model.DIAGNOSES),
    (model.VISITS, "procedure_id", model.PROCEDURES),
    (model.VISITS, "insurance_id", model.INSURERS),
    (model.PATIENTS, "city_id", model.CITIES),
)


def reference_counts(referring: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per (column_name, value) for several key columns of one table, from one scan.

    Each row is unpivoted into one (column, value) pair per key column and
    counted map-side, so only one row per distinct value and column is shuffled.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("ref")) for c in columns])
    return (
        referring.select(F.inline(pairs))
        .groupBy("column_name", "ref")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _checked_references(wh: Warehouse) -> DataFrame:
    """Rows per referenced value of every reference, flagged ``hit`` when the target has the key."""
    counts = []
    for table in dict.fromkeys(t for t, _, _ in REFERENCES):
        columns = [c for t, c, _ in REFERENCES if t == table]
        counts.append(reference_counts(wh.table(table), columns).withColumn("table_name", F.lit(table)))
    keys = [
        wh.table(target)
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(model.KEYS[target]).alias("ref"))
        .where(F.col("ref").isNotNull())
        for table, column, target in REFERENCES
    ]
    known = _union(keys).distinct().withColumn("hit", F.lit(True))
    return _union(counts).join(known, on=["table_name", "column_name", "ref"], how="left")


def orphan_reference_values(wh: Warehouse) -> DataFrame:
    """Every dangling reference value with the number of referring rows, most frequent first."""
    dangling = _checked_references(wh).where(F.col("ref").isNotNull() & F.col("hit").isNull())
    return dangling.select(
        "table_name", "column_name", F.col("ref").alias("value"), F.col("n").alias("rows")
    ).orderBy(F.col("rows").desc(), "table_name", "column_name", "value")


def orphan_references(wh: Warehouse) -> DataFrame:
    """NULL rows, dangling rows and distinct dangling values of every reference of the star.

    Every reference has its row, also where the referring table is empty.
    """
    checked = _checked_references(wh)
    dangling = F.col("ref").isNotNull() & F.col("hit").isNull()
    found = checked.groupBy("table_name", "column_name").agg(
        F.sum(F.when(F.col("ref").isNull(), F.col("n"))).alias("null_rows"),
        F.sum(F.when(dangling, F.col("n"))).alias("orphan_rows"),
        F.count_if(dangling).alias("orphan_values"),
    )
    names = [(table, column) for table, column, _ in REFERENCES]
    references = wh.visits.sparkSession.createDataFrame(names, "table_name string, column_name string")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("null_rows", "orphan_rows", "orphan_values")]
    return references.join(found, ["table_name", "column_name"], "left").select("table_name", "column_name", *counts)


# Documented value domains of the visit fact.
SERVICE_TYPES = ("Outpatient", "Inpatient", "Emergency")
EMERGENCY_FLAGS = ("Yes", "No")
PAYMENT_STATUSES = ("Paid", "Pending")
SCORE_RANGE = (1, 10)


def check_visit_domains(wh: Warehouse) -> DataFrame:
    """Every out-of-domain visit value (compared exactly as stored) with its row count.

    Each column is checked by its own branch that reads only that column and
    filters before aggregating, so only the rare out-of-domain rows are
    counted; the branches read disjoint columns, so together they read each
    column once.
    """
    low, high = SCORE_RANGE
    checks = [
        ("service_type", F.col("service_type"), ~F.col("service_type").isin(*SERVICE_TYPES)),
        ("emergency_visit", F.col("emergency_visit"), ~F.col("emergency_visit").isin(*EMERGENCY_FLAGS)),
        ("payment_status", F.col("payment_status"), ~F.col("payment_status").isin(*PAYMENT_STATUSES)),
        ("satisfaction_score", F.col("satisfaction_score").cast("string"), ~F.col("satisfaction_score").between(low, high)),
    ]
    return _union(
        [
            wh.visits.where(bad)
            .groupBy(F.lit(name).alias("column_name"), value.alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            for name, value, bad in checks
        ]
    )


# Reference SQL (DuckDB) stating what each profile returns.
TABLE_INVENTORY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'BASE TABLE' AS table_type, count(*)::BIGINT AS row_count FROM {t}"
    for t in model.TABLES
)

LOAD_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS tbl, count(*)::BIGINT AS rows FROM {t}" for t, label in model.LOAD_CHECK_LABELS.items()
)


def _profile_sql(table: str) -> str:
    schema = model.SCHEMAS[table]
    return " UNION ALL ".join(
        f"SELECT {i}::INTEGER AS ordinal_position, '{f.name}' AS column_name, "
        f"'{f.dataType.simpleString()}' AS data_type, '{'YES' if f.nullable else 'NO'}' AS is_nullable, "
        f"count(*) FILTER (WHERE {f.name} IS NULL)::BIGINT AS null_count FROM {table}"
        for i, f in enumerate(schema.fields, start=1)
    )


PROFILE_VISIT_COLUMNS_SQL = _profile_sql(model.VISITS)
PROFILE_PATIENT_COLUMNS_SQL = _profile_sql(model.PATIENTS)

ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
       count(*) FILTER (WHERE r.{c} IS NULL)::BIGINT AS null_rows,
       count(*) FILTER (WHERE r.{c} IS NOT NULL AND r.{c} NOT IN (SELECT {model.KEYS[x]} FROM {x}
                        WHERE {model.KEYS[x]} IS NOT NULL))::BIGINT AS orphan_rows,
       count(DISTINCT r.{c}) FILTER (WHERE r.{c} NOT IN (SELECT {model.KEYS[x]} FROM {x}
                        WHERE {model.KEYS[x]} IS NOT NULL))::BIGINT AS orphan_values
FROM {t} r"""
    for t, c, x in REFERENCES
)

ORPHAN_REFERENCE_VALUES_SQL = (
    "SELECT * FROM ("
    + " UNION ALL ".join(
        f"""SELECT '{t}' AS table_name, '{c}' AS column_name, r.{c}::BIGINT AS value, count(*)::BIGINT AS rows
FROM {t} r WHERE r.{c} IS NOT NULL AND r.{c} NOT IN (SELECT {model.KEYS[x]} FROM {x} WHERE {model.KEYS[x]} IS NOT NULL)
GROUP BY r.{c}"""
        for t, c, x in REFERENCES
    )
    + ") ORDER BY rows DESC, table_name, column_name, value"
)

CHECK_VISIT_DOMAINS_SQL = """
SELECT 'service_type' AS column_name, service_type AS value, count(*)::BIGINT AS rows FROM visits
WHERE service_type NOT IN ('Outpatient', 'Inpatient', 'Emergency') GROUP BY service_type
UNION ALL
SELECT 'emergency_visit', emergency_visit, count(*)::BIGINT FROM visits
WHERE emergency_visit NOT IN ('Yes', 'No') GROUP BY emergency_visit
UNION ALL
SELECT 'payment_status', payment_status, count(*)::BIGINT FROM visits
WHERE payment_status NOT IN ('Paid', 'Pending') GROUP BY payment_status
UNION ALL
SELECT 'satisfaction_score', satisfaction_score::VARCHAR, count(*)::BIGINT FROM visits
WHERE satisfaction_score NOT BETWEEN 1 AND 10 GROUP BY satisfaction_score
"""
