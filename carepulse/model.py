"""The hospital-visit star: table names, declared schemas, text widths and keys.

One fact table (``visits``) and seven lookup tables.  Cities are reached only
through patients.  Only the first column of each table is declared NOT NULL;
no foreign key is enforced, so every analysis treats lookups as left joins.
"""

from __future__ import annotations

from pyspark.sql import types as T

VISITS = "visits"
PATIENTS = "patients"
PROVIDERS = "providers"
DEPARTMENTS = "departments"
DIAGNOSES = "diagnoses"
PROCEDURES = "procedures"
INSURERS = "insurers"
CITIES = "cities"

# Fact first, then the lookups in the order the load reports them.
TABLES = (VISITS, PATIENTS, PROVIDERS, DEPARTMENTS, DIAGNOSES, PROCEDURES, INSURERS, CITIES)
LOOKUPS = TABLES[1:]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    """Declared schema: the first column is the key and the only NOT NULL one."""
    return T.StructType(
        [T.StructField(name, dtype, nullable=(i > 0)) for i, (name, dtype) in enumerate(fields)]
    )


LONG, INT, SHORT, DATE, STRING = T.LongType(), T.IntegerType(), T.ShortType(), T.DateType(), T.StringType()
COVERAGE = T.DecimalType(10, 2)

SCHEMAS: dict[str, T.StructType] = {
    VISITS: _schema(
        ("visit_id", LONG),
        ("date_of_visit", DATE),
        ("patient_id", LONG),
        ("provider_id", LONG),
        ("department_id", LONG),
        ("diagnosis_id", LONG),
        ("procedure_id", LONG),
        ("insurance_id", LONG),
        ("service_type", STRING),
        ("treatment_cost", INT),
        ("medication_cost", INT),
        ("follow_up_date", DATE),
        ("satisfaction_score", SHORT),
        ("referral_source", STRING),
        ("emergency_visit", STRING),
        ("payment_status", STRING),
        ("admitted_date", DATE),
        ("discharge_date", DATE),
        ("room_type", STRING),
        ("insurance_coverage", COVERAGE),
        ("room_daily_charge", INT),
    ),
    PATIENTS: _schema(
        ("patient_id", LONG),
        ("patient_name", STRING),
        ("gender", STRING),
        ("age", INT),
        ("city_id", LONG),
        ("race", STRING),
    ),
    PROVIDERS: _schema(
        ("provider_id", LONG),
        ("provider_name", STRING),
        ("gender", STRING),
        ("nationality", STRING),
        ("age", INT),
        ("image_url", STRING),
    ),
    DEPARTMENTS: _schema(("department_id", LONG), ("department", STRING)),
    DIAGNOSES: _schema(("diagnosis_id", LONG), ("diagnosis", STRING)),
    PROCEDURES: _schema(("procedure_id", LONG), ("procedure_name", STRING)),
    INSURERS: _schema(("insurance_id", LONG), ("insurance_provider", STRING)),
    CITIES: _schema(("city_id", LONG), ("city", STRING), ("region", STRING)),
}

KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Maximum text lengths of the typed tables, in characters.
WIDTHS: dict[str, dict[str, int]] = {
    VISITS: {
        "service_type": 20,
        "referral_source": 30,
        "emergency_visit": 3,
        "payment_status": 20,
        "room_type": 30,
    },
    PATIENTS: {"patient_name": 100, "gender": 10, "race": 50},
    PROVIDERS: {"provider_name": 100, "gender": 10, "nationality": 50, "image_url": 255},
    DEPARTMENTS: {"department": 50},
    DIAGNOSES: {"diagnosis": 50},
    PROCEDURES: {"procedure_name": 50},
    INSURERS: {"insurance_provider": 50},
    CITIES: {"city": 50, "region": 50},
}

# Names the load-check report gives the tables.
LOAD_CHECK_LABELS = {
    PATIENTS: "dim_patients",
    PROVIDERS: "dim_providers",
    CITIES: "dim_cities",
    VISITS: "fact_visits",
}

# Delivered CSV files: the folder that names the target table, and the field
# order inside each file.  Visit files carry discharge before admission.
EXTRACT_FOLDERS: dict[str, str] = {
    "visits": VISITS,
    "patients": PATIENTS,
    "providers": PROVIDERS,
    "cities": CITIES,
    "departments": DEPARTMENTS,
    "diagnoses": DIAGNOSES,
    "procedures": PROCEDURES,
    "insurance": INSURERS,
}

FILE_COLUMNS: dict[str, tuple[str, ...]] = {
    VISITS: (
        "date_of_visit",
        "patient_id",
        "provider_id",
        "department_id",
        "diagnosis_id",
        "procedure_id",
        "insurance_id",
        "service_type",
        "treatment_cost",
        "medication_cost",
        "follow_up_date",
        "satisfaction_score",
        "referral_source",
        "emergency_visit",
        "payment_status",
        "discharge_date",
        "admitted_date",
        "room_type",
        "insurance_coverage",
        "room_daily_charge",
    ),
    **{name: tuple(f.name for f in SCHEMAS[name].fields) for name in LOOKUPS},
}

EXPECTED_FIELDS: dict[str, int] = {
    folder: len(FILE_COLUMNS[table]) for folder, table in EXTRACT_FOLDERS.items()
}

EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", STRING, False),
        T.StructField("line_no", LONG, False),
        T.StructField("line", STRING, False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
)
