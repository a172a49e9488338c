"""Typing delivered lines into table rows, and the checks that gate publishing.

A well-formed data line has exactly the field count of its table.  Fields
bind by position (visit files carry discharge before admission), blanks become
NULL, numbers and dates are parsed tolerantly (see ``functions.parsing``), and
other text is kept exactly as written, over-long values included, so that the
width check can report them.  Repeated lines and repeated keys stay separate
rows here; ``check_primary_keys`` and the warehouse build deal with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse import model
from carepulse.functions import parsing
from carepulse.operators.ids import with_dense_ids
from carepulse.sources.extracts import in_folder, split_lines

FOLDER_OF = {table: folder for folder, table in model.EXTRACT_FOLDERS.items()}


def typed_columns(table: str) -> list:
    """Typed output columns of ``table`` parsed from the ``fields`` array, in declared order."""
    return [
        _typed(table, f.name).alias(f.name) for f in model.SCHEMAS[table].fields if f.name in model.FILE_COLUMNS[table]
    ]


def typed_lines(split: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed data lines of ``table`` typed into its columns, one row per line."""
    expected = len(model.FILE_COLUMNS[table])
    folder = FOLDER_OF[table]
    rows = split.where(in_folder(folder) & (F.col("target_table") == folder) & (F.col("field_count") == expected))
    return rows.select("file_name", "line_no", *keep, *typed_columns(table))


def load_table(lines: DataFrame, table: str) -> DataFrame:
    """Typed rows of one lookup table from delivered lines."""
    return typed_lines(split_lines(lines), table)


def load_visits(lines: DataFrame) -> DataFrame:
    """Typed visit rows from delivered lines, numbered 1..N by a dense surrogate visit_id."""
    typed = typed_lines(split_lines(lines), model.VISITS)
    numbered = with_dense_ids(typed, "visit_id")
    return numbered.select("file_name", "line_no", *model.SCHEMAS[model.VISITS].fieldNames())


def column_rules(table: str) -> list[tuple[str, str, object]]:
    """(column, rule, condition) checks of one typed table: NULL keys of lookups, over-width text."""
    rules = []
    if table != model.VISITS:
        key = model.KEYS[table]
        rules.append((key, "null_key", _typed(table, key).isNull()))
    for column, width in model.WIDTHS[table].items():
        rules.append((column, "over_width", F.coalesce(F.length(_typed(table, column)) > width, F.lit(False))))
    return rules


def _typed(table: str, column: str):
    """The typed value of one column of ``table`` from the ``fields`` array.

    ``get`` yields NULL past the end of a short line, so the value is safe to
    compute before any field-count condition is applied.
    """
    position = model.FILE_COLUMNS[table].index(column)
    dtype = model.SCHEMAS[table][column].dataType
    raw = F.get(F.col("fields"), position)
    return parsing.room_type(raw) if column == "room_type" else parsing.typed(raw, dtype)


def check_columns(lines: DataFrame) -> DataFrame:
    """Faults that would fail a typed insert: NULL keys and text longer than its column.

    One pass over the delivered lines: every well-formed line is checked
    against its own table's rules, and all counts come from one aggregation.
    """
    split = split_lines(lines)
    counts, entries = [], []
    for table in model.TABLES:
        folder = FOLDER_OF[table]
        belongs = (F.col("target_table") == folder) & (F.col("field_count") == len(model.FILE_COLUMNS[table]))
        for column, rule, condition in column_rules(table):
            name = f"c{len(counts)}"
            counts.append(F.count_if(belongs & condition).alias(name))
            entries.append(
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.lit(rule).alias("rule"),
                    F.col(name).alias("violations"),
                )
            )
    totals = split.agg(*counts)
    return totals.select(F.inline(F.array(*entries))).where(F.col("violations") > 0)


def check_primary_keys(lines: DataFrame) -> DataFrame:
    """Key values that would break a lookup table's primary key, all files of a table together.

    Only the key (the first field) matters here, so every lookup table's lines
    are typed and counted in one pass over the delivered lines, combining
    counts map-side before one shuffle.
    """
    split = split_lines(lines)
    tables = F.create_map(*[x for t in model.LOOKUPS for x in (F.lit(FOLDER_OF[t]), F.lit(t))])
    field_counts = F.create_map(
        *[x for t in model.LOOKUPS for x in (F.lit(FOLDER_OF[t]), F.lit(len(model.FILE_COLUMNS[t])))]
    )
    rows = split.where(F.col("field_count") == F.element_at(field_counts, F.col("target_table")))
    keyed = rows.select(
        F.element_at(tables, F.col("target_table")).alias("table_name"),
        parsing.integer(F.get(F.col("fields"), 0), model.LONG).alias("key_value"),
    )
    return (
        keyed.where(F.col("key_value").isNotNull())
        .groupBy("table_name", "key_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def with_quarantine_reason(rows: DataFrame, table: str) -> DataFrame:
    """Adds ``reason``: NULL for a publishable row, else why the row is held back.

    A lookup row is held back when its key is NULL or occurs more than once
    (every copy); any row is held back when a text value exceeds its width.
    Rows with a NULL key never enter the duplicate search, so no task ever
    receives all of them; the per-key counts are aggregated map-side first.
    """
    over_width = F.lit(False)
    for column, width in model.WIDTHS[table].items():
        over_width = over_width | F.coalesce(F.length(column) > width, F.lit(False))
    if table == model.VISITS:
        return rows.withColumn("reason", F.when(over_width, "over_width"))
    key = model.KEYS[table]
    repeated = (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select(key, F.lit(True).alias("_repeated"))
    )
    keyed = rows.where(F.col(key).isNotNull()).join(repeated, on=key, how="left")
    keyed = keyed.withColumn(
        "reason", F.when(F.col("_repeated"), "duplicate_key").when(over_width, "over_width")
    ).drop("_repeated")
    unkeyed = rows.where(F.col(key).isNull()).withColumn("reason", F.lit("null_key"))
    return keyed.unionByName(unkeyed).select(*rows.columns, "reason")


# Reference SQL (DuckDB) for typing delivered lines: one statement per table.
def delivered_fields_sql(folder: str, n: int) -> str:
    return f"""
WITH s AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f
  FROM extract_lines WHERE line_no > 1 AND split_part(file_name, '/', 1) = '{folder}'
) SELECT * FROM s WHERE len(f) = {n}"""


def _int_sql(expr: str, dtype: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+') THEN TRY_CAST(trim({expr}) AS {dtype}) END"


def _text_sql(expr: str) -> str:
    return f"NULLIF({expr}, '')"


def typed_table_sql(table: str) -> str:
    folder = FOLDER_OF[table]
    schema = model.SCHEMAS[table]
    cols = []
    for i, field in enumerate(schema.fields, start=1):
        expr = f"f[{i}]"
        if field.dataType == model.LONG:
            cols.append(f"{_int_sql(expr, 'BIGINT')} AS {field.name}")
        elif field.dataType == model.INT:
            cols.append(f"{_int_sql(expr, 'INTEGER')} AS {field.name}")
        else:
            cols.append(f"{_text_sql(expr)} AS {field.name}")
    return f"SELECT file_name, line_no, {', '.join(cols)} FROM ({delivered_fields_sql(folder, len(schema.fields))})"


LOAD_PATIENTS_SQL = typed_table_sql(model.PATIENTS)
LOAD_PROVIDERS_SQL = typed_table_sql(model.PROVIDERS)
LOAD_CITIES_SQL = typed_table_sql(model.CITIES)
LOAD_DEPARTMENTS_SQL = typed_table_sql(model.DEPARTMENTS)
LOAD_DIAGNOSES_SQL = typed_table_sql(model.DIAGNOSES)
LOAD_PROCEDURES_SQL = typed_table_sql(model.PROCEDURES)
LOAD_INSURERS_SQL = typed_table_sql(model.INSURERS)


def _check_columns_sql() -> str:
    parts = []
    for table in model.LOOKUPS:
        key = model.KEYS[table]
        source = f"({typed_table_sql(table)})"
        parts.append(
            f"SELECT '{table}' AS table_name, '{key}' AS column_name, 'null_key' AS rule, "
            f"count(*)::BIGINT AS violations FROM {source} WHERE {key} IS NULL HAVING count(*) > 0"
        )
        for column, width in model.WIDTHS[table].items():
            parts.append(
                f"SELECT '{table}', '{column}', 'over_width', count(*)::BIGINT FROM {source} "
                f"WHERE length({column}) > {width} HAVING count(*) > 0"
            )
    visit_fields = f"({delivered_fields_sql('visits', 20)})"
    position = {name: i for i, name in enumerate(model.FILE_COLUMNS[model.VISITS], start=1)}
    for column, width in model.WIDTHS[model.VISITS].items():
        value = f"f[{position[column]}]"
        if column == "room_type":
            value = f"CASE WHEN lower(trim({value})) = 'n/a' THEN NULL ELSE {value} END"
        parts.append(
            f"SELECT 'visits', '{column}', 'over_width', count(*)::BIGINT FROM {visit_fields} "
            f"WHERE length({value}) > {width} HAVING count(*) > 0"
        )
    return "\nUNION ALL\n".join(parts)


CHECK_COLUMNS_SQL = _check_columns_sql()

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {model.KEYS[t]} AS key_value, count(*)::BIGINT AS occurrences "
    f"FROM ({typed_table_sql(t)}) WHERE {model.KEYS[t]} IS NOT NULL GROUP BY {model.KEYS[t]} HAVING count(*) > 1"
    for t in model.LOOKUPS
)


def _typed_visit_sql() -> str:
    position = {name: i for i, name in enumerate(model.FILE_COLUMNS[model.VISITS], start=1)}
    cols = []
    for field in model.SCHEMAS[model.VISITS].fields[1:]:
        x = f"f[{position[field.name]}]"
        if field.dataType == model.LONG:
            expr = _int_sql(x, "BIGINT")
        elif field.dataType == model.INT:
            expr = _int_sql(x, "INTEGER")
        elif field.dataType == model.SHORT:
            expr = f"CASE WHEN ({_int_sql(x, 'INTEGER')}) BETWEEN 0 AND 255 THEN ({_int_sql(x, 'INTEGER')})::SMALLINT END"
        elif field.dataType == model.DATE:
            expr = (
                f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
                f"THEN TRY_STRPTIME({x}, '%m/%d/%Y')::DATE END"
            )
        elif field.dataType == model.COVERAGE:
            expr = (
                f"CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
                f"THEN TRY_CAST(trim({x}) AS DECIMAL(10,2)) END"
            )
        elif field.name == "room_type":
            expr = f"CASE WHEN lower(trim({x})) = 'n/a' THEN NULL ELSE NULLIF({x}, '') END"
        else:
            expr = _text_sql(x)
        cols.append(f"{expr} AS {field.name}")
    return f"SELECT file_name, line_no, {', '.join(cols)} FROM ({delivered_fields_sql('visits', 20)})"


# Typed visit lines without the surrogate key, which may number rows in any order.
TYPED_VISIT_LINES_SQL = _typed_visit_sql()
