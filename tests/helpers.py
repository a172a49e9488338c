"""Comparison of Spark results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "visits",
    "patients",
    "providers",
    "departments",
    "diagnoses",
    "procedures",
    "insurers",
    "cities",
    "extract_lines",
)


def duckdb_result(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is not None, str(type(v)), v if v is not None else 0) for v in row)


def normalize(rows, ordered: bool) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return out if ordered else sorted(out, key=_sort_key)


def assert_same(spark_df, sql: str, folder: str, ordered: bool) -> None:
    cols, expected = duckdb_result(sql, folder)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalize([tuple(r) for r in spark_df.collect()], ordered)
    want = normalize(expected, ordered)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)


def _close(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True
