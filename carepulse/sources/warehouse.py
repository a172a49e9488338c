"""Open the typed star as DataFrames.

Tables are Parquet, read with their declared schemas so that no schema is
inferred and column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carepulse import model


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One typed table of the star, stored as ``<root>/<name>.parquet``."""
    return spark.read.schema(model.SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Warehouse:
    """The eight tables of the star as lazily evaluated DataFrames."""

    visits: DataFrame
    patients: DataFrame
    providers: DataFrame
    departments: DataFrame
    diagnoses: DataFrame
    procedures: DataFrame
    insurers: DataFrame
    cities: DataFrame
    # Optional per-key partial aggregates of visits computed once and shared
    # by many analyses (see ``operators.rollup.shared_partials``).
    visit_partials: Mapping[str, DataFrame] | None = None

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_visit_partials(self, partials: Mapping[str, DataFrame]) -> "Warehouse":
        """The same tables, with shared per-key partial aggregates of visits attached."""
        return Warehouse(**{**{n: self.table(n) for n in model.TABLES}, "visit_partials": partials})

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in model.TABLES}

    def register_views(self, prefix: str = "") -> None:
        """Expose every table to SQL as a temporary view."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The star stored under ``root``, one Parquet table per name."""
    return Warehouse(**{name: read_table(spark, root, name) for name in model.TABLES})
