"""Text rules and table staging shared by the corpus operators."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.session import run_folder

# Tasks carry this module's functions with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"

# Rows whose results a Python task holds at once.
ROWS_AT_ONCE = 1000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def text_of(name: str = "text") -> Column:
    """The text, empty where it is NULL."""
    return F.coalesce(F.col(name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and nothing else; purely ASCII text takes the built-in fast path."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def in_parts(batches: Iterator[pd.DataFrame], rows: int = ROWS_AT_ONCE) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, at most ``rows`` at a time.

    Spark hands a task 10,000 rows at once.  What is made of long texts can be
    as large as they are, so it is handed on before the next part is read.
    """
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows].reset_index(drop=True)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` under the shared work folder and reads it back.

    This cuts the lineage at a table every executor can reach, so a lost
    executor costs the tasks it ran and not the whole job, and Spark knows the
    table's size when it plans the joins that follow.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
