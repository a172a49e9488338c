"""Left joins to lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(left: DataFrame, lookup: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """Left join on one key, planned by Spark from the sizes it knows and measures.

    A small lookup is broadcast.  A large one is joined by a shuffle, in which
    adaptive execution splits the partition of a hot key, NULL included.
    """
    if right_key in (None, left_key):
        return left.join(lookup, on=left_key, how="left")
    return left.join(lookup, left[left_key] == lookup[right_key], "left")
