"""Dense surrogate keys 1..N without funnelling rows through one task.

A global ``row_number()`` would sort every row in a single partition.  Instead
each input partition is counted (one small row per partition), the counts are
turned into starting offsets by a window over those few rows, and every row
gets ``offset + its position in the partition + 1``.  The offsets table has
exactly one row per input partition, so broadcasting it is bounded by the
partition count, not by the data.

The position comes from ``monotonically_increasing_id``, whose low 33 bits
count rows within a partition.  The ids are dense and unique as long as each
partition holds the same rows in both passes, even if a retried task reads
them in another order (positions are then only permuted within the
partition); Spark guarantees that for file scans, stored tables and reused
shuffle output.  Over a file scan or stored table with no shuffle before it,
the same row also gets the same id on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PART = "_id_partition"
_POS = "_id_position"


def with_dense_ids(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Adds ``name`` numbering the rows start, start+1, ... with no gaps and no repeats."""
    located = df.withColumns(
        {
            _PART: F.spark_partition_id(),
            _POS: F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33),
        }
    )
    sizes = located.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = located.join(F.broadcast(offsets), on=_PART, how="inner")
    return numbered.withColumn(name, F.col("_offset") + F.col(_POS) + F.lit(start)).drop(_PART, _POS, "_offset")
