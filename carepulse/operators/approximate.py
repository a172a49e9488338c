"""One-pass estimates for very large visit tables: distinct patients and cost quantiles.

Distinct patients are counted with Theta sketches (``theta_sketch_agg``,
2**16 nominal entries).  A sketch keeps the smallest hashes it has seen, so:

* below 65,536 distinct ids it counts exactly, and above that its relative
  standard error is about 0.4%, keeping the 2% bound at five standard errors;
* merging sketches keeps the smallest hashes of the union, so the estimate is
  the same for any row order or partitioning;
* the state per group is bounded (at most 2**16 hashes), whatever the data size.

All estimates merge in two levels: each input task makes one summary per group,
the summaries are merged in ``MERGE_BUCKETS`` sets of tasks, and only those
results meet in one task.

Quantiles use KLL sketches, which return observed values; the rank error of
``KLL_SIZE`` is about 0.2%.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions import measures as M
from carepulse.sources.warehouse import Warehouse

LG_SKETCH_ENTRIES = 16
MERGE_BUCKETS = 64
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
KLL_SIZE = 1600


def _tasks(buckets: int) -> Column:
    """Sets of input tasks: a task's rows stay together, so it holds one summary per group."""
    return F.pmod(F.spark_partition_id(), F.lit(buckets)).alias("tasks")


def approx_patients_seen(
    wh: Warehouse, lg_entries: int = LG_SKETCH_ENTRIES, buckets: int = MERGE_BUCKETS
) -> DataFrame:
    """Estimated distinct non-NULL patient ids over all visits."""
    partial = wh.visits.groupBy(_tasks(buckets)).agg(F.theta_sketch_agg("patient_id", lg_entries).alias("sketch"))
    merged = partial.agg(F.theta_sketch_estimate(F.theta_union_agg("sketch", lg_entries)).alias("estimate"))
    return merged.select(F.coalesce(F.col("estimate"), F.lit(0)).cast("double").alias("approx_patients_seen"))


def approx_monthly_patients(
    wh: Warehouse, lg_entries: int = LG_SKETCH_ENTRIES, buckets: int = MERGE_BUCKETS
) -> DataFrame:
    """Exact visits and estimated distinct patients per calendar month with dated visits."""
    dated = wh.visits.where(F.col("date_of_visit").isNotNull())
    partial = dated.groupBy(M.first_of_month("date_of_visit").alias("visit_month"), _tasks(buckets)).agg(
        F.count(F.lit(1)).alias("visits"), F.theta_sketch_agg("patient_id", lg_entries).alias("sketch")
    )
    return (
        partial.groupBy("visit_month")
        .agg(
            F.sum("visits").alias("total_visits"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", lg_entries)).cast("double").alias("patients"),
        )
        .orderBy("visit_month")
    )


def cost_quantiles(
    wh: Warehouse, quantiles: Sequence[float] = QUANTILES, size: int = KLL_SIZE, buckets: int = MERGE_BUCKETS
) -> DataFrame:
    """Approximate quantiles of visit cost over all visits; NULL costs ignored."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    costs = wh.visits.select(_tasks(buckets), M.visit_cost().cast("long").alias("cost")).where("cost IS NOT NULL")
    partial = costs.groupBy("tasks").agg(F.kll_sketch_agg_bigint("cost", size).alias("sketch"))
    merged = partial.agg(F.kll_merge_agg_bigint("sketch", size).alias("sketch"), F.count(F.lit(1)).alias("parts"))
    found = F.when(F.col("parts") > 0, F.kll_sketch_get_quantile_bigint("sketch", qs))
    no_costs = F.array_repeat(F.lit(None).cast("long"), len(quantiles))
    zipped = F.arrays_zip(qs.alias("quantile"), F.coalesce(found, no_costs).alias("cost"))
    return merged.select(F.inline(zipped)).select("quantile", "cost")
