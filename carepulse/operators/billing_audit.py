"""Visits billed far above what is usual for their procedure and service type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import measures as M
from carepulse.functions.lookup import lookup_join
from carepulse.sources.warehouse import Warehouse

# A cost is unusual if it lies more than this many interquartile ranges above the upper quartile.
RANGES_ABOVE = 3


def cost_limits(wh: Warehouse) -> DataFrame:
    """Median cost and highest usual cost per procedure name and service type.

    Service types compare ignoring case and trailing spaces.  Visits are
    counted per cost first, so the exact quartiles of a busy procedure come
    from its different costs, not from its visits.
    """
    cost = M.visit_cost()
    counted = (
        wh.visits.where(cost.isNotNull())
        .groupBy("procedure_id", M.normalized("service_type").alias("service"), cost.alias("cost"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    names = wh.procedures.select("procedure_id", "procedure_name")
    quartiles = F.percentile("cost", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("visits"))
    limits = lookup_join(counted, names, "procedure_id").groupBy("procedure_name", "service").agg(quartiles.alias("q"))
    limit = F.col("q")[2] + RANGES_ABOVE * (F.col("q")[2] - F.col("q")[0])
    return limits.select("procedure_name", "service", F.col("q")[1].alias("usual_cost"), limit.alias("cost_limit"))


def unusual_bills(wh: Warehouse, limits: DataFrame) -> DataFrame:
    """Visits that cost more than the limit for their procedure name and service type."""
    cost = M.visit_cost()
    visits = wh.visits.where(cost.isNotNull()).select("visit_id", "procedure_id", "service_type", cost.alias("visit_cost"))
    named = lookup_join(visits, wh.procedures.select("procedure_id", "procedure_name"), "procedure_id")
    per_group = limits.withColumnRenamed("procedure_name", "limit_name")
    same = F.col("procedure_name").eqNullSafe(F.col("limit_name")) & M.normalized("service_type").eqNullSafe(F.col("service"))
    return (
        named.join(per_group, same)
        .where(F.col("visit_cost") > F.col("cost_limit"))
        .select("visit_id", "procedure_name", "service_type", "visit_cost", "usual_cost", "cost_limit")
    )


# Reference SQL (DuckDB).
UNUSUAL_BILLS_SQL = f"""
WITH v AS (
  SELECT visit_id, procedure_name, service_type, lower(rtrim(service_type)) AS service,
         treatment_cost::BIGINT + medication_cost::BIGINT AS visit_cost
  FROM visits LEFT JOIN procedures USING (procedure_id)
  WHERE treatment_cost IS NOT NULL AND medication_cost IS NOT NULL
), q AS (
  SELECT procedure_name, service, quantile_cont(visit_cost::DOUBLE, [0.25, 0.5, 0.75]) AS q FROM v GROUP BY ALL
)
SELECT v.visit_id, v.procedure_name, v.service_type, v.visit_cost,
       q[2] AS usual_cost, q[3] + {RANGES_ABOVE} * (q[3] - q[1]) AS cost_limit
FROM v JOIN q ON v.procedure_name IS NOT DISTINCT FROM q.procedure_name AND v.service IS NOT DISTINCT FROM q.service
WHERE v.visit_cost > q[3] + {RANGES_ABOVE} * (q[3] - q[1])
"""
