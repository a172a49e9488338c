"""Benchmarking and part-to-whole: each group against the mean or total of all groups.

The whole-result window (``Window.partitionBy()``) runs over the aggregated
groups only, so it stays one small partition at any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import measures as M
from carepulse.operators.breakdowns import by_lookup
from carepulse.operators.rollup import measure_by
from carepulse.sources.warehouse import Warehouse


def all_rows():
    """A window over every row of the (aggregated) result."""
    return Window.partitionBy()


def versus_average(groups: DataFrame, value: str) -> DataFrame:
    """Adds the truncated integer mean of ``value`` over groups, the difference and a label."""
    mean = M.int_mean(F.sum(value).over(all_rows()), F.count(value).over(all_rows()))
    rows = groups.withColumn("avg_dept_billed", mean)
    performance = (
        F.when(F.col(value) > F.col("avg_dept_billed"), "Above Average")
        .when(F.col(value) < F.col("avg_dept_billed"), "Below Average")
        .otherwise("Average")
    )
    return rows.withColumns(
        {"diff_from_avg": F.col(value) - F.col("avg_dept_billed"), "performance": performance}
    )


def share_of_total(groups: DataFrame, value: str, whole_name: str | None, share_name: str, scale: int) -> DataFrame:
    """Adds each group's percentage of the sum over all groups, as fixed-decimal text."""
    whole = F.sum(value).over(all_rows())
    rows = groups.withColumn(whole_name, whole) if whole_name else groups
    total = F.col(whole_name) if whole_name else whole
    return rows.withColumn(share_name, M.percent_text(value, total, scale))


def department_billing(wh: Warehouse) -> DataFrame:
    return by_lookup(wh, "department_id", "departments", "department", ["total_billed"])


def department_vs_average(wh: Warehouse) -> DataFrame:
    rows = versus_average(department_billing(wh), "total_billed")
    return rows.select("department", "total_billed", "avg_dept_billed", "diff_from_avg", "performance").orderBy(
        F.col("total_billed").desc_nulls_last(), F.col("department").asc_nulls_first()
    )


def department_share(wh: Warehouse) -> DataFrame:
    rows = share_of_total(department_billing(wh), "total_billed", "overall_billed", "pct_of_total", 2)
    return rows.orderBy(F.col("total_billed").desc_nulls_last(), F.col("department").asc_nulls_first())


def service_type_share(wh: Warehouse) -> DataFrame:
    counts = measure_by(wh, ["service_type"], ["total_visits"])
    rows = share_of_total(counts, "total_visits", None, "pct_of_visits", 2)
    return rows.orderBy(F.col("total_visits").desc_nulls_last(), F.col("service_type").asc_nulls_first())


_DEPARTMENT_BILLING = """
SELECT d.department, sum(v.treatment_cost::BIGINT + v.medication_cost::BIGINT)::BIGINT AS total_billed
FROM visits v LEFT JOIN departments d ON v.department_id = d.department_id
GROUP BY d.department
"""

# Reference SQL (DuckDB) stating what each comparison returns.
DEPARTMENT_VS_AVERAGE_SQL = f"""
WITH g AS ({_DEPARTMENT_BILLING}),
a AS (SELECT *, (sum(total_billed) OVER () // count(total_billed) OVER ())::BIGINT AS avg_dept_billed FROM g)
SELECT department, total_billed, avg_dept_billed, total_billed - avg_dept_billed AS diff_from_avg,
       CASE WHEN total_billed > avg_dept_billed THEN 'Above Average'
            WHEN total_billed < avg_dept_billed THEN 'Below Average'
            ELSE 'Average' END AS performance
FROM a ORDER BY total_billed DESC NULLS LAST, department ASC NULLS FIRST
"""

DEPARTMENT_SHARE_SQL = f"""
WITH g AS ({_DEPARTMENT_BILLING}),
a AS (SELECT *, sum(total_billed) OVER ()::BIGINT AS overall_billed FROM g)
SELECT department, total_billed, overall_billed,
       concat_ws('', CASE WHEN overall_billed <> 0 THEN
         (((20000 * total_billed::HUGEINT + overall_billed) // (2 * overall_billed))::DECIMAL(38,0) / 100)
         ::DECIMAL(38,2)::VARCHAR END, ' %') AS pct_of_total
FROM a ORDER BY total_billed DESC NULLS LAST, department ASC NULLS FIRST
"""

SERVICE_TYPE_SHARE_SQL = """
WITH g AS (SELECT service_type, count(*) AS n FROM visits GROUP BY service_type)
SELECT service_type, n::BIGINT AS total_visits,
       concat_ws('', (((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()))::DECIMAL(38,0) / 100)
                       ::DECIMAL(38,2)::VARCHAR, ' %') AS pct_of_visits
FROM g ORDER BY total_visits DESC NULLS LAST, service_type ASC NULLS FIRST
"""
