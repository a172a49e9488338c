"""Time series over dated visits: yearly, monthly and seasonal measures and windows.

Only visits with a date count.  Periods without visits have no row, and the
running and lagged windows step over the month rows that exist (a gap month
is skipped, not filled).  The unpartitioned windows run over one row per
month, never over visit rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import measures as M
from carepulse.operators.rollup import PARTIALS, measure_by, partials_by, with_patients
from carepulse.sources.warehouse import Warehouse


def dated(wh: Warehouse) -> DataFrame:
    return wh.visits.where(F.col("date_of_visit").isNotNull())


def _month_source(wh: Warehouse) -> DataFrame | Warehouse:
    """Shared partials when a batch attached them; otherwise dated visits, filtered at the scan."""
    return wh if wh.visit_partials else dated(wh)


def yearly_trend(wh: Warehouse) -> DataFrame:
    """Visits, distinct patients, billed value and mean score per calendar year."""
    years = dated(wh).withColumn("visit_year", F.year("date_of_visit"))
    sums = years.groupBy("visit_year").agg(
        F.count(F.lit(1)).alias("total_visits"),
        PARTIALS["billed"]().alias("total_billed"),
        PARTIALS["score_sum"]().alias("score_sum"),
        PARTIALS["scored"]().alias("scored"),
    )
    return (
        with_patients(sums, years, "visit_year", "patients")
        .select(
            "visit_year",
            "total_visits",
            "patients",
            "total_billed",
            M.mean("score_sum", "scored").alias("avg_satisfaction"),
        )
        .orderBy("visit_year")
    )


def monthly_trend(wh: Warehouse) -> DataFrame:
    """Visits, billed value and mean score per calendar month (first day of the month).

    Grouping all visits by month and dropping the NULL month (undated visits)
    equals grouping the dated visits, and lets shared partials serve it.
    """
    return (
        measure_by(
            _month_source(wh),
            ["visit_month"],
            ["total_visits", "total_billed", "avg_satisfaction"],
            derived={"visit_month": M.first_of_month("date_of_visit")},
        )
        .where(F.col("visit_month").isNotNull())
        .orderBy("visit_month")
    )


def seasonality(wh: Warehouse) -> DataFrame:
    """Month of the year over all years pooled, with the full English month name."""
    months = measure_by(
        _month_source(wh), ["month_no"], ["total_visits", "total_billed"], derived={"month_no": F.month("date_of_visit")}
    ).where(F.col("month_no").isNotNull())
    name = F.date_format(F.make_date(F.lit(2000), F.col("month_no"), F.lit(1)), "MMMM")
    return months.select("month_no", name.alias("month_name"), "total_visits", "total_billed").orderBy("month_no")


def _monthly_billing(wh: Warehouse) -> DataFrame:
    months = partials_by(
        _month_source(wh),
        ["visit_month"],
        ["total_billed", "avg_visit_cost"],
        derived={"visit_month": M.first_of_month("date_of_visit")},
    )
    return months.where(F.col("visit_month").isNotNull()).select(
        "visit_month", F.col("billed").alias("total_billed"), "costed"
    )


def running_and_moving(wh: Warehouse, width: int = 3) -> DataFrame:
    """Running billed total and a moving mean of the monthly mean cost over ``width`` month rows."""
    months = _monthly_billing(wh).withColumn("avg_cost", M.mean("total_billed", "costed"))
    by_month = Window.orderBy("visit_month")
    return months.select(
        "visit_month",
        "total_billed",
        "avg_cost",
        F.sum("total_billed").over(by_month.rangeBetween(Window.unboundedPreceding, 0)).alias("running_total_billed"),
        F.avg("avg_cost").over(by_month.rowsBetween(-(width - 1), 0)).alias("moving_avg_3m_cost"),
    ).orderBy("visit_month")


def month_on_month(wh: Warehouse) -> DataFrame:
    """Billed value against the previous month row: Up, Down, Flat or First Month."""
    prev = F.lag("total_billed").over(Window.orderBy("visit_month"))
    months = _monthly_billing(wh).select("visit_month", "total_billed", prev.alias("prev_month_billed"))
    trend = (
        F.when(F.col("prev_month_billed").isNull(), "First Month")
        .when(F.col("total_billed") > F.col("prev_month_billed"), "Up")
        .when(F.col("total_billed") < F.col("prev_month_billed"), "Down")
        .otherwise("Flat")
    )
    return months.select(
        "visit_month",
        "total_billed",
        "prev_month_billed",
        (F.col("total_billed") - F.col("prev_month_billed")).alias("mom_change"),
        trend.alias("trend"),
    ).orderBy("visit_month")


_COST = "(treatment_cost::BIGINT + medication_cost::BIGINT)"
_MONTH = "date_trunc('month', date_of_visit)::DATE"

# Reference SQL (DuckDB) stating what each trend returns.
YEARLY_TREND_SQL = f"""
SELECT year(date_of_visit)::INTEGER AS visit_year, count(*)::BIGINT AS total_visits,
       count(DISTINCT patient_id)::BIGINT AS patients, sum({_COST})::BIGINT AS total_billed,
       avg(satisfaction_score::DOUBLE) AS avg_satisfaction
FROM visits WHERE date_of_visit IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

MONTHLY_TREND_SQL = f"""
SELECT {_MONTH} AS visit_month, count(*)::BIGINT AS total_visits, sum({_COST})::BIGINT AS total_billed,
       avg(satisfaction_score::DOUBLE) AS avg_satisfaction
FROM visits WHERE date_of_visit IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

SEASONALITY_SQL = f"""
SELECT month(date_of_visit)::INTEGER AS month_no, strftime(min(date_of_visit), '%B') AS month_name,
       count(*)::BIGINT AS total_visits, sum({_COST})::BIGINT AS total_billed
FROM visits WHERE date_of_visit IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

RUNNING_AND_MOVING_SQL = f"""
WITH m AS (
  SELECT {_MONTH} AS visit_month, sum({_COST})::BIGINT AS total_billed, avg({_COST}::DOUBLE) AS avg_cost
  FROM visits WHERE date_of_visit IS NOT NULL GROUP BY 1
)
SELECT visit_month, total_billed, avg_cost,
       sum(total_billed) OVER (ORDER BY visit_month)::BIGINT AS running_total_billed,
       avg(avg_cost) OVER (ORDER BY visit_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3m_cost
FROM m ORDER BY visit_month
"""

MONTH_ON_MONTH_SQL = f"""
WITH m AS (
  SELECT {_MONTH} AS visit_month, sum({_COST})::BIGINT AS total_billed
  FROM visits WHERE date_of_visit IS NOT NULL GROUP BY 1
), l AS (
  SELECT visit_month, total_billed, lag(total_billed) OVER (ORDER BY visit_month) AS prev_month_billed FROM m
)
SELECT visit_month, total_billed, prev_month_billed, total_billed - prev_month_billed AS mom_change,
       CASE WHEN prev_month_billed IS NULL THEN 'First Month'
            WHEN total_billed > prev_month_billed THEN 'Up'
            WHEN total_billed < prev_month_billed THEN 'Down'
            ELSE 'Flat' END AS trend
FROM l ORDER BY visit_month
"""
