"""Monthly visits per department, forecast a year ahead.

A month's visits are split into four factors: the size of a year, a department's
share of it, a month's share of it, and growth.  The shares are means over all
earlier years, so single departments' chance ups and downs, which repeating
last year would copy, mostly cancel out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import measures as M
from carepulse.functions.lookup import lookup_join
from carepulse.sources.warehouse import Warehouse

# The part of last year's growth that is expected to go on.
GROWTH_KEPT = 0.5


def monthly_visits(wh: Warehouse) -> DataFrame:
    """(department, visit_month, visits) over dated visits; unnamed departments are one NULL group."""
    counted = (
        wh.visits.where(F.col("date_of_visit").isNotNull())
        .groupBy("department_id", M.first_of_month("date_of_visit").alias("visit_month"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    named = lookup_join(counted, wh.departments.select("department_id", "department"), "department_id")
    return named.groupBy("department", "visit_month").agg(F.sum("visits").alias("visits"))


def forecast(monthly: DataFrame, year: int, growth_kept: float = GROWTH_KEPT) -> DataFrame:
    """(department, visit_month, predicted_visits) for the twelve months of ``year``.

    Only earlier months of ``monthly`` are used.  Every department with a visit
    before ``year`` gets twelve rows.
    """
    before = monthly.where(F.col("visit_month") < dt.date(year, 1, 1)).withColumn("year", F.year("visit_month"))
    # From here on tables have a row per year, month of the year or department.
    years = before.groupBy("year").agg(F.sum("visits").alias("total"))
    level = years.agg(
        F.coalesce(F.sum(F.when(F.col("year") == year - 1, F.col("total"))), F.lit(0)).alias("last"),
        F.sum(F.when(F.col("year") == year - 2, F.col("total"))).alias("previous"),
        F.count(F.lit(1)).alias("years"),
    ).first()
    growth = 1 + growth_kept * (level.last / level.previous - 1) if level.previous else 1.0
    shares = before.join(years, "year").withColumn("share", F.col("visits") / F.col("total") / max(level.years, 1))
    months = shares.groupBy(F.month("visit_month").alias("month")).agg(F.sum("share").alias("month_share"))
    departments = shares.groupBy("department").agg(F.sum("share").alias("department_share"))
    rows = departments.select("department", "department_share", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    expected = F.lit(level.last * growth) * F.col("department_share") * F.coalesce("month_share", F.lit(0.0))
    return rows.join(months, "month", "left").select(
        "department", F.make_date(F.lit(year), "month", F.lit(1)).alias("visit_month"), expected.alias("predicted_visits")
    )


def compared(monthly: DataFrame, predicted: DataFrame) -> DataFrame:
    """The forecast beside the visits that came, and beside those of the same month a year before."""
    same = F.col("p.department").eqNullSafe(F.col("m.department"))

    def counts(months: int, name: str) -> DataFrame:
        return monthly.select("department", F.add_months("visit_month", months).alias("visit_month"), F.col("visits").alias(name))

    rows = predicted
    for months, name in ((0, "actual_visits"), (12, "last_year")):
        rows = rows.alias("p").join(
            counts(months, name).alias("m"), same & (F.col("p.visit_month") == F.col("m.visit_month")), "left"
        ).select("p.*", F.coalesce(f"m.{name}", F.lit(0)).alias(name))
    return rows


def errors(rows: DataFrame) -> DataFrame:
    """Summed absolute errors of the forecast and of repeating the year before."""
    wrong = {"forecast": "predicted_visits", "last year repeated": "last_year"}
    sums = [
        F.struct(F.lit(method).alias("method"), F.sum(F.abs(F.col(name) - F.col("actual_visits"))).cast("double").alias("absolute_error"))
        for method, name in wrong.items()
    ]
    return rows.agg(F.array(*sums).alias("errors")).select(F.inline("errors"))
