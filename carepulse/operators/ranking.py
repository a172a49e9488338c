"""Rankings and top-k: the largest groups, with ties broken or kept on purpose.

``top_n`` cuts at exactly n rows, breaking ties at the cut by the group
columns ascending (NULL first) so results are deterministic; Spark plans it as
a per-partition top-k merged once (``TakeOrderedAndProject``).  ``ranked``
keeps every tied group, as SQL ``RANK`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.operators.breakdowns import by_lookup, place_hop
from carepulse.operators.rollup import Hop, measure_through
from carepulse.sources.warehouse import Warehouse


def top_n(df: DataFrame, n: int, by: Column, ties: Sequence[str]) -> DataFrame:
    """The n rows largest by ``by`` (NULL lowest), ties at the cut by ``ties`` ascending."""
    return df.orderBy(by, *[F.col(t).asc_nulls_first() for t in ties]).limit(n)


def ranked(df: DataFrame, by: str, max_rank: int, rank_name: str = "rnk") -> DataFrame:
    """Rows ranked by ``by`` descending (NULL lowest), keeping every row ranked ``max_rank`` or better.

    The window runs over aggregated groups only, never over visit rows.
    """
    w = Window.orderBy(F.col(by).desc_nulls_last())
    return df.withColumn(rank_name, F.rank().over(w)).where(F.col(rank_name) <= max_rank)


def diagnosis_billing(wh: Warehouse) -> DataFrame:
    return by_lookup(wh, "diagnosis_id", "diagnoses", "diagnosis", ["total_billed"])


def top_diagnoses(wh: Warehouse, n: int = 3) -> DataFrame:
    return top_n(diagnosis_billing(wh), n, F.col("total_billed").desc_nulls_last(), ["diagnosis"])


def ranked_diagnoses(wh: Warehouse, max_rank: int = 3) -> DataFrame:
    return ranked(diagnosis_billing(wh), "total_billed", max_rank).orderBy(
        "rnk", F.col("diagnosis").asc_nulls_first()
    )


def provider_hop(wh: Warehouse, *carry: str) -> Hop:
    return Hop("provider_id", wh.providers, tuple(carry))


def provider_league(wh: Warehouse) -> DataFrame:
    """Per provider name (namesakes merged): visits, billed, mean score, emergency rate."""
    df = measure_through(
        wh,
        [provider_hop(wh, "provider_name")],
        ["total_visits", "total_billed", "avg_satisfaction", "emergency_pct"],
    )
    return df.orderBy(F.col("total_visits").desc_nulls_last(), F.col("provider_name").asc_nulls_first())


def _provider_scores(wh: Warehouse, min_visits: int) -> DataFrame:
    scores = measure_through(wh, [provider_hop(wh, "provider_name")], ["total_visits", "avg_sat"])
    return scores.where(F.col("total_visits") >= min_visits)


def best_provider(wh: Warehouse, min_visits: int = 100) -> DataFrame:
    """The qualifying provider name with the highest mean score (NULL mean lowest)."""
    best = top_n(_provider_scores(wh, min_visits), 1, F.col("avg_sat").desc_nulls_last(), ["provider_name"])
    return best.select("provider_name", "avg_sat", F.lit("Best").alias("flag"))


def worst_provider(wh: Warehouse, min_visits: int = 100) -> DataFrame:
    """The qualifying provider name with the lowest mean score (a NULL mean is lowest of all)."""
    worst = top_n(_provider_scores(wh, min_visits), 1, F.col("avg_sat").asc_nulls_first(), ["provider_name"])
    return worst.select("provider_name", "avg_sat", F.lit("Worst").alias("flag"))


def top_cities(wh: Warehouse, n: int = 10) -> DataFrame:
    """The n (city, region) pairs whose patients have the most visits."""
    pairs = measure_through(wh, [place_hop(wh, "city", "region")], ["total_visits"])
    return top_n(pairs, n, F.col("total_visits").desc_nulls_last(), ["city", "region"])


_COST = "(v.treatment_cost::BIGINT + v.medication_cost::BIGINT)"
_DIAGNOSIS_BILLING = f"""
SELECT d.diagnosis, sum({_COST})::BIGINT AS total_billed
FROM visits v LEFT JOIN diagnoses d ON v.diagnosis_id = d.diagnosis_id
GROUP BY d.diagnosis
"""
_PROVIDER_SCORES = """
SELECT p.provider_name, count(*) AS total_visits, avg(v.satisfaction_score::DOUBLE) AS avg_sat
FROM visits v LEFT JOIN providers p ON v.provider_id = p.provider_id
GROUP BY p.provider_name HAVING count(*) >= 100
"""

# Reference SQL (DuckDB) stating what each ranking returns.
TOP_DIAGNOSES_SQL = f"""
SELECT diagnosis, total_billed FROM ({_DIAGNOSIS_BILLING})
ORDER BY total_billed DESC NULLS LAST, diagnosis ASC NULLS FIRST LIMIT 3
"""

RANKED_DIAGNOSES_SQL = f"""
SELECT * FROM (
  SELECT diagnosis, total_billed, rank() OVER (ORDER BY total_billed DESC NULLS LAST)::INTEGER AS rnk
  FROM ({_DIAGNOSIS_BILLING})
) WHERE rnk <= 3 ORDER BY rnk, diagnosis ASC NULLS FIRST
"""

PROVIDER_LEAGUE_SQL = f"""
SELECT p.provider_name, count(*)::BIGINT AS total_visits, sum({_COST})::BIGINT AS total_billed,
       avg(v.satisfaction_score::DOUBLE) AS avg_satisfaction,
       (((2000 * count(*) FILTER (WHERE lower(rtrim(v.emergency_visit)) = 'yes') + count(*))
          // (2 * count(*)))::DECIMAL(38,0) / 10)::DECIMAL(5,1) AS emergency_pct
FROM visits v LEFT JOIN providers p ON v.provider_id = p.provider_id
GROUP BY p.provider_name
ORDER BY total_visits DESC NULLS LAST, p.provider_name ASC NULLS FIRST
"""

BEST_PROVIDER_SQL = f"""
SELECT provider_name, avg_sat, 'Best' AS flag FROM ({_PROVIDER_SCORES})
ORDER BY avg_sat DESC NULLS LAST, provider_name ASC NULLS FIRST LIMIT 1
"""

WORST_PROVIDER_SQL = f"""
SELECT provider_name, avg_sat, 'Worst' AS flag FROM ({_PROVIDER_SCORES})
ORDER BY avg_sat ASC NULLS FIRST, provider_name ASC NULLS FIRST LIMIT 1
"""

TOP_CITIES_SQL = """
SELECT c.city, c.region, count(*)::BIGINT AS total_visits
FROM visits v LEFT JOIN patients p ON v.patient_id = p.patient_id
LEFT JOIN cities c ON p.city_id = c.city_id
GROUP BY c.city, c.region
ORDER BY total_visits DESC NULLS LAST, c.city ASC NULLS FIRST, c.region ASC NULLS FIRST LIMIT 10
"""
