"""Hot keys: one provider and one patient each hold a third of all visits; results stay exact.

The skewed copy of the smallest star is built by the test itself: a third of
the visits are reassigned to provider 1 and to one patient, and all tables are
written to a temporary folder so the reference SQL reads the same rows.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carepulse.operators import breakdowns, headline, operations, profiling, ranking, reports, segments, trends
from carepulse.operators.ids import with_dense_ids
from carepulse.plans import analyses as A
from tests.conftest import scale_dir
from tests.helpers import TABLES, assert_same


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    source = scale_dir("sf0.001")
    for table in TABLES:
        df = spark.read.parquet(f"{source}/{table}.parquet")
        if table == "visits":
            hot = F.pmod(F.col("visit_id"), F.lit(3)) == 0
            df = df.withColumns(
                {
                    "provider_id": F.when(hot, F.lit(1)).otherwise(F.col("provider_id")),
                    "patient_id": F.when(hot, F.lit(1000001)).otherwise(F.col("patient_id")),
                }
            )
        df.write.parquet(f"{folder}/{table}.parquet")
    return folder


CASES = [
    (A.kpi_summary, headline.KPI_SUMMARY_SQL, True),
    (A.by_region, breakdowns.VISITS_BY_REGION_SQL, True),
    (A.provider_league, ranking.PROVIDER_LEAGUE_SQL, True),
    (A.top_cities, ranking.TOP_CITIES_SQL, True),
    (A.patient_value_segments, segments.PATIENT_VALUE_SEGMENTS_SQL, True),
    (A.age_groups, segments.AGE_GROUPS_SQL, True),
    (A.yearly_trend, trends.YEARLY_TREND_SQL, True),
    (A.report_patients, reports.REPORT_PATIENTS_SQL, False),
    (A.report_providers, reports.REPORT_PROVIDERS_SQL, False),
    (A.report_departments, reports.REPORT_DEPARTMENTS_SQL, False),
    (A.orphan_references, profiling.ORPHAN_REFERENCES_SQL, False),
    (A.readmissions_30d, operations.READMISSIONS_30D_SQL, True),
]


@pytest.mark.parametrize("case", range(len(CASES)))
def test_hot_keys_give_exact_results(spark, skewed, case):
    job, sql, ordered = CASES[case]
    assert_same(job(spark, skewed), sql, skewed, ordered)


def test_dense_ids_with_empty_and_uneven_partitions(spark):
    rows = spark.range(0, 1000).repartition(37).where(F.col("id") % 7 != 3)
    numbered = with_dense_ids(rows, "n")
    stats = numbered.agg(F.count(F.lit(1)), F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert stats[0] == stats[1] == stats[3] == rows.count() and stats[2] == 1
