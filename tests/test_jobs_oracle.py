"""Writing jobs agree with reference SQL: warehouse build counts, patient upsert, domain report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carepulse.operators import profiling
from carepulse.plans import maintenance, warehouse_build
from tests.conftest import scale_dir
from tests.helpers import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_build_counts(spark, folder):
    root = scale_dir(folder)
    counts = maintenance.build_warehouse(spark, root)
    assert_same(counts, warehouse_build.BUILD_WAREHOUSE_COUNTS_SQL, root, False)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patient_merge(spark, folder):
    root = scale_dir(folder)
    assert_same(maintenance.merge_patient_extract(spark, root), maintenance.MERGE_PATIENT_EXTRACT_SQL, root, False)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_visit_domains(spark, folder):
    root = scale_dir(folder)
    assert_same(maintenance.check_visit_domains(spark, root), profiling.CHECK_VISIT_DOMAINS_SQL, root, False)


def test_published_build_is_the_newest_commit_and_ids_are_dense(spark, tmp_path):
    root = scale_dir("sf0.001")
    target = str(tmp_path / "wh")
    lines = spark.read.parquet(f"{root}/extract_lines.parquet")
    first = warehouse_build.build_warehouse(spark, lines, target).orderBy("table_name").collect()
    second = warehouse_build.build_warehouse(spark, lines, target).orderBy("table_name").collect()
    assert first == second
    for row in first:
        assert row.lines_read == row.rows_published + row.rows_quarantined
    wh = warehouse_build.open_published(spark, target)
    ids = wh.visits.agg(F.count("visit_id"), F.count_distinct("visit_id"), F.min("visit_id"), F.max("visit_id")).first()
    assert ids[0] == ids[1] == ids[3] and ids[2] == 1
    for table in ("patients", "providers", "cities"):
        df = wh.table(table)
        key = df.columns[0]
        assert df.where(F.col(key).isNull()).count() == 0
        assert df.groupBy(key).count().where("count > 1").count() == 0


def test_a_stopped_build_is_invisible_and_a_rerun_gives_the_same_tables(spark, tmp_path, monkeypatch):
    root = scale_dir("sf0.001")
    target = str(tmp_path / "wh")
    lines = spark.read.parquet(f"{root}/extract_lines.parquet")
    warehouse_build.build_warehouse(spark, lines, target)
    first_version = warehouse_build.latest_version(spark, target)
    first = warehouse_build.open_published(spark, target)

    real = warehouse_build.dispositions

    def stop_at_insurers(lines_, table):
        if table == "insurers":
            raise RuntimeError("build stopped")
        return real(lines_, table)

    monkeypatch.setattr(warehouse_build, "dispositions", stop_at_insurers)
    with pytest.raises(RuntimeError):
        warehouse_build.build_warehouse(spark, lines, target)
    assert warehouse_build.latest_version(spark, target) == first_version

    monkeypatch.setattr(warehouse_build, "dispositions", real)
    warehouse_build.build_warehouse(spark, lines, target)
    assert warehouse_build.latest_version(spark, target) != first_version
    again = warehouse_build.open_published(spark, target)
    for table in ("visits", "patients", "insurers"):
        a, b = first.table(table), again.table(table)
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
