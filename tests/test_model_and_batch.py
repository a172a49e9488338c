"""The pending-payment model clears its quality bar; the whole-script batch writes every result."""

from __future__ import annotations

from pyspark.sql import functions as F

from carepulse.operators import payment_model
from carepulse.plans import eda
from carepulse.sources.warehouse import open_warehouse
from tests.conftest import scale_dir


def test_pending_model_scores_every_held_out_visit(spark):
    wh = open_warehouse(spark, scale_dir("sf0.01"))
    fitted = payment_model.fit_and_score(wh)
    assert fitted.held_out_auc >= 0.65
    held_out = wh.visits.where(F.pmod("visit_id", F.lit(5)) == 0).select("visit_id")
    scores = fitted.scores
    assert scores.count() == held_out.count()
    assert scores.join(held_out, "visit_id", "left_anti").count() == 0
    bounds = scores.agg(F.min("pending_probability"), F.max("pending_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_identical_visits_get_identical_scores(spark):
    wh = open_warehouse(spark, scale_dir("sf0.01"))
    fitted = payment_model.fit_and_score(wh)
    features = [c for c in wh.visits.columns if c not in ("visit_id", "payment_status")]
    scored = wh.visits.join(fitted.scores, "visit_id")
    spread = scored.groupBy(*features).agg(F.countDistinct("pending_probability").alias("n"))
    assert spread.where("n > 1").count() == 0


def test_rows_to_learn_from_are_dealt_over_all_tasks(spark):
    rows = payment_model.features(open_warehouse(spark, scale_dir("sf0.001")))
    assert rows.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_batch_writes_every_result(spark, tmp_path):
    wh = open_warehouse(spark, scale_dir("sf0.001"))
    manifest = eda.run_eda(spark, wh, str(tmp_path / "eda")).collect()
    assert len(manifest) == len(eda.steps())
    assert {r.result_name for r in manifest} == {name for _, name, _ in eda.steps()}
    assert all(r.rows >= 0 for r in manifest)
    assert {r.result_name: r.rows for r in manifest}["kpi_summary"] == 7
    for view in ("report_patients", "report_providers", "report_departments"):
        assert spark.table(view).count() > 0


def test_shared_partials_give_the_same_results(spark, tmp_path):
    from carepulse.operators import rollup

    wh = open_warehouse(spark, scale_dir("odd"))
    path = str(tmp_path / "shared")
    rollup.shared_partials(wh.visits).write.parquet(path)
    shared = wh.with_visit_partials(rollup.split_shared(spark.read.parquet(path)))
    for _, name, analysis in eda.steps():
        direct = sorted(map(tuple, analysis(wh).collect()), key=str)
        reused = sorted(map(tuple, analysis(shared).collect()), key=str)
        assert direct == reused, name


def test_breakdowns_read_the_shared_partials_instead_of_visits(spark, tmp_path):
    from carepulse.operators import breakdowns, rollup

    wh = open_warehouse(spark, scale_dir("sf0.001"))
    path = str(tmp_path / "shared")
    rollup.shared_partials(wh.visits).write.parquet(path)
    shared = wh.with_visit_partials(rollup.split_shared(spark.read.parquet(path)))
    for analysis in (breakdowns.by_department, breakdowns.by_region, breakdowns.payment_status_share):
        text = analysis(shared)._jdf.queryExecution().executedPlan().toString()
        assert "IsNotNull(_set)" in text and "visits.parquet" not in text


def test_a_differently_defined_key_is_not_taken_from_the_shared_partials(spark, tmp_path):
    from carepulse.functions import bands
    from carepulse.functions import measures as M
    from carepulse.operators import rollup

    wh = open_warehouse(spark, scale_dir("sf0.001"))
    path = str(tmp_path / "shared")
    rollup.shared_partials(wh.visits).write.parquet(path)
    shared = wh.with_visit_partials(rollup.split_shared(spark.read.parquet(path)))
    custom = {"cost_band": bands.below(M.visit_cost(), ((100, "low"),), "high")}
    got = rollup.measure_by(shared, ["cost_band"], ["visit_count"], derived=custom)
    assert sorted(r.cost_band for r in got.collect()) == ["high", "low"]
    same = rollup.measure_by(shared, ["cost_band"], ["visit_count"], derived={"cost_band": bands.cost_band(M.visit_cost())})
    assert "IsNotNull(_set)" in same._jdf.queryExecution().executedPlan().toString()
