"""The visit streams reach the batch results, survive restarts, and never repeat a line."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carepulse.operators import loading
from carepulse.sources import extracts
from carepulse.streaming import monthly_stream, visit_stream
from tests.conftest import scale_dir


@pytest.fixture(scope="module")
def lines(spark):
    return extracts.read_extract_lines(spark, f"{scale_dir('sf0.001')}/extract_lines.parquet")


def land_in_two_waves(lines, landing):
    cut = lines.agg(F.percentile_approx(F.unix_timestamp("received_at"), 0.5)).first()[0]
    first = lines.where(F.unix_timestamp("received_at") <= cut)
    second = lines.where(F.unix_timestamp("received_at") > cut)
    return first, second, cut


def test_ingest_matches_batch_load_across_restarts(spark, lines, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    first, second, _ = land_in_two_waves(lines, landing)

    def run():
        stream = visit_stream.delivered_line_stream(spark, landing, files_per_batch=1)
        visit_stream.start_visit_ingest(
            stream, f"{work}/visits", f"{work}/quarantine", f"{work}/checkpoint", available_now=True
        ).awaitTermination()

    first.repartition(3).write.parquet(f"{landing}/wave=1")
    run()
    after_first = visit_stream.read_ingested_visits(spark, f"{work}/visits").count()
    second.repartition(3).write.parquet(f"{landing}/wave=2")
    run()
    run()
    got = visit_stream.read_ingested_visits(spark, f"{work}/visits")
    want = loading.load_visits(lines)
    assert 0 < after_first < got.count()
    assert got.count() == want.count()
    assert got.select("visit_id").distinct().count() == got.count()
    columns = [c for c in want.columns if c != "visit_id"]
    assert got.select(columns).exceptAll(want.select(columns)).count() == 0
    assert want.select(columns).exceptAll(got.select(columns)).count() == 0
    malformed = extracts.malformed_lines(lines).where(F.col("target_table") == "visits").count()
    assert spark.read.parquet(f"{work}/quarantine").count() == malformed


def test_monthly_stream_matches_batch_trend(spark, lines, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    first, second, _ = land_in_two_waves(lines, landing)

    def run():
        stream = visit_stream.delivered_line_stream(spark, landing, files_per_batch=2)
        monthly_stream.start_monthly_trend(
            stream, f"{work}/monthly", f"{work}/checkpoint", available_now=True
        ).awaitTermination()

    first.write.parquet(f"{landing}/wave=1")
    run()
    second.write.parquet(f"{landing}/wave=2")
    run()
    got = monthly_stream.read_monthly_trend(spark, f"{work}/monthly")
    typed = loading.load_visits(lines).where(F.col("date_of_visit").isNotNull())
    want = typed.groupBy(F.trunc("date_of_visit", "month").alias("visit_month")).agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.sum(F.col("treatment_cost").cast("long") + F.col("medication_cost")).alias("total_billed"),
        F.avg("satisfaction_score").alias("avg_satisfaction"),
    )
    g = {r.visit_month: (r.total_visits, r.total_billed, round(r.avg_satisfaction or 0, 9)) for r in got.collect()}
    w = {r.visit_month: (r.total_visits, r.total_billed, round(r.avg_satisfaction or 0, 9)) for r in want.collect()}
    assert g == w


def test_monthly_state_is_kept_in_few_parts_whatever_the_session_uses(spark, lines, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    lines.limit(500).write.parquet(landing)
    usual = spark.conf.get(monthly_stream.SHUFFLE_TASKS)
    stream = visit_stream.delivered_line_stream(spark, landing)
    monthly_stream.start_monthly_trend(stream, f"{work}/monthly", f"{work}/checkpoint", available_now=True).awaitTermination()
    parts = [part for part in (tmp_path / "work/checkpoint/state/0").iterdir() if part.name.isdigit()]
    assert len(parts) == monthly_stream.STATE_TASKS < int(usual)
    assert spark.conf.get(monthly_stream.SHUFFLE_TASKS) == usual


class SimulatedCrash(RuntimeError):
    """Raised by the test to stop a stream right after a batch wrote its output."""


def test_batch_replayed_after_a_crash_is_not_counted_twice(spark, lines, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    lines.repartition(4, "file_name").write.parquet(f"{landing}/all")
    write = visit_stream.visit_batch_writer(f"{work}/visits", f"{work}/quarantine")
    crashed = []

    def crash_once_after_writing(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise SimulatedCrash("stopped after writing, before the batch was committed")

    def run(fn):
        stream = visit_stream.delivered_line_stream(spark, landing, files_per_batch=1)
        query = (
            stream.writeStream.foreachBatch(fn)
            .option("checkpointLocation", f"{work}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    with pytest.raises(Exception):
        run(crash_once_after_writing)
    assert crashed == [1]
    run(write)
    got = visit_stream.read_ingested_visits(spark, f"{work}/visits")
    want = loading.load_visits(lines)
    assert got.count() == want.count()
    assert got.select("file_name", "line_no").distinct().count() == got.count()
    assert got.select("visit_id").distinct().count() == got.count()
