"""Tests for how streaming jobs handle failures, late data, model releases and drift."""

import threading
from itertools import batched

import pytest
from pyspark.errors import StreamingQueryException

from meterworks.models.forest import fit_forest
from meterworks.models.versions import ModelVersion
from meterworks.plans.score_files import score_files
from meterworks.session import default_settings
from meterworks.sources.incremental import AppendOnlyTable
from meterworks.sources.tables import table_path, write_table
from meterworks.streaming import forest_retraining
from meterworks.streaming.feed_scoring import (
    AlertRouting,
    ForestScoring,
    VersionedScoring,
)
from meterworks.streaming.hourly_load import HourlyLoad
from meterworks.streaming.incidents import Incidents
from meterworks.streaming.linear_refit import LinearRefit
from meterworks.streaming.model_health import ModelHealth
from tests.building import at, reading, write_tables, table, make_version_row
from tests.feeding import FileFeed, delete_last_commit

DEFAULT_VERSION = ModelVersion.from_row(make_version_row(1))


@pytest.fixture
def feed(spark, tmp_path) -> FileFeed:
    return FileFeed(spark, tmp_path / "feed")


def test_sink_failure_fails_query_and_restart_recovers(
    spark, tmp_path, feed, monkeypatch
):
    job = AlertRouting(spark, f"{tmp_path}/job")
    original_append = AppendOnlyTable.append

    def fail_on_alerts_append(sink, load_id, df):
        if sink is job.alerts:
            raise OSError("the alert folder is full")
        original_append(sink, load_id, df)

    feed.land(reading(1), reading(2, 6.55), reading(3, voltage=None))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is full"
    ):
        patch.setattr(AppendOnlyTable, "append", fail_on_alerts_append)
        feed.run(job.start, DEFAULT_VERSION)
    feed.run(job.start, DEFAULT_VERSION)
    expected_alert = (2, "ALERT: anomaly detected (real=6.550)")
    predictions_df = job.predictions.read().select("reading_id", "status")
    assert sorted(predictions_df.collect()) == [(1, "OK"), expected_alert]
    assert job.alerts.read().select("reading_id", "status").collect() == [
        expected_alert
    ]


def test_lateness_depends_on_per_row_event_and_arrival_times(spark, tmp_path, feed):
    job = HourlyLoad(spark, f"{tmp_path}/job")
    feed.land(reading(1, ts=at(days=900)))
    feed.run(job.start)
    feed.land(
        reading(2, arrived_at=at(hours=24)),
        reading(3, arrived_at=at(hours=24, seconds=1)),
    )
    feed.run(job.start)
    hourly_df = job.read().select("hour_start", "readings")
    assert sorted(hourly_df.collect()) == [(at(), 1), (at(days=900), 1)]
    assert job.late.read().select("reading_id").collect() == [(3,)]


def test_extremely_out_of_order_readings_are_not_dropped(spark, tmp_path, feed):
    load_job = HourlyLoad(spark, f"{tmp_path}/load")
    health_job = ModelHealth(spark, f"{tmp_path}/health")
    for reading_id, days in enumerate((900, 0, -30_000)):
        feed.land(*[reading(reading_id, arrived_at=at(days=days))] * 2)
        feed.run(load_job.start, redelivery_window="1 hour")
        feed.run(health_job.start, DEFAULT_VERSION, redelivery_window="1 hour")
    assert load_job.read().select("readings").collect() == [(2,)]
    assert load_job.late.read().select("reading_id").collect() == [(0,)]
    assert health_job.read().select("readings").collect() == [(2,)] * 12


def test_deduplication_state_is_evicted_after_redelivery_window(spark, tmp_path, feed):
    job = HourlyLoad(spark, f"{tmp_path}/job")
    state_metrics_conf = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
    }
    for reading_ids in batched(range(30), 10):
        feed.land(
            *(
                reading(reading_id, arrived_at=at(days=-30_000))
                for reading_id in reading_ids
            )
        )
        with default_settings(spark, state_metrics_conf):
            query = feed.run(job.start, redelivery_window="1 millisecond")
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 20


def test_late_alert_merges_incidents_across_month_boundary(spark, tmp_path, feed):
    job = Incidents(spark, f"{tmp_path}/job")
    start_ts, middle_ts, end_ts = (
        at(days=26, minutes=minutes) for minutes in (-31, -1, 29)
    )
    feed.land(reading(1, 6.0, ts=start_ts), reading(2, 8.0, ts=end_ts))
    feed.run(job.start, DEFAULT_VERSION)
    assert job.read().count() == 2
    feed.land(reading(3, 7.0, ts=middle_ts, arrived_at=at(days=400)))
    feed.run(job.start, DEFAULT_VERSION)
    assert job.read().collect() == [(1, start_ts, end_ts, 3, 8.0)]
    feed.land(reading(4, 9.0, ts=at(days=26, minutes=59), arrived_at=at(days=-400)))
    feed.run(job.start, DEFAULT_VERSION)
    assert job.read().collect() == [(1, start_ts, at(days=26, minutes=59), 4, 9.0)]


def test_refit_saves_one_model_per_batch_and_is_idempotent_on_replay(
    spark, tmp_path, feed
):
    job = LinearRefit(spark, f"{tmp_path}/job")
    rows = [reading(n, 0.5 * n, global_intensity=n) for n in range(9)]
    job.learn_history(table(spark, "model_ready", rows[:3]))
    feed.land(*rows[3:6])
    feed.run(job.start)
    delete_last_commit(tmp_path / "job")
    feed.land(*rows[5:])
    feed.run(job.start)
    assert sorted(job.models.read().select("fit_rows").distinct().collect()) == [
        (3,),
        (6,),
        (9,),
    ]
    coefficients = dict(job.read().select("term", "coefficient").collect())
    assert coefficients["global_intensity"] == pytest.approx(0.5)


def test_new_model_version_takes_effect_without_restart(spark, tmp_path, feed):
    job = VersionedScoring(spark, f"{tmp_path}/job")
    versions_path = f"{tmp_path}/versions"
    write_table(table(spark, "scoring_versions", [make_version_row(1)]), versions_path)
    query = job.start(feed.stream(), versions_path, interval="0 seconds")
    try:
        feed.land(
            reading(1, 2.0),
            reading(2, arrived_at=at(days=-31)),
            reading(3, voltage=None),
        )
        query.processAllAvailable()
        new_version = make_version_row(2, saved_at=at(), threshold=1.0)
        table(spark, "scoring_versions", [new_version]).write.mode("append").parquet(
            versions_path
        )
        feed.land(reading(4, 2.0))
        query.processAllAvailable()
    finally:
        query.stop()
    predictions_df = job.predictions.read().select(
        "reading_id", "version_id", "anom_thr"
    )
    assert sorted(predictions_df.collect()) == [(1, 1, 0), (4, 2, 1)]
    quarantine_df = job.quarantine.read().select("reading_id", "reason")
    assert sorted(quarantine_df.collect()) == [(2, "no_version"), (3, "unscorable")]


def test_scoring_continues_while_forest_retrains_after_drift(
    spark, tmp_path, feed, monkeypatch
):
    def make_readings(start_id, slope, voltage):
        return [
            reading(n, slope * (n % 8), global_intensity=n % 8, voltage=voltage)
            for n in range(start_id, start_id + 240)
        ]

    history_df = table(spark, "model_ready", make_readings(0, 0.25, 230.0))
    job = forest_retraining.SelfRetrainingScoring(history_df, f"{tmp_path}/job")
    query = job.start(feed.stream(), interval="0 seconds")
    training_unblocked = threading.Event()
    monkeypatch.setattr(
        forest_retraining,
        "fit_forest",
        lambda df: training_unblocked.wait(120) and fit_forest(df),
    )
    try:
        for start_id in (1000, 2000):
            feed.land(*make_readings(start_id, 1.0, 400.0))
            query.processAllAvailable()
        training_unblocked.set()
        job.await_training()
        feed.land(*make_readings(3000, 1.0, 400.0)[:100])
        query.processAllAvailable()
    finally:
        training_unblocked.set()
        query.stop()
    predictions_pdf = job.predictions.read().toPandas()
    assert predictions_pdf["forest_no"].value_counts().to_dict() == {1: 480, 2: 100}
    abs_error = (
        predictions_pdf["global_active_power"] - predictions_pdf["prediction"]
    ).abs()
    mae_by_forest = abs_error.groupby(predictions_pdf["forest_no"]).mean()
    assert mae_by_forest[2] < mae_by_forest[1] / 2

    restarted_job = forest_retraining.SelfRetrainingScoring(
        history_df, f"{tmp_path}/job"
    )
    feed.land(reading(4000))
    feed.run(restarted_job.start)
    assert (
        restarted_job.predictions.read().where("reading_id = 4000").first()["forest_no"]
        == 2
    )


def test_drift_detection_includes_errors_from_before_restart(spark, tmp_path, feed):
    history_df = table(spark, "model_ready", map(reading, range(20)))
    for start_id in (100, 200):
        job = forest_retraining.SelfRetrainingScoring(
            history_df, f"{tmp_path}/job", drift_rows=5
        )
        feed.land(
            *(reading(reading_id, 9.0) for reading_id in range(start_id, start_id + 3))
        )
        feed.run(job.start)
        job.await_training()
        assert len(job.releases.loads()) == start_id // 100


def test_forest_scoring_quarantines_incomplete_readings(spark, tmp_path, feed):
    fit_forest(table(spark, "model_ready", [reading(1)]), trees=2).save(
        f"{tmp_path}/forest"
    )
    job = ForestScoring(spark, f"{tmp_path}/job")
    feed.land(reading(2), reading(3, None), reading(4, voltage=float("nan")))
    feed.run(job.start, f"{tmp_path}/forest")
    assert job.predictions.read().select("reading_id").collect() == [(2,)]
    assert sorted(job.quarantine.read().select("reading_id").collect()) == [(3,), (4,)]


def test_file_stream_reads_each_file_once_and_previews_alerts(spark, tmp_path, capsys):
    versions_path = table_path(
        write_tables(tmp_path, scoring_versions=[make_version_row(1)]),
        "scoring_versions",
    )
    input_dir = tmp_path / "incoming"
    output_dir = tmp_path / "out"

    def run_scoring():
        paths = (
            str(input_dir),
            versions_path,
            str(output_dir),
            f"{tmp_path}/checkpoint",
        )
        predictions_df = score_files(spark, *paths, preview_alerts_only=True)
        return sorted(row["ts_text"] for row in predictions_df.collect())

    assert run_scoring() == []
    # The lines are synthetic; the second data line has a malformed voltage.
    (input_dir / "a.csv").write_text(
        "header\ncalm,1,0,230,4,0,0,0,1,1,1,0\nx,1,0,bad,4,0,0,0,1,1,1,0"
    )
    assert run_scoring() == run_scoring() == ["calm"]
    (input_dir / "b.csv").write_text("header\nsurge,9,0,230,4,0,0,0,1,1,1,0")
    assert run_scoring() == ["calm", "surge"]
    assert spark.read.parquet(f"{output_dir}/quarantine").select(
        "bad_position"
    ).collect() == [(4,)]
    assert {
        file.read_text().split("\n")[0]
        for file in output_dir.glob("predictions/*/*.csv")
    } == {"ts_text,real,pred,error,anom_thr,anom_err,status"}
    stdout = capsys.readouterr().out
    assert "surge" in stdout and "calm" not in stdout
    with pytest.raises(ValueError, match="another checkpoint"):
        score_files(
            spark,
            str(input_dir),
            versions_path,
            str(output_dir),
            f"{tmp_path}/new-checkpoint",
        )
