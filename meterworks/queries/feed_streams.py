"""Streaming queries that replay the stored feed in batches, in arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterworks.models.forest import fit_forest
from meterworks.models.versions import ModelVersion, get_current_version
from meterworks.operators.readings import filter_complete
from meterworks.plans.compact_predictions import (
    compact_predictions,
    summarize_predictions_by_date,
)
from meterworks.queries import shared_sql as sql
from meterworks.schema import POWER
from meterworks.sources.scratch import scratch_folder
from meterworks.sources.tables import load_table, table_path
from meterworks.streaming.adaptive_threshold import AdaptiveThreshold
from meterworks.streaming.deduplication import ReadingDeduplication
from meterworks.streaming.feed import REPLAY_LOADS, deliver_loads, read_feed, replay
from meterworks.streaming.feed_scoring import (
    AlertRouting,
    FeedScoring,
    ForestScoring,
    VersionedScoring,
)
from meterworks.streaming.forest_retraining import SelfRetrainingScoring
from meterworks.streaming.hourly_load import HourlyLoad
from meterworks.streaming.incidents import Incidents
from meterworks.streaming.linear_refit import LinearRefit
from meterworks.streaming.model_health import ModelHealth
from meterworks.streaming.prediction_log import PredictionLog
from meterworks.streaming.silences import SilentMeterMonitor


def stream_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed across restarts, the last with no new data, and return the predictions."""
    job = FeedScoring(spark, scratch_folder(spark, "scoring"))
    if version := _get_scoring_version(spark, data_dir):
        feed_dir = scratch_folder(spark, "feed")
        for _ in deliver_loads(load_table(spark, data_dir, "live_readings"), feed_dir):
            job.start(read_feed(spark, feed_dir), version).awaitTermination()
        job.start(read_feed(spark, feed_dir), version).awaitTermination()
    return job.read()


FEED_SCORES_SQL = f"""
WITH {sql.scoring("live_readings")}
SELECT reading_id, meter_id, ts, prediction, anom_thr, anom_err
FROM scored WHERE prediction IS NOT NULL
"""


def stream_alerts_two_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write predictions and alerts to separate sinks, and return the alerts."""
    job = AlertRouting(spark, scratch_folder(spark, "alerts"))
    if version := _get_scoring_version(spark, data_dir):
        _replay_feed(spark, data_dir, lambda feed: job.start(feed, version))
    return job.alerts.read()


FEED_ALERTS_SQL = f"""
WITH {sql.scoring("live_readings")}
SELECT reading_id, meter_id, ts, {sql.DISPLAY_COLUMNS} FROM scored WHERE is_alert
"""


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading with the model version that was active at its arrival time."""
    job = VersionedScoring(spark, scratch_folder(spark, "rollover"))
    _replay_feed(
        spark,
        data_dir,
        lambda feed: job.start(feed, table_path(data_dir, "scoring_versions")),
    )
    return job.predictions.read()


SCORES_AT_ARRIVAL_SQL = f"""
WITH {sql.scoring("live_readings", sql.USABLE_VERSIONS)}
SELECT reading_id, meter_id, version_id, prediction, anom_thr, anom_err
FROM scored WHERE prediction IS NOT NULL AND saved_at <= arrived_at
QUALIFY rank() OVER (PARTITION BY reading_id ORDER BY saved_at DESC, version_id DESC) = 1
"""


def stream_score_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest on the history, then score the feed and flag large errors."""
    job = ForestScoring(spark, scratch_folder(spark, "scoring"))
    if forest := fit_forest(
        filter_complete(load_table(spark, data_dir, "model_ready"))
    ):
        model_path = scratch_folder(spark, "forest")
        forest.write().overwrite().save(model_path)
        _replay_feed(spark, data_dir, lambda feed: job.start(feed, model_path), loads=1)
    return job.predictions.read()


def stream_forest_retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed in a single streaming query that retrains its random forest on error drift.

    Returns each complete reading with the ``forest_no`` that scored it. The replayed batches
    originally arrived days apart, so retraining is allowed to finish before the next batch.
    """
    history_df = load_table(spark, data_dir, "model_ready")
    feed_dir = scratch_folder(spark, "feed")
    job = SelfRetrainingScoring(history_df, scratch_folder(spark, "retraining"))
    if job.prepare():
        query = job.start(read_feed(spark, feed_dir), interval="0 seconds")
        try:
            for _ in deliver_loads(
                load_table(spark, data_dir, "live_readings"), feed_dir
            ):
                query.processAllAvailable()
                job.await_training()
        finally:
            query.stop()
    return job.predictions.read().select(
        "reading_id",
        "meter_id",
        "forest_no",
        F.col(POWER).alias("label"),
        "prediction",
        "anom_err",
    )


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first valid reading per meter and timestamp, dropping duplicates however late."""
    job = ReadingDeduplication(spark, scratch_folder(spark, "first-deliveries"))
    _replay_feed(spark, data_dir, job.start, in_any_order=False)
    return job.readings.read()


DEDUPLICATED_READINGS_SQL = f"""
SELECT meter_id, ts, reading_id, arrived_at, global_active_power
FROM live_readings WHERE ts IS NOT NULL AND {sql.HAS_POWER}
QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY arrived_at, reading_id) = 1
"""


def stream_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly load per meter incrementally, accepting readings up to 24 hours late."""
    job = HourlyLoad(spark, scratch_folder(spark, "hourly-load"))
    _replay_feed(spark, data_dir, job.start)
    return job.read()


HOURLY_LOAD_SQL = f"""
SELECT meter_id, date_trunc('hour', ts) AS hour_start, count(*) AS readings,
    avg(global_active_power) AS mean_power, max(global_active_power) AS max_power
FROM {sql.DEDUPLICATED_FEED} WHERE {sql.HAS_POWER} AND arrived_at <= ts + INTERVAL 24 HOUR GROUP BY 1, 2
"""


def stream_sliding_model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor volume, unscorable rows, alerts and RMSE in 1-hour windows with a 15-minute slide."""
    job = ModelHealth(spark, scratch_folder(spark, "health"))
    if version := _get_scoring_version(spark, data_dir):
        _replay_feed(spark, data_dir, lambda feed: job.start(feed, version))
    return job.read()


MODEL_HEALTH_SQL = f"""
WITH {sql.scoring("live_readings")}
SELECT time_bucket(INTERVAL 15 MINUTE, arrived_at) - back * INTERVAL 15 MINUTE AS window_start,
    count(*) AS readings, count(*) - count(prediction) AS unscorable,
    count(*) FILTER (is_alert) AS alerts, sqrt(avg(abs_error ** 2)) AS rmse
FROM scored, range(4) AS quarters(back) GROUP BY 1
"""


def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each meter's alerts into incidents, which late alerts may extend or merge."""
    job = Incidents(spark, scratch_folder(spark, "incidents"))
    if version := _get_scoring_version(spark, data_dir):
        _replay_feed(spark, data_dir, lambda feed: job.start(feed, version))
    return job.read()


INCIDENTS_SQL = f"""
WITH {sql.scoring(sql.DEDUPLICATED_FEED)},
linked AS (
    SELECT *, ts <= lag(ts) OVER (PARTITION BY meter_id ORDER BY ts) + INTERVAL 30 MINUTE AS goes_on
    FROM scored WHERE is_alert AND ts IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY meter_id ORDER BY ts) AS run
    FROM linked)
SELECT meter_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS alerts,
    max(global_active_power) AS peak_power
FROM numbered GROUP BY meter_id, run
"""


def stream_adaptive_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings above a running threshold computed from their meter's earlier arrivals."""
    job = AdaptiveThreshold(spark, scratch_folder(spark, "adaptive"))
    _replay_feed(spark, data_dir, job.start, in_any_order=False)
    return job.alerts.read()


ADAPTIVE_ALERTS_SQL = f"""
SELECT reading_id, meter_id, ts, global_active_power, count(*) OVER past AS baseline_rows,
    {sql.threshold(POWER, "OVER past")} AS threshold
FROM {sql.DEDUPLICATED_FEED} WHERE {sql.HAS_POWER}
WINDOW past AS (
    PARTITION BY meter_id ORDER BY arrived_at, reading_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY baseline_rows >= 30 AND global_active_power > threshold
"""


def stream_linear_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model on the history, update it from the feed, and return its coefficients."""
    job = LinearRefit(spark, scratch_folder(spark, "refit"))
    job.learn_history(load_table(spark, data_dir, "model_ready"))
    _replay_feed(spark, data_dir, job.start)
    return job.read()


def stream_silent_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open an alert when a meter sends no data for over an hour, and close it when data resumes."""
    job = SilentMeterMonitor(spark, scratch_folder(spark, "silences"))
    _replay_feed(spark, data_dir, job.start, in_any_order=False)
    return job.read()


SILENCES_SQL = """
SELECT meter_id, arrived_at AS last_seen,
    lead(arrived_at) OVER (PARTITION BY meter_id ORDER BY arrived_at) AS resumed_at,
    (epoch_us(coalesce(resumed_at, max(arrived_at) OVER ())) - epoch_us(arrived_at)) / 1e6
        AS silent_seconds
FROM live_readings QUALIFY silent_seconds > 3600
"""


def compact_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed to CSV, compact after the first and last batches, and summarize by date."""
    job = PredictionLog(spark, scratch_folder(spark, "scoring"))
    archive_dir = scratch_folder(spark, "archive")
    if version := _get_scoring_version(spark, data_dir):
        readings_df = load_table(spark, data_dir, "live_readings")
        feed_dir = scratch_folder(spark, "feed")
        for batch_index, _ in enumerate(deliver_loads(readings_df, feed_dir, loads=3)):
            job.start(
                read_feed(spark, feed_dir, in_any_order=True), version
            ).awaitTermination()
            if batch_index == 0:
                compact_predictions(spark, job.predictions.path, archive_dir)
    return summarize_predictions_by_date(
        compact_predictions(spark, job.predictions.path, archive_dir).table
    )


ARCHIVED_DATES_SQL = f"""
WITH {sql.scoring("live_readings")}
SELECT coalesce(ts, arrived_at)::DATE AS archive_date, count(*) AS predictions,
    count(DISTINCT meter_id) AS meters, count(*) FILTER (is_alert) AS alerts,
    avg(prediction) AS mean_prediction
FROM scored WHERE prediction IS NOT NULL GROUP BY 1
"""


def _get_scoring_version(spark: SparkSession, data_dir: str) -> ModelVersion | None:
    return get_current_version(load_table(spark, data_dir, "scoring_versions"))


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    loads: int = REPLAY_LOADS,
    in_any_order: bool = True,
) -> None:
    readings_df = load_table(spark, data_dir, "live_readings")
    replay(readings_df, scratch_folder(spark, "feed"), start_query, loads, in_any_order)
