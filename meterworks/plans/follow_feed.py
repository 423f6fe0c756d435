"""Run one of the feed's streaming jobs on a watched directory of typed readings."""

from pyspark.sql import DataFrame, SparkSession

from meterworks.models.versions import load_current_version
from meterworks.streaming.adaptive_threshold import AdaptiveThreshold
from meterworks.streaming.deduplication import ReadingDeduplication
from meterworks.streaming.feed import REDELIVERY_WINDOW, read_feed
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

_MODEL_FREE_JOBS = {
    "dedup": ReadingDeduplication,
    "hourly-load": HourlyLoad,
    "adaptive": AdaptiveThreshold,
    "silences": SilentMeterMonitor,
}
_CURRENT_VERSION_JOBS = {
    "score": FeedScoring,
    "score-csv": PredictionLog,
    "alerts": AlertRouting,
    "health": ModelHealth,
    "incidents": Incidents,
}
_ARRIVAL_ORDERED_JOBS = ("dedup", "adaptive", "silences")
FEED_JOBS = (
    *_MODEL_FREE_JOBS,
    *_CURRENT_VERSION_JOBS,
    "rollover",
    "forest",
    "retraining",
    "refit",
)


def follow_feed(
    spark: SparkSession,
    job: str,
    folder: str,
    output: str,
    *,
    versions_path: str | None = None,
    history_path: str | None = None,
    forest_path: str | None = None,
    redelivery_window: str = REDELIVERY_WINDOW,
    max_files: int | None = None,
    interval: str | None = None,
) -> None:
    """Run one of ``FEED_JOBS`` until its stream terminates, resuming from its checkpoint."""

    def require_path(path: str | None, description: str) -> str:
        if path is None:
            raise ValueError(f"the {job} job needs the path of the {description}")
        return path

    def read_history() -> DataFrame:
        return spark.read.parquet(require_path(history_path, "history"))

    match job:
        case "rollover":
            stream = VersionedScoring(spark, output)
            inputs = [require_path(versions_path, "versions")]
        case "forest":
            stream = ForestScoring(spark, output)
            inputs = [require_path(forest_path, "forest")]
        case "retraining":
            stream = SelfRetrainingScoring(read_history(), output)
            inputs = []
        case "refit":
            stream, inputs = LinearRefit(spark, output), []
            stream.learn_history(read_history())
        case _ if job in _CURRENT_VERSION_JOBS:
            version = load_current_version(
                spark, require_path(versions_path, "versions")
            )
            stream = _CURRENT_VERSION_JOBS[job](spark, output)
            inputs = [version]
        case _:
            stream = _MODEL_FREE_JOBS[job](spark, output)
            inputs = []
    feed = read_feed(
        spark, folder, redelivery_window, max_files, job not in _ARRIVAL_ORDERED_JOBS
    )
    stream.start(feed, *inputs, interval=interval).awaitTermination()
