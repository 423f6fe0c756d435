"""Scoring metrics over a one-hour sliding window: volume, unscorable rows, alerts and RMSE."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterworks.models.versions import ModelVersion, score_with_version
from meterworks.operators.scoring import is_alert, is_scored
from meterworks.sources.incremental import MergeOnReadTable
from meterworks.streaming.runner import for_each_batch

WINDOW = "60 minutes"
SLIDE = "15 minutes"

_KEY = ("day", "window_start")
_COUNT_COLUMNS = ("readings", "unscorable", "alerts")
_SCHEMA = (
    "window_start timestamp_ntz, readings bigint, unscorable bigint, alerts bigint, "
    "errors bigint, squared_error double, day date"
)


class ModelHealth:
    """Maintains one row of metrics per arrival-time window, including open windows.

    Aggregates are stored in a table rather than streaming state, so a late-arriving file can
    still update any window.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._checkpoint = f"{output}/checkpoint"
        self._windows = MergeOnReadTable(
            spark, f"{output}/windows", _SCHEMA, _KEY, _aggregate_windows, "day"
        )

    def start(
        self, feed: DataFrame, version: ModelVersion, interval: str | None = None
    ) -> StreamingQuery:
        """Start scoring the feed and updating window metrics, resuming from the checkpoint."""

        def write_batch(scored_df: DataFrame, batch_id: int) -> None:
            window_start = F.col("window.start")
            batch_metrics = scored_df.groupBy(
                F.window("arrived_at", WINDOW, SLIDE)
            ).agg(
                F.count("*").alias("readings"),
                F.count_if(~is_scored()).alias("unscorable"),
                F.count_if(is_alert()).alias("alerts"),
                F.count("abs_error").alias("errors"),
                F.sum(F.pow("abs_error", 2)).alias("squared_error"),
            )
            key_columns = {
                "window_start": window_start,
                "day": window_start.cast("date"),
            }
            self._windows.merge(batch_id, batch_metrics.withColumns(key_columns))

        return for_each_batch(
            score_with_version(feed, version), write_batch, self._checkpoint, interval
        )

    def read(self) -> DataFrame:
        """Return the current metrics for each non-empty window."""
        rmse = F.sqrt(F.try_divide("squared_error", "errors")).alias("rmse")
        return self._windows.read().select("window_start", *_COUNT_COLUMNS, rmse)


def _aggregate_windows(windows: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "errors", "squared_error")
    )
    return windows.groupBy(*_KEY).agg(*sum_exprs)
