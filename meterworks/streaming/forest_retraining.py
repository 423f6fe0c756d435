"""Streaming random forest scoring with automatic retraining when prediction error drifts."""

import json
import math
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterworks.models.features import holdout_split
from meterworks.models.forest import fit_forest
from meterworks.models.validation import forest_rmse
from meterworks.operators.readings import deduplicate_deliveries, filter_incomplete
from meterworks.schema import FEED_SCHEMA, MODEL_COLUMNS, MODEL_FIELDS, POWER
from meterworks.sources.files import SharedPath
from meterworks.sources.incremental import AppendOnlyTable
from meterworks.sources.tables import create_small_dataframe
from meterworks.streaming.feed_scoring import score_with_forest
from meterworks.streaming.runner import for_each_batch

# Drift is detected when RMSE over at least DRIFT_ROWS rows exceeds DRIFT_RATIO * holdout RMSE.
DRIFT_RATIO = 1.2
DRIFT_ROWS = 200

_PREDICTIONS_SCHEMA = (
    f"reading_id bigint, meter_id bigint, {MODEL_FIELDS}, forest_no int, prediction double, "
    "anom_err int"
)
_RELEASES_SCHEMA = "forest_no int, holdout_rmse double, drifted_rmse double"


class _ForestRelease(NamedTuple):
    number: int
    forest: RandomForestRegressionModel
    holdout_rmse: float | None


class SelfRetrainingScoring:
    """Scores the feed with the latest random forest and retrains in the background.

    Each new model is trained on the historical data plus all readings scored so far. It is saved,
    recorded in ``releases`` and used from the next batch on. Retraining never blocks scoring, and a
    restart resumes with the latest released model and its accumulated error statistics.
    """

    def __init__(
        self,
        history_df: DataFrame,
        output: str,
        drift_ratio: float = DRIFT_RATIO,
        drift_rows: int = DRIFT_ROWS,
    ) -> None:
        spark = history_df.sparkSession
        self._spark = spark
        self._history = history_df
        self._output = output
        self._drift_ratio = drift_ratio
        self._drift_rows = drift_rows
        self.predictions = AppendOnlyTable(
            spark, f"{output}/predictions", _PREDICTIONS_SCHEMA
        )
        self.quarantine = AppendOnlyTable(spark, f"{output}/quarantine", FEED_SCHEMA)
        self.releases = AppendOnlyTable(spark, f"{output}/releases", _RELEASES_SCHEMA)
        self._trainer = ThreadPoolExecutor(
            max_workers=1, thread_name_prefix="retraining"
        )
        self._training: Future[_ForestRelease] | None = None
        self._current: _ForestRelease | None = None
        self._watched = SharedPath(spark, f"{output}/watched.json")

    def prepare(self) -> bool:
        """Load the latest model or train the first. Return False if there is no training data."""
        if self._current is None:
            release_numbers = [int(number) for number in self.releases.loads()]
            self._current = (
                self._load(max(release_numbers))
                if release_numbers
                else self._train(1, None)
            )
        return self._current is not None

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Score new readings, resuming from the checkpoint. A training error fails the next batch."""
        if not self.prepare():
            raise ValueError("the history has no complete readings to train on")
        return for_each_batch(
            feed_df, self._write, f"{self._output}/checkpoint", interval
        )

    def await_training(self) -> None:
        """Block until any in-progress training run has released its model."""
        if future := self._training:
            future.result()

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._training and self._training.done():
            self._current, self._training = self._training.result(), None
        scored_df = score_with_forest(batch_df, self._current.forest)
        versioned_df = scored_df.withColumn("forest_no", F.lit(self._current.number))
        self.predictions.append(batch_id, versioned_df)
        self.quarantine.append(batch_id, filter_incomplete(batch_df))
        if self._training is None:
            self._watch(batch_id)

    def _watch(self, batch_id: int) -> None:
        """Accumulate errors until there are enough rows to test for drift, and retrain on drift."""
        last_batch_id, row_count, sse = self._watched.read_json() or (-1, 0, 0.0)
        if batch_id <= last_batch_id:
            return
        residual = F.col(POWER) - F.col("prediction")
        predictions_df = self.predictions.read(batch_id).filter(
            F.col("forest_no") == self._current.number
        )
        batch_row_count, batch_sse = predictions_df.agg(
            F.count("*"), F.sum(residual * residual)
        ).first()
        row_count = row_count + batch_row_count
        sse = sse + (batch_sse or 0.0)
        if row_count >= self._drift_rows:
            rmse = math.sqrt(sse / row_count)
            row_count = 0
            sse = 0.0
            if rmse > self._drift_ratio * (self._current.holdout_rmse or 0.0):
                self._training = self._trainer.submit(
                    self._retrain, self._current.number + 1, rmse
                )
        self._watched.write_text(json.dumps([batch_id, row_count, sse]))

    def _retrain(self, number: int, drifted_rmse: float) -> _ForestRelease:
        # Under fair scheduling, a dedicated pool keeps training from starving the stream.
        self._spark.sparkContext.setLocalProperty("spark.scheduler.pool", "retraining")
        return self._train(number, drifted_rmse)

    def _train(self, number: int, drifted_rmse: float | None) -> _ForestRelease | None:
        scored_df = deduplicate_deliveries(self.predictions.read(), *MODEL_COLUMNS)
        train_df, test_df = holdout_split(
            self._history.select(scored_df.columns).unionByName(scored_df)
        )
        model = fit_forest(train_df)
        if model is None:
            return None
        model.write().overwrite().save(self._forest_path(number))
        holdout_rmse = forest_rmse(model, test_df)
        release_df = create_small_dataframe(
            self._spark, _RELEASES_SCHEMA, [(number, holdout_rmse, drifted_rmse)]
        )
        self.releases.append(number, release_df)
        return _ForestRelease(number, model, holdout_rmse)

    def _load(self, number: int) -> _ForestRelease:
        model = RandomForestRegressionModel.load(self._forest_path(number))
        return _ForestRelease(
            number, model, self.releases.read(number).first()["holdout_rmse"]
        )

    def _forest_path(self, number: int) -> str:
        return f"{self._output}/forests/{number}"
