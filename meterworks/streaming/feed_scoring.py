"""Scoring jobs for the typed feed. They are stateless apart from their checkpointed offsets."""

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterworks.functions.clock import timestamp_ntz_literal
from meterworks.functions.numeric import all_finite
from meterworks.models.forest import with_forest_prediction
from meterworks.models.linear import predict_from_row_weights
from meterworks.models.versions import (
    ModelVersion,
    score_with_version,
    get_effective_versions,
)
from meterworks.operators.readings import filter_complete, filter_incomplete
from meterworks.operators.scoring import (
    DISPLAY_FIELDS,
    STATUS_OK,
    score,
    with_display_columns,
)
from meterworks.schema import FEATURES, FEED_SCHEMA, POWER
from meterworks.sources.files import SharedPath
from meterworks.sources.incremental import AppendOnlyTable
from meterworks.sources.tables import create_small_dataframe
from meterworks.streaming.runner import for_each_batch, start_query

_IDS = "reading_id bigint, meter_id bigint"
_SCORES = "prediction double, anom_thr int, anom_err int"


class FeedScoring:
    """Appends a prediction for every scorable reading to a single Parquet directory.

    Spark's file sink logs the files of each committed batch, and its readers see only those files.
    """

    _SCHEMA = f"{_IDS}, ts timestamp_ntz, {_SCORES}"

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._checkpoint = f"{output}/checkpoint"
        self._predictions = f"{output}/predictions"

    def start(
        self, feed_df: DataFrame, version: ModelVersion, interval: str | None = None
    ) -> StreamingQuery:
        """Score new readings, resuming from the checkpoint."""
        scored_df = score_with_version(feed_df.filter(all_finite(FEATURES)), version)
        writer = scored_df.select(StructType.fromDDL(self._SCHEMA).names).writeStream
        sink = writer.format("parquet").option("path", self._predictions)
        return start_query(sink, self._checkpoint, interval)

    def read(self) -> DataFrame:
        """Read the predictions from all committed batches."""
        if not SharedPath(self._spark, self._predictions).exists():
            return create_small_dataframe(self._spark, self._SCHEMA)
        return self._spark.read.schema(self._SCHEMA).parquet(self._predictions)


class AlertRouting:
    """Writes all scored rows to ``predictions`` and anomalies to ``alerts``, reading the feed once."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._checkpoint = f"{output}/checkpoint"
        schema = f"{_IDS}, ts timestamp_ntz, {DISPLAY_FIELDS}"
        self.predictions = AppendOnlyTable(spark, f"{output}/predictions", schema)
        self.alerts = AppendOnlyTable(spark, f"{output}/alerts", schema)

    def start(
        self, feed_df: DataFrame, version: ModelVersion, interval: str | None = None
    ) -> StreamingQuery:
        """Score new readings, resuming from the checkpoint. The query fails if either sink fails."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.predictions.append(batch_id, batch_df)
            predictions_df = self.predictions.read(batch_id)
            self.alerts.append(
                batch_id, predictions_df.filter(F.col("status") != STATUS_OK)
            )

        scored_df = score_with_version(feed_df.filter(all_finite(FEATURES)), version)
        return for_each_batch(
            with_display_columns(scored_df), write_batch, self._checkpoint, interval
        )


class VersionedScoring:
    """Scores each reading with the model version in effect at its arrival time.

    The versions table is reloaded for every batch, so a release needs no restart. Readings
    that are unscorable or arrived before the first release are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._checkpoint = f"{output}/checkpoint"
        self.predictions = AppendOnlyTable(
            spark, f"{output}/predictions", f"{_IDS}, version_id bigint, {_SCORES}"
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{output}/quarantine", f"{FEED_SCHEMA}, reason string"
        )

    def start(
        self, feed_df: DataFrame, versions_path: str, interval: str | None = None
    ) -> StreamingQuery:
        """Score new readings, resuming from the checkpoint."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            min_arrival, max_arrival = batch_df.agg(
                F.min("arrived_at"), F.max("arrived_at")
            ).first()
            if min_arrival is None:
                return
            versions = get_effective_versions(
                self._spark.read.parquet(versions_path), min_arrival, max_arrival
            )
            versioned_df = batch_df.withColumn(
                "chosen", _version_index_at_arrival(versions)
            )
            is_scorable = F.isnotnull("chosen") & all_finite(FEATURES)
            reason = F.when(F.isnull("chosen"), "no_version").otherwise("unscorable")
            quarantine_df = versioned_df.filter(~is_scorable).withColumn(
                "reason", reason
            )
            self.quarantine.append(batch_id, quarantine_df)
            if versions:
                scored_df = _score_with_assigned_versions(
                    versioned_df.filter(is_scorable), versions
                )
                self.predictions.append(batch_id, scored_df)

        return for_each_batch(feed_df, write_batch, self._checkpoint, interval)


class ForestScoring:
    """Scores complete readings with a saved random forest and writes the rest to ``quarantine``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._checkpoint = f"{output}/checkpoint"
        self.predictions = AppendOnlyTable(
            spark,
            f"{output}/predictions",
            f"{_IDS}, label double, prediction double, anom_err int",
        )
        self.quarantine = AppendOnlyTable(spark, f"{output}/quarantine", FEED_SCHEMA)

    def start(
        self, feed_df: DataFrame, forest_path: str, interval: str | None = None
    ) -> StreamingQuery:
        """Load the model once and score new readings, resuming from the checkpoint."""
        model = RandomForestRegressionModel.load(forest_path)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.predictions.append(batch_id, score_with_forest(batch_df, model))
            self.quarantine.append(batch_id, filter_incomplete(batch_df))

        return for_each_batch(feed_df, write_batch, self._checkpoint, interval)


def score_with_forest(
    readings_df: DataFrame, model: RandomForestRegressionModel
) -> DataFrame:
    """Score complete readings, adding ``label``, ``prediction`` and the error rule's columns."""
    predictions_df = with_forest_prediction(filter_complete(readings_df), model)
    return score(predictions_df, F.col("prediction"), threshold=None).withColumn(
        "label", F.col(POWER)
    )


def _version_index_at_arrival(versions_newest_first: list[ModelVersion]) -> Column:
    """Return the index of the version in effect at arrival, or null before the oldest version."""
    version_index = F.when(F.lit(False), F.lit(None).cast("int"))
    for index, version in enumerate(versions_newest_first):
        version_index = version_index.when(
            F.col("arrived_at") >= timestamp_ntz_literal(version.saved_at), index
        )
    return version_index


def _score_with_assigned_versions(
    readings_df: DataFrame, versions: list[ModelVersion]
) -> DataFrame:
    model_params = F.get(F.array(*map(ModelVersion.as_literal, versions)), "chosen")
    with_params_df = readings_df.withColumn("settings", model_params).select(
        "*", "settings.*"
    )
    return score(with_params_df, predict_from_row_weights(), F.col("threshold"))
