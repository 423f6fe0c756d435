"""Score CSV files in a watched directory with a saved model, quarantining invalid input."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from meterworks.models.linear import LinearModel, load_linear
from meterworks.models.threshold import load_threshold
from meterworks.models.versions import load_current_version
from meterworks.streaming.file_scoring import FileScoring


def load_model_and_threshold(
    spark: SparkSession, model_path: str, threshold_path: str | None = None
) -> tuple[LinearModel, float | None]:
    """Load a saved model and its threshold.

    Without ``threshold_path``, both come from the current version in the table at ``model_path``.
    """
    if threshold_path:
        return (
            load_linear(spark, model_path),
            load_threshold(spark, threshold_path).threshold,
        )
    version = load_current_version(spark, model_path)
    return version.model, version.threshold


def score_files(
    spark: SparkSession,
    folder: str,
    model_path: str,
    output: str,
    checkpoint: str | None = None,
    threshold_path: str | None = None,
    **options: Any,
) -> DataFrame:
    """Run the scoring stream until it terminates and return all predictions.

    The model and threshold are loaded once. ``options`` are passed to ``FileScoring.start``.
    """
    model, threshold = load_model_and_threshold(spark, model_path, threshold_path)
    job = FileScoring(spark, output, checkpoint)
    job.start(folder, model, threshold, **options).awaitTermination()
    return job.predictions.read()
