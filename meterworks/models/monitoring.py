"""Performance monitoring for released models and their anomaly rules on the live feed."""

from functools import reduce
from itertools import batched, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.functions.statistics import regression_metrics, mae, rmse
from meterworks.models.linear import predict_from_row_weights
from meterworks.models.versions import (
    ModelVersion,
    score_with_version,
    iter_usable_versions,
)
from meterworks.operators.readings import filter_complete, deduplicate_deliveries
from meterworks.operators.scoring import score
from meterworks.schema import MODEL_COLUMNS, POWER
from meterworks.sources.tables import create_small_dataframe

_COMPARISON_SCHEMA = (
    "version_id bigint, readings bigint, rmse double, mae double, r2 double, "
    "threshold_alerts bigint, error_alerts bigint"
)

# Versions are embedded in the query plan as literals, with one pass over the feed per batch.
_VERSIONS_PER_PASS = 64


def rule_agreement(feed: DataFrame, version: ModelVersion | None) -> DataFrame:
    """Count readings and meters for each of the four combinations of the two anomaly flags."""
    flags = ("anom_thr", "anom_err")
    combinations = create_small_dataframe(
        feed.sparkSession,
        "anom_thr int, anom_err int",
        product((0, 1), (0, 1)) if version else (),
    )
    return (
        _score_and_deduplicate(feed, version, "meter_id", POWER, "abs_error", *flags)
        .unionByName(combinations, allowMissingColumns=True)
        .groupBy(*flags)
        .agg(
            F.count("reading_id").alias("readings"),
            F.count_distinct("meter_id").alias("meters"),
            F.avg(POWER).alias("mean_power"),
            F.avg("abs_error").alias("mean_abs_error"),
        )
    )


def compute_error_metrics(
    feed: DataFrame, version: ModelVersion | None, *keys: str
) -> DataFrame:
    """Compute bias and error metrics by ``keys``. Positive bias means the model underpredicts."""
    error = F.col(POWER) - F.col("prediction")
    return (
        _score_and_deduplicate(feed, version, *keys, POWER, "prediction", "anom_err")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("readings"),
            F.avg(error).alias("bias"),
            mae(error).alias("mae"),
            rmse(error).alias("rmse"),
            F.sum("anom_err").alias("error_alerts"),
        )
    )


def compare_versions(feed: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute regression metrics and alert counts for every usable version on the same readings."""
    readings = deduplicate_deliveries(filter_complete(feed), *MODEL_COLUMNS)
    batch_metrics = (
        _evaluate_versions(readings, batch)
        for batch in batched(iter_usable_versions(versions), _VERSIONS_PER_PASS)
    )
    return reduce(
        DataFrame.unionByName,
        batch_metrics,
        create_small_dataframe(feed.sparkSession, _COMPARISON_SCHEMA),
    )


def _evaluate_versions(
    readings: DataFrame, versions: tuple[ModelVersion, ...]
) -> DataFrame:
    with_versions = readings.select(
        "*", F.inline(F.array(*map(ModelVersion.as_literal, versions)))
    )
    version_ids = create_small_dataframe(
        readings.sparkSession,
        "version_id bigint",
        [(version.version_id,) for version in versions],
    )
    return (
        score(with_versions, predict_from_row_weights(), F.col("threshold"))
        .unionByName(version_ids, allowMissingColumns=True)
        .groupBy("version_id")
        .agg(
            F.count(POWER).alias("readings"),
            *regression_metrics(F.col(POWER), F.col("prediction")),
            F.count_if(F.col("anom_thr") == 1).alias("threshold_alerts"),
            F.count_if(F.col("anom_err") == 1).alias("error_alerts"),
        )
    )


def _score_and_deduplicate(
    feed: DataFrame, version: ModelVersion | None, *columns: str
) -> DataFrame:
    """Score and deduplicate complete deliveries. Scoring first avoids shuffling the features."""
    return deduplicate_deliveries(
        score_with_version(filter_complete(feed), version), *columns
    )
