"""Retrain the linear model and promote it only if it outperforms the current version."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.numeric import double
from meterworks.models.co_moments import co_moments
from meterworks.models.linear import LinearModel
from meterworks.models.threshold import fit_threshold
from meterworks.models.versions import ModelVersion, get_current_version
from meterworks.operators.readings import (
    filter_complete,
    deduplicate_deliveries,
    filter_timestamped,
)
from meterworks.plans.result import JobResult, finish_job
from meterworks.schema import MODEL_COLUMNS, POWER
from meterworks.session import run_concurrently
from meterworks.sources.tables import create_small_dataframe

_DECISION_SCHEMA = (
    "current_version_id bigint, train_rows bigint, test_rows bigint, current_rmse double, "
    "candidate_rmse double, candidate_threshold double, promoted int"
)


def retrain(
    spark: SparkSession,
    table_path: str,
    feed_path: str,
    versions_path: str,
    saved_at: datetime | None = None,
) -> JobResult:
    """Fit a candidate on the history and promote it if it has a lower RMSE on unseen readings.

    The model and threshold are appended to the versions table as one row, effective from
    ``saved_at`` (default: the current UTC time). A candidate equivalent to the current version,
    as on a rerun, is not promoted.
    """
    history, feed, versions = map(
        spark.read.parquet, (table_path, feed_path, versions_path)
    )
    train = filter_complete(history)
    current, moments, threshold = run_concurrently(
        spark,
        lambda: get_current_version(versions),
        lambda: co_moments(train),
        lambda: fit_threshold(train).threshold,
    )
    model = LinearModel.of(*moments.solve()) if moments else None
    test_rows, current_rmse, candidate_rmse = _evaluate_on_unseen(
        history, feed, current.model if current else None, model
    )

    promoted = (
        None not in (current_rmse, candidate_rmse) and candidate_rmse < current_rmse
    )
    if promoted:
        candidate = ModelVersion(
            versions.agg(F.max("version_id")).first()[0] + 1,
            saved_at or datetime.now(UTC).replace(tzinfo=None),
            current.threshold if threshold is None else threshold,
            model,
        )
        promoted = not candidate.scores_like(current)
        if promoted:
            candidate.as_table(spark).write.mode("append").parquet(versions_path)

    decision = {
        "current_version_id": current.version_id if current else None,
        "train_rows": moments.rows if moments else 0,
        "test_rows": test_rows,
        "current_rmse": current_rmse,
        "candidate_rmse": candidate_rmse,
        "candidate_threshold": threshold,
        "promoted": int(promoted),
    }
    return finish_job(
        "retrain",
        create_small_dataframe(spark, _DECISION_SCHEMA, [decision.values()]),
        **decision,
    )


def _evaluate_on_unseen(
    history: DataFrame, feed: DataFrame, *models: LinearModel | None
) -> Row:
    """Count complete feed readings absent from the history and compute each model's RMSE on them.

    Both sides are reduced to one row per meter and timestamp before the anti-join to avoid skew.
    """
    join_keys = ["meter_id", "ts"]
    errors = {
        f"error_{index}": F.col(POWER) - model.prediction() if model else double(None)
        for index, model in enumerate(models)
    }
    unseen_errors = (
        deduplicate_deliveries(
            filter_timestamped(feed, MODEL_COLUMNS).withColumns(errors),
            *join_keys,
            *errors,
        )
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("rows"),
            *(F.sum(F.pow(name, 2)).alias(name) for name in errors),
        )
        .join(history.select(join_keys).distinct(), join_keys, "left_anti")
    )
    row_count = F.sum("rows")
    return unseen_errors.agg(
        F.coalesce(row_count, F.lit(0)),
        *(F.sqrt(F.sum(name) / row_count) for name in errors),
    ).first()
