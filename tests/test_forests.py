"""Tests for random forest accuracy on holdout data."""

import pytest

from meterworks.models.forest import forest_input
from meterworks.queries import feed_streams, training
from meterworks.schema import POWER
from tests.asking import parametrize_queries
from tests.brute_force import (
    compute_regression_metrics,
    hash_bucket,
    filter_finite,
    fit,
    split_train_test,
)
from tests.building import reading, table


@parametrize_queries(training.forest_tuning, over=["sample_dir"])
def test_tuning_evaluates_only_best_model_on_test_set(answer):
    df = filter_finite(answer.source("model_ready"))
    buckets = hash_bucket(df, 10)
    train = df[buckets < 6]
    validation = df[buckets.isin([6, 7])]
    result = answer.frame
    assert result[["trees", "max_depth"]].values.tolist() == [
        [20, 5],
        [20, 10],
        [50, 5],
        [50, 10],
    ]
    assert set(result["train_rows"]) == {len(train)}
    assert set(result["validation_rows"]) == {len(validation)}
    baseline_rmse = compute_regression_metrics(validation[POWER], train[POWER].mean())[
        "rmse"
    ]
    assert (result["validation_rmse"] < baseline_rmse).all()
    is_best = result.index == result["validation_rmse"].idxmin()
    assert (result["is_best"] == is_best).all()
    assert (result["test_rmse"].notna() == is_best).all()


@parametrize_queries(feed_streams.stream_score_forest, over=["sample_dir"])
def test_streaming_predictions_outperform_mean_baseline(answer):
    train, live = (
        filter_finite(answer.source(name)) for name in ("model_ready", "live_readings")
    )
    result = answer.frame
    assert sorted(result["reading_id"]) == sorted(live["reading_id"])
    error = result["label"] - result["prediction"]
    assert (result["anom_err"] == (error.abs() > 1.5)).all()
    assert (error**2).mean() <= ((live[POWER] - train[POWER].mean()) ** 2).mean() / 2


@parametrize_queries(feed_streams.stream_forest_retrain_on_drift, over=["sample_dir"])
def test_self_retraining_scores_every_complete_reading_once(answer):
    live = filter_finite(answer.source("live_readings"))
    result = answer.frame
    assert sorted(result["reading_id"]) == sorted(live["reading_id"])
    assert compute_regression_metrics(result["label"], result["prediction"])["r2"] > 0.5
    assert set(result["forest_no"]) == {1, 2}


def test_forest_input_partition_count_is_independent_of_core_count(spark, monkeypatch):
    df = table(spark, "model_ready", map(reading, range(100)))
    partition_counts = set()
    for cores in (2, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        partition_counts.add(forest_input(df, 1_000_000).rdd.getNumPartitions())
    assert partition_counts == {8}
