"""Tests for random forests on inputs above the cache row limit, lowered so that a small table exceeds it."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from meterworks.models import binned_forest, forest
from meterworks.models.binned_forest import bin_readings, grow_nodes
from meterworks.models.features import assemble_features, holdout_split
from meterworks.models.validation import forest_rmse
from meterworks.queries import feed_streams, training
from meterworks.sources.tables import load_table
from meterworks.streaming.feed import deliver_loads, read_feed
from meterworks.streaming.forest_retraining import SelfRetrainingScoring
from tests.building import reading, write_tables, table
from tests.measuring import collect_stage_metrics

NUM_ROWS = 6000


def readings(first_id: int, count: int) -> list[dict]:
    samples = np.random.default_rng(first_id).random((count, 3)).tolist()
    return [
        reading(
            reading_id,
            4 * a + b + c / 10,
            global_intensity=20 * a,
            sub_metering_1=30 * a + 9 * b,
        )
        | {"voltage": 240 - 9 * b, "hour_of_day": reading_id % 24}
        for reading_id, (a, b, c) in enumerate(samples, first_id)
    ]


@pytest.fixture
def data_dir(tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(forest, "MAX_CACHED_ROWS", 100)
    monkeypatch.setattr(
        forest, "forest_input", lambda *_: pytest.fail("the rows were cached")
    )
    return write_tables(
        tmp_path,
        model_ready=readings(0, NUM_ROWS),
        live_readings=readings(NUM_ROWS, 100),
    )


def test_binned_forest_has_similar_accuracy_to_cached_and_reads_fewer_bytes(
    spark, data_dir
):
    (train, test), models = (
        holdout_split(load_table(spark, data_dir, "model_ready")),
        [],
    )
    binned_bytes, cached_bytes = (
        max(
            stage.input_bytes
            for stage in collect_stage_metrics(spark, lambda: models.append(fit(train)))
        )
        for fit in (forest.fit_forest, forest.grow_forest)
    )
    binned_model, cached_model = models
    assert binned_bytes < cached_bytes / 3
    assert (
        binned_model.getNumTrees,
        max(tree.depth for tree in binned_model.trees),
    ) == (50, 10)
    assert forest_rmse(binned_model, test) < 1.5 * forest_rmse(cached_model, test)
    expected_importances = cached_model.featureImportances.toArray()
    assert binned_model.featureImportances.toArray() == pytest.approx(
        expected_importances, abs=0.15
    )


def test_step_function_splits_once_and_bootstrap_is_independent_of_partitioning(spark):
    step_rows = (
        reading(n, 0.1 + 2 * (n % 24 > 9), hour_of_day=n % 24) for n in range(2400)
    )
    df = table(spark, "model_ready", step_rows)
    nodes, repartitioned_nodes = (
        [
            row.nodeData
            for row in grow_nodes(bin_readings(partitioned, 2400, 42), 20, 3).collect()
        ]
        for partitioned in (df.coalesce(1), df.repartition(5))
    )
    assert [(n.rawCount, n.split) for n in nodes] == [
        (n.rawCount, n.split) for n in repartitioned_nodes
    ]
    splits = [node for node in nodes if node.leftChild >= 0]
    assert {(node.id, *node.split.leftCategoriesOrThreshold) for node in splits} == {
        (0, 9.5)
    }
    assert [node.gain for node in splits] == pytest.approx(
        [node.impurity for node in splits]
    )
    assert {round(node.prediction, 9) for node in nodes if node.id} == {0.1, 2.1}
    root_weights = [node.impurityStats[0] for node in nodes if not node.id]
    assert np.mean(root_weights) == pytest.approx(2400, rel=0.02)
    assert len(set(root_weights)) > 10


def test_importances_sum_to_one_and_are_zero_for_constant_features(spark, data_dir):
    ranked = training.forest_feature_importance(spark, data_dir)
    importances = dict(ranked.select("feature", "importance").collect())
    assert sum(importances.values()) == pytest.approx(1)
    assert (
        importances["global_intensity"]
        > importances["hour_of_day"]
        > importances["sub_metering_2"]
        == 0
    )


def test_feed_is_scored_without_caching_history(spark, data_dir):
    scored = feed_streams.stream_score_forest(spark, data_dir).toPandas()
    assert sorted(scored["reading_id"]) == list(range(NUM_ROWS, NUM_ROWS + 100))
    assert ((scored["label"] - scored["prediction"]) ** 2).mean() < scored[
        "label"
    ].var() / 10


def test_tuning_fits_full_param_grid_without_caching_history(spark, data_dir):
    trials = training.forest_tuning(spark, data_dir).collect()
    rmse_by_params = {(row.trees, row.max_depth): row.validation_rmse for row in trials}
    assert set(rmse_by_params) == {(20, 5), (20, 10), (50, 5), (50, 10)}
    assert rmse_by_params[50, 10] < rmse_by_params[50, 5] < 0.5
    (best_trial,) = (row for row in trials if row.test_rmse is not None)
    assert best_trial.validation_rmse == min(rmse_by_params.values())


def test_both_models_are_trained_without_caching_history(spark, data_dir):
    metrics = training.train_forecast_models_job(spark, data_dir).first()
    assert metrics.train_rows + metrics.test_rows == NUM_ROWS
    assert metrics.forest_r2 > 0.9


def test_reloaded_binned_forest_predicts_holdout(spark, data_dir):
    train, test = (
        split.toPandas()
        for split in holdout_split(load_table(spark, data_dir, "model_ready"))
    )
    scored = training.forest_holdout_predictions(spark, data_dir).toPandas()
    assert sorted(scored["reading_id"]) == sorted(test["reading_id"])
    assert (
        scored["prediction"]
        .between(*train["global_active_power"].agg(["min", "max"]))
        .all()
    )
    assert ((scored["label"] - scored["prediction"]) ** 2).mean() < scored[
        "label"
    ].var() / 10


def test_drift_triggers_retraining_without_caching_history(spark, data_dir):
    history = load_table(spark, data_dir, "model_ready")
    feed_dir = f"{data_dir}/feed"
    job = SelfRetrainingScoring(history, f"{data_dir}/out", drift_ratio=0, drift_rows=1)
    list(deliver_loads(load_table(spark, data_dir, "live_readings"), feed_dir))
    job.start(read_feed(spark, feed_dir)).awaitTermination()
    job.await_training()
    rmse_by_version = dict(
        job.releases.read().select("forest_no", "holdout_rmse").collect()
    )
    assert set(rmse_by_version) == {1, 2}
    assert max(rmse_by_version.values()) < 0.5


def test_bitset_and_lookup_traversal_build_identical_trees(spark, monkeypatch):
    binned = bin_readings(
        table(spark, "model_ready", readings(0, 1003)).coalesce(1), 1003, 42
    )
    bitset_nodes = grow_nodes(binned, 2, 9).collect()
    monkeypatch.setattr(binned_forest, "_NARROW_LEVELS", 0)
    assert len(bitset_nodes) > 50
    assert bitset_nodes == grow_nodes(binned, 2, 9).collect()


@pytest.mark.parametrize("depth", [0, 12])
def test_batch_predictions_exactly_match_row_wise_predictions(
    spark, monkeypatch, depth
):
    df = table(spark, "model_ready", readings(0, 600)).coalesce(1)
    # Split thresholds lie midway between the even hours, so the odd hours fall exactly on them.
    model = forest.grow_forest(df.where("hour_of_day % 2 = 0"), 7, depth)
    expected = model.transform(assemble_features(df)).drop("features").collect()
    monkeypatch.setattr(
        type(model), "transform", lambda *_: pytest.fail("scored row by row")
    )
    assert forest.with_forest_prediction(df, model).collect() == expected
    null_feature_df = table(spark, "model_ready", [reading(1) | {"voltage": None}])
    with pytest.raises(PythonException, match="lacks a feature"):
        forest.with_forest_prediction(null_feature_df, model).collect()


def test_prediction_supports_categorical_splits(spark):
    hourly_rows = (reading(n, 0.5 + n % 2, hour_of_day=n % 24) for n in range(200))
    df = table(spark, "model_ready", hourly_rows).coalesce(1)
    df = df.withColumn("hour_of_day", df["hour_of_day"].cast("double"))
    categorical_df = df.withMetadata(
        "hour_of_day", {"ml_attr": {"type": "nominal", "num_vals": 24}}
    )
    model = forest.grow_forest(categorical_df, 20, 4)
    assert " in {" in model.toDebugString
    expected = model.transform(assemble_features(df)).drop("features").collect()
    assert forest.with_forest_prediction(df, model).collect() == expected
