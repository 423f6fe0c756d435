"""Tests that saved models reload, including in another process, and match the reported results."""

import json
import subprocess
import sys

import pytest
from pyspark.ml.regression import RandomForestRegressionModel

from meterworks.models.linear import load_linear
from meterworks.plans.train import train_models
from meterworks.queries import training
from meterworks.schema import FEATURES
from meterworks.sources.tables import table_path
from tests.building import reading, write_tables

SUBPROCESS_PREDICT_SCRIPT = """
import json, sys
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegressionModel, RandomForestRegressionModel
from pyspark.sql import SparkSession

SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
models = LinearRegressionModel.load(sys.argv[1]), RandomForestRegressionModel.load(sys.argv[2])
print([model.predict(Vectors.dense(json.loads(sys.argv[3]))) for model in models])
"""

ROWS = [
    reading(reading_id, 0.25 * (reading_id % 8), global_intensity=reading_id % 8)
    for reading_id in range(200)
]


@pytest.fixture
def data_dir(tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(
        training, "scratch_folder", lambda _, purpose: f"{tmp_path}/{purpose}"
    )
    return write_tables(tmp_path, model_ready=ROWS)


def test_saved_linear_and_forest_models_predict_in_subprocess(spark, data_dir):
    model_paths = [f"{data_dir}/linear", f"{data_dir}/forest"]
    train_models(spark, table_path(data_dir, "model_ready"), *model_paths)
    features_json = json.dumps([ROWS[6][name] for name in FEATURES])
    command = [
        sys.executable,
        "-c",
        SUBPROCESS_PREDICT_SCRIPT,
        *model_paths,
        features_json,
    ]
    stdout = subprocess.check_output(command, text=True, timeout=300)
    linear_prediction, forest_prediction = json.loads(stdout.splitlines()[-1])
    assert linear_prediction == pytest.approx(1.5)
    assert 0.9 < forest_prediction <= 1.75


def test_tuning_saves_best_model(spark, data_dir):
    best_params = training.forest_tuning(spark, data_dir).filter("is_best = 1").first()
    model = RandomForestRegressionModel.load(f"{data_dir}/forest")
    assert (model.getNumTrees, model.getMaxDepth()) == (
        best_params["trees"],
        best_params["max_depth"],
    )


def test_trimmed_refit_saves_final_model(spark, data_dir, tmp_path):
    write_tables(
        tmp_path, model_ready=[*ROWS, reading(200, 30.0, global_intensity=7.0)]
    )
    assert training.trimmed_linear_refit(spark, data_dir).count() == 2
    model = load_linear(spark, f"{data_dir}/trimmed-model")
    assert model.weights["global_intensity"] == pytest.approx(0.25)
