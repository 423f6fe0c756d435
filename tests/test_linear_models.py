"""Check the linear models against a direct least-squares fit on the input rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegressionModel

from meterworks.models.features import assemble_features
from meterworks.models.linear import (
    LinearModel,
    fit_linear,
    fit_linear_ml,
    load_linear,
    profile_training_data,
)
from meterworks.operators.readings import filter_complete
from meterworks.queries import releases
from meterworks.sources.tables import load_table, write_table
from tests.brute_force import coefficients, filter_finite, fit, split_train_test
from tests.building import make_arrow_table, reading, table
from tests.comparing import assert_same_rows


def to_coefficients_df(terms: pd.Series) -> pd.DataFrame:
    return terms.rename_axis("term").reset_index(name="coefficient")


def make_collinear_rows() -> list[dict]:
    """Return rows with constant voltage and reactive power, and `is_weekend` collinear with `day_of_week`."""
    return [
        reading(
            i,
            0.23 * i + i % 2 + (i % 5) / 7,
            voltage=230.1,
            global_intensity=float(i),
            day_of_week=6 + i % 2,
            is_weekend=i % 2,
        )
        for i in range(333)
    ]


@pytest.mark.parametrize(
    "rows", [make_collinear_rows(), [reading(1, 2.5)]], ids=["collinear", "single"]
)
def test_both_solvers_handle_singular_systems(spark, rows):
    readings = table(spark, "model_ready", rows)
    pandas_df = make_arrow_table("model_ready", rows).to_pandas()
    expected = pandas_df[["reading_id"]].assign(prediction=fit(pandas_df)(pandas_df))
    ml_model = LinearModel.from_ml(
        fit_linear_ml(readings, profile_training_data(readings)[1])
    )
    for model in (ml_model, fit_linear(readings)):
        assert model.weights["voltage"] == model.weights["global_reactive_power"] == 0
        predictions = readings.select(
            "reading_id", model.prediction().alias("prediction")
        )
        assert_same_rows(predictions.toPandas(), expected, tolerance=1e-8)


def test_co_moments_are_numerically_stable_for_large_values(spark):
    rows = [reading(i, 3.0 * i, voltage=1e9 + i) for i in range(50)]
    model = fit_linear(table(spark, "model_ready", rows))
    assert model.weights["voltage"] == pytest.approx(3, abs=1e-12)


def test_both_saved_formats_match_spark_ml_predictions(spark, sample_dir, tmp_path):
    df = filter_complete(load_table(spark, sample_dir, "model_ready"))
    ml_model = fit_linear_ml(df, profile_training_data(df)[1])
    ml_model.save(f"{tmp_path}/ml")
    model = load_linear(spark, f"{tmp_path}/ml")
    write_table(model.terms(spark), f"{tmp_path}/terms")
    assert (
        model
        == LinearModel.from_ml(ml_model)
        == load_linear(spark, f"{tmp_path}/terms")
    )
    ml_predictions = LinearRegressionModel.load(f"{tmp_path}/ml").transform(
        assemble_features(df)
    )
    predictions = ml_predictions.select(
        "prediction", model.prediction().alias("own")
    ).toPandas()
    np.testing.assert_allclose(
        predictions["own"], predictions["prediction"], rtol=0, atol=1e-12
    )


def test_load_linear_rejects_table_with_missing_coefficients(spark, tmp_path):
    write_table(LinearModel(1.0, {"voltage": 2.0}).terms(spark), f"{tmp_path}/terms")
    with pytest.raises(ValueError, match="ten weights"):
        load_linear(spark, f"{tmp_path}/terms")
