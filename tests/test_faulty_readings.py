"""Check that an extreme outlier affects only the models trained on it, regardless of its row position."""

import numpy as np
import pandas as pd
import pytest

from meterworks.queries import training
from meterworks.schema import POWER
from tests.asking import parametrize_queries
from tests.brute_force import compute_regression_metrics, hash_bucket, fit
from tests.building import at, reading, write_tables

FAULT_DIR_FIXTURES = ["fault_first_dir", "fault_amid_dir", "fault_last_dir"]


def write_faulty_dataset(
    tmp_path_factory: pytest.TempPathFactory, outlier_index: int
) -> str:
    """Write nine months of readings for three meters, plus a 1e8 A outlier from a fourth in the last month."""
    samples = np.random.default_rng(0).random((450, 2)) * [8, 0.5]
    rows = [
        reading(
            n,
            amps / 4 + noise,
            global_intensity=amps,
            meter_id=n % 3,
            ts=at(days=0.58 * n),
        )
        for n, (amps, noise) in enumerate(samples)
    ]
    rows.insert(
        outlier_index, reading(450, global_intensity=1e8, meter_id=3, ts=at(days=260))
    )
    return write_tables(tmp_path_factory.mktemp("fault"), model_ready=rows)


@pytest.fixture(scope="module")
def fault_first_dir(tmp_path_factory) -> str:
    return write_faulty_dataset(tmp_path_factory, 0)


@pytest.fixture(scope="module")
def fault_amid_dir(tmp_path_factory) -> str:
    return write_faulty_dataset(tmp_path_factory, 200)


@pytest.fixture(scope="module")
def fault_last_dir(tmp_path_factory) -> str:
    return write_faulty_dataset(tmp_path_factory, 450)


def rmse(train: pd.DataFrame, test: pd.DataFrame) -> float:
    return compute_regression_metrics(test[POWER], fit(train)(test))["rmse"]


@parametrize_queries(training.per_meter_linear_models, over=FAULT_DIR_FIXTURES)
def test_outlier_does_not_affect_other_meter_models(answer):
    meters = answer.source("model_ready").query("meter_id < 3").groupby("meter_id")
    expected = {meter_id: rmse(group, group) for meter_id, group in meters}
    assert answer.frame.set_index("meter_id")["rmse"].to_dict() == pytest.approx(
        expected, 1e-9
    )


@parametrize_queries(training.walk_forward_backtest, over=FAULT_DIR_FIXTURES)
def test_outlier_does_not_affect_earlier_backtest_months(answer):
    df = answer.source("model_ready")
    months = df["ts"].dt.month
    expected = [rmse(df[months < month], df[months == month]) for month in (7, 8, 9)]
    assert answer.frame.sort_values("month_start")["rmse"].tolist() == pytest.approx(
        expected, 1e-9
    )


@parametrize_queries(training.ridge_cross_validation, over=FAULT_DIR_FIXTURES)
def test_each_fold_is_scored_by_model_trained_on_other_folds(answer):
    df = answer.source("model_ready")
    folds = hash_bucket(df, 5)
    expected = np.mean(
        [rmse(df[folds != fold], df[folds == fold]) for fold in range(5)]
    )
    assert answer.frame.set_index("penalty")["mean_rmse"][0.0] == pytest.approx(
        expected, 1e-9
    )
