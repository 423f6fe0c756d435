"""Reference implementations of the model computations in pandas and NumPy."""

import hashlib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd

from meterworks.schema import FEATURES, MODEL_COLUMNS, POWER


def filter_finite(
    rows: pd.DataFrame, columns: Sequence[str] = MODEL_COLUMNS
) -> pd.DataFrame:
    """Return the rows in which all the given columns are finite."""
    return rows[np.isfinite(rows[list(columns)].astype(float)).all(axis=1)]


def hash_bucket(rows: pd.DataFrame, num_buckets: int) -> pd.Series:
    """Assign each row to a bucket by the MD5 hash of its ``reading_id``."""
    digests = rows["reading_id"].map(
        lambda key: hashlib.md5(str(key).encode()).hexdigest()
    )
    return digests.map(lambda digest: int(digest[:4], 16) % num_buckets)


def split_train_test(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split the complete rows 80/20 into training and test sets by hash bucket."""
    rows = filter_finite(rows)
    return rows[hash_bucket(rows, 10) < 8], rows[hash_bucket(rows, 10) >= 8]


def coefficients(
    rows: pd.DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = POWER,
    penalty: float = 0.0,
) -> pd.Series:
    """Solve least squares directly on the rows, applying the ridge penalty by row augmentation."""
    varying_features = [name for name in features if rows[name].nunique() > 1]
    x = rows[varying_features].to_numpy(float)
    y = rows[label].to_numpy()
    ridge = np.diag(np.sqrt(penalty * len(rows)) * x.std(axis=0))
    design_matrix = np.vstack([x - x.mean(axis=0), ridge])
    weights = np.linalg.lstsq(
        design_matrix,
        np.append(y - y.mean(), np.zeros(len(varying_features))),
        rcond=1e-10,
    )[0]
    terms = {"intercept": y.mean() - weights @ x.mean(axis=0)} | dict.fromkeys(
        features, 0.0
    )
    return pd.Series(terms | dict(zip(varying_features, weights, strict=True)))


def fit(rows: pd.DataFrame, *args, **kwargs) -> Callable[[pd.DataFrame], pd.Series]:
    """Fit a linear model with ``coefficients`` and return its prediction function."""
    terms = coefficients(rows, *args, **kwargs)
    weights = terms.drop("intercept")
    return lambda df: terms["intercept"] + df[weights.index].astype(float) @ weights


def compute_regression_metrics(
    label: pd.Series, prediction: pd.Series
) -> dict[str, float]:
    """Return RMSE, MAE and R-squared."""
    error = label - prediction
    r2 = 1 - (error**2).mean() / label.var(ddof=0) if label.nunique() > 1 else np.nan
    return {"rmse": np.sqrt((error**2).mean()), "mae": error.abs().mean(), "r2": r2}
