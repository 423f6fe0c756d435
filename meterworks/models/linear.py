"""Linear regression model for active power."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.numeric import all_finite, linear_combination
from meterworks.functions.statistics import is_non_constant
from meterworks.models.co_moments import co_moments
from meterworks.models.features import assemble_features
from meterworks.schema import FEATURES, POWER
from meterworks.sources.files import SharedPath
from meterworks.sources.tables import create_small_dataframe, write_table

INTERCEPT = "intercept"
TERMS_SCHEMA = "term string, coefficient double"

# Column names for the feature weights in tables that store one model per row.
WEIGHT_COLUMNS = tuple(f"w_{name}" for name in FEATURES)
MODEL_ROW_FIELDS = ", ".join(f"{name} double" for name in (INTERCEPT, *WEIGHT_COLUMNS))

# Too small to affect any real feature's equation at double precision. It only prevents an all-zero
# column from making the system singular, so that Spark ML still solves it exactly.
_NEGLIGIBLE_PENALTY = 1e-100


@dataclass(frozen=True)
class LinearModel:
    """An intercept and per-column weights, evaluated as plain arithmetic by Spark codegen."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def of(
        cls, intercept: float, weights: Sequence[float], names: Sequence[str] = FEATURES
    ) -> Self:
        """Build a model from weights given in the same order as ``names``."""
        return cls(float(intercept), dict(zip(names, map(float, weights), strict=True)))

    @classmethod
    def from_ml(cls, model: LinearRegressionModel) -> Self:
        """Build a model from the coefficients of a Spark ML model fitted on the ten features."""
        return cls.of(model.intercept, model.coefficients.toArray())

    def prediction(self) -> Column:
        """Return the predicted power, which is null unless all features are finite."""
        return F.when(
            all_finite(self.weights), linear_combination(self.intercept, self.weights)
        )

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame of ``term`` and ``coefficient``."""
        terms = [(INTERCEPT, self.intercept), *self.weights.items()]
        return create_small_dataframe(spark, TERMS_SCHEMA, terms)


def predict_from_row_weights() -> Column:
    """Predict power using the intercept and weight columns of each row."""
    products = (
        F.col(w) * F.col(x) for w, x in zip(WEIGHT_COLUMNS, FEATURES, strict=True)
    )
    return sum(products, F.col(INTERCEPT))


def fit_linear(train: DataFrame) -> LinearModel | None:
    """Fit OLS with an intercept on complete readings in one pass. Return None for empty input."""
    moments = co_moments(train)
    return LinearModel.of(*moments.solve()) if moments else None


def profile_training_data(train: DataFrame) -> tuple[int, list[str]]:
    """Return the row count and the names of the constant features."""
    row_count, *non_constant_flags = train.agg(
        F.count("*"), *(is_non_constant(F.col(name)) for name in FEATURES)
    ).first()
    return row_count, [
        name
        for name, varies in zip(FEATURES, non_constant_flags, strict=True)
        if not varies
    ]


def fit_linear_ml(
    train: DataFrame, constant_features: Sequence[str]
) -> LinearRegressionModel:
    """Fit the same regression as ``fit_linear``, as a model any Spark ML application can load.

    Use ``profile_training_data`` to find ``constant_features`` first.
    """
    # Zero out constant features: rounding could give them a tiny variance and an arbitrary weight.
    zero_cols = dict.fromkeys(constant_features, F.lit(0.0))
    # maxIter and tol only apply to Spark ML's iterative fallback solver for collinear features.
    regression = LinearRegression(
        labelCol=POWER,
        solver="normal",
        regParam=_NEGLIGIBLE_PENALTY,
        maxIter=1000,
        tol=1e-15,
    )
    return regression.fit(assemble_features(train.withColumns(zero_cols)))


def save_linear(spark: SparkSession, model: LinearModel, path: str) -> DataFrame:
    """Overwrite ``path`` with a Parquet table of the model's terms, and return that table."""
    return write_table(model.terms(spark).coalesce(1), path)


def load_linear(spark: SparkSession, path: str) -> LinearModel:
    """Load a model saved by ``save_linear`` or Spark ML."""
    if SharedPath(spark, f"{path}/metadata").exists():
        return LinearModel.from_ml(LinearRegressionModel.load(path))
    terms = (
        spark.read.parquet(path).select("term", "coefficient").take(len(FEATURES) + 2)
    )
    coefficients = dict(terms)
    if sorted(term for term, _ in terms) != sorted([INTERCEPT, *FEATURES]):
        raise ValueError(f"{path} does not hold exactly one intercept and ten weights")
    return LinearModel.of(
        coefficients[INTERCEPT], [coefficients[name] for name in FEATURES]
    )
