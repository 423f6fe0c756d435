"""Per-meter linear regression models.

Readings are aggregated into co-moments before the shuffle, so high-volume meters do not cause
skew. Only the 10x10 linear systems are solved in Python, distributed across the executors.
"""

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.defaults import ERROR_LIMIT_KW
from meterworks.functions.statistics import regression_metrics
from meterworks.models import least_squares
from meterworks.models.co_moments import co_moment_table
from meterworks.models.least_squares import CoMoments
from meterworks.models.linear import INTERCEPT, WEIGHT_COLUMNS, predict_from_row_weights
from meterworks.operators.joins import join_lookup
from meterworks.operators.readings import filter_complete
from meterworks.schema import FEATURES, MODEL_COLUMNS, POWER

MIN_FIT_ROWS = 100

# Serialize the solver with the task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(least_squares)


def fit_meter_models(readings: DataFrame, min_rows: int = MIN_FIT_ROWS) -> DataFrame:
    """Fit an intercept and weights for each meter with enough complete readings and varying power."""
    label_index = len(FEATURES)
    sums = F.col("sums")
    terms = enumerate((INTERCEPT, *WEIGHT_COLUMNS))
    return (
        co_moment_table(filter_complete(readings), "meter_id")
        .where(
            (sums["rows"] >= min_rows)
            & (sums["low"][label_index] < sums["high"][label_index])
        )
        .select("meter_id", _solve_coefficients(sums).alias("solution"))
        .select(
            "meter_id", *(F.col("solution")[index].alias(name) for index, name in terms)
        )
    )


def evaluate_meter_models(
    readings: DataFrame, models: DataFrame, error_limit: float = ERROR_LIMIT_KW
) -> DataFrame:
    """Evaluate each model in a materialized table on its meter's complete readings."""
    complete_readings = filter_complete(readings).select(
        "reading_id", "meter_id", *MODEL_COLUMNS
    )
    power = F.col(POWER)
    prediction = F.col("prediction")
    return (
        join_lookup(complete_readings, models, ["meter_id"])
        .withColumn("prediction", predict_from_row_weights())
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("fit_rows"),
            *regression_metrics(power, prediction),
            F.count_if(F.abs(power - prediction) > error_limit).alias("error_alerts"),
        )
    )


def _solve_coefficients(sums: Column) -> Column:
    @F.pandas_udf("array<double>")
    def solve(batch: pd.DataFrame) -> pd.Series:
        solutions = (
            CoMoments.from_sums(**meter_sums).solve()
            for meter_sums in batch.to_dict("records")
        )
        return pd.Series(
            [[intercept, *weights] for intercept, weights in solutions], dtype=object
        )

    return solve(sums)
