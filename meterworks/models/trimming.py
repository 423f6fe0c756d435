"""Iteratively trimmed linear regression that is robust to sensor faults."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.defaults import ERROR_LIMIT_KW
from meterworks.models.co_moments import co_moments, co_moments_by
from meterworks.models.linear import LinearModel
from meterworks.operators.readings import filter_complete
from meterworks.schema import POWER
from meterworks.sources.tables import create_small_dataframe

_ITERATIONS_SCHEMA = "round_no int, fit_rows bigint, rmse double, outliers bigint, w_global_intensity double"


def fit_trimmed(
    readings: DataFrame, error_limit: float = ERROR_LIMIT_KW, max_iterations: int = 10
) -> tuple[DataFrame, LinearModel | None]:
    """Refit without the previous iteration's outliers until the training set stops changing.

    Each iteration checks all complete readings, so an excluded row can be included again. Returns
    one row per iteration and the final model. Grouping by membership in the current and next
    training sets yields the outlier count, convergence check and next co-moments together.
    """
    complete_readings = filter_complete(readings)
    train_moments = co_moments(complete_readings)
    in_train_set = F.lit(True)
    iterations, model = [], None
    while train_moments is not None and len(iterations) < max_iterations:
        solution = train_moments.solve()
        model = LinearModel.of(*solution)
        is_inlier = F.abs(F.col(POWER) - model.prediction()) <= error_limit
        groups = co_moments_by(
            complete_readings,
            [in_train_set.alias("is_fitted"), is_inlier.alias("is_kept")],
        )
        inlier_moments = [
            moments for (_, in_next), moments in groups.items() if in_next
        ]
        outlier_count = sum(
            moments.rows for (_, in_next), moments in groups.items() if not in_next
        )
        weight = model.weights["global_intensity"]
        iterations.append(
            (
                len(iterations) + 1,
                train_moments.rows,
                train_moments.rmse(*solution),
                outlier_count,
                weight,
            )
        )
        has_changed = any(in_current != in_next for in_current, in_next in groups)
        train_moments = (
            reduce(add, inlier_moments) if inlier_moments and has_changed else None
        )
        in_train_set = is_inlier
    return (
        create_small_dataframe(readings.sparkSession, _ITERATIONS_SCHEMA, iterations),
        model,
    )
