"""Multivariate outlier detection for problems such as sensor faults and voltage sags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.functions.numeric import all_finite, double, linear_combination
from meterworks.models.co_moments import co_moments
from meterworks.schema import SUPPLY_MEASURES

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
SQUARED_DISTANCE_LIMIT = 18.467


def find_mahalanobis_outliers(
    readings: DataFrame,
    measures: Sequence[str] = SUPPLY_MEASURES,
    limit: float = SQUARED_DISTANCE_LIMIT,
) -> DataFrame:
    """Return readings whose squared Mahalanobis distance from the pooled mean exceeds ``limit``.

    The result is empty if the covariance matrix of the measures is singular.
    """
    valid_readings = readings.filter(all_finite(measures))
    pooled_moments = co_moments(valid_readings, measures)
    whitening_matrix = pooled_moments.whitening() if pooled_moments else None
    squared_distance = double(None)
    if whitening_matrix is not None:
        scores = (
            linear_combination(
                -axis @ pooled_moments.mean, dict(zip(measures, axis, strict=True))
            )
            for axis in whitening_matrix
        )
        squared_distance = sum(F.pow(score, 2) for score in scores)
    distances = valid_readings.select(
        "reading_id", "meter_id", "ts", squared_distance.alias("squared_distance")
    )
    return distances.filter(F.col("squared_distance") > limit)
