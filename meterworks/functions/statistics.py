"""Aggregate expressions for correlation and regression metrics. Undefined results are null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterworks.functions.numeric import all_finite


def is_non_constant(value: Column) -> Column:
    """Check whether a group's values differ. Unlike a variance check, this is exact."""
    return F.min(value) < F.max(value)


def correlation(x_col: str, y_col: str) -> Column:
    """Compute the Pearson correlation over rows where both columns are finite."""
    both_finite = all_finite([x_col, y_col])
    x = F.when(both_finite, F.col(x_col))
    y = F.when(both_finite, F.col(y_col))
    if x_col == y_col:
        return F.when(is_non_constant(x), 1.0)
    corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    clipped_corr = F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr)
    return F.when(is_non_constant(x) & is_non_constant(y), clipped_corr)


def rmse(error: Column) -> Column:
    """Compute the root mean squared error."""
    return F.sqrt(F.avg(error * error))


def mae(error: Column) -> Column:
    """Compute the mean absolute error."""
    return F.avg(F.abs(error))


def r2(error: Column, label: Column) -> Column:
    """Compute R-squared, the fraction of label variance explained by the model."""
    return F.when(
        is_non_constant(label), 1 - F.try_divide(F.avg(error * error), F.var_pop(label))
    )


def regression_metrics(
    label: Column, prediction: Column, prefix: str = ""
) -> list[Column]:
    """Return the ``rmse``, ``mae`` and ``r2`` aggregates for evaluation in a single pass."""
    error = label - prediction
    return [
        rmse(error).alias(f"{prefix}rmse"),
        mae(error).alias(f"{prefix}mae"),
        r2(error, label).alias(f"{prefix}r2"),
    ]
