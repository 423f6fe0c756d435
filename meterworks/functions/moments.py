"""Mergeable summary statistics for computing a column's mean, standard deviation and thresholds.

A summary is a struct of the count ``n``, the ``mean``, the sum of squared deviations ``m2``, the
minimum ``low`` and the maximum ``high``. Min and max detect constant values exactly, so rounding
error never gives a stuck meter a nonzero standard deviation or a threshold below its own reading.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterworks.defaults import SIGMA_THRESHOLD

SUMMARY_TYPE = "struct<n: bigint, mean: double, m2: double, low: double, high: double>"


def summarize(value: Column) -> Column:
    """Aggregate the non-null values into a summary."""
    n = F.count(value)
    return _summary_struct(
        n, F.avg(value), F.var_pop(value) * n, F.min(value), F.max(value)
    )


def summarize_repeated(value: Column, n: Column | int = 1) -> Column:
    """Build the summary of a single value repeated ``n`` times."""
    return _summary_struct(F.lit(n).cast("bigint"), value, F.lit(0.0), value, value)


def merge(
    part: Column, over: Callable[[Column], Column] = lambda aggregate: aggregate
) -> Column:
    """Aggregate partial summaries into one. Use ``over`` to apply each aggregate over a window.

    The between-group sum of squares uses Spark's centred co-moments. Subtracting raw squares
    would cause catastrophic cancellation for near-constant values.
    """
    partial_sum = part["n"] * part["mean"]
    n = over(F.sum(part["n"]))
    pooled_mean = F.try_divide(over(F.sum(partial_sum)), n)
    between_group_m2 = over(F.regr_sxy(partial_sum, part["mean"])) - pooled_mean * over(
        F.regr_sxy(part["n"], part["mean"])
    )
    m2 = over(F.sum(part["m2"])) + between_group_m2
    return _summary_struct(
        n, pooled_mean, m2, over(F.min(part["low"])), over(F.max(part["high"]))
    )


def combine(left: Column, right: Column) -> Column:
    """Combine two summaries, either of which may be empty."""
    n = count(left) + count(right)
    delta = F.zeroifnull(right["mean"] - left["mean"])
    mean_shift = delta * F.try_divide(count(right), n)
    return _summary_struct(
        n,
        F.coalesce(left["mean"], right["mean"]) + mean_shift,
        F.zeroifnull(left["m2"])
        + F.zeroifnull(right["m2"])
        + delta * mean_shift * count(left),
        F.least(left["low"], right["low"]),
        F.greatest(left["high"], right["high"]),
    )


def count(summary: Column) -> Column:
    """Return the number of values, or 0 for a null summary."""
    return F.coalesce(summary["n"], F.lit(0))


def mean(summary: Column) -> Column:
    """Return the mean, or null for an empty summary."""
    return F.when(is_constant(summary), summary["low"]).otherwise(summary["mean"])


def std(summary: Column) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    m2 = F.when(is_constant(summary), 0.0).otherwise(
        F.greatest(summary["m2"], F.lit(0.0))
    )
    return F.when(summary["n"] > 1, F.sqrt(m2 / (summary["n"] - 1)))


def threshold(summary: Column, sigmas: float = SIGMA_THRESHOLD) -> Column:
    """Return the mean plus ``sigmas`` standard deviations, or null for fewer than two values."""
    return mean(summary) + sigmas * std(summary)


def is_constant(summary: Column) -> Column:
    """Return whether all values are equal, or null for an empty summary."""
    return summary["low"] == summary["high"]


def _summary_struct(
    n: Column, avg: Column, m2: Column, low: Column, high: Column
) -> Column:
    return F.struct(
        n.alias("n"),
        avg.alias("mean"),
        m2.alias("m2"),
        low.alias("low"),
        high.alias("high"),
    )
