"""Missing-value handling and arithmetic helpers. Null, NaN and infinity are treated as missing."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(col_names: Iterable[str]) -> Column:
    """Return true if all the given columns are finite, otherwise false.

    Spark orders NaN above infinity, so the range check excludes it too. Unlike ``isnan`` and
    ``dropna``, these predicates are pushed down to Parquet.
    """
    predicates = (
        f"`{name}` IS NOT NULL AND `{name}` > double('-inf') AND `{name}` < double('inf')"
        for name in col_names
    )
    return F.expr(" AND ".join(predicates))


def is_finite(value: Column) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(all_finite([col_name]), F.col(col_name))


def double(value: float | None) -> Column:
    """Return a literal typed as double, even if the value is null."""
    return F.lit(value).cast("double")


def to_sql_double(value: float) -> str:
    """Format a double as SQL at full precision. Long expressions build much faster as strings."""
    return f"double('{float(value)!r}')"


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def percentage(value: Column, total: Column) -> Column:
    """Return ``value`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(value * 100.0, total)


def linear_combination(intercept: float, weights: Mapping[str, float]) -> Column:
    """Return the intercept plus the weighted columns, summed from left to right."""
    terms = (f"{to_sql_double(weight)} * `{name}`" for name, weight in weights.items())
    return F.expr(" + ".join([to_sql_double(intercept), *terms]))
