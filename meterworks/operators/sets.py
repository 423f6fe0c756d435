"""Set operations on readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_difference(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the distinct combinations of ``columns`` that are in ``left`` but not in ``right``.

    Null equals null, NaN equals NaN and negative zero equals zero, as in ``subtract``. However,
    ``subtract`` joins first, which sends all duplicates of a row to one task. Grouping the union
    of both sides lets partial aggregation collapse duplicates before the only shuffle.
    """
    # Grouping normalizes -0.0 to 0.0, so preserve the left side's doubles in non-key columns.
    double_columns = [
        name for name, dtype in left.select(*columns).dtypes if dtype == "double"
    ]
    originals = {f"_own_{name}": F.col(name) for name in double_columns}
    combined = (
        left.select(*columns, F.lit(False).alias("_known"))
        .withColumns(originals)
        .unionByName(
            right.select(*columns, F.lit(True).alias("_known")),
            allowMissingColumns=True,
        )
    )
    return (
        combined.groupBy(*columns)
        .agg(
            F.bool_or("_known").alias("_known"),
            *(F.max(name).alias(name) for name in originals),
        )
        .filter(~F.col("_known"))
        .withColumns({name: F.col(f"_own_{name}") for name in double_columns})
        .select(*columns)
    )
