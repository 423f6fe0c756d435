"""Checkpoint multi-step operators to shared storage and delete each step when no longer needed."""

from collections.abc import Callable
from functools import wraps
from itertools import count

from pyspark.sql import DataFrame

from meterworks.session import default_settings
from meterworks.sources.files import SharedPath
from meterworks.sources.scratch import (
    new_intermediate_path,
    stores_result,
    temporary_steps,
)
from meterworks.sources.tables import write_table

_LOW_DISK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Once a step is materialized, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def stored(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to run eagerly with low disk usage and retain only its final result."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        with default_settings(df.sparkSession, _LOW_DISK_CONF):
            return stores_result(operator)(df, *args, **kwargs)

    return wrapper


def iterate(
    initial_df: DataFrame, step_fn: Callable[[DataFrame, int], DataFrame | None]
) -> DataFrame:
    """Apply ``step_fn(df, iteration)`` repeatedly, starting at iteration 0, until it returns None.

    Each iteration reads the previous checkpoint, so losing an executor only requires recomputing
    part of one iteration. At most two checkpoints exist at a time.
    """
    spark = initial_df.sparkSession
    current_path = new_intermediate_path(spark)
    df = write_table(initial_df, current_path)
    for iteration in count():
        next_path = new_intermediate_path(spark)
        with temporary_steps():
            if (next_df := step_fn(df, iteration)) is None:
                break
            df = write_table(next_df, next_path)
        SharedPath(spark, current_path).remove()
        current_path = next_path
    return df
