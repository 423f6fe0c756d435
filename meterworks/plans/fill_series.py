"""Build a gap-filled 15-minute load series per meter from the model-ready table."""

from pyspark.sql import SparkSession

from meterworks.operators.load_series import (
    MAX_FILLED_SLOTS,
    MAX_INTERPOLATED_SLOTS,
    fill_gaps,
    compute_quarter_hour_loads,
)
from meterworks.plans.result import JobResult, finish_job
from meterworks.sources.tables import write_table


def fill_series(
    spark: SparkSession,
    table_path: str,
    output: str,
    max_interpolated: int = MAX_INTERPOLATED_SLOTS,
    max_filled: int = MAX_FILLED_SLOTS,
) -> JobResult:
    """Overwrite the stored 15-minute series and report slot counts by origin."""
    loads = compute_quarter_hour_loads(spark.read.parquet(table_path))
    series = write_table(fill_gaps(loads, max_interpolated, max_filled), output)
    slot_counts = dict(sorted(series.groupBy("origin").count().collect()))
    return finish_job("fill_series", series, slots=slot_counts)
