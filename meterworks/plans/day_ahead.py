"""Generate day-ahead forecasts from historical readings and the feed, and report their accuracy."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from meterworks.functions.statistics import regression_metrics
from meterworks.models.day_ahead import forecast_day_ahead
from meterworks.plans.result import JobResult, finish_job, records
from meterworks.sources.scratch import temporary_steps
from meterworks.sources.tables import write_table


def forecast_days(
    spark: SparkSession, table_path: str, feed_path: str, output: str
) -> JobResult:
    """Overwrite the day-ahead forecasts and compare them with a per-meter mean baseline.

    Both are evaluated on the same hours: those that have an actual load and a baseline.
    """
    history = spark.read.parquet(table_path)
    feed = spark.read.parquet(feed_path)
    with temporary_steps():
        forecasts = write_table(forecast_day_ahead(history, feed), output)
    actual = F.col("actual_kw")
    baseline = F.col("baseline_kw")
    (metrics,) = records(
        forecasts.filter(actual.isNotNull() & baseline.isNotNull()).agg(
            F.count("*").alias("judged_hours"),
            *regression_metrics(actual, F.col("forecast_kw"), "forecast_"),
            *regression_metrics(actual, baseline, "baseline_"),
        )
    )
    return finish_job("forecast_days", forecasts, **metrics)
