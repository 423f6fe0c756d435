"""Compact the scoring stream's small CSV files into a date-partitioned Parquet archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.plans.result import JobResult, finish_job
from meterworks.sources.archive import ARCHIVE_DATE, DatePartitionedArchive
from meterworks.streaming.prediction_log import (
    PREDICTIONS_SCHEMA,
    get_predictions_table,
)


def compact_predictions(
    spark: SparkSession, folder: str, archive_path: str
) -> JobResult:
    """Archive new batches from a prediction folder. Safe to run while the stream is active.

    Predictions are partitioned by event date, even for late data, falling back to the arrival
    date if the reading has no timestamp. The prediction folder is not modified.
    """
    archive = DatePartitionedArchive(spark, archive_path, PREDICTIONS_SCHEMA)
    partition_date = F.coalesce("ts", "arrived_at").cast("date")
    compaction_stats = archive.compact(
        get_predictions_table(spark, folder), partition_date
    )
    return finish_job(
        "compact_predictions", archive.read(), **compaction_stats._asdict()
    )


def summarize_predictions_by_date(predictions: DataFrame) -> DataFrame:
    """Return prediction, distinct meter and alert counts and mean prediction per archive date."""
    return predictions.groupBy(ARCHIVE_DATE).agg(
        F.count("*").alias("predictions"),
        F.count_distinct("meter_id").alias("meters"),
        F.sum("is_alert").alias("alerts"),
        F.avg("prediction").alias("mean_prediction"),
    )
