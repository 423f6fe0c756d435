"""Backfill scores for every reading in the model-ready table using a released model version."""

from pyspark.sql import SparkSession

from meterworks.models.versions import get_current_version, score_with_version
from meterworks.plans.result import JobResult, finish_job
from meterworks.sources.tables import write_table


def backfill_scores(
    spark: SparkSession, table_path: str, versions_path: str, output: str
) -> JobResult:
    """Overwrite scores using the current model version, or write an empty table if none exists."""
    version = get_current_version(spark.read.parquet(versions_path))
    scores = score_with_version(spark.read.parquet(table_path), version).select(
        "reading_id",
        "meter_id",
        "ts",
        "version_id",
        "prediction",
        "abs_error",
        "anom_thr",
        "anom_err",
    )
    stored_scores = write_table(scores, output)
    version_id = version.version_id if version else None
    return finish_job(
        "backfill_scores",
        stored_scores,
        version_id=version_id,
        rows=stored_scores.count(),
    )
