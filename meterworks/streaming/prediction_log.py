"""Score the feed and write predictions as CSV files for use by external tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterworks.defaults import PREVIEW_ROWS
from meterworks.functions.numeric import all_finite, flag
from meterworks.models.versions import ModelVersion, score_with_version
from meterworks.operators.scoring import is_alert
from meterworks.schema import FEATURES, POWER
from meterworks.sources.incremental import AppendOnlyTable
from meterworks.sources.tables import LOSSLESS_CSV_OPTIONS
from meterworks.streaming.runner import for_each_batch

PREDICTIONS_SCHEMA = (
    "reading_id bigint, meter_id bigint, arrived_at timestamp_ntz, ts timestamp_ntz, "
    f"{POWER} double, version_id bigint, prediction double, is_alert int"
)

# Fail on malformed records or mismatched headers instead of silently reading nulls.
_STRICT_CSV = LOSSLESS_CSV_OPTIONS | {"mode": "FAILFAST", "enforceSchema": "false"}


def get_predictions_table(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Return the predictions table that a ``PredictionLog`` writes to ``path``."""
    return AppendOnlyTable(spark, path, PREDICTIONS_SCHEMA, "csv", _STRICT_CSV)


class PredictionLog:
    """Appends every scorable reading to the ``predictions`` CSV table, atomically per batch."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._checkpoint = f"{output}/checkpoint"
        self.predictions = get_predictions_table(spark, f"{output}/predictions")

    def start(
        self,
        feed_df: DataFrame,
        version: ModelVersion,
        interval: str | None = None,
        preview_rows: int = PREVIEW_ROWS,
    ) -> StreamingQuery:
        """Start scoring from the checkpoint, printing up to ``preview_rows`` rows per batch."""

        def write_batch(scored_df: DataFrame, batch_id: int) -> None:
            self.predictions.append(batch_id, scored_df)
            if preview_rows:
                written_df = self.predictions.read(batch_id)
                preview_df = written_df.select(F.lit(batch_id).alias("batch"), "*")
                preview_df.show(preview_rows, truncate=False)

        scored_df = score_with_version(feed_df.filter(all_finite(FEATURES)), version)
        flagged_df = scored_df.withColumn("is_alert", flag(is_alert()))
        return for_each_batch(flagged_df, write_batch, self._checkpoint, interval)
