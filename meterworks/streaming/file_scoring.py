"""Streaming jobs over a directory of CSV files. Malformed values never fail the query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterworks.defaults import ERROR_LIMIT_KW, PREVIEW_ROWS
from meterworks.models.linear import LinearModel
from meterworks.operators.scoring import (
    DISPLAY_FIELDS,
    STATUS_OK,
    score,
    with_display_columns,
)
from meterworks.schema import MODEL_FIELDS
from meterworks.session import cached, read_small_files
from meterworks.sources.files import SharedPath
from meterworks.sources.incremental import AppendOnlyTable
from meterworks.sources.tables import LOSSLESS_CSV_OPTIONS
from meterworks.sources.text_files import numbered, read_lines, without_headers
from meterworks.streaming.lines import (
    get_invalid_lines,
    validate_lines,
    parse_valid_lines,
)
from meterworks.streaming.runner import BatchWriter, bounded_file_stream, for_each_batch

_ACCEPTED_SCHEMA = f"ts_text string, {MODEL_FIELDS}"
_QUARANTINE_SCHEMA = (
    "source_file string, line_text string, bad_position int, reason string"
)


class LineValidation:
    """Parses valid lines into typed ``accepted`` rows and writes unscorable ones to ``quarantine``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._checkpoint = f"{output}/checkpoint"
        self.accepted = AppendOnlyTable(spark, f"{output}/accepted", _ACCEPTED_SCHEMA)
        self.quarantine = AppendOnlyTable(
            spark, f"{output}/quarantine", _QUARANTINE_SCHEMA
        )

    def start(
        self, input_dir: str, max_files: int | None = None, interval: str | None = None
    ) -> StreamingQuery:
        """Validate new files in the input directory, resuming from the checkpoint."""

        @_wrap_header_filter
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.accepted.append(batch_id, parse_valid_lines(batch_df))
            self.quarantine.append(batch_id, get_invalid_lines(batch_df))

        lines_df = _watch(self._spark, input_dir, max_files)
        return for_each_batch(lines_df, write_batch, self._checkpoint, interval)


class FileScoring:
    """Scores valid lines into CSV ``predictions`` and writes invalid ones to ``quarantine``."""

    def __init__(
        self, spark: SparkSession, output: str, checkpoint: str | None = None
    ) -> None:
        self._spark = spark
        self._checkpoint = checkpoint or f"{output}/checkpoint"
        self.predictions = AppendOnlyTable(
            spark,
            f"{output}/predictions",
            f"ts_text string, {DISPLAY_FIELDS}",
            "csv",
            LOSSLESS_CSV_OPTIONS,
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{output}/quarantine", _QUARANTINE_SCHEMA
        )

    def start(
        self,
        input_dir: str,
        model: LinearModel,
        threshold: float | None,
        *,
        error_limit: float = ERROR_LIMIT_KW,
        preview_rows: int = PREVIEW_ROWS,
        preview_alerts_only: bool = False,
        max_files: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Score new files, resuming from the checkpoint, and print a preview of each batch."""
        is_resumed = SharedPath(self._spark, f"{self._checkpoint}/offsets").exists()
        if self.predictions.has(0) and not is_resumed:
            # A new checkpoint restarts batch IDs at 0, so batches would be skipped as committed.
            raise ValueError(
                f"{self.predictions.path} was written under another checkpoint"
            )

        @_wrap_header_filter
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            scored_df = score(
                parse_valid_lines(batch_df), model.prediction(), threshold, error_limit
            )
            self.predictions.append(batch_id, with_display_columns(scored_df))
            self.quarantine.append(batch_id, get_invalid_lines(batch_df))
            if preview_rows:
                self._preview(batch_id, preview_rows, preview_alerts_only)

        lines_df = _watch(self._spark, input_dir, max_files)
        return for_each_batch(lines_df, write_batch, self._checkpoint, interval)

    def _preview(self, batch_id: int, num_rows: int, alerts_only: bool) -> None:
        predictions_df = self.predictions.read(batch_id)
        preview_df = (
            predictions_df.filter(F.col("status") != STATUS_OK)
            if alerts_only
            else predictions_df
        )
        preview_df.select(F.lit(batch_id).alias("batch"), "*").show(
            num_rows, truncate=False
        )


def _watch(spark: SparkSession, input_dir: str, max_files: int | None) -> DataFrame:
    def read_line_stream(session: SparkSession) -> DataFrame:
        return read_lines(bounded_file_stream(session, max_files), input_dir)

    SharedPath(spark, input_dir).make_folder()
    return validate_lines(read_small_files(spark, read_line_stream))


def _wrap_header_filter(write: BatchWriter) -> BatchWriter:
    """Wrap a batch writer to drop header lines. Safe because a file never spans micro-batches."""

    def write_data_lines(batch_df: DataFrame, batch_id: int) -> None:
        with cached(numbered(batch_df)) as lines_df:
            write(without_headers(lines_df), batch_id)

    return write_data_lines
