"""Streaming queries over CSV files from a watched directory or a batched replay of the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.models.versions import get_current_version
from meterworks.plans.export_batches import export_batches
from meterworks.plans.score_files import score_files
from meterworks.queries import shared_sql as sql
from meterworks.schema import CALENDAR_COLUMNS, FEATURES, MEASURES
from meterworks.sources.scratch import scratch_folder
from meterworks.sources.tables import load_table, table_path
from meterworks.sources.text_files import id_in_path, unpack_files
from meterworks.streaming.archive_scoring import ArchiveScoring
from meterworks.streaming.file_scoring import FileScoring, LineValidation

_PARSED_FIELDS_SQL = ", ".join(
    [
        f"{sql.number(f'cells[{n}]', ' ')} AS {name}"
        for n, name in enumerate(MEASURES, start=2)
    ]
    + [
        f"try_cast(regexp_extract(cells[{n}], '^ *([+-]?[0-9]+) *$', 1) AS INT) AS {name}"
        for n, name in enumerate(CALENDAR_COLUMNS, start=9)
    ]
)
_TYPED_LINES_CTE = f"""{sql.file_lines_cte("incoming_files")},
typed AS (
    SELECT *, string_split(line_text, ',') AS cells, nullif(cells[1], '') AS ts_text, {_PARSED_FIELDS_SQL}
    FROM (SELECT file_id, unnest(lines[2:]) AS line_text FROM files))"""


def stream_score_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the incoming files with the current model version and return the CSV predictions."""
    output_dir = scratch_folder(spark, "scoring")
    versions_path = table_path(data_dir, "scoring_versions")
    if not get_current_version(spark.read.parquet(versions_path)):
        return FileScoring(spark, output_dir).predictions.read()
    input_dir = _stage_incoming_files(spark, data_dir)
    checkpoint_dir = scratch_folder(spark, "checkpoint")
    return score_files(spark, input_dir, versions_path, output_dir, checkpoint_dir)


SCORED_LINES_SQL = f"""
WITH {_TYPED_LINES_CTE}, {sql.scoring("typed")}
SELECT ts_text, {sql.DISPLAY_COLUMNS} FROM scored WHERE prediction IS NOT NULL
"""


def stream_quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incoming files and return the lines quarantined as unscorable."""
    job = LineValidation(spark, scratch_folder(spark, "screening"))
    job.start(_stage_incoming_files(spark, data_dir)).awaitTermination()
    file_id = id_in_path(F.col("source_file"), "file_id").alias("file_id")
    return job.quarantine.read().select(file_id, "line_text", "bad_position", "reason")


_FIRST_INVALID_FIELD_SQL = " ".join(
    f"WHEN {name} IS NULL THEN {n}" for n, name in enumerate(FEATURES, 3)
)
QUARANTINED_LINES_SQL = f"""
WITH {_TYPED_LINES_CTE}
SELECT file_id, line_text, CASE {_FIRST_INVALID_FIELD_SQL} END AS bad_position,
    CASE WHEN len(cells) < bad_position THEN 'short_line'
        WHEN trim(cells[bad_position], ' ') = '' THEN 'empty' ELSE 'malformed' END AS reason
FROM typed WHERE bad_position IS NOT NULL
"""


def stream_replay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history as CSV batches through the scoring stream and summarize each batch."""
    job = ArchiveScoring(spark, scratch_folder(spark, "replay"))
    if version := get_current_version(load_table(spark, data_dir, "scoring_versions")):
        archive_dir = scratch_folder(spark, "batches")
        export_batches(spark, table_path(data_dir, "model_ready"), archive_dir)
        job.start(
            archive_dir, version.model, version.threshold, tally=True
        ).awaitTermination()
    return job.accounts()


BATCH_SUMMARY_SQL = f"""
WITH {sql.scoring(f"(SELECT *, {sql.BATCH_NO} AS batch_no FROM model_ready)")}
SELECT batch_no, count(*) AS readings, count(prediction) AS scored,
    count(*) FILTER (is_alert) AS alerts, min(ts) AS first_ts, max(ts) AS last_ts,
    avg(prediction) AS mean_prediction
FROM scored GROUP BY batch_no
"""


def _stage_incoming_files(spark: SparkSession, data_dir: str) -> str:
    input_dir = scratch_folder(spark, "incoming")
    unpack_files(load_table(spark, data_dir, "incoming_files"), input_dir, "file_id")
    return input_dir
