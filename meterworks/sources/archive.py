"""A date-partitioned Parquet table that stores a stream's compacted micro-batches."""

import json
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.session import default_settings, get_local_mode_settings
from meterworks.sources.files import SharedPath
from meterworks.sources.incremental import AppendOnlyTable
from meterworks.sources.tables import create_small_dataframe

ARCHIVE_DATE = "archive_date"

# Late rows add little data to many date partitions. Tasks coalesced by AQE would write them serially.
_NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


class CompactionResult(NamedTuple):
    """Counts of the batches compacted, rows added and date partitions affected."""

    batches: int = 0
    rows: int = 0
    dates: int = 0


@dataclass(frozen=True)
class DatePartitionedArchive:
    """A single-writer archive of one stream's batches, partitioned by ``archive_date``.

    Affected partitions are first written in full to a staging directory and their row count is
    validated. A manifest under ``_compactions`` records the staging path before any partition is
    overwritten. An interrupted compaction thus either changes nothing or is completed by the next.
    """

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        """Return all archived rows with their ``archive_date``."""
        return self._read(
            self.path, [self.path] if self._at(self.path).exists() else []
        )

    def compact(self, source: AppendOnlyTable, date_col: Column) -> CompactionResult:
        """Archive the source's newly committed batches, rewriting only the affected partitions.

        Raises ``OSError`` if the number of rows written differs from the number read.
        """
        with default_settings(
            self.spark, _NO_COALESCE_CONF | get_local_mode_settings(self.spark)
        ):
            last_archived_id = self._finish_stopped()
            batch_ids = [
                batch_id
                for batch_id in map(int, source.loads())
                if batch_id > last_archived_id
            ]
            if not batch_ids:
                return CompactionResult()
            return self._add(
                batch_ids, source.read(*batch_ids).withColumn(ARCHIVE_DATE, date_col)
            )

    def _add(self, batch_ids: list[int], new_df: DataFrame) -> CompactionResult:
        counts_by_date = dict(
            new_df.groupBy(F.col(ARCHIVE_DATE).cast("string")).count().collect()
        )
        dates = sorted(counts_by_date)
        new_count = sum(counts_by_date.values())
        existing_df = self._read_dates(dates)
        expected_count = existing_df.count() + new_count

        staging_path = f"{self.path.rstrip('/')}-staged-{uuid4().hex}"
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        merged_df = existing_df.unionByName(new_df).hint("rebalance", ARCHIVE_DATE)
        merged_df.write.parquet(staging_path, partitionBy=ARCHIVE_DATE)
        staged_df = self._whole_copy(staging_path, expected_count)
        manifest = {"staged": staging_path, "dates": dates, "rows": expected_count}
        self._note(max(batch_ids)).write_text(json.dumps(manifest))
        self._publish(max(batch_ids), staged_df, dates, expected_count)
        self._at(staging_path).remove()
        return CompactionResult(len(batch_ids), new_count, len(dates))

    def _finish_stopped(self) -> int:
        """Complete any interrupted compaction and return the last archived batch ID, or -1."""
        filenames = (path.rpartition("/")[2] for path in self._note("*").matches())
        for batch_id in sorted(
            (int(name.removesuffix(".json")) for name in filenames), reverse=True
        ):
            if self._done(batch_id).exists():
                return batch_id
            if manifest := self._note(batch_id).read_json():
                staged_df = self._whole_copy(manifest["staged"], manifest["rows"])
                self._publish(batch_id, staged_df, manifest["dates"], manifest["rows"])
                return batch_id
        return -1

    def _whole_copy(self, staging_path: str, rows: int) -> DataFrame:
        staged_df = self._read(staging_path, [staging_path])
        _validate_row_count(staged_df, rows, staging_path)
        return staged_df

    def _publish(
        self, batch_id: int, staged_df: DataFrame, dates: list[str], rows: int
    ) -> None:
        writer = staged_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, partitionBy=ARCHIVE_DATE)
        _validate_row_count(self._read_dates(dates), rows, self.path)
        self._done(batch_id).write_text("")

    def _read_dates(self, dates: list[str]) -> DataFrame:
        """Read the given date partitions without listing the files in other partitions."""
        target_dates = set(dates)
        partition_paths = self._at(f"{self.path}/{ARCHIVE_DATE}=*").matches()
        selected_paths = [
            path for path in partition_paths if path.rpartition("=")[2] in target_dates
        ]
        return self._read(self.path, selected_paths)

    def _read(self, base_path: str, paths: list[str]) -> DataFrame:
        schema = f"{self.schema}, {ARCHIVE_DATE} date"
        if not paths:
            return create_small_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )

    def _note(self, batch_id: int | str) -> SharedPath:
        return self._at(f"{self.path}/_compactions/{batch_id}.json")

    def _done(self, batch_id: int) -> SharedPath:
        return self._at(f"{self.path}/_compactions/{batch_id}.done")

    def _at(self, path: str) -> SharedPath:
        return SharedPath(self.spark, path)


def _validate_row_count(written_df: DataFrame, expected_count: int, path: str) -> None:
    if (actual_count := written_df.count()) != expected_count:
        raise OSError(
            f"{expected_count} rows were read, but {actual_count} were written to {path}"
        )
