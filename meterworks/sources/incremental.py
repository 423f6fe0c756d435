"""Incremental tables with idempotent writes: a retried load is applied only once.

A load is a micro-batch or a named delivery. Both table types are plain directories of files
written by Spark. Neither supports concurrent writers.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterworks.sources.files import SharedPath
from meterworks.sources.sizes import broadcast_if_small
from meterworks.sources.tables import get_overwrite_writer, create_small_dataframe

# Number of pending loads that triggers compaction of a merge-on-read table.
MAX_PENDING_LOADS = 32

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

LoadId = int | str


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table with exactly-once appends, stored as one ``load=<id>`` subdirectory per load."""

    spark: SparkSession
    path: str
    schema: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return StructType.fromDDL(self.schema).names

    def append(self, load_id: LoadId, df: DataFrame) -> None:
        """Append a load, selecting only the table's columns. No-op if it is already committed.

        The directory is published with a single rename, so direct readers never see a partial load.
        Where renames are not atomic, a directory with no success marker is overwritten in place.
        """
        if self.has(load_id):
            return
        load_dir = SharedPath(self.spark, self.folder(load_id))
        temp_path = f"{self.path}/_writing-{load_id}"
        writer = get_overwrite_writer(df.select(self.columns)).options(
            **self.options, **_NO_SUCCESS_MARKER_OPTIONS
        )
        if load_dir.exists():
            writer.save(self.folder(load_id), self.format)
        else:
            writer.save(temp_path, self.format)
            SharedPath(self.spark, temp_path).rename(load_dir)
        SharedPath(self.spark, f"{self.folder(load_id)}/_SUCCESS").write_text("")

    def folder(self, load_id: LoadId) -> str:
        """Return the path of a load's directory."""
        return f"{self.path}/load={load_id}"

    def has(self, load_id: LoadId) -> bool:
        """Return whether a load has been committed."""
        return SharedPath(self.spark, f"{self.folder(load_id)}/_SUCCESS").exists()

    def loads(self) -> list[str]:
        """Return the IDs of all committed loads."""
        markers = SharedPath(self.spark, f"{self.folder('*')}/_SUCCESS").matches()
        return [marker.split("/")[-2].removeprefix("load=") for marker in markers]

    def read(self, *loads: LoadId) -> DataFrame:
        """Read the given loads, or all committed loads if none are given."""
        paths = [self.folder(load_id) for load_id in loads or self.loads()]
        if not paths:
            return create_small_dataframe(self.spark, self.schema)
        return self.spark.read.load(paths, self.format, self.schema, **self.options)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table of incremental aggregates, such as sums. ``combine`` merges the rows of each key.

    Loads are appended under ``pending`` without rewriting existing data, so write cost depends only
    on load size. Reads merge pending rows with the rows of ``current`` that share their keys.
    Periodic compaction overwrites the affected partitions of ``current`` with the merged result.
    The partition column, if any, must be one of the keys.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    partition: str | None = None
    max_pending: int = MAX_PENDING_LOADS

    def create(self, df: DataFrame) -> None:
        """Initialize the table with pre-aggregated rows. No-op if the table is already in use."""
        if not (
            self._marker("initial").exists()
            or self._note.exists()
            or self._pending().loads()
        ):
            self._write(df, self._current)
            self._marker("initial").write_text("")

    def has(self, load_id: LoadId) -> bool:
        """Return whether the table contains a load, either pending or compacted."""
        return self._pending().has(load_id) or self._marker(load_id).exists()

    def merge(self, load_id: LoadId, df: DataFrame) -> None:
        """Merge a load into the table unless it is already present."""
        pending = self._pending()
        if not self._marker(load_id).exists():
            pending.append(
                load_id, self.combine(df).to(StructType.fromDDL(self.schema))
            )
        if len(pending.loads()) >= self.max_pending:
            self.compact()

    def read(self) -> DataFrame:
        """Return the current snapshot, aggregating only keys that have pending changes."""
        pending = self._pending()
        return (
            self._with(self._stored(), pending.read())
            if pending.loads()
            else self._stored()
        )

    def compact(self) -> None:
        """Compact pending loads into ``current`` so any Parquet reader sees up-to-date rows.

        The new partitions are first written in full to a staging directory. An interrupted
        compaction either leaves the table unchanged or is completed from staging on next access.
        """
        pending = self._pending()
        if not (loads := sorted(pending.loads())):
            return
        base_df = self._stored()
        changes_df = pending.read(*loads)
        if self.partition:
            partition_col = F.col(self.partition).cast("string")
            partitions = [
                row[0] for row in changes_df.select(partition_col).distinct().collect()
            ]
            base_df = base_df.filter(partition_col.isin(partitions))
        self._write(self._with(base_df, changes_df), self._staged)
        manifest = {"number": self._compactions(), "loads": loads}
        self._note.write_text(json.dumps(manifest))
        self._publish(**manifest)

    def _with(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        if not SharedPath(self.spark, self._current).exists():
            return self.combine(changes_df).select(base_df.columns)
        keys = list(self.keys)
        changed_keys_df = broadcast_if_small(changes_df.select(keys))
        merged_df = self.combine(
            base_df.join(changed_keys_df, keys, "left_semi").unionByName(changes_df)
        )
        return (
            base_df.join(changed_keys_df, keys, "left_anti")
            .unionByName(merged_df)
            .select(base_df.columns)
        )

    def _stored(self) -> DataFrame:
        if not SharedPath(self.spark, self._current).exists():
            return create_small_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._current)

    def _pending(self) -> AppendOnlyTable:
        """Return the loads since the last compaction, without listing older load directories."""
        return AppendOnlyTable(
            self.spark, f"{self.path}/pending/{self._compactions()}", self.schema
        )

    def _compactions(self) -> int:
        """Complete any interrupted compaction and return the number of compactions."""
        if not (manifest := self._note.read_json()):
            return len(self._compaction("*").matches())
        if not self._compaction(manifest["number"]).exists():
            self._publish(**manifest)
        return manifest["number"] + 1

    def _write(self, df: DataFrame, path: str) -> None:
        # Rebalancing gives small partitions one file each and splits large ones over many tasks.
        output_df = df.select(StructType.fromDDL(self.schema).names)
        writer = get_overwrite_writer(
            output_df.hint("rebalance", *self._partition_columns)
        )
        writer.parquet(path, partitionBy=self._partition_columns)

    def _publish(self, number: int, loads: Sequence[LoadId]) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(self._staged)
        writer = staged_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._current, partitionBy=self._partition_columns)
        for load_id in loads:
            self._marker(load_id).write_text("")
        self._compaction(number).write_text("")

    def _marker(self, load_id: LoadId) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/applied/{load_id}")

    def _compaction(self, number: int | str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/compacted/{number}")

    @property
    def _partition_columns(self) -> list[str]:
        return [self.partition] if self.partition else []

    @property
    def _note(self) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/staged.json")

    @property
    def _current(self) -> str:
        return f"{self.path}/current"

    @property
    def _staged(self) -> str:
        return f"{self.path}/staged"
