"""Check that incremental tables apply each load exactly once, wherever a run is interrupted."""

import re
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterworks.models.versions import ModelVersion
from meterworks.plans.averages import HourlyAverages
from meterworks.plans.history import ReadingHistory
from meterworks.queries.history import HOURLY_AVERAGES_SQL, MERGED_HISTORY_SQL
from meterworks.sources.files import SharedPath
from meterworks.sources.incremental import AppendOnlyTable, MergeOnReadTable
from meterworks.sources.tables import create_small_dataframe
from meterworks.streaming.adaptive_threshold import AdaptiveThreshold
from meterworks.streaming.hourly_load import HourlyLoad
from meterworks.streaming.incidents import Incidents
from tests.brute_force import filter_finite
from tests.building import at, frame, reading, table, make_version_row
from tests.feeding import FileFeed

SCHEMA = "total bigint, part int"
# Maps each failure point in a merge to the number of metadata files written before it.
FAILURE_POINTS = {
    "in the append": 0,
    "before the note": 1,
    "in the note": 1,
    "before the marker": 2,
}


def add_up(rows):
    return rows.groupBy("part").agg(F.sum("total").alias("total"))


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def count_rows(files: set[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def read_totals(incremental_table) -> dict[int, int]:
    return {row["part"]: row["total"] for row in incremental_table.read().collect()}


def test_uncommitted_load_is_ignored_and_rewritten_on_retry(spark, tmp_path):
    target = AppendOnlyTable(spark, str(tmp_path), SCHEMA)
    for load_id in (1, 2):
        target.append(load_id, create_small_dataframe(spark, SCHEMA, [(10, load_id)]))
    (tmp_path / "load=2/_SUCCESS").unlink()
    assert read_totals(target) == {1: 10}
    for load_id in (1, 2):
        target.append(load_id, create_small_dataframe(spark, SCHEMA, [(99, load_id)]))
    assert sorted(target.read().collect()) == [(10, 1), (99, 2)]


def test_interrupted_load_is_not_visible_to_direct_file_reads(
    spark, tmp_path, monkeypatch
):
    target = AppendOnlyTable(spark, str(tmp_path), SCHEMA, "csv")
    target.append(1, create_small_dataframe(spark, SCHEMA, [(10, 1)]))
    monkeypatch.setattr(SharedPath, "rename", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        target.append(2, create_small_dataframe(spark, SCHEMA, [(20, 2)]))
    assert spark.read.csv(str(tmp_path)).collect() == [("10", "1", 1)]


def test_partitions_are_rewritten_only_on_compaction_and_only_if_affected(
    spark, tmp_path
):
    target = MergeOnReadTable(
        spark, str(tmp_path), SCHEMA, ["part"], add_up, "part", max_pending=2
    )
    target.create(create_small_dataframe(spark, SCHEMA, [(1, 1), (1, 2)]))
    initial_files = list_data_files(tmp_path / "current")
    target.merge("a", create_small_dataframe(spark, SCHEMA, [(5, 2), (5, 3)]))
    target.create(create_small_dataframe(spark, SCHEMA))
    assert read_totals(target) == {1: 1, 2: 6, 3: 5}
    assert list_data_files(tmp_path / "current") == initial_files
    target.merge("b", create_small_dataframe(spark, SCHEMA, [(10, 3)]))
    assert sorted(spark.read.parquet(f"{tmp_path}/current").collect()) == [
        (1, 1),
        (6, 2),
        (15, 3),
    ]
    assert initial_files & list_data_files(tmp_path / "current") == list_data_files(
        tmp_path / "current/part=1"
    )


@pytest.mark.parametrize("partition", ["part", None])
@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_interrupted_merge_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, partition, stop
):
    target = MergeOnReadTable(
        spark, str(tmp_path), SCHEMA, ["part"], add_up, partition, max_pending=1
    )
    target.merge("first", create_small_dataframe(spark, SCHEMA, [(1, 1)]))
    original_write_text = SharedPath.write_text
    write_counter = count()

    def failing_write_text(path, text):
        if next(write_counter) < FAILURE_POINTS[stop]:
            return original_write_text(path, text)
        if stop == "in the note":
            original_write_text(path, text[:5])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "write_text", failing_write_text)
        target.merge("a", create_small_dataframe(spark, SCHEMA, [(10, 1)]))
    for load_id, amount in (("b", 100), ("a", 10), ("a", 10), ("first", 1)):
        target.merge(load_id, create_small_dataframe(spark, SCHEMA, [(amount, 1)]))
    assert read_totals(target) == {1: 111}


def test_upserts_across_history_do_not_rewrite_existing_files(spark, tmp_path):
    rows = [reading(i, ts=at(days=3 * i)) for i in range(120)]
    history = ReadingHistory(spark, str(tmp_path))
    history.create(table(spark, "model_ready", rows))
    initial_files = list_data_files(tmp_path)
    history.merge("corrections", table(spark, "live_readings", rows[::10]))
    assert initial_files < list_data_files(tmp_path)
    assert count_rows(list_data_files(tmp_path) - initial_files) == 12
    assert dict(history.read().groupBy("outcome").count().collect()) == {
        "kept": 108,
        "updated": 12,
    }


@pytest.mark.parametrize("kind", [HourlyLoad, AdaptiveThreshold, Incidents])
def test_single_meter_batch_writes_one_row(spark, tmp_path, kind):
    job = kind(spark, f"{tmp_path}/job")
    feed = FileFeed(spark, tmp_path / "feed")
    job_args = [ModelVersion.from_row(make_version_row(1))] if kind is Incidents else []
    feed.land(*(reading(i, 9.0, meter_id=i) for i in range(50)))
    feed.run(job.start, *job_args)
    initial_files = list_data_files(tmp_path / "job")
    feed.land(reading(50, 9.0, meter_id=7))
    feed.run(job.start, *job_args)
    assert initial_files < list_data_files(tmp_path / "job")
    assert count_rows(list_data_files(tmp_path / "job") - initial_files) == 1


def test_averages_accept_newer_same_day_rows_and_reject_out_of_order_rows(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_merge(target, load_id, rows):
        rows.explain("formatted")
        original_merge(target, load_id, rows)

    def ingest_readings(*hours: float) -> list[str]:
        rows = [reading(int(10 * hour), arrived_at=at(hours=hour)) for hour in hours]
        table(spark, "live_readings", rows).write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        return averages.add(spark.read.parquet(f"{tmp_path}/feed"))

    averages = HourlyAverages(spark, f"{tmp_path}/averages")
    original_merge = MergeOnReadTable.merge
    monkeypatch.setattr(MergeOnReadTable, "merge", explain_and_merge)
    assert ingest_readings(1, 2, 3) == ingest_readings(4, 5, 6) == ["2025-01-06"]
    assert re.search(
        r"PushedFilters: .*OrEqual\(arrived_at,2025-01-06T04", capsys.readouterr().out
    )
    with pytest.raises(ValueError, match="7 rows fall among the 6"):
        ingest_readings(2.5)
    assert averages.read().select("readings").collect() == [(6,)]
