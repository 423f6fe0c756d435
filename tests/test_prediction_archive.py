"""Tests that compaction archives each prediction exactly once in few files, even after failures."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from meterworks.cli import main
from meterworks.models.versions import get_current_version
from meterworks.plans.compact_predictions import compact_predictions
from meterworks.streaming.prediction_log import PredictionLog
from tests.building import at, reading, table, make_version_row
from tests.feeding import FileFeed


@pytest.fixture
def log(spark, tmp_path):
    """Return a function that scores readings and appends them to the prediction log as a batch."""
    feed = FileFeed(spark, tmp_path / "feed")
    job = PredictionLog(spark, str(tmp_path))
    model_version = get_current_version(
        table(spark, "scoring_versions", [make_version_row(1)])
    )

    def score_batch(*rows: dict) -> None:
        feed.land(*rows)
        feed.run(job.start, model_version)

    return score_batch


@pytest.fixture
def compact(spark, tmp_path):
    return lambda: compact_predictions(
        spark, f"{tmp_path}/predictions", f"{tmp_path}/archive"
    )


def read_archived_ids(base_dir: Path) -> list[int]:
    return sorted(pq.read_table(base_dir / "archive")["reading_id"].to_pylist())


def list_partition_files(base_dir: Path, date: str) -> list[Path]:
    return list(base_dir.glob(f"archive/archive_date={date}/*.parquet"))


def test_compaction_rewrites_only_changed_partitions_as_one_file_each(
    log, compact, tmp_path, capsys
):
    log(reading(1), reading(2, ts=at(days=-1)), reading(3, voltage=None))
    assert "|0    |2 " in capsys.readouterr().out
    main(["compact-predictions", f"{tmp_path}/predictions", f"{tmp_path}/archive"])
    unchanged_files = list_partition_files(tmp_path, "2025-01-05")
    log(reading(1))
    log(reading(4, float("inf"), ts=None))
    assert compact().report == {"batches": 2, "rows": 2, "dates": 1}
    assert compact().report == {"batches": 0, "rows": 0, "dates": 0}
    assert read_archived_ids(tmp_path) == [1, 1, 2, 4]
    assert list_partition_files(tmp_path, "2025-01-05") == unchanged_files
    assert (
        len(unchanged_files) == len(list_partition_files(tmp_path, "2025-01-06")) == 1
    )
    assert not list(tmp_path.glob("archive-staged-*"))


@pytest.mark.parametrize("is_published", [False, True])
def test_compaction_fails_on_row_count_mismatch_and_recovers_on_rerun(
    log, compact, tmp_path, monkeypatch, is_published
):
    log(reading(1))
    compact()
    log(reading(2), reading(3, ts=at(days=1)))
    original_write = DataFrameWriter.parquet

    def write_with_data_loss(self, path, **options):
        original_write(self, path, **options)
        if path.endswith("archive") == is_published:
            (file,) = Path(path).glob("*2025-01-06/*.parquet")
            pq.write_table(pq.read_schema(file).empty_table(), file)
            file.with_name(f".{file.name}.crc").unlink()

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="3 rows were read, but 1"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_with_data_loss)
        compact()
    compact()
    assert read_archived_ids(tmp_path) == [1, 2, 3]
