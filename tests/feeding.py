"""Helpers for supplying input files to streaming jobs and simulating crashes."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq

from meterworks.streaming.feed import read_feed
from tests.building import make_arrow_table


class FileFeed:
    """A streaming source directory to which tests add one file at a time."""

    def __init__(self, spark, input_dir: Path):
        self._spark = spark
        self._folder = input_dir
        self._files = 0
        input_dir.mkdir()

    def land(self, *rows: dict) -> None:
        self._files += 1
        staging_path = self._folder / "_landing"
        pq.write_table(make_arrow_table("live_readings", rows), staging_path)
        staging_path.rename(self._folder / f"{self._files}.parquet")

    def stream(self, **options):
        return read_feed(self._spark, str(self._folder), **options)

    def run(self, start_query: Callable, *args, **options):
        query = start_query(self.stream(**options), *args)
        query.awaitTermination()
        return query


def delete_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash right after the outputs are written."""
    commits_dir = output_dir / "checkpoint/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
