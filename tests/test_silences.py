"""Tests that silent-meter alarms open on stream time, close on new data and survive restarts."""

import pytest

from meterworks.sources.incremental import MergeOnReadTable
from meterworks.streaming.silences import SilentMeterMonitor
from tests.building import at, reading
from tests.feeding import FileFeed, delete_last_commit


@pytest.fixture
def follow(spark, tmp_path):
    """Return a function that restarts the job on a (meter_id, minute) batch and reads alarms."""
    feed = FileFeed(spark, tmp_path / "feed")

    def run_batch(*arrivals: tuple[int, float]) -> list:
        if arrivals:
            rows = (
                reading(0, None, meter_id=m, arrived_at=at(minutes=t))
                for m, t in arrivals
            )
            feed.land(*rows)
        job = SilentMeterMonitor(spark, str(tmp_path / "out"))
        feed.run(job.start)
        return sorted(job.read().collect())

    return run_batch


def test_alarm_opens_when_meter_is_silent_and_closes_when_it_resumes(
    spark, follow, tmp_path
):
    assert follow((1, 0), (2, 0), (2, 60)) == []
    assert follow((2, 61)) == [(1, at(), None, 3660.0)]
    delete_last_commit(tmp_path / "out")
    assert follow() == [(1, at(), None, 3660.0)]
    assert follow((2, 90)) == [(1, at(), None, 5400.0)]
    assert spark.read.parquet(f"{tmp_path}/out/alarms/pending/0").count() == 1
    assert follow((1, 100)) == [(1, at(), at(minutes=100), 6000.0)]


def test_failure_between_table_merges_causes_no_data_loss_or_duplicates(
    follow, monkeypatch
):
    follow((1, 0), (2, 0))
    original_merge = MergeOnReadTable.merge

    def fail_on_meters_merge(self, load_id, df):
        if self.path.endswith("meters"):
            raise OSError("stopped")
        original_merge(self, load_id, df)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(MergeOnReadTable, "merge", fail_on_meters_merge)
        follow((2, 70))
    assert follow() == [(1, at(), None, 4200.0), (2, at(), at(minutes=70), 4200.0)]


def test_out_of_order_rows_are_recorded_and_retract_false_alarm(
    spark, follow, tmp_path
):
    assert follow((1, 0), (2, 70)) == [(1, at(), None, 4200.0)]
    assert follow((1, 30), (2, 5)) == []
    assert SilentMeterMonitor(spark, f"{tmp_path}/out").out_of_order.read().count() == 2
