"""Tests that many small files in separate directories are packed into a few tasks."""

import pytest
from meterworks.queries.file_streams import stream_quarantine_lines
from meterworks.session import read_small_files
from tests.building import START, write_tables, table
from tests.measuring import collect_stage_metrics

NUM_FILES = 200


@pytest.fixture
def session(spark, monkeypatch):
    """Return a new session without the local-mode config overrides."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    return spark.newSession()


def test_line_validation_uses_far_fewer_tasks_than_files(session, tmp_path):
    # The malformed line is synthetic test data.
    file_row = {"meter_id": 1, "arrived_at": START, "body": "header\nnoon,1"}
    data_dir = write_tables(
        tmp_path, incoming_files=[file_row | {"file_id": n} for n in range(NUM_FILES)]
    )
    rows = []
    stages = collect_stage_metrics(
        session,
        lambda: rows.extend(stream_quarantine_lines(session, data_dir).collect()),
    )
    assert sorted(rows) == [(n, "noon,1", 3, "short_line") for n in range(NUM_FILES)]
    assert max(stage.tasks for stage in stages) < NUM_FILES / 2


def test_read_small_files_respects_session_conf_without_modifying_it(session, tmp_path):
    (tmp_path / "lines.txt").write_text("line\n" * 100)
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    original_conf = session.conf.getAll
    lines_df = read_small_files(
        session, lambda read_session: read_session.read.text(str(tmp_path))
    )
    assert (lines_df.count(), lines_df.rdd.getNumPartitions()) == (100, 5)
    assert lines_df.sparkSession is session
    assert session.conf.getAll == original_conf
