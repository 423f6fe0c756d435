"""Tests that replay avoids double counting and includes edge-case rows in numbering and totals."""

import math

import pytest
from meterworks.operators.segments import add_row_numbers
from meterworks.queries.file_streams import BATCH_SUMMARY_SQL, stream_replay_history
from tests.building import at, reading, write_tables, make_version_row
from tests.comparing import assert_same_table, run_sql
from tests.measuring import collect_stage_metrics


def test_replay_scans_history_five_times_and_batch_files_once(spark, tmp_path):
    # Each row appears three times, including across batch boundaries. Batch 1 has no scorable rows.
    rows = [
        reading(
            n,
            (1.0, 9.0, None, math.nan)[n % 4],
            ts=at(minutes=n // 2) if n >= 2000 else None,
            voltage=230.0 if n >= 1800 else None,
        )
        for n in range(4000)
    ] * 3
    data_dir = write_tables(
        tmp_path, model_ready=rows, scoring_versions=[make_version_row(1)]
    )
    results = []
    stages = collect_stage_metrics(
        spark, lambda: results.append(stream_replay_history(spark, data_dir).toArrow())
    )
    assert_same_table(results[0], run_sql(BATCH_SUMMARY_SQL, data_dir))
    assert sum(stage.input_rows for stage in stages) < 6.1 * len(rows)


@pytest.mark.parametrize(
    "position",
    [
        "nullif(id div 7, 3)",
        "if(id < 250, 0, id)",
        "timestamp_micros(id)",
        "timestamp_micros((id - 150) * 3000000000000001)",
        "timestamp_ntz'1582-10-10' + (id - 150) * INTERVAL '40000 00:00:00.000001' DAY TO SECOND",
    ],
)
def test_row_numbers_are_contiguous_across_segment_boundaries(spark, position):
    df = spark.range(300).selectExpr(f"{position} AS position")
    numbered_df = add_row_numbers(df, ["position"], "row_no", together=10)
    row_numbers = numbered_df.orderBy("position", "row_no").select("row_no").collect()
    assert [row_no for (row_no,) in row_numbers] == list(range(1, 301))
