"""Tests for batch job outputs, reports and idempotency."""

import json
from pathlib import Path

import pytest
from meterworks.plans.backfill import backfill_scores
from meterworks.plans.promote import retrain
from meterworks.sources.tables import load_table, table_path, write_table
from tests.building import at, reading, write_tables, table, make_version_row

# Synthetic export for one household: three valid lines, an outage and an invalid date.
LINES = [
    "16/12/2006;17:24:00;4.0;0.4;234.8;18.4;0.0;1.0;17.0",
    "16/12/2006;17:25:00;2.0;0.5;233.6;9.0;0.0;1.0;16.0",
    "17/12/2006;0:05:00;15.0;0.1;230.0;60.0;0.0;2.0;17.0",
    "17/12/2006;0:06:00;?;?;?;?;?;?;",
    "31/11/2006;0:07:00;1.0;0.1;230.0;4.0;0.0;2.0;17.0",
]


def test_backfill_rerun_overwrites_previous_output(spark, sample_dir, tmp_path):
    paths = [
        table_path(sample_dir, name) for name in ("model_ready", "scoring_versions")
    ]
    for _ in range(2):
        report = backfill_scores(spark, *paths, f"{tmp_path}/scores").report
        assert report["rows"] == load_table(spark, sample_dir, "model_ready").count()


@pytest.mark.parametrize(("feed_factor", "stored"), [(0.5, [1, 9, 10]), (0.25, [1, 9])])
def test_retrain_promotes_candidate_once_and_only_if_better(
    spark, tmp_path, feed_factor, stored
):
    def make_readings(factor, days):
        return [
            reading(
                n,
                factor * n + n % 2 / 10,
                global_intensity=n,
                ts=at(days=days, minutes=n),
            )
            for n in range(40)
        ]

    data_dir = write_tables(
        tmp_path,
        model_ready=make_readings(0.5, 0),
        live_readings=make_readings(feed_factor, 1),
    )
    paths = [table_path(data_dir, "model_ready"), table_path(data_dir, "live_readings")]
    versions_path = f"{tmp_path}/versions"
    initial_versions = [
        make_version_row(1),
        make_version_row(9, threshold=float("inf")),
    ]
    before = write_table(
        table(spark, "scoring_versions", initial_versions), versions_path
    ).collect()
    promoted = [
        retrain(spark, *paths, versions_path).report["promoted"] for _ in range(2)
    ]
    assert promoted == [len(stored) - len(initial_versions), 0]
    after = sorted(spark.read.parquet(versions_path).collect())
    assert [row["version_id"] for row in after] == stored
    assert after[:2] == sorted(before)
