"""Tests that the rolling baseline shuffles each row about once and is correct under data skew."""

import math
import random
import re

import pytest

from meterworks.operators.baselines import _compute_rolling_baseline
from meterworks.operators.segments import SEGMENT_ROWS_CONF_KEY, Segments
from meterworks.queries.anomalies import ROLLING_ANOMALIES_SQL, rolling_anomalies
from meterworks.sources.sizes import BROADCAST_ROWS_CONF_KEY
from meterworks.sources.tables import load_table
from tests.building import at, reading, write_tables
from tests.comparing import assert_same_table, run_sql
from tests.measuring import collect_stage_metrics

# Readings with a null meter_id have no baseline.
EXPECTED_SQL = f"SELECT * FROM ({ROLLING_ANOMALIES_SQL}) WHERE meter_id IS NOT NULL"


def fleet() -> list[dict]:
    """Generate half-hourly readings with rare spikes for three meters, skewed toward meter 1."""
    rng = random.Random(5)
    return [
        reading(
            meter_id * 100_000 + step,
            9.0 if rng.random() < 0.02 else rng.random(),
            meter_id=meter_id,
            ts=at(minutes=30 * step),
        )
        for meter_id, days in ((1, 300), (2, 40), (3, 2))
        for step in range(48 * days)
    ]


def make_edge_case_rows() -> list[dict]:
    """Build a day of constant load, then spikes with duplicates, nulls and a full-day gap."""
    rows = []
    for meter_id in (7, None):
        baseline_rows = [
            reading(n, 1.0, meter_id=meter_id, ts=at(minutes=10 * n))
            for n in range(144)
        ]
        shared_key = {"meter_id": meter_id, "ts": at(days=1)}
        duplicates = [
            reading(200, power, **shared_key)
            for power in (8.0, 8.0, 6.0, 1.0, None, math.inf)
        ]
        rows += [
            *baseline_rows,
            *duplicates,
            reading(None, 30.0, meter_id=meter_id, ts=at(days=1, hours=2)),
            reading(201, 30.0, meter_id=meter_id, ts=None),
            reading(202, 30.0, meter_id=meter_id, ts=at(days=3)),
        ]
    return rows


def test_readings_are_shuffled_about_once_when_anomalies_exceed_broadcast_threshold(
    spark, tmp_path
):
    rows = fleet()
    session = spark.newSession()
    results = []
    data_dir = write_tables(tmp_path, model_ready=rows)
    session.conf.set(BROADCAST_ROWS_CONF_KEY, "10")
    stages = collect_stage_metrics(
        session, lambda: results.append(rolling_anomalies(session, data_dir).toArrow())
    )
    assert_same_table(results[0], run_sql(EXPECTED_SQL, data_dir))
    assert results[0].num_rows > 10
    assert sum(stage.shuffle_rows for stage in stages) < 1.5 * len(rows)


def test_baseline_plan_has_one_shuffle_two_sorts_and_no_hash_aggregate(
    spark, tmp_path, capsys
):
    readings_df = load_table(
        spark, write_tables(tmp_path, model_ready=fleet()), "model_ready"
    )
    _compute_rolling_baseline(readings_df).explain("formatted")
    operators = re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE)
    assert [
        operators.count(name) for name in ("Exchange", "Sort", "HashAggregate")
    ] == [1, 2, 0]


@pytest.mark.parametrize(
    "settings",
    [{}, {BROADCAST_ROWS_CONF_KEY: "0"}, {SEGMENT_ROWS_CONF_KEY: "1000000"}],
    ids=str,
)
def test_results_match_sql_for_duplicate_and_incomplete_readings(
    spark, tmp_path, settings
):
    session = spark.newSession()
    data_dir = write_tables(tmp_path, model_ready=fleet() + make_edge_case_rows())
    for key, value in settings.items():
        session.conf.set(key, value)
    actual = rolling_anomalies(session, data_dir).toArrow()
    assert_same_table(actual, run_sql(EXPECTED_SQL, data_dir))
    assert actual["meter_id"].to_pylist().count(7) == 4


@pytest.mark.parametrize("seconds", [0, 5], ids=["stuck_clock", "dense_day"])
def test_skewed_day_does_not_overload_one_partition(
    spark, tmp_path, monkeypatch, seconds
):
    def record_partition_sizes(segments, assigned_df):
        partitioned_df = original_deal(segments, assigned_df)
        counts_df = (
            partitioned_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        partition_sizes.extend(size for _, size in counts_df.collect())
        return partitioned_df

    skewed_rows = [
        reading(
            -n,
            1.0 if n % 100 else 20.0,
            meter_id=2,
            ts=at(days=20, seconds=seconds * n),
        )
        for n in range(8000)
    ]
    data_dir = write_tables(tmp_path, model_ready=fleet() + skewed_rows)
    original_deal = Segments.deal
    partition_sizes = []
    monkeypatch.setattr(Segments, "deal", record_partition_sizes)
    assert_same_table(
        rolling_anomalies(spark, data_dir).toArrow(), run_sql(EXPECTED_SQL, data_dir)
    )
    assert max(partition_sizes) < len(skewed_rows) / 2
