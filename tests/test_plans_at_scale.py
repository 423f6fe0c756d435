"""Tests that physical plans scale to large tables."""

import re
from pathlib import Path

import pytest

from meterworks.operators import segments
from meterworks.queries import (
    anomalies,
    audits,
    consumption,
    exploration,
    history,
    training,
)
from meterworks.schema import MEASURES


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain_query(query) -> str:
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def operators(plan_text: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan_text, re.MULTILINE))


def test_top_anomalies_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan(anomalies.top_anomalies)
    assert re.search(r"PushedFilters: .*GreaterThan\(global_active_power,\d", plan_text)
    assert "voltage" not in plan_text
    assert operators(plan_text, "TakeOrderedAndProject") == 1
    assert operators(plan_text, "Exchange") == 0


def test_cleaning_applies_one_regex_and_casts_each_measure_once(plan):
    plan_text = plan(exploration.power_stats_sql)
    (condition,) = re.findall(r"^Condition : .*", plan_text, re.MULTILINE)
    assert condition.count("RLIKE") == 1
    assert re.findall(r"try_cast\((\w+)#", plan_text) == list(MEASURES)


def test_profiling_casts_each_measure_once(plan):
    assert re.findall(r"try_cast\((\w+)#", plan(audits.raw_column_quality)) == list(
        MEASURES
    )


def test_top_peaks_applies_partial_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan(consumption.meter_top_peaks))


def test_segment_count_exceeds_shuffle_partitions_for_large_input(spark, monkeypatch):
    monkeypatch.setattr(segments, "MAX_SEGMENT_ROWS", 100)
    assert len(segments.Segments.of(spark.range(5000), [], ["id"]).cuts) == 49


def test_reading_gaps_cleans_up_intermediate_checkpoints(spark, sample_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("step-*"))
    audits.reading_gaps(spark, sample_dir)
    assert len(set(checkpoint_dir.glob("step-*")) - existing_checkpoints) == 1


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (exploration.voltage_power_sample, 0),
        (training.labelled_feature_vectors, 0),
        (anomalies.multivariate_anomalies, 0),
        (audits.reading_gaps, 0),
        (audits.cleaning_stage_counts, 1),
        (anomalies.meter_anomaly_summary, 1),
        (history.new_readings_difference, 1),
        (training.walk_forward_backtest, 1),
    ],
)
def test_final_plans_avoid_extra_shuffles_cross_joins_and_python_udfs(
    plan, query, shuffles
):
    plan_text = plan(query)
    assert operators(plan_text, "Exchange") == shuffles
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan_text)
