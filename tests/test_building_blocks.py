"""Unit tests for parsers, summary statistics, segments, joins and scratch space."""

import json
import math
import statistics
import threading
from bisect import bisect
from datetime import datetime
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from meterworks.functions import moments
from meterworks.functions.clock import at_microseconds, hour_start, to_microseconds
from meterworks.functions.parsing import is_decimal, is_integer, parse_decimal
from meterworks.operators.joins import join_lookup
from meterworks.operators.segments import (
    SEGMENT_COLUMN,
    Segments,
    aggregate_preceding,
    greatest,
    aggregate_following,
    add_row_numbers,
    total,
)
from meterworks.operators.sets import distinct_difference
from meterworks.operators.thresholds import flag_anomalies
from meterworks.schema import POWER
from meterworks.session import run_concurrently, default_settings
from meterworks.sources.scratch import (
    SCRATCH_DIR_CONF_KEY,
    materialize,
    scratch_folder,
    temporary_steps,
)
from meterworks.sources.sizes import BROADCAST_ROWS_CONF_KEY
from meterworks.sources.tables import create_small_dataframe
from tests.building import reading, table


def collect_column(df, column) -> list:
    return [row[0] for row in df.select(column).collect()]


def make_power_df(spark, *values):
    return table(spark, "model_ready", map(reading, range(len(values)), values))


def evaluate_expression(spark, expression, *values) -> dict:
    df = create_small_dataframe(spark, "cell string", zip(values))
    return dict(df.select("cell", expression(F.col("cell"))).collect())


# The malformed values in the next two tests are synthetic.
def test_decimals_are_parsed_strictly(spark):
    valid = {" 1.5\t": 1.5, "+2": 2, "-.5": -0.5, "5.": 5, "1E-2": 0.01, "7\n": 7}
    invalid = [
        None,
        "",
        "?",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        "1d",
        "0x1p3",
        "１",
        "1 kW",
        ".",
    ]
    assert evaluate_expression(
        spark, parse_decimal, *valid, *invalid
    ) == valid | dict.fromkeys(invalid)
    assert set(evaluate_expression(spark, is_decimal, *valid).values()) == {True}
    assert set(evaluate_expression(spark, is_decimal, *invalid).values()) == {False}


def test_integers_are_parsed_strictly(spark):
    valid = {" +7 ": 7, "007": 7, "-2147483648": -(2**31)}
    invalid = [None, "", "7.0", "1e1", "2147483648", "\t7", "７"]
    assert (
        evaluate_expression(
            spark, lambda col: F.when(is_integer(col), col.cast("int")), *valid
        )
        == valid
    )
    assert set(evaluate_expression(spark, is_integer, *invalid).values()) == {False}


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    gap_ts = datetime(2024, 3, 31, 2, 30, 0, 123456)
    ts = F.col("ts")
    df = create_small_dataframe(spark, "ts timestamp_ntz", [(gap_ts,)])
    (micros,) = df.select(to_microseconds(ts)).first()
    result = df.select(hour_start(ts), at_microseconds(micros)).first()
    assert result == (datetime(2024, 3, 31, 2), gap_ts)


def test_only_power_strictly_above_the_threshold_is_flagged(spark):
    readings = make_power_df(spark, 4.0, 4.001, -100.0, None, math.nan, math.inf)
    assert collect_column(flag_anomalies(readings, 4.0), "is_anomaly") == [
        0,
        1,
        0,
        0,
        0,
        0,
    ]
    assert set(collect_column(flag_anomalies(readings, None), "is_anomaly")) == {0}


def test_merged_moments_are_numerically_stable_for_large_values(spark):
    values = [1e8 + (i * 7 % 13) / 4 for i in range(200)]
    df = create_small_dataframe(
        spark, "part int, x double", zip(map(math.isqrt, range(200)), values)
    )
    summaries = df.groupBy("part").agg(moments.summarize(F.col("x")).alias("summary"))
    (stddev,) = summaries.agg(moments.std(moments.merge(F.col("summary")))).first()
    assert stddev == pytest.approx(statistics.stdev(values), rel=1e-6)


def test_difference_distinguishes_null_from_nan_and_preserves_signed_zero(spark):
    left = make_power_df(spark, None, math.nan, 1.0, -0.0, -0.0)
    left_only = collect_column(
        distinct_difference(left, make_power_df(spark, math.nan, 1.0), [POWER]), POWER
    )
    assert sorted(map(repr, left_only)) == ["-0.0", "None"]
    assert distinct_difference(
        make_power_df(spark, -0.0), make_power_df(spark, 0.0), [POWER]
    ).isEmpty()


def crowded(spark, size: int):
    """Return a skewed DataFrame in which seven of every nine rows share a key."""
    return spark.range(size).select(
        F.greatest(F.col("id") % 9, F.lit(6)).alias("key"), "id"
    )


def test_segments_distribute_hot_key_evenly_across_partitions(spark):
    df = crowded(spark, 90_000)
    segments = Segments.of(df, ["key"], ["id"])
    result = segments.with_running(
        df, previous=aggregate_preceding(greatest, F.col("id"))
    )
    partition_sizes = result.groupBy(F.spark_partition_id()).agg(
        F.count("previous").alias("rows")
    )
    assert max(collect_column(partition_sizes, "rows")) < 90_000 / 6


@pytest.mark.parametrize("cuts", [[], [5], [2, 7], [1, 2, 3, 8], [0, 2, 4, 5, 6, 9]])
def test_segment_assignment_matches_bisect_on_boundaries(spark, cuts):
    segments = Segments([], ["id"], [json.dumps({"id": boundary}) for boundary in cuts])
    assigned = segments.assign(spark.range(10)).orderBy("id")
    assert collect_column(assigned, SEGMENT_COLUMN) == [
        bisect(cuts, i) for i in range(10)
    ]


@pytest.mark.parametrize(
    "drawn_from", [900, 20, 0], ids=["all rows", "other rows", "no rows"]
)
def test_running_aggregates_span_segments_of_hot_key(spark, drawn_from):
    df, value = crowded(spark, 900), F.col("id")
    segments = Segments.of(crowded(spark, drawn_from), ["key"], ["id"])
    result = segments.with_running(
        df,
        previous=aggregate_preceding(greatest, value),
        rest=aggregate_following(total, value),
    ).toPandas()
    assert len(result) == 900
    for _, group in result.sort_values("id").groupby("key"):
        ids = group["id"].tolist()
        assert group["previous"].fillna(-1).tolist() == [-1, *ids[:-1]]
        assert group["rest"].tolist() == [
            sum(ids) - prefix_sum for prefix_sum in accumulate(ids)
        ]


def test_row_numbers_follow_sort_order_with_ties_in_first_key(spark):
    df = spark.range(500).select(
        "id", F.when(F.col("id") % 3 == 0, -F.col("id")).alias("first")
    )
    numbered = add_row_numbers(df, ["first", "id"], "row_no").orderBy("first", "id")
    assert collect_column(numbered, "row_no") == list(range(1, 501))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(600).selectExpr(
        "id", "CASE WHEN id > 3 THEN least(id, 50) END AS key"
    )
    lookup = spark.range(10, 70).selectExpr("id AS key", "id * 2 AS figure")
    with default_settings(spark, {BROADCAST_ROWS_CONF_KEY: "0"}):
        salted = join_lookup(df, lookup, ["key"], how)
    assert (
        salted.orderBy("id").collect()
        == df.join(lookup, "key", how).orderBy("id").collect()
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    no_broadcast = {
        BROADCAST_ROWS_CONF_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, no_broadcast):
        joined = join_lookup(
            crowded(spark, 90_000), spark.range(9).toDF("key"), ["key"]
        )
        partition_sizes = collect_column(
            joined.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 90_000 / 4


def test_scratch_paths_are_unique_and_under_configured_dir(spark):
    first = scratch_folder(spark, "test")
    second = scratch_folder(spark, "test")
    assert first != second
    assert first.startswith(spark.conf.get(SCRATCH_DIR_CONF_KEY))


def test_temporary_steps_cleans_up_only_data_materialized_in_scope(spark):
    root = Path(spark.conf.get(SCRATCH_DIR_CONF_KEY))
    outer_df = materialize(spark.range(3))
    before = set(root.iterdir())
    with pytest.raises(InterruptedError), temporary_steps():
        temp_dfs = [
            materialize(outer_df),
            *run_concurrently(spark, lambda: materialize(outer_df)),
        ]
        assert [df.count() for df in temp_dfs] == [3, 3]
        raise InterruptedError
    assert set(root.iterdir()) == before
    assert outer_df.count() == 3


def test_run_concurrently_overlaps_calls_and_propagates_errors(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_scratch_folder_raises_on_cluster_without_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SCRATCH_DIR_CONF_KEY):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_default_settings_do_not_override_explicit_config(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "made.up": "yes"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("made.up") == "yes"
    assert spark.conf.get("made.up", None) is None
