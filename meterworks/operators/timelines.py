"""Detect gaps, anomaly episodes, voltage sags and incidents in each meter's time series."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from meterworks.functions.clock import interval_literal, seconds_between
from meterworks.functions.numeric import flag
from meterworks.operators.joins import join_lookup
from meterworks.operators.readings import corrected, filter_timestamped
from meterworks.operators.segments import Segments, aggregate_preceding, greatest
from meterworks.operators.thresholds import exceeds_threshold
from meterworks.schema import POWER, VOLTAGE
from meterworks.sources.scratch import materialize, stores_result

EPISODE_MAX_GAP = timedelta(minutes=15)
INCIDENT_MAX_GAP = timedelta(minutes=30)

# 10% below the nominal 230 V of a European household supply.
SAG_VOLTAGE = 207.0

_METER_KEYS = ("meter_id",)


@stores_result
def find_gaps(readings: DataFrame, tolerance: float = 2) -> DataFrame:
    """Find intervals between readings that exceed ``tolerance`` times the meter's usual interval.

    The usual interval is the mode, with ties resolved in favor of the shortest.
    """
    timestamps = filter_timestamped(readings).select("meter_id", "ts")
    lagged = Segments.of(timestamps, _METER_KEYS, ["ts"]).with_running(
        timestamps.distinct(), gap_start=aggregate_preceding(greatest, F.col("ts"))
    )
    intervals = materialize(
        lagged.filter(F.col("gap_start").isNotNull()).select(
            "meter_id",
            "gap_start",
            F.col("ts").alias("gap_end"),
            seconds_between(F.col("gap_start"), F.col("ts"))
            .cast("double")
            .alias("gap_seconds"),
        )
    )
    mode_sort_key = F.struct(-F.col("count"), "gap_seconds")
    modal_intervals = (
        intervals.groupBy("meter_id", "gap_seconds")
        .count()
        .groupBy("meter_id")
        .agg(F.min_by("gap_seconds", mode_sort_key).alias("usual_seconds"))
    )
    return join_lookup(intervals, materialize(modal_intervals), _METER_KEYS).filter(
        F.col("gap_seconds") > tolerance * F.col("usual_seconds")
    )


def find_episodes(
    readings: DataFrame, threshold: float | None, max_pause: timedelta = EPISODE_MAX_GAP
) -> DataFrame:
    """Find runs of consecutive readings above the threshold, after applying corrections.

    A normal reading or a gap longer than ``max_pause`` ends a run. Missing power does not.
    """
    return _group_consecutive_runs(
        readings, [POWER], exceeds_threshold(threshold), max_pause
    ).agg(
        F.max("ts").alias("end_ts"),
        F.count("*").alias("readings"),
        F.max(POWER).alias("peak_power"),
        F.avg(POWER).alias("mean_power"),
    )


def find_sags(
    readings: DataFrame,
    min_voltage: float = SAG_VOLTAGE,
    max_pause: timedelta = EPISODE_MAX_GAP,
) -> DataFrame:
    """Find runs of consecutive readings strictly below ``min_voltage``, after applying corrections.

    A normal voltage or a gap longer than ``max_pause`` ends a run. A missing voltage does not.
    """
    return _group_consecutive_runs(
        readings, [VOLTAGE], F.col(VOLTAGE) < min_voltage, max_pause
    ).agg(
        F.max("ts").alias("end_ts"),
        F.count("*").alias("readings"),
        F.min(VOLTAGE).alias("lowest_voltage"),
    )


def alerts_as_incidents(
    alerts: DataFrame, max_pause: timedelta = INCIDENT_MAX_GAP
) -> DataFrame:
    """Pre-aggregate alerts per meter and ``max_pause`` tumbling window for ``join_incidents``."""
    time_window = F.window(
        "ts", f"{max_pause // timedelta(microseconds=1)} microseconds"
    ).alias("slot")
    return (
        alerts.groupBy("meter_id", time_window)
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("alerts"),
            F.max(POWER).alias("peak_power"),
        )
        .drop("slot")
    )


def join_incidents(
    incidents: DataFrame,
    max_pause: timedelta = INCIDENT_MAX_GAP,
    within: Sequence[str] = _METER_KEYS,
) -> DataFrame:
    """Merge a meter's full or partial incidents that overlap or are at most ``max_pause`` apart."""
    # This window holds at most two rows per meter per ``max_pause``, regardless of the alert rate.
    window = Window.partitionBy(*within).orderBy("start_ts")
    max_prior_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        incidents.withColumn(
            "opens",
            1 - flag(F.col("start_ts") <= max_prior_end + interval_literal(max_pause)),
        )
        .withColumn("incident_no", F.sum("opens").over(window))
        .groupBy(*within, "incident_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("alerts").alias("alerts"),
            F.max("peak_power").alias("peak_power"),
        )
        .drop("incident_no")
    )


def _group_consecutive_runs(
    readings: DataFrame,
    measures: Sequence[str],
    condition: Column,
    max_pause: timedelta,
) -> GroupedData:
    """Group readings that match ``condition`` by meter and run start time (``start_ts``).

    Corrections are applied first. A non-matching reading or a gap over ``max_pause`` ends a run.
    """
    ts = F.col("ts")
    segments = Segments.of(readings, _METER_KEYS, ["ts"])
    lagged = segments.with_running(
        corrected(readings, measures),
        last_reading=aggregate_preceding(greatest, ts),
        last_marked=aggregate_preceding(greatest, F.when(condition, ts)),
    )
    continues_run = (F.col("last_marked") == F.col("last_reading")) & (
        ts <= F.col("last_marked") + interval_literal(max_pause)
    )
    run_start = F.when(continues_run, None).otherwise(ts).alias("opens_at")
    matched = materialize(
        lagged.filter(condition).select("meter_id", "ts", *measures, run_start)
    )
    labelled = segments.with_running(
        matched, opened_at=aggregate_preceding(greatest, F.col("opens_at"))
    )
    return labelled.groupBy(
        "meter_id", F.coalesce("opens_at", "opened_at").alias("start_ts")
    )
