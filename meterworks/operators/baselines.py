"""Anomaly detection using per-meter baselines rather than a fleet-wide threshold."""

import json
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.defaults import SIGMA_THRESHOLD
from meterworks.functions import moments
from meterworks.functions.clock import calendar_features, interval_literal
from meterworks.functions.numeric import finite_or_null, flag, percentage
from meterworks.operators.distributions import compute_medians
from meterworks.operators.filters import filter_computed
from meterworks.operators.joins import join_lookup
from meterworks.operators.readings import (
    deduplicate_deliveries,
    filter_timestamped,
    filter_valid_power,
)
from meterworks.operators.segments import (
    SEGMENT_COLUMN,
    Segments,
    aggregate_preceding,
    aggregate_following,
)
from meterworks.operators.thresholds import exceeds_threshold
from meterworks.schema import POWER
from meterworks.sources.scratch import materialize, stores_result

MIN_BASELINE_ROWS = 30

# Scale factor from median absolute deviation (MAD) to standard deviation for normal data.
SIGMA_PER_MAD = 1.4826

_SEASONAL_KEYS = ("hour_of_day", "is_weekend")

# Maximum growth factor when a segment is extended to whole days plus the preceding day, assuming
# no day is oversized. Day segments are made smaller by this factor to avoid overloading a task.
_DAY_SEGMENT_GROWTH = 3


def compute_meter_thresholds(
    readings: DataFrame, sigmas: float = SIGMA_THRESHOLD
) -> DataFrame:
    """Compute each meter's row count and the mean, stddev and threshold of its finite power values."""
    power_stats = F.col("power")
    return (
        readings.groupBy("meter_id")
        .agg(
            F.count("*").alias("total_rows"),
            moments.summarize(finite_or_null(POWER)).alias("power"),
        )
        .select(
            "meter_id",
            "total_rows",
            moments.mean(power_stats).alias("mean_power"),
            moments.std(power_stats).alias("std_power"),
            moments.threshold(power_stats, sigmas).alias("threshold"),
        )
    )


def count_meter_anomalies(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add anomaly counts and percentages to a materialized ``compute_meter_thresholds`` result."""
    return (
        join_lookup(
            readings.select("reading_id", "meter_id", POWER), thresholds, ["meter_id"]
        )
        .groupBy(*thresholds.columns)
        .agg(F.count_if(exceeds_threshold(F.col("threshold"))).alias("anomalies"))
        .withColumn("anomaly_pct", percentage(F.col("anomalies"), F.col("total_rows")))
    )


@stores_result
def robust_thresholds(
    readings: DataFrame, sigmas: float = SIGMA_THRESHOLD
) -> DataFrame:
    """Compute each meter's threshold from its exact median and median absolute deviation."""
    keys, power = ["meter_id"], F.col(POWER)
    counts = materialize(
        filter_valid_power(readings).groupBy("meter_id", POWER).count()
    )
    medians = compute_medians(counts, keys, POWER).withColumnRenamed(
        "median", "median_power"
    )
    with_medians = materialize(join_lookup(counts, materialize(medians), keys))
    deviations = with_medians.withColumn(
        "distance", F.abs(power - F.col("median_power"))
    )
    mads = compute_medians(deviations, keys, "distance", POWER).withColumnRenamed(
        "median", "mad"
    )
    return (
        join_lookup(with_medians, materialize(mads), keys)
        .withColumn(
            "threshold", F.col("median_power") + sigmas * SIGMA_PER_MAD * F.col("mad")
        )
        .groupBy("meter_id", "median_power", "mad", "threshold")
        .agg(
            F.sum("count").alias("readings"),
            F.sum(F.col("count") * flag(power > F.col("threshold"))).alias("anomalies"),
        )
        .select("meter_id", "readings", "median_power", "mad", "threshold", "anomalies")
    )


def detect_seasonal_anomalies(
    history: DataFrame,
    feed: DataFrame,
    sigmas: float = SIGMA_THRESHOLD,
    min_rows: int = MIN_BASELINE_ROWS,
) -> DataFrame:
    """Return feed readings above the threshold for their hour and day type (weekday or weekend).

    The baseline is the meter's history for that time slot, falling back to the fleet's if the meter
    has fewer than ``min_rows`` readings in it.
    """
    power_stats = F.col("power")
    seasonal_stats = materialize(
        filter_timestamped(history)
        .withColumns(calendar_features())
        .groupBy("meter_id", *_SEASONAL_KEYS)
        .agg(moments.summarize(F.col(POWER)).alias("power"))
    )
    meter_thresholds = seasonal_stats.filter(power_stats["n"] >= min_rows).select(
        "meter_id",
        *_SEASONAL_KEYS,
        moments.threshold(power_stats, sigmas).alias("meter_threshold")
    )
    # Safe to broadcast: at most 48 rows (24 hours x 2 day types).
    fleet_thresholds = (
        seasonal_stats.groupBy(*_SEASONAL_KEYS)
        .agg(moments.merge(power_stats).alias("power"))
        .select(
            *_SEASONAL_KEYS,
            moments.threshold(power_stats, sigmas).alias("fleet_threshold")
        )
    )
    feed_readings = deduplicate_deliveries(
        filter_timestamped(feed), "meter_id", "ts", POWER
    ).withColumns(calendar_features())
    baseline_source = F.when(F.col("meter_threshold").isNotNull(), "meter").otherwise(
        "fleet"
    )
    return (
        join_lookup(
            feed_readings, meter_thresholds, ["meter_id", *_SEASONAL_KEYS], "left"
        )
        .join(F.broadcast(fleet_thresholds), list(_SEASONAL_KEYS))
        .select(
            "reading_id",
            "meter_id",
            "ts",
            POWER,
            baseline_source.alias("baseline"),
            F.coalesce("meter_threshold", "fleet_threshold").alias("threshold"),
        )
        .filter(F.col(POWER) > F.col("threshold"))
    )


def detect_rolling_anomalies(
    readings: DataFrame,
    sigmas: float = SIGMA_THRESHOLD,
    min_rows: int = MIN_BASELINE_ROWS,
) -> DataFrame:
    """Detect spikes against each meter's preceding 24 hours, excluding the current timestamp."""
    with_meter_id = filter_timestamped(readings).filter(F.isnotnull("meter_id"))
    valid_readings = with_meter_id.select("reading_id", "meter_id", "ts", POWER)
    exceedances = materialize(
        _filter_above_baseline(
            _compute_rolling_baseline(valid_readings), F.col(POWER), sigmas, min_rows
        )
    )
    # Rows with a reading_id already identify a single reading. Join the rest back to the readings.
    unresolved = exceedances.filter(F.isnull("reading_id")).drop("reading_id", POWER)
    return (
        join_lookup(valid_readings, unresolved, ["meter_id", "ts"])
        .filter(F.col(POWER) > F.col("threshold"))
        .unionByName(exceedances.filter(F.isnotnull("reading_id")))
        .select(*valid_readings.columns, "baseline_rows", "threshold")
    )


def detect_running_anomalies(
    readings: DataFrame,
    prior_stats: DataFrame,
    sigmas: float = SIGMA_THRESHOLD,
    min_rows: int = MIN_BASELINE_ROWS,
) -> DataFrame:
    """Detect spikes against a cumulative baseline of each meter's earlier deliveries.

    The ``power`` column of ``prior_stats`` summarizes each meter's deliveries before ``readings``.
    """
    matched_stats = prior_stats.join(
        readings.select("meter_id").distinct(), "meter_id", "left_semi"
    )
    # A meter's prior summary has a null arrival time, so it sorts before the meter's readings.
    combined = readings.withColumn(
        "power", moments.summarize_repeated(F.col(POWER))
    ).unionByName(matched_stats.select("meter_id", "power"), allowMissingColumns=True)
    with_baselines = Segments.of(
        readings, ["meter_id"], ["arrived_at", "reading_id"]
    ).with_running(
        combined, baseline=aggregate_preceding(moments.merge, F.col("power"))
    )
    return _filter_above_baseline(
        with_baselines.drop("power"), F.col(POWER), sigmas, min_rows
    ).select("reading_id", "meter_id", "ts", POWER, "baseline_rows", "threshold")


def _filter_above_baseline(
    df: DataFrame, power: Column, sigmas: float, min_rows: int
) -> DataFrame:
    """Keep rows whose power exceeds the threshold of a ``baseline`` of at least ``min_rows`` rows."""
    baseline = F.col("baseline")
    with_thresholds = df.withColumns(
        {
            "baseline_rows": baseline["n"],
            "threshold": moments.threshold(baseline, sigmas),
        }
    )
    is_anomaly = (F.col("baseline_rows") >= min_rows) & (power > F.col("threshold"))
    return filter_computed(with_thresholds.drop("baseline"), is_anomaly)


def _compute_rolling_baseline(readings: DataFrame) -> DataFrame:
    """Compute the maximum power and trailing 24-hour ``baseline`` per meter and timestamp.

    Readings are shuffled once into segments of whole days, and later steps run within each segment.
    On this path, a timestamp with a single reading keeps its ``reading_id``. Skewed meters, which
    have a day too large for one segment, are instead pre-aggregated by timestamp and then split
    into intraday segments.
    """
    power_stats = moments.summarize(F.col(POWER)).alias("power")
    day_segments = Segments.of(
        _add_expiry_rows(readings), ["meter_id"], ["day"], _DAY_SEGMENT_GROWTH
    )
    is_skewed = F.col("meter_id").isin(
        {json.loads(day_key)["meter_id"] for day_key in day_segments.crowded}
    )
    peak_reading = F.max(F.struct(POWER, "reading_id"))
    # Spark uses sort-based aggregation for structs. This key order lets a window reuse that sort.
    timestamp_stats = (
        _add_expiry_rows(
            _assign_day_segments(readings.filter(~is_skewed), day_segments)
        )
        .filter(F.col("expiring") | ~F.col("borrowed"))
        .groupBy(SEGMENT_COLUMN, "meter_id", "day", "ts", "expiring")
        .agg(
            power_stats,
            F.when(F.count(POWER) == 1, peak_reading["reading_id"]).alias("reading_id"),
        )
    )
    baselines = _with_baseline(
        timestamp_stats, Segments([SEGMENT_COLUMN, "meter_id", "day"], ["ts"])
    ).drop(SEGMENT_COLUMN)
    if not day_segments.crowded:
        return baselines

    skewed_readings = readings.filter(is_skewed)
    intraday_segments = Segments.of(
        _add_expiry_rows(skewed_readings), ["meter_id", "day"], ["ts"]
    )
    timestamp_stats = _add_expiry_rows(
        skewed_readings.groupBy("meter_id", "ts").agg(power_stats)
    )
    return baselines.unionByName(
        _with_baseline(timestamp_stats, intraday_segments), allowMissingColumns=True
    )


def _assign_day_segments(readings: DataFrame, day_segments: Segments) -> DataFrame:
    """Partition by day segment, adding a ``borrowed`` copy to the next day's segment if it differs."""
    day = F.col("ts").cast("date")
    assigned = day_segments.assign(readings.withColumn("day", day)).withColumnRenamed(
        SEGMENT_COLUMN, "home"
    )
    copy_flags = F.when(
        F.col(SEGMENT_COLUMN) == F.col("home"), F.lit([False])
    ).otherwise(F.lit([False, True]))
    return day_segments.deal(
        day_segments.assign(assigned.withColumn("day", F.date_add("day", 1)))
        .withColumn("borrowed", F.explode(copy_flags))
        .withColumn(
            SEGMENT_COLUMN,
            F.when(F.col("borrowed"), F.col(SEGMENT_COLUMN)).otherwise(F.col("home")),
        )
        .drop("day", "home")
    )


def _add_expiry_rows(df: DataFrame) -> DataFrame:
    """Add an ``expiring`` copy of each row one day later, and derive ``day`` for all rows."""
    ts = F.col("ts")
    next_day = ts + interval_literal(timedelta(days=1))
    return (
        df.withColumn("expiring", F.explode(F.lit([False, True])))
        .withColumn("ts", F.when(F.col("expiring"), next_day).otherwise(ts))
        .withColumn("day", ts.cast("date"))
    )


def _with_baseline(timestamp_stats: DataFrame, segments: Segments) -> DataFrame:
    """Derive maximum power and ``baseline`` from per-timestamp ``power`` summaries and expiry rows.

    A sliding window frame would re-aggregate a full day for every row. Instead, the preceding 24
    hours are split into two running aggregates: today's readings before this time of day, and
    yesterday's readings from this time of day onward.
    """
    power_stats = F.col("power")
    is_expiring = F.col("expiring")
    running_stats = segments.with_running(
        timestamp_stats.withColumn(POWER, power_stats["high"]),
        then_by=["expiring"],
        today=aggregate_preceding(moments.merge, F.when(~is_expiring, power_stats)),
        yesterday=aggregate_following(moments.merge, F.when(is_expiring, power_stats)),
    )
    return (
        running_stats.filter(~is_expiring)
        .withColumn("baseline", moments.combine(F.col("yesterday"), F.col("today")))
        .drop("power", "expiring", "day", "today", "yesterday")
    )
