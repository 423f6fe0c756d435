"""Fleet-wide anomaly detection: flag power above the mean plus N standard deviations.

The rule is one-sided and strict. Low outliers, missing power and power equal to the threshold
are never anomalies. The threshold is passed as a literal to enable Parquet predicate pushdown.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.defaults import SIGMA_THRESHOLD, TOP_ANOMALIES
from meterworks.functions import moments
from meterworks.functions.numeric import (
    all_finite,
    double,
    finite_or_null,
    flag,
    percentage,
)
from meterworks.operators.readings import filter_timestamped, filter_valid_power
from meterworks.schema import POWER
from meterworks.sources.scratch import materialize
from meterworks.sources.tables import create_small_dataframe

_CLIPPING_SCHEMA = (
    "round_no int, readings bigint, mean_power double, std_power double, threshold double, "
    "removed bigint"
)

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def exceeds_threshold(threshold: Column | float | None) -> Column:
    """Return whether power is finite and strictly above ``threshold``; false if that is null."""
    threshold_col = threshold if isinstance(threshold, Column) else double(threshold)
    return (
        all_finite([POWER]) & threshold_col.isNotNull() & (F.col(POWER) > threshold_col)
    )


def flag_anomalies(readings: DataFrame, threshold: float | None) -> DataFrame:
    """Return every reading with its power (null if missing) and an ``is_anomaly`` flag."""
    return readings.select(
        "reading_id",
        "meter_id",
        "ts",
        finite_or_null(POWER).alias(POWER),
        flag(exceeds_threshold(threshold)).alias("is_anomaly"),
    )


def anomalies(readings: DataFrame, threshold: float | None) -> DataFrame:
    """Return readings whose power exceeds the threshold."""
    return readings.filter(exceeds_threshold(threshold)).select(
        "reading_id", "meter_id", "ts", POWER
    )


def summarize_anomalies(readings: DataFrame, threshold: float | None) -> DataFrame:
    """Return one row with the reading count, anomaly count and anomaly percentage."""
    return readings.agg(
        F.count("*").alias("total_rows"),
        F.count_if(exceeds_threshold(threshold)).alias("anomalies"),
    ).withColumn("anomaly_pct", percentage(F.col("anomalies"), F.col("total_rows")))


def get_top_anomalies(
    readings: DataFrame, threshold: float | None, top_n: int = TOP_ANOMALIES
) -> DataFrame:
    """Return the top anomalies ranked by power, breaking ties by ascending ``reading_id``."""
    order = (F.desc(POWER), "reading_id")
    top_anomalies = anomalies(readings, threshold).orderBy(*order).limit(top_n)
    return top_anomalies.select(
        F.row_number().over(Window.orderBy(*order)).alias("anomaly_no"), "*"
    )


def compute_threshold_sensitivity(
    readings: DataFrame, thresholds: Mapping[int, float | None]
) -> DataFrame:
    """Compute the alert volume at each of ``thresholds``, which are keyed by sigma multiplier."""
    meter_counts = readings.groupBy("meter_id").agg(
        F.count("*").alias("total_rows"),
        *(
            F.count_if(exceeds_threshold(threshold)).alias(f"above_{sigmas}")
            for sigmas, threshold in thresholds.items()
        ),
    )
    threshold_stats = (
        F.struct(
            F.lit(sigmas).alias("sigmas"),
            double(threshold).alias("threshold"),
            F.coalesce(F.sum(f"above_{sigmas}"), F.lit(0)).alias("anomalies"),
            F.count_if(F.col(f"above_{sigmas}") > 0).alias("meters"),
            percentage(F.sum(f"above_{sigmas}"), F.sum("total_rows")).alias(
                "anomaly_pct"
            ),
        )
        for sigmas, threshold in thresholds.items()
    )
    return meter_counts.agg(F.array(*threshold_stats).alias("outcomes")).select(
        F.inline("outcomes")
    )


def clip_threshold(
    readings: DataFrame, sigmas: float = SIGMA_THRESHOLD, max_iterations: int = 30
) -> DataFrame:
    """Apply sigma clipping until the threshold converges, returning one row per iteration.

    The readings are scanned once. Each iteration reads a frequency table of power values, which
    stays small because meters have a fixed resolution.
    """
    value_counts = materialize(filter_valid_power(readings).groupBy(POWER).count())
    summary = F.col("summary")
    summary_agg = moments.merge(
        moments.summarize_repeated(F.col(POWER), F.col("count"))
    ).alias("summary")
    metrics = [
        moments.count(summary).alias("readings"),
        moments.mean(summary),
        moments.std(summary),
        moments.threshold(summary, sigmas).alias("threshold"),
    ]
    results = []
    stats = value_counts.agg(summary_agg).select(metrics).first()
    for iteration in range(1, max_iterations + 1):
        # Removing values lowers the threshold, so only the latest threshold needs to be applied.
        clipped_stats = (
            value_counts.filter(~exceeds_threshold(stats["threshold"]))
            .agg(summary_agg)
            .select(metrics)
            .first()
        )
        removed_count = max(stats["readings"] - clipped_stats["readings"], 0)
        results.append((iteration, *stats, removed_count))
        if not removed_count:
            break
        stats = clipped_stats
    return create_small_dataframe(readings.sparkSession, _CLIPPING_SCHEMA, results)


def alerting_meters(readings: DataFrame, threshold: float | None) -> DataFrame:
    """Count readings and anomalies per day and month, with approximate distinct meters for each.

    Monthly estimates merge the daily HyperLogLog sketches, so meter ids are never shuffled.
    """
    day = F.col("day")
    is_anomaly = exceeds_threshold(threshold)
    daily_stats = (
        filter_timestamped(readings)
        .groupBy(F.col("ts").cast("date").alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_anomaly).alias("anomalies"),
            F.hll_sketch_agg("meter_id", _SKETCH_BITS).alias("reporting"),
            F.hll_sketch_agg(F.when(is_anomaly, F.col("meter_id")), _SKETCH_BITS).alias(
                "alerting"
            ),
        )
    )
    periods = F.create_map(F.lit("day"), day, F.lit("month"), F.trunc(day, "month"))
    return (
        daily_stats.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("anomalies").alias("anomalies"),
            F.hll_sketch_estimate(F.hll_union_agg("reporting")).alias(
                "reporting_meters"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("alerting")).alias("alerting_meters"),
        )
    )
