"""Per-meter and fleet-wide consumption metrics: peaks, energy, circuits and percentiles.

Every step uses partial aggregation before the shuffle, so high-volume meters do not cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterworks.defaults import TOP_PEAKS
from meterworks.functions.clock import month_start
from meterworks.operators.readings import (
    corrected,
    compute_hourly_loads,
    filter_valid_power,
)
from meterworks.schema import CIRCUITS, POWER

KW_PER_WH_PER_MINUTE = 0.06

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Summation order is nondeterministic, so round loads to keep floating-point error from breaking ties.
_LOAD_DECIMALS = 9


def compute_power_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate four power percentiles per meter, with relative rank error up to about ``1 / accuracy``."""
    estimates = F.percentile_approx(POWER, list(_QUANTILES.values()), accuracy)
    return (
        filter_valid_power(readings)
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("readings"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def get_top_peaks_per_meter(readings: DataFrame, top_n: int = TOP_PEAKS) -> DataFrame:
    """Return each meter's highest readings after corrections, breaking ties by earliest timestamp.

    Spark applies the rank limit before the shuffle, so a task emits at most ``top_n`` rows per meter.
    """
    rank = F.row_number().over(
        Window.partitionBy("meter_id").orderBy(F.desc(POWER), "ts")
    )
    return (
        corrected(readings)
        .select("meter_id", rank.alias("peak_no"), "reading_id", "ts", POWER)
        .filter(F.col("peak_no") <= top_n)
    )


def compute_daily_energy(readings: DataFrame) -> DataFrame:
    """Compute energy and peak demand per meter and date.

    An hour's energy in kWh equals its mean power in kW, regardless of the sampling interval.
    Hours without readings do not contribute to the total.
    """
    peak_sort_key = F.struct((-F.col(POWER)).alias("rank"), "ts", POWER)
    return (
        corrected(readings)
        .groupBy(
            "meter_id", F.col("ts").cast("date").alias("reading_date"), F.hour("ts")
        )
        .agg(
            F.count("*").alias("readings"),
            F.avg(POWER).alias("energy_kwh"),
            F.min(peak_sort_key).alias("peak"),
        )
        .groupBy("meter_id", "reading_date")
        .agg(
            F.sum("readings").alias("readings"),
            F.count("*").cast("int").alias("hours_covered"),
            F.sum("energy_kwh").alias("energy_kwh"),
            F.min("peak")[POWER].alias("peak_kw"),
            F.min("peak")["ts"].alias("peak_ts"),
        )
    )


def compute_circuit_breakdown(readings: DataFrame) -> DataFrame:
    """Break down each meter's monthly mean load into its three metered circuits and the remainder."""
    circuits = {
        f"circuit_{number}_kw": F.avg(name) * KW_PER_WH_PER_MINUTE
        for number, name in enumerate(CIRCUITS, start=1)
    }
    return (
        corrected(readings, (POWER, *CIRCUITS))
        .groupBy("meter_id", month_start(F.col("ts")).alias("month_start"))
        .agg(
            F.count("*").alias("readings"),
            F.avg(POWER).alias("total_kw"),
            *(load.alias(name) for name, load in circuits.items()),
        )
        .withColumn("other_kw", F.col("total_kw") - sum(map(F.col, circuits)))
    )


def find_fleet_peak_hours(readings: DataFrame) -> DataFrame:
    """Find each month's hour of peak fleet load and the meter that contributed most to it."""
    rank = (-F.round("load_kw", _LOAD_DECIMALS)).alias("rank")
    hourly_totals = (
        compute_hourly_loads(corrected(readings))
        .groupBy("hour_start")
        .agg(
            F.sum("load_kw").alias("load_kw"),
            F.count("*").alias("meters"),
            F.min(F.struct(rank, "meter_id", "load_kw")).alias("top"),
        )
    )
    return (
        hourly_totals.groupBy(month_start(F.col("hour_start")).alias("month_start"))
        .agg(
            F.min(F.struct(rank, "hour_start", "load_kw", "meters", "top")).alias(
                "peak"
            )
        )
        .select(
            "month_start",
            F.col("peak.hour_start").alias("peak_hour"),
            "peak.load_kw",
            "peak.meters",
            F.col("peak.top.meter_id").alias("top_meter_id"),
            F.col("peak.top.load_kw").alias("top_meter_kw"),
        )
    )
