"""Resample meters with different recording intervals to a regular load time series."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.clock import interval_literal, hour_start, seconds_between
from meterworks.operators.readings import corrected
from meterworks.schema import POWER

SLOT_MINUTES = 15

# Maximum gap lengths, in slots, for linear interpolation (two hours) and profile fill (one day).
MAX_INTERPOLATED_SLOTS = 8
MAX_FILLED_SLOTS = 96

_SLOT_DURATION = timedelta(minutes=SLOT_MINUTES)


def compute_quarter_hour_loads(readings: DataFrame) -> DataFrame:
    """Compute mean power per meter and non-empty 15-minute slot, after applying corrections."""
    return (
        corrected(readings)
        .groupBy("meter_id", _slot_start(F.col("ts")).alias("slot_start"))
        .agg(F.avg(POWER).alias("load_kw"), F.count("*").alias("readings"))
    )


def fill_gaps(
    loads: DataFrame,
    max_interpolated: int = MAX_INTERPOLATED_SLOTS,
    max_filled: int = MAX_FILLED_SLOTS,
) -> DataFrame:
    """Impute the missing slots between each meter's loads and label every row with its ``origin``.

    Short gaps are linearly ``interpolated``. Longer gaps use the meter's ``profile``: its mean
    measured load for that hour of day, falling back to its overall mean. Gaps longer than
    ``max_filled`` slots are treated as recording pauses and left unfilled.
    """
    # These windows share one shuffle and hold at most 96 rows per meter per day, regardless of
    # the meter's sampling rate.
    meter_window = Window.partitionBy("meter_id")
    ordered_window = meter_window.orderBy("slot_start")
    hour_window = Window.partitionBy("meter_id", F.hour("slot_start"))
    start, load, gap_slots, step = map(F.col, ("slot_start", "load_kw", "hole", "step"))

    seconds_to_next = seconds_between(start, F.lead(start).over(ordered_window))
    slots = (
        loads.withColumns(
            {
                "hole": (seconds_to_next / _SLOT_DURATION.seconds).cast("bigint") - 1,
                "next_kw": F.lead(load).over(ordered_window),
                "overall_kw": F.avg(load).over(meter_window),
            }
        )
        .withColumn("filled", F.when(gap_slots <= max_filled, gap_slots).otherwise(0))
        .withColumn("step", F.explode(F.sequence(F.lit(0), "filled")))
        .withColumn("slot_start", start + interval_literal(_SLOT_DURATION) * step)
    )

    is_measured = step == 0
    is_short_gap = gap_slots <= max_interpolated
    interpolated = load + (F.col("next_kw") - load) * step / (gap_slots + 1)
    profile = F.coalesce(
        F.avg(F.when(is_measured, load)).over(hour_window), "overall_kw"
    )
    origin = (
        F.when(is_measured, "measured")
        .when(is_short_gap, "interpolated")
        .otherwise("profile")
    )
    return slots.select(
        "meter_id",
        "slot_start",
        F.when(is_measured, load)
        .when(is_short_gap, interpolated)
        .otherwise(profile)
        .alias("load_kw"),
        F.when(is_measured, F.col("readings")).otherwise(0).alias("readings"),
        origin.alias("origin"),
    )


def _slot_start(ts: Column) -> Column:
    return hour_start(ts) + interval_literal(_SLOT_DURATION) * F.floor(
        F.minute(ts) / SLOT_MINUTES
    )
