"""Data quality audits that report rejected rows and identify sources of faulty data."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.defaults import PEAK_CAP_KW
from meterworks.functions import parsing
from meterworks.functions.clock import calendar_features, interval_literal
from meterworks.functions.numeric import double, finite_or_null, percentage
from meterworks.functions.statistics import is_non_constant
from meterworks.operators.cleaning import judge_cells
from meterworks.operators.filters import filter_computed
from meterworks.operators.readings import corrected, deduplicate_deliveries
from meterworks.schema import MEASURES, POWER, RAW_COLUMNS

MIN_STUCK_READINGS = 30

# Allowed lateness values to compare, in minutes, from zero to one month.
ALLOWED_LATENESS_MINUTES = (0, 1, 5, 15, 60, 6 * 60, 24 * 60, 7 * 24 * 60, 30 * 24 * 60)

_VALID, _ABSENT, _MARKER, _MALFORMED = range(4)

_CALENDAR_CHECKS = {
    "wrong_hour": "hour_of_day",
    "wrong_day": "day_of_week",
    "wrong_month": "month_of_year",
    "wrong_weekend": "is_weekend",
}


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows rejected by cleaning, with their first ``bad_column`` and ``reason``."""
    invalid_cell = F.get(F.array(*RAW_COLUMNS), "valid_cells")
    is_missing = parsing.is_blank(invalid_cell) | parsing.is_missing_marker(
        invalid_cell
    )
    validated = judge_cells(raw).select(
        *raw.columns, _count_leading_valid_cells().alias("valid_cells")
    )
    return filter_computed(validated, F.col("valid_cells") < len(RAW_COLUMNS)).select(
        *raw.columns,
        F.get(F.lit(list(RAW_COLUMNS)), "valid_cells").alias("bad_column"),
        F.when(is_missing, "missing").otherwise("malformed").alias("reason"),
    )


def profile_column_quality(raw: DataFrame) -> DataFrame:
    """Count the valid, absent, missing-marker and malformed cells in each raw column."""

    def classify_cell(name: str) -> Column:
        return (
            F.when(F.col(f"{name}_valid"), _VALID)
            .when(parsing.is_blank(F.col(name)), _ABSENT)
            .when(parsing.is_missing_marker(F.col(name)), _MARKER)
            .otherwise(_MALFORMED)
        )

    def profile_column(name: str) -> Column:
        status = F.col(f"{name}_verdict")
        value = finite_or_null(f"{name}_number") if name in MEASURES else double(None)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(status == _VALID).alias("valid_cells"),
            F.count_if(status == _ABSENT).alias("absent_cells"),
            F.count_if(status == _MARKER).alias("marker_cells"),
            F.count_if(status == _MALFORMED).alias("malformed_cells"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return (
        judge_cells(raw)
        .withColumns({f"{name}_verdict": classify_cell(name) for name in RAW_COLUMNS})
        .agg(F.array(*map(profile_column, RAW_COLUMNS)).alias("profiles"))
        .select(F.inline("profiles"))
    )


def count_rows_by_stage(raw: DataFrame, cap_kw: float = PEAK_CAP_KW) -> DataFrame:
    """Count the rows remaining per meter after each cleaning stage."""

    def is_valid_through(name: str) -> Column:
        return F.col("valid_cells") > RAW_COLUMNS.index(name)

    is_clean = is_valid_through(RAW_COLUMNS[-1])
    return (
        judge_cells(raw)
        .withColumn("valid_cells", _count_leading_valid_cells())
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(is_valid_through("time_text")).alias("timed_rows"),
            F.count_if(is_valid_through(POWER)).alias("power_rows"),
            F.count_if(is_clean).alias("clean_rows"),
            F.count_if(is_clean & (F.col(f"{POWER}_number") <= cap_kw)).alias(
                "capped_rows"
            ),
        )
        .withColumn("clean_pct", percentage(F.col("clean_rows"), F.col("raw_rows")))
    )


def audit_calendar(readings: DataFrame) -> DataFrame:
    """Count mismatches between the stored calendar columns and the timestamp, per meter."""
    has_timestamp = F.col("ts").isNotNull()
    expected = calendar_features()
    mismatches = {
        check: has_timestamp & ~F.col(name).eqNullSafe(expected[name])
        for check, name in _CALENDAR_CHECKS.items()
    }
    return readings.groupBy("meter_id").agg(
        F.count("*").alias("readings"),
        F.count_if(~has_timestamp).alias("untimed"),
        *(
            F.count_if(is_mismatch).alias(check)
            for check, is_mismatch in mismatches.items()
        ),
        F.count_if(reduce(or_, mismatches.values())).alias("wrong_rows"),
    )


def find_stuck_days(
    readings: DataFrame, min_readings: int = MIN_STUCK_READINGS
) -> DataFrame:
    """Find meter-days with constant power and at least ``min_readings`` corrected readings."""
    return (
        corrected(readings)
        .groupBy("meter_id", F.col("ts").cast("date").alias("reading_date"))
        .agg(
            F.count("*").alias("readings"),
            F.when(~is_non_constant(F.col(POWER)), F.max(POWER)).alias("stuck_kw"),
        )
        .filter((F.col("readings") >= min_readings) & F.isnotnull("stuck_kw"))
    )


def profile_lateness(
    feed: DataFrame, allowed_minutes: Sequence[int] = ALLOWED_LATENESS_MINUTES
) -> DataFrame:
    """Count late timestamped readings and affected meters for each allowed lateness value."""
    delays = feed.filter(F.isnotnull("ts")).withColumn(
        "delay", F.col("arrived_at") - F.col("ts")
    )
    late_counts = (
        F.count_if(F.col("delay") > interval_literal(timedelta(minutes=minutes))).alias(
            f"after_{minutes}"
        )
        for minutes in allowed_minutes
    )
    lateness_stats = (
        F.struct(
            F.lit(minutes).alias("allowed_minutes"),
            F.zeroifnull(F.sum(f"after_{minutes}")).alias("late_readings"),
            F.count_if(F.col(f"after_{minutes}") > 0).alias("late_meters"),
            percentage(F.sum(f"after_{minutes}"), F.sum("readings")).alias("late_pct"),
        )
        for minutes in allowed_minutes
    )
    return (
        deduplicate_deliveries(delays, "meter_id", "delay")
        .groupBy("meter_id")
        .agg(F.count("*").alias("readings"), *late_counts)
        .agg(F.array(*lateness_stats).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def _count_leading_valid_cells() -> Column:
    """Count the cells before the first invalid cell in a raw row."""
    invalid_indices = (
        F.when(~F.col(f"{name}_valid"), index) for index, name in enumerate(RAW_COLUMNS)
    )
    return F.coalesce(*invalid_indices, F.lit(len(RAW_COLUMNS)))
