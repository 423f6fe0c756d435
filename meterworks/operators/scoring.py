"""Batch and streaming scoring of readings with a linear model and two anomaly rules.

The threshold rule fires when power is too high. The error rule fires when power is too far from
the value predicted from the other measures, which suggests a faulty sensor rather than a surge.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.defaults import ERROR_LIMIT_KW
from meterworks.functions.numeric import finite_or_null, flag
from meterworks.operators.thresholds import exceeds_threshold
from meterworks.schema import POWER

# Display settings for scored readings: decimal precision and status messages.
DISPLAY_DECIMALS = 3
STATUS_ALERT = f"ALERT: anomaly detected (real=%.{DISPLAY_DECIMALS}f)"
STATUS_OK = "OK"

DISPLAY_FIELDS = (
    "real double, pred double, error double, anom_thr int, anom_err int, status string"
)


def score(
    readings: DataFrame,
    prediction: Column,
    threshold: Column | float | None,
    error_limit: float = ERROR_LIMIT_KW,
) -> DataFrame:
    """Add ``prediction``, ``abs_error`` and the flags ``anom_thr`` and ``anom_err``.

    A rule does not fire if its inputs are missing. The threshold rule needs no prediction.
    """
    return (
        readings.withColumn("prediction", prediction)
        .withColumn("abs_error", F.abs(finite_or_null(POWER) - F.col("prediction")))
        .withColumns(
            {
                "anom_thr": flag(exceeds_threshold(threshold)),
                "anom_err": flag(F.col("abs_error") > error_limit),
            }
        )
    )


def is_scored() -> Column:
    """Return whether a row has a non-null prediction."""
    return F.col("prediction").isNotNull()


def is_alert() -> Column:
    """Return whether a row has a prediction and triggered either anomaly rule."""
    return is_scored() & ((F.col("anom_thr") == 1) | (F.col("anom_err") == 1))


def with_display_columns(scored: DataFrame) -> DataFrame:
    """Add rounded ``real``, ``pred`` and ``error`` columns and a human-readable ``status``."""
    actual = F.round(finite_or_null(POWER), DISPLAY_DECIMALS)
    return scored.withColumns(
        {
            "real": actual,
            "pred": F.round("prediction", DISPLAY_DECIMALS),
            "error": F.round("abs_error", DISPLAY_DECIMALS),
            "status": F.when(
                is_alert(), F.format_string(STATUS_ALERT, actual)
            ).otherwise(STATUS_OK),
        }
    )
