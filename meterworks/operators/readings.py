"""Common filters, deduplication and aggregations for typed readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.functions.clock import hour_start
from meterworks.functions.numeric import all_finite
from meterworks.schema import MODEL_COLUMNS, POWER


def filter_valid_power(readings: DataFrame) -> DataFrame:
    """Return readings with a finite power value."""
    return readings.filter(all_finite([POWER]))


def filter_timestamped(
    readings: DataFrame, measures: Sequence[str] = (POWER,)
) -> DataFrame:
    """Return readings with a timestamp and finite values for all the given measures."""
    return readings.filter(F.col("ts").isNotNull() & all_finite(measures))


def filter_complete(readings: DataFrame) -> DataFrame:
    """Return readings that have the label and all ten features."""
    return readings.filter(all_finite(MODEL_COLUMNS))


def filter_incomplete(readings: DataFrame) -> DataFrame:
    """Return readings that are missing the label or any feature."""
    return readings.filter(~all_finite(MODEL_COLUMNS))


def corrected(readings: DataFrame, measures: Sequence[str] = (POWER,)) -> DataFrame:
    """Keep the last-loaded reading with valid ``measures`` for each meter and timestamp."""
    return (
        filter_timestamped(readings, measures)
        .groupBy("meter_id", "ts")
        .agg(
            F.max("reading_id").alias("reading_id"),
            *(F.max_by(name, "reading_id").alias(name) for name in measures),
        )
    )


def deduplicate_deliveries(feed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate a feed by ``reading_id``, returning the id and the given columns.

    Rows with the same id are assumed to be duplicates. Only the selected columns are shuffled.
    """
    return feed.select("reading_id", *columns).dropDuplicates(["reading_id"])


def compute_hourly_loads(readings: DataFrame) -> DataFrame:
    """Compute mean power (``load_kw``) per meter and non-empty clock hour (``hour_start``)."""
    hour = hour_start(F.col("ts")).alias("hour_start")
    return readings.groupBy("meter_id", hour).agg(F.avg(POWER).alias("load_kw"))
