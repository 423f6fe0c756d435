"""Day-ahead forecasts of each meter's 24 hourly loads, using only data available at midnight."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.clock import hour_start
from meterworks.functions.numeric import flag, is_finite
from meterworks.operators.readings import deduplicate_deliveries, filter_timestamped
from meterworks.schema import POWER
from meterworks.sources.scratch import materialize

# Weight of the meter's overall mean in an hourly forecast, in equivalent days of observations.
LEVEL_WEIGHT = 1.0

_SUM_COLUMNS = ("readings", "total_power", "hours", "total_load")


def forecast_day_ahead(
    history: DataFrame, feed: DataFrame, level_weight: float = LEVEL_WEIGHT
) -> DataFrame:
    """Forecast the day after each date on which the feed delivered valid readings for a meter.

    Forecasts are point-in-time correct: they use only readings whose event time and arrival time
    both precede midnight. ``forecast_kw`` is the meter's mean load for that hour of day, shrunk
    towards its overall mean load when observations are few, or 0 if no data is available.
    ``baseline_kw`` is the mean power of the readings available at midnight, and ``actual_kw`` is
    the mean power of all readings in the forecast hour. Each is null if it has no readings.
    """
    hourly_sums = materialize(_compute_hourly_sums(history, feed))
    actuals = hourly_sums.groupBy("meter_id", "hour_start").agg(
        (F.sum("total_power") / F.sum("readings")).alias("actual_kw")
    )

    day_window = Window.partitionBy("meter_id", "known_on")
    baseline = F.try_divide(
        F.sum("total_power").over(day_window), F.sum("readings").over(day_window)
    )
    overall_mean = F.try_divide(
        F.sum("total_load").over(day_window), F.sum("hours").over(day_window)
    )
    forecast = F.try_divide(
        F.zeroifnull("total_load") + level_weight * overall_mean,
        F.zeroifnull("hours") + level_weight,
    )
    midnight = F.date_add("known_on", 1).cast("timestamp_ntz")
    forecasts = _compute_end_of_day_snapshots(hourly_sums).select(
        "meter_id",
        F.timestamp_add("HOUR", "hour_of_day", midnight).alias("hour_start"),
        F.when(is_finite(forecast), forecast).otherwise(0.0).alias("forecast_kw"),
        baseline.alias("baseline_kw"),
    )
    return forecasts.join(actuals, ["meter_id", "hour_start"], "left")


def _compute_hourly_sums(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Count readings and sum power by meter, hour and arrival date (null for historical rows)."""
    feed_readings = deduplicate_deliveries(
        filter_timestamped(feed), "meter_id", "ts", POWER, "arrived_at"
    )
    history_readings = filter_timestamped(history).select("meter_id", "ts", POWER)
    return (
        history_readings.unionByName(feed_readings, allowMissingColumns=True)
        .groupBy(
            "meter_id",
            hour_start(F.col("ts")).alias("hour_start"),
            F.col("arrived_at").cast("date").alias("arrived_on"),
        )
        .agg(F.count("*").alias("readings"), F.sum(POWER).alias("total_power"))
    )


def _compute_end_of_day_snapshots(hourly_sums: DataFrame) -> DataFrame:
    """Compute running totals by meter and hour of day as of the end of each arrival date."""
    snapshot_keys = (
        hourly_sums.filter(F.col("arrived_on").isNotNull())
        .select("meter_id", F.col("arrived_on").alias("known_on"))
        .distinct()
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("is_asked", F.lit(True))
    )
    # Running sums give all snapshots in one pass. A window has only a few rows per day of a meter.
    cumulative_window = Window.partitionBy("meter_id", "hour_of_day").orderBy(
        "known_on"
    )
    return (
        _compute_daily_deltas(hourly_sums)
        .unionByName(snapshot_keys, allowMissingColumns=True)
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in _SUM_COLUMNS}
        )
        .filter("is_asked")
    )


def _compute_daily_deltas(hourly_sums: DataFrame) -> DataFrame:
    """Compute daily changes to the running totals. Late-arriving data revises its hour's load."""
    known_on = F.greatest(F.col("hour_start").cast("date"), "arrived_on")
    arrival_window = Window.partitionBy("meter_id", "hour_start").orderBy("arrived_on")
    load = F.sum("total_power").over(arrival_window) / F.sum("readings").over(
        arrival_window
    )
    prev_load = F.lag("load_kw").over(arrival_window)
    return hourly_sums.withColumn("load_kw", load).select(
        "meter_id",
        F.hour("hour_start").alias("hour_of_day"),
        known_on.alias("known_on"),
        "readings",
        "total_power",
        flag(prev_load.isNull()).alias("hours"),
        (F.col("load_kw") - F.zeroifnull(prev_load)).alias("total_load"),
    )
