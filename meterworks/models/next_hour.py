"""Next-hour load forecasts per meter, using no measurements from the target hour."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.clock import interval_literal
from meterworks.models.co_moments import co_moments
from meterworks.models.linear import LinearModel
from meterworks.operators.readings import (
    deduplicate_deliveries,
    compute_hourly_loads,
    filter_timestamped,
)
from meterworks.schema import POWER
from meterworks.sources.scratch import materialize
from meterworks.sources.tables import create_small_dataframe

_FEATURES = ("last_hour_kw", "hour_before_kw", "usual_kw")
_FORECAST_SCHEMA = (
    "meter_id bigint, hour_start timestamp_ntz, actual_kw double, forecast_kw double"
)


def forecast_next_hour(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Train on the history, then forecast each feed hour whose two preceding hours have loads.

    The features are the two lagged loads and the fleet's mean load for that hour of day.
    """
    spark = history.sparkSession
    history_loads = materialize(
        _with_lag_features(compute_hourly_loads(filter_timestamped(history)))
    )
    hourly_means = history_loads.groupBy("hour_of_day").agg(F.avg("load_kw")).collect()
    # Safe to broadcast: at most 24 rows.
    load_profile = F.broadcast(
        create_small_dataframe(spark, "hour_of_day int, usual_kw double", hourly_means)
    )

    def build_examples(loads: DataFrame) -> DataFrame:
        return loads.filter("follows_two_hours").join(load_profile, "hour_of_day")

    train_moments = co_moments(build_examples(history_loads), [*_FEATURES, "load_kw"])
    if train_moments is None:
        return create_small_dataframe(spark, _FORECAST_SCHEMA)
    model = LinearModel.of(*train_moments.solve(), names=_FEATURES)
    feed_loads = compute_hourly_loads(
        deduplicate_deliveries(filter_timestamped(feed), "meter_id", "ts", POWER)
    )
    return build_examples(_with_lag_features(feed_loads)).select(
        "meter_id",
        "hour_start",
        F.col("load_kw").alias("actual_kw"),
        model.prediction().alias("forecast_kw"),
    )


def _with_lag_features(loads: DataFrame) -> DataFrame:
    # Each window partition has at most 8,784 rows per year, regardless of the meter's sampling rate.
    window = Window.partitionBy("meter_id").orderBy("hour_start")
    two_hours_ago = F.col("hour_start") - interval_literal(timedelta(hours=2))
    return loads.withColumns(
        {
            "hour_of_day": F.hour("hour_start"),
            "last_hour_kw": F.lag("load_kw", 1).over(window),
            "hour_before_kw": F.lag("load_kw", 2).over(window),
            "follows_two_hours": F.lag("hour_start", 2).over(window) == two_hours_ago,
        }
    )
