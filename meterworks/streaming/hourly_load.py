"""Streaming aggregation of load per meter and clock hour."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterworks.functions.clock import interval_literal, hour_start
from meterworks.operators.readings import filter_timestamped
from meterworks.schema import POWER
from meterworks.sources.incremental import AppendOnlyTable, MergeOnReadTable
from meterworks.streaming.feed import drop_redeliveries
from meterworks.streaming.runner import computed_once, for_each_batch

MAX_LATENESS = timedelta(hours=24)

_HOURS_SCHEMA = (
    "meter_id bigint, hour_start timestamp_ntz, readings bigint, total_power double, "
    "max_power double, day date"
)
_KEY = ("day", "meter_id", "hour_start")
_LATE_SCHEMA = (
    "reading_id bigint, meter_id bigint, arrived_at timestamp_ntz, ts timestamp_ntz, "
    f"{POWER} double"
)


class HourlyLoad:
    """Merges each micro-batch into hourly aggregates and routes late readings to ``late``.

    Lateness is determined from each reading's event time and arrival time. A watermark on ``ts``
    would make it depend on batch boundaries, and one future-dated reading would make all others
    late.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._checkpoint = f"{output}/checkpoint"
        self._hours = MergeOnReadTable(
            spark, f"{output}/hours", _HOURS_SCHEMA, _KEY, _aggregate_hours, "day"
        )
        self.late = AppendOnlyTable(spark, f"{output}/late", _LATE_SCHEMA)

    def start(
        self,
        feed: DataFrame,
        max_lateness: timedelta = MAX_LATENESS,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start aggregating from the checkpoint. Each batch writes only its partial aggregates."""
        ts = F.col("ts")
        is_late = F.col("arrived_at") > ts + interval_literal(max_lateness)

        @computed_once
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.late.append(batch_id, batch_df.filter(is_late))
            increments = batch_df.filter(~is_late).select(
                "meter_id",
                hour_start(ts).alias("hour_start"),
                F.lit(1).alias("readings"),
                F.col(POWER).alias("total_power"),
                F.col(POWER).alias("max_power"),
                ts.cast("date").alias("day"),
            )
            self._hours.merge(batch_id, increments)

        readings = drop_redeliveries(
            filter_timestamped(feed), "meter_id", "arrived_at", "ts", POWER
        )
        return for_each_batch(readings, write_batch, self._checkpoint, interval)

    def read(self) -> DataFrame:
        """Return the current reading count, mean power and peak power per meter and hour."""
        mean_power = (F.col("total_power") / F.col("readings")).alias("mean_power")
        return self._hours.read().select(
            "meter_id", "hour_start", "readings", mean_power, "max_power"
        )


def _aggregate_hours(hours: DataFrame) -> DataFrame:
    return hours.groupBy(*_KEY).agg(
        F.sum("readings").alias("readings"),
        F.sum("total_power").alias("total_power"),
        F.max("max_power").alias("max_power"),
    )
