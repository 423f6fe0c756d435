"""Alarms for meters that have stopped reporting, which rules on readings cannot detect."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterworks.functions.clock import (
    at_microseconds,
    interval_literal,
    seconds_between,
    to_microseconds,
)
from meterworks.sources.incremental import AppendOnlyTable, MergeOnReadTable
from meterworks.sources.scratch import materialize
from meterworks.sources.sizes import broadcast_if_small
from meterworks.streaming.runner import for_each_batch

MAX_SILENCE = timedelta(minutes=60)

_METERS_SCHEMA = "meter_id bigint, last_seen timestamp_ntz"
_ALARMS_SCHEMA = f"{_METERS_SCHEMA}, resumed_at timestamp_ntz, day date"
_ALARM_KEY = ("day", "meter_id", "last_seen")
_ARRIVALS_SCHEMA = "reading_id bigint, meter_id bigint, arrived_at timestamp_ntz"


class SilentMeterMonitor:
    """Opens an alarm when a meter's silence exceeds ``max_silence`` and closes it on recovery.

    Every row counts as a heartbeat. Silence is measured against stream time (the latest arrival
    time across all meters), so a replay raises the same alarms as the live run.

    The feed should be ordered by arrival time. Rows older than the stream time are recorded in
    ``out_of_order``. Such a row still updates ``last_seen`` if it is the latest for its meter, and
    may then retract that meter's open alarm, but it never changes a closed alarm.
    """

    def __init__(
        self, spark: SparkSession, output: str, max_silence: timedelta = MAX_SILENCE
    ) -> None:
        self._checkpoint = f"{output}/checkpoint"
        self._max_silence = max_silence
        self._meters = MergeOnReadTable(
            spark,
            f"{output}/meters",
            _METERS_SCHEMA,
            ["meter_id"],
            _aggregate_last_seen,
        )
        self._alarms = MergeOnReadTable(
            spark, f"{output}/alarms", _ALARMS_SCHEMA, _ALARM_KEY, _merge_alarms, "day"
        )
        self.out_of_order = AppendOnlyTable(
            spark, f"{output}/out_of_order", _ARRIVALS_SCHEMA
        )

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start monitoring from the checkpoint. Each batch writes only the alarms it changes."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self._meters.has(batch_id):
                return
            spans = materialize(self._spans(batch_df))
            bound_exprs = map(
                to_microseconds, (F.min("first_seen"), F.max("last_seen"))
            )
            min_micros, max_micros = spans.agg(*bound_exprs).first()
            if min_micros is None:
                return
            meters = self._meters.read()
            prev_micros = _get_max_arrival_micros(meters, default=min_micros)
            prev_time = at_microseconds(prev_micros)
            current_time = at_microseconds(max(prev_micros, max_micros))
            if min_micros < prev_micros:
                self.out_of_order.append(
                    batch_id, batch_df.filter(F.col("arrived_at") < prev_time)
                )
            # Update the meters table last so that a retried batch reads the same state.
            self._alarms.merge(
                batch_id, self._changed_alarms(meters, spans, prev_time, current_time)
            )
            self._meters.merge(batch_id, spans)

        return for_each_batch(feed, write_batch, self._checkpoint, interval)

    def read(self) -> DataFrame:
        """Return one alarm per silent period.

        Open alarms have a null ``resumed_at`` and are measured up to the current stream time.
        """
        last_seen = F.col("last_seen")
        end_time = F.coalesce(
            "resumed_at",
            at_microseconds(_get_max_arrival_micros(self._meters.read(), default=0)),
        )
        silent_seconds = (
            seconds_between(last_seen, end_time).cast("double").alias("silent_seconds")
        )
        valid_alarms = self._alarms.read().filter(self._is_silent_at(end_time))
        return valid_alarms.select("meter_id", last_seen, "resumed_at", silent_seconds)

    def _spans(self, arrivals: DataFrame) -> DataFrame:
        """Return the first and last arrival time per meter and tumbling window.

        Windows are ``max_silence`` long, so a gap within one is too short to raise an alarm.
        """
        window_duration = (
            f"{self._max_silence // timedelta(microseconds=1)} microseconds"
        )
        return (
            arrivals.groupBy(
                "meter_id", F.window("arrived_at", window_duration).alias("slot")
            )
            .agg(
                F.min("arrived_at").alias("first_seen"),
                F.max("arrived_at").alias("last_seen"),
            )
            .drop("slot")
        )

    def _changed_alarms(
        self,
        meters: DataFrame,
        spans: DataFrame,
        prev_time: Column,
        current_time: Column,
    ) -> DataFrame:
        """Return alarms that open or close as ``spans`` advance stream time to ``current_time``."""
        reporting_meters = broadcast_if_small(
            spans.select("meter_id", F.lit(True).alias("heard")).distinct()
        )
        had_alarm = F.col("had_alarm")
        has_resumed = F.col("resumed_at").isNotNull()
        affected_meters = (
            meters.join(reporting_meters, "meter_id", "left")
            .withColumn("had_alarm", self._is_silent_at(prev_time))
            .filter(F.col("heard") | (self._is_silent_at(current_time) & ~had_alarm))
            .select(
                "meter_id",
                "last_seen",
                had_alarm,
                F.col("last_seen").alias("known_until"),
            )
        )
        # Partitions stay small: a meter has one row per tumbling window at any reporting rate.
        meter_window = Window.partitionBy("meter_id")
        is_stored = F.col("known_until").isNotNull()
        is_newer = F.coalesce(
            F.col("last_seen") > F.max("known_until").over(meter_window), F.lit(True)
        )
        exceeds_max_silence = self._is_silent_at(F.coalesce("resumed_at", current_time))
        return (
            spans.withColumn("had_alarm", F.lit(False))
            .unionByName(affected_meters, allowMissingColumns=True)
            .withColumn("counts", is_stored | is_newer)
            .filter("counts")
            .withColumn(
                "resumed_at",
                F.lead("first_seen").over(meter_window.orderBy("last_seen")),
            )
            .filter(F.when(had_alarm, has_resumed).otherwise(exceeds_max_silence))
            .withColumn("day", F.col("last_seen").cast("date"))
        )

    def _is_silent_at(self, timestamp: Column) -> Column:
        return timestamp > F.col("last_seen") + interval_literal(self._max_silence)


def _get_max_arrival_micros(meters: DataFrame, default: int) -> int:
    """Return the latest arrival time across all meters in microseconds, or ``default`` if none."""
    max_micros = meters.agg(to_microseconds(F.max("last_seen"))).first()[0]
    return default if max_micros is None else max_micros


def _aggregate_last_seen(meters: DataFrame) -> DataFrame:
    return meters.groupBy("meter_id").agg(F.max("last_seen").alias("last_seen"))


def _merge_alarms(alarms: DataFrame) -> DataFrame:
    return alarms.groupBy(*_ALARM_KEY).agg(F.min("resumed_at").alias("resumed_at"))
