"""Sessionization of each meter's alerts into incidents, so a sustained surge is reported once."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterworks.functions.clock import month_start
from meterworks.models.versions import ModelVersion, score_with_version
from meterworks.operators.scoring import is_alert
from meterworks.operators.timelines import (
    INCIDENT_MAX_GAP,
    alerts_as_incidents,
    join_incidents,
)
from meterworks.schema import POWER
from meterworks.sources.incremental import MergeOnReadTable
from meterworks.streaming.feed import drop_redeliveries
from meterworks.streaming.runner import computed_once, for_each_batch

_SCHEMA = (
    "meter_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, alerts bigint, "
    "peak_power double, month date"
)
_KEY = ("meter_id", "month")


class Incidents:
    """Maintains a table of incidents, partitioned by month.

    Late alerts are always accepted and may extend an existing incident or merge two. Session windows
    would finalize incidents, so partial incidents are instead merged with the stored ones for the
    same meter and month. Incidents that span a month boundary are merged on read.
    """

    def __init__(
        self, spark: SparkSession, output: str, max_pause: timedelta = INCIDENT_MAX_GAP
    ) -> None:
        self._checkpoint = f"{output}/checkpoint"
        self._max_pause = max_pause
        merge_fn = partial(join_incidents, max_pause=max_pause, within=_KEY)
        self._incidents = MergeOnReadTable(
            spark, f"{output}/incidents", _SCHEMA, _KEY, merge_fn, "month"
        )

    def start(
        self, feed_df: DataFrame, version: ModelVersion, interval: str | None = None
    ) -> StreamingQuery:
        """Add alerts since the checkpoint. Appending a batch does not read stored incidents."""

        @computed_once
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            partial_incidents_df = alerts_as_incidents(batch_df, self._max_pause)
            updates_df = partial_incidents_df.withColumn(
                "month", month_start(F.col("start_ts"))
            )
            self._incidents.merge(batch_id, updates_df)

        alerts_df = score_with_version(feed_df, version).filter(
            is_alert() & F.col("ts").isNotNull()
        )
        deduplicated_df = drop_redeliveries(alerts_df, "meter_id", "ts", POWER)
        return for_each_batch(deduplicated_df, write_batch, self._checkpoint, interval)

    def read(self) -> DataFrame:
        """Return all incidents, including open ones."""
        return join_incidents(self._incidents.read(), self._max_pause)
