"""Streaming deduplication of readings by meter and timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterworks.operators.readings import filter_timestamped
from meterworks.schema import POWER
from meterworks.sources.incremental import AppendOnlyTable
from meterworks.streaming.feed import first_seen
from meterworks.streaming.runner import make_append_writer, for_each_batch

_SCHEMA = (
    "meter_id bigint, ts timestamp_ntz, reading_id bigint, arrived_at timestamp_ntz, "
    f"{POWER} double"
)


class ReadingDeduplication:
    """Appends the first valid delivery for each meter and timestamp to ``readings``.

    State never expires, because duplicates can arrive years later and late data is always accepted.
    Keys are held in the state store, where each batch looks up only the keys it contains.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._checkpoint = f"{output}/checkpoint"
        self.readings = AppendOnlyTable(spark, f"{output}/readings", _SCHEMA)

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Deduplicate and append new readings. The feed must be in arrival order."""
        earliest = F.min(F.struct("arrived_at", "reading_id", POWER)).alias("earliest")
        valid_df = filter_timestamped(feed_df).select(self.readings.columns)
        deduplicated_df = first_seen(valid_df, ["meter_id", "ts"], earliest).select(
            "*", "earliest.*"
        )
        return for_each_batch(
            deduplicated_df,
            make_append_writer(self.readings),
            self._checkpoint,
            interval,
        )
