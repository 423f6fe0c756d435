"""Streaming source for the feed of typed readings, with helpers to replay a stored feed."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterworks.functions.clock import timestamp_ntz_literal
from meterworks.schema import FEED_SCHEMA
from meterworks.sources.files import SharedPath
from meterworks.streaming.runner import bounded_file_stream, file_stream

REDELIVERY_WINDOW = "7 days"
REPLAY_LOADS = 2

_READ_AT = "read_at"


def read_feed(
    spark: SparkSession,
    input_dir: str,
    redelivery_window: str = REDELIVERY_WINDOW,
    max_files: int | None = None,
    in_any_order: bool = False,
) -> DataFrame:
    """Stream Parquet files from an input directory.

    Jobs detect redeliveries for ``redelivery_window`` after first reading a record. The watermark
    uses processing time, so no reading is dropped as late and timestamps in the data cannot delay
    or advance state eviction.

    By default a micro-batch reads all available files, as files within a load are not in arrival
    order. For jobs that accept readings ``in_any_order``, a backlog is split into bounded batches.
    """
    SharedPath(spark, input_dir).make_folder()
    reader = (bounded_file_stream if in_any_order else file_stream)(spark, max_files)
    feed_df = (
        reader.schema(FEED_SCHEMA)
        .parquet(input_dir)
        .withColumn(_READ_AT, F.current_timestamp())
    )
    return feed_df.withWatermark(_READ_AT, redelivery_window)


def first_seen(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit one row per key, aggregated over the first micro-batch that contains the key.

    Unlike ``dropDuplicates``, this can choose which row of a batch to keep, and it reduces
    duplicates before the shuffle. ``current_timestamp`` is fixed per micro-batch, even on retry, so
    a key is new if and only if its first-seen and last-seen timestamps are equal.
    """
    return (
        stream_df.withColumn("_seen", F.current_timestamp())
        .groupBy(*keys)
        .agg((F.min("_seen") == F.max("_seen")).alias("_is_new"), *aggregates)
        .filter("_is_new")
        .drop("_is_new")
    )


def drop_redeliveries(feed_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``reading_id`` and the given columns, deduplicated by ID. State holds only the IDs."""
    projected_df = feed_df.select("reading_id", _READ_AT, *columns)
    return projected_df.dropDuplicatesWithinWatermark(["reading_id"]).drop(_READ_AT)


def split_by_arrival_date(
    readings_df: DataFrame, loads: int = REPLAY_LOADS
) -> list[DataFrame]:
    """Split a stored feed on arrival date boundaries into at most ``loads`` chronological loads."""
    arrived_at = F.col("arrived_at")
    probabilities = [i / loads for i in range(1, loads + 1)]
    arrival_day = arrived_at.cast("date").cast("timestamp_ntz")
    quantiles = (
        readings_df.agg(F.percentile_approx(arrival_day, probabilities)).first()[0]
        or []
    )
    cutoff_filters = [
        arrived_at >= timestamp_ntz_literal(cutoff)
        for cutoff in sorted(set(quantiles[:-1]))
    ]
    bounds = pairwise([F.lit(True), *cutoff_filters, F.lit(False)])
    return [
        readings_df.filter(reached_start & ~reached_end)
        for reached_start, reached_end in bounds
    ]


def deliver_loads(
    readings_df: DataFrame, input_dir: str, loads: int = REPLAY_LOADS
) -> Iterator[None]:
    """Write a stored feed to a stream's input directory, yielding after each load."""
    for load_df in split_by_arrival_date(readings_df, loads):
        load_df.write.mode("append").parquet(input_dir)
        yield


def replay(
    readings_df: DataFrame,
    input_dir: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    loads: int = REPLAY_LOADS,
    in_any_order: bool = False,
) -> None:
    """Run a streaming job over a stored feed, resuming it from its checkpoint after each load."""
    for _ in deliver_loads(readings_df, input_dir, loads):
        feed_df = read_feed(
            readings_df.sparkSession, input_dir, in_any_order=in_any_order
        )
        start_job(feed_df).awaitTermination()
