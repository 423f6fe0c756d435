"""Helpers for running checkpointed streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from meterworks.session import cached, default_settings, get_local_mode_settings
from meterworks.sources.incremental import AppendOnlyTable
from meterworks.sources.scratch import temporary_steps

BatchWriter = Callable[[DataFrame, int], None]

# Maximum input bytes per micro-batch. The default scales with the cluster size.
BATCH_BYTES_SETTING = "spark.meterworks.batchBytes"
BATCH_BYTES_PER_CORE = 64 * 2**20

# Keep state on disk with changelog checkpointing, so its size is not limited by the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output waits on the watermark, so state eviction can wait for the next non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def file_stream(spark: SparkSession, max_files: int | None = None) -> DataStreamReader:
    """Return a reader that takes all pending files per micro-batch, up to ``max_files`` if set."""
    return spark.readStream.options(
        **({"maxFilesPerTrigger": max_files} if max_files else {})
    )


def bounded_file_stream(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Return a rate-limited reader that splits a backlog into micro-batches, oldest files first.

    No files are skipped. The order of files written at the same time is undefined.
    """
    if max_files:
        return file_stream(spark, max_files)
    default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes))
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


def start_query(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a query, triggering every ``interval`` or with ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def for_each_batch(
    stream_df: DataFrame, write: BatchWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write``, which may write to multiple sinks.

    ``write`` must be idempotent: after a failure, Spark replays the batch with the same batch ID.
    """

    def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps():
            write(batch_df, batch_id)

    spark = stream_df.sparkSession
    with default_settings(spark, _STATE_SETTINGS | get_local_mode_settings(spark)):
        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            write_with_cleanup
        )
        return start_query(writer, checkpoint, interval)


def computed_once(write: BatchWriter) -> BatchWriter:
    """Cache each batch for ``write``, so multiple actions don't repeat parsing or state updates."""

    def cache_and_write(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            _commit_state(cached_df)
            write(cached_df, batch_id)

    return cache_and_write


def make_append_writer(table: AppendOnlyTable) -> BatchWriter:
    """Return an idempotent writer for a single-sink stateful stream, which needs no caching."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            _commit_state(batch_df)
        else:
            table.append(batch_id, batch_df)

    return write_batch


def _commit_state(batch_df: DataFrame) -> None:
    """Consume the whole batch so Spark commits its state, even if it was already written."""
    batch_df.count()
