"""Upsert the feed into the history table, keeping the latest reading per meter and timestamp."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.clock import month_start
from meterworks.functions.numeric import all_finite
from meterworks.operators.readings import corrected
from meterworks.plans.result import JobResult, finish_job
from meterworks.schema import FEED_SCHEMA, MEASURES, MEASURE_FIELDS
from meterworks.sources.incremental import AppendOnlyTable, MergeOnReadTable

_SCHEMA = (
    "meter_id bigint, ts timestamp_ntz, arrived_at timestamp_ntz, reading_id bigint, "
    f"{MEASURE_FIELDS}, in_history boolean, month date"
)
_MERGE_KEYS = ("month", "meter_id", "ts")


class ReadingHistory:
    """A merge-on-read table partitioned by month. Merges append records without rewriting data.

    Conflicts are resolved by latest arrival, then highest reading ID, and any feed reading takes
    precedence over the initial history. These ordering columns are stored with each record, so
    merges are idempotent and the feed can be merged in batches in any order.
    Readings with a missing timestamp or measure never replace a valid one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergeOnReadTable(
            spark, path, _SCHEMA, _MERGE_KEYS, _select_latest_records, "month"
        )
        self.quarantine = AppendOnlyTable(spark, f"{path}/quarantine", FEED_SCHEMA)

    def create(self, history: DataFrame) -> None:
        """Initialize the history from the model-ready table, unless already initialized."""
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        initial_readings = corrected(history, MEASURES).withColumn(
            "arrived_at", null_timestamp
        )
        self._table.create(_to_merge_candidates(initial_readings, in_history=True))

    def merge(self, load: str, feed: DataFrame) -> None:
        """Upsert a named feed load and quarantine its invalid rows."""
        self.quarantine.append(load, feed.filter(~_is_usable()))
        self._table.merge(
            load, _to_merge_candidates(feed.filter(_is_usable()), in_history=False)
        )

    def compact(self) -> None:
        """Compact pending loads into the affected month partitions."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the current readings with an ``outcome`` of 'kept', 'inserted' or 'updated'."""
        outcome = (
            F.when(F.col("arrived_at").isNull(), "kept")
            .when(F.col("in_history"), "updated")
            .otherwise("inserted")
        )
        current = self._table.read()
        return current.select(
            "meter_id", "ts", "reading_id", *MEASURES, outcome.alias("outcome")
        )


def merge_history(
    spark: SparkSession,
    table_path: str,
    feed_path: str,
    load: str,
    output: str,
    compact: bool = False,
) -> JobResult:
    """Upsert a named feed load into the history table, creating the table on the first run."""
    history = ReadingHistory(spark, output)
    history.create(spark.read.parquet(table_path))
    history.merge(load, spark.read.parquet(feed_path))
    if compact:
        history.compact()
    quarantined_count = history.quarantine.read(load).count()
    return finish_job(
        "merge_history", history.read(), load=load, quarantined=quarantined_count
    )


def _is_usable() -> Column:
    return F.col("ts").isNotNull() & all_finite(MEASURES)


def _to_merge_candidates(readings: DataFrame, in_history: bool) -> DataFrame:
    return readings.select(
        "meter_id",
        "ts",
        "arrived_at",
        "reading_id",
        *MEASURES,
        F.lit(in_history).alias("in_history"),
        month_start(F.col("ts")).alias("month"),
    )


def _select_latest_records(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy(*_MERGE_KEYS)
        .agg(
            F.max(F.struct("arrived_at", "reading_id", *MEASURES)).alias("winner"),
            F.bool_or("in_history").alias("in_history"),
        )
        .select("meter_id", "ts", "winner.*", "in_history", "month")
    )
