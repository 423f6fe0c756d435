"""Incrementally maintain the mean and standard deviation of power per meter and hour of day."""

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions import moments
from meterworks.functions.clock import at_microseconds, to_microseconds
from meterworks.operators.readings import deduplicate_deliveries, filter_timestamped
from meterworks.plans.result import JobResult, finish_job
from meterworks.schema import POWER
from meterworks.sources.files import SharedPath
from meterworks.sources.incremental import MergeOnReadTable
from meterworks.sources.tables import create_small_dataframe

_SCHEMA = f"meter_id bigint, power {moments.SUMMARY_TYPE}, hour_of_day int"
_GROUP_KEYS = ("meter_id", "hour_of_day")


class _ArrivalStats(NamedTuple):
    """A batch's first and last new arrival time for a date, and the date's cumulative row count."""

    date: str
    first: int
    last: int
    rows: int


class HourlyAverages:
    """A persisted table of mergeable summaries with a high-water mark for each arrival date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._notes = f"{path}/arrivals"
        self._table = MergeOnReadTable(
            spark, path, _SCHEMA, _GROUP_KEYS, _merge_summaries
        )

    def create(self, history: DataFrame) -> None:
        """Initialize the table from historical readings, unless it already exists."""
        self._table.create(_summarize(filter_timestamped(history)))

    def add(self, batch: DataFrame) -> list[str]:
        """Merge rows newer than their arrival date's high-water mark and return the updated dates.

        A batch must contain either all or none of a date's previously ingested rows. Otherwise
        the new rows cannot be identified, and ``ValueError`` is raised.
        """
        new_arrivals = self._new_arrivals(batch)
        if new_arrivals:
            batch_id = f"{new_arrivals[0].first}_{new_arrivals[-1].last}"
            SharedPath(self._spark, f"{self._notes}/{batch_id}").write_text(
                json.dumps(new_arrivals)
            )
            new_rows = deduplicate_deliveries(
                filter_timestamped(batch).filter(_arrival_range_filter(new_arrivals)),
                "meter_id",
                "ts",
                POWER,
            )
            self._table.merge(batch_id, _summarize(new_rows))
        return [stats.date for stats in new_arrivals]

    def compact(self) -> None:
        """Compact the pending batches into the stored summaries."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the power count, mean and sample standard deviation per meter and hour of day."""
        power = F.col("power")
        return self._table.read().select(
            *_GROUP_KEYS,
            power["n"].alias("readings"),
            moments.mean(power).alias("mean_power"),
            moments.std(power).alias("std_power"),
        )

    def _new_arrivals(self, batch: DataFrame) -> list[_ArrivalStats]:
        """Find new arrivals by comparing only ``arrived_at`` with each date's high-water mark."""
        committed_stats = (
            _ArrivalStats(*entry)
            for path in SharedPath(self._spark, f"{self._notes}/*").matches()
            if self._table.has(path.rpartition("/")[2])
            for entry in SharedPath(self._spark, path).read_json()
        )
        latest_by_date = {stats.date: stats for stats in sorted(committed_stats)}
        # Small enough to broadcast: one narrow row per calendar date.
        high_water_marks = (
            (stats.date, stats.last) for stats in latest_by_date.values()
        )
        high_water_marks = F.broadcast(
            create_small_dataframe(
                self._spark, "date string, mark bigint", high_water_marks
            )
        )

        arrival_micros = to_microseconds(F.col("arrived_at"))
        is_ingested = F.coalesce(arrival_micros <= F.col("mark"), F.lit(False))
        batch_stats = (
            batch.withColumn("date", F.col("arrived_at").cast("date").cast("string"))
            .join(high_water_marks, "date", "left")
            .groupBy("date")
            .agg(
                F.min(F.when(~is_ingested, arrival_micros)),
                F.max(arrival_micros),
                F.count("*"),
                F.count_if(is_ingested),
            )
        )
        new_arrivals = []
        for date, first, last, row_count, overlap_count in batch_stats.collect():
            ingested_count = latest_by_date[date].rows if date in latest_by_date else 0
            if overlap_count not in (0, ingested_count):
                raise ValueError(
                    f"{overlap_count} rows fall among the {ingested_count} added for {date}"
                )
            if first is not None:
                new_arrivals.append(
                    _ArrivalStats(
                        date, first, last, ingested_count + row_count - overlap_count
                    )
                )
        return sorted(new_arrivals, key=lambda stats: stats.first)


def refresh_averages(
    spark: SparkSession,
    table_path: str,
    feed_path: str,
    output: str,
    compact: bool = False,
) -> JobResult:
    """Merge the feed's new arrivals into the averages table, creating it on the first run."""
    averages = HourlyAverages(spark, output)
    averages.create(spark.read.parquet(table_path))
    dates = averages.add(spark.read.parquet(feed_path))
    if compact:
        averages.compact()
    return finish_job("refresh_averages", averages.read(), dates_added=dates)


def _arrival_range_filter(ranges: list[_ArrivalStats]) -> Column:
    """Build a range filter on ``arrived_at``, which unlike a date cast supports pushdown."""
    if len(ranges) > 1:
        return _arrival_range_filter(ranges[::2]) | _arrival_range_filter(ranges[1::2])
    return F.col("arrived_at").between(
        *map(at_microseconds, (ranges[0].first, ranges[0].last))
    )


def _summarize(readings: DataFrame) -> DataFrame:
    groups = readings.groupBy("meter_id", F.hour("ts").alias("hour_of_day"))
    return groups.agg(moments.summarize(F.col(POWER)).alias("power"))


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*_GROUP_KEYS).agg(
        moments.merge(F.col("power")).alias("power")
    )
