"""Incremental updates of the stored history and its averages from the feed."""

from pyspark.sql import DataFrame, SparkSession

from meterworks.operators.sets import distinct_difference
from meterworks.plans.averages import HourlyAverages
from meterworks.plans.history import merge_history
from meterworks.queries import shared_sql as sql
from meterworks.schema import MEASURES
from meterworks.sources.scratch import scratch_folder
from meterworks.sources.tables import load_table, table_path
from meterworks.streaming.feed import split_by_arrival_date


def new_readings_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct feed readings that are not in the history."""
    return distinct_difference(
        load_table(spark, data_dir, "live_readings"),
        load_table(spark, data_dir, "model_ready"),
        ["meter_id", "ts", *MEASURES],
    )


NEW_READINGS_SQL = f"""
SELECT meter_id, ts, {sql.MEASURE_LIST} FROM live_readings
EXCEPT SELECT meter_id, ts, {sql.MEASURE_LIST} FROM model_ready
"""


def upsert_live_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history, upsert the feed into it, and return the current readings."""
    history_path = table_path(data_dir, "model_ready")
    feed_path = table_path(data_dir, "live_readings")
    return merge_history(
        spark, history_path, feed_path, "feed", scratch_folder(spark, "history")
    ).table


MERGED_HISTORY_SQL = f"""
SELECT meter_id, ts, reading_id, {sql.MEASURE_LIST},
    CASE count(arrived_at) OVER rivals WHEN 0 THEN 'kept' WHEN count(*) OVER rivals THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM (SELECT * FROM model_ready UNION ALL BY NAME SELECT * FROM live_readings)
WHERE ts IS NOT NULL AND {sql.all_finite(MEASURES)}
WINDOW rivals AS (PARTITION BY meter_id, ts)
QUALIFY row_number() OVER (rivals ORDER BY arrived_at DESC NULLS LAST, reading_id DESC) = 1
"""


def refresh_averages_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the history by meter and hour of day, then merge in each batch of the feed."""
    averages = HourlyAverages(spark, scratch_folder(spark, "averages"))
    averages.create(load_table(spark, data_dir, "model_ready"))
    for batch_df in split_by_arrival_date(load_table(spark, data_dir, "live_readings")):
        averages.add(batch_df)
    return averages.read()


HOURLY_AVERAGES_SQL = f"""
SELECT meter_id, {sql.HOUR} AS hour_of_day, count(*) AS readings,
    avg(global_active_power) AS mean_power, stddev_samp(global_active_power) AS std_power
FROM (SELECT * FROM model_ready UNION ALL BY NAME {sql.DEDUPLICATED_FEED})
WHERE ts IS NOT NULL AND {sql.HAS_POWER} GROUP BY 1, 2
"""
