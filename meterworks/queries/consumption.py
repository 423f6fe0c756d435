"""Per-meter consumption queries: percentiles, peaks, energy, circuit breakdowns and clusters."""

from pyspark.sql import DataFrame, SparkSession

from meterworks.models.clusters import cluster_meters
from meterworks.models.level_shifts import find_steady_periods
from meterworks.operators import consumption
from meterworks.plans.fill_series import fill_series
from meterworks.queries import shared_sql as sql
from meterworks.schema import CIRCUITS, POWER
from meterworks.sources.scratch import scratch_folder
from meterworks.sources.tables import load_table, table_path


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter's base load, typical load and two alert thresholds as percentiles."""
    return consumption.compute_power_quantiles(
        load_table(spark, data_dir, "model_ready")
    )


def meter_top_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's top 10 readings by power, after applying corrections."""
    return consumption.get_top_peaks_per_meter(
        load_table(spark, data_dir, "model_ready")
    )


METER_PEAKS_SQL = f"""
WITH {sql.corrected()}
SELECT meter_id,
    (row_number() OVER (PARTITION BY meter_id ORDER BY global_active_power DESC, ts))::INT
        AS peak_no,
    reading_id, ts, global_active_power
FROM corrected QUALIFY peak_no <= 10
"""


def meter_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's daily energy and peak demand, regardless of its reading interval."""
    return consumption.compute_daily_energy(load_table(spark, data_dir, "model_ready"))


DAILY_ENERGY_SQL = f"""
WITH {sql.corrected()},
weighted AS (
    SELECT meter_id, ts, global_active_power AS kw,
        count(*) OVER (PARTITION BY meter_id, date_trunc('hour', ts)) AS in_hour
    FROM corrected)
SELECT meter_id, ts::DATE AS reading_date, count(*) AS readings,
    count(DISTINCT hour(ts))::INT AS hours_covered, sum(kw / in_hour) AS energy_kwh,
    max(kw) AS peak_kw, first(ts ORDER BY kw DESC, ts) AS peak_ts
FROM weighted GROUP BY 1, 2
"""


def submeter_monthly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each meter's monthly mean load into its three circuits and the remainder."""
    return consumption.compute_circuit_breakdown(
        load_table(spark, data_dir, "model_ready")
    )


CIRCUIT_BREAKDOWN_SQL = f"""
WITH {sql.corrected([POWER, *CIRCUITS])}
SELECT meter_id, date_trunc('month', ts)::DATE AS month_start, count(*) AS readings,
    avg(global_active_power) AS total_kw, avg(sub_metering_1) * 0.06 AS circuit_1_kw,
    avg(sub_metering_2) * 0.06 AS circuit_2_kw, avg(sub_metering_3) * 0.06 AS circuit_3_kw,
    total_kw - circuit_1_kw - circuit_2_kw - circuit_3_kw AS other_kw
FROM corrected GROUP BY 1, 2
"""


def fleet_monthly_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's fleet-wide peak hour and its top contributing meter."""
    return consumption.find_fleet_peak_hours(load_table(spark, data_dir, "model_ready"))


FLEET_PEAK_HOURS_SQL = f"""
WITH {sql.corrected()},
loads AS (
    SELECT meter_id, date_trunc('hour', ts) AS peak_hour, avg(global_active_power) AS kw
    FROM corrected GROUP BY 1, 2)
SELECT date_trunc('month', peak_hour)::DATE AS month_start, peak_hour, sum(kw) AS load_kw,
    count(*) AS meters, first(meter_id ORDER BY round(kw, 9) DESC, meter_id) AS top_meter_id,
    first(kw ORDER BY round(kw, 9) DESC, meter_id) AS top_meter_kw
FROM loads GROUP BY peak_hour
QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY round(load_kw, 9) DESC, peak_hour) = 1
"""


def load_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group meters into four clusters by the shape of their hourly load profiles."""
    return cluster_meters(load_table(spark, data_dir, "model_ready"))


def load_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each meter's history into periods of steady mean load to detect level shifts."""
    return find_steady_periods(load_table(spark, data_dir, "model_ready"))


def fill_load_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each meter's 15-minute load series, imputing gaps of up to one day."""
    history_path = table_path(data_dir, "model_ready")
    return fill_series(spark, history_path, scratch_folder(spark, "load-series")).table


FILLED_SERIES_SQL = f"""
WITH {sql.corrected()},
measured AS (
    SELECT meter_id, time_bucket(INTERVAL 15 MINUTE, ts) AS slot_start,
        avg(global_active_power) AS load_kw, count(*) AS readings
    FROM corrected GROUP BY 1, 2),
holes AS (
    SELECT *, lead(load_kw) OVER walk AS next_kw,
        date_diff('minute', slot_start, lead(slot_start) OVER walk) // 15 - 1 AS slots
    FROM measured WINDOW walk AS (PARTITION BY meter_id ORDER BY slot_start)
    QUALIFY slots BETWEEN 1 AND 96),
unmeasured AS (
    SELECT *, slot_start + step * INTERVAL 15 MINUTE AS slot
    FROM (SELECT *, unnest(range(1, slots + 1)) AS step FROM holes))
SELECT *, 'measured' AS origin FROM measured
UNION ALL
SELECT meter_id, slot, load_kw + (next_kw - load_kw) * step / (slots + 1), 0, 'interpolated'
FROM unmeasured WHERE slots <= 8
UNION ALL
SELECT u.meter_id, slot,
    coalesce(avg(m.load_kw) FILTER (hour(m.slot_start) = hour(slot)), avg(m.load_kw)), 0, 'profile'
FROM unmeasured u JOIN measured m USING (meter_id) WHERE slots > 8 GROUP BY 1, 2
"""
