"""Anomaly detection on stored readings, using fleet-wide or per-meter baselines."""

from pyspark.sql import DataFrame, SparkSession

from meterworks.models.outliers import find_mahalanobis_outliers
from meterworks.models.threshold import fit_threshold, read_threshold, save_threshold
from meterworks.operators import baselines, thresholds
from meterworks.operators.attribution import attribute_anomalies
from meterworks.operators.timelines import find_episodes, find_sags
from meterworks.plans.detect import detect
from meterworks.queries import shared_sql as sql
from meterworks.schema import CIRCUITS, POWER, VOLTAGE
from meterworks.sources.scratch import scratch_folder
from meterworks.sources.tables import load_table, table_path, write_table


def detect_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the three-sigma threshold, and return the history with anomaly flags."""
    return detect(
        spark, table_path(data_dir, "model_ready"), scratch_folder(spark, "detect")
    ).table


FLAGGED_READINGS_SQL = f"""
SELECT reading_id, meter_id, ts, {sql.POWER_OR_NULL} AS global_active_power,
    coalesce({sql.POWER_OR_NULL} > {sql.THRESHOLD}, false)::INT AS is_anomaly
FROM model_ready
"""


def threshold_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the history's mean, standard deviation and threshold as JSON and return the record."""
    path = scratch_folder(spark, "threshold")
    save_threshold(
        spark, fit_threshold(load_table(spark, data_dir, "model_ready")), path
    )
    return read_threshold(spark, path)


THRESHOLD_RECORD_SQL = f"""
SELECT avg(global_active_power) AS mean_power, stddev_samp(global_active_power) AS std_power,
    mean_power + 3 * std_power AS threshold
FROM model_ready WHERE {sql.HAS_POWER}
"""


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of anomalous readings in the history."""
    return thresholds.summarize_anomalies(*_load_history_and_threshold(spark, data_dir))


ANOMALY_SUMMARY_SQL = f"""
SELECT count(*) AS total_rows, count(*) FILTER (is_anomaly = 1) AS anomalies,
    100 * anomalies / nullif(total_rows, 0) AS anomaly_pct
FROM ({FLAGGED_READINGS_SQL})
"""


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 historical anomalies by power."""
    return thresholds.get_top_anomalies(*_load_history_and_threshold(spark, data_dir))


TOP_ANOMALIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY global_active_power DESC, reading_id))::INT AS anomaly_no,
    * EXCLUDE (is_anomaly)
FROM ({FLAGGED_READINGS_SQL}) WHERE is_anomaly = 1 QUALIFY anomaly_no <= 20
"""


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each meter's consecutive anomalies into episodes with a start, end and peak."""
    return find_episodes(*_load_history_and_threshold(spark, data_dir))


EPISODES_SQL = f"""
WITH {sql.runs_cte(POWER, f"{POWER} > {sql.THRESHOLD}")}
SELECT meter_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings,
    max(global_active_power) AS peak_power, avg(global_active_power) AS mean_power
FROM numbered GROUP BY meter_id, run
"""


def voltage_sag_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's voltage sags below 207 V, which neither power-based rule detects."""
    return find_sags(load_table(spark, data_dir, "model_ready"))


SAGS_SQL = f"""
WITH {sql.runs_cte(VOLTAGE, "voltage < 207")}
SELECT meter_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings,
    min(voltage) AS lowest_voltage
FROM numbered GROUP BY meter_id, run
"""


def approx_alerting_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting meters and meters with anomalies per day and month."""
    return thresholds.alerting_meters(*_load_history_and_threshold(spark, data_dir))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert volume at one to six standard deviations, for threshold tuning."""
    history = load_table(spark, data_dir, "model_ready")
    fitted = fit_threshold(history)
    return thresholds.compute_threshold_sensitivity(
        history, {sigmas: fitted.at(sigmas) for sigmas in range(1, 7)}
    )


SENSITIVITY_SQL = f"""
WITH present AS (SELECT meter_id, global_active_power AS kw FROM model_ready WHERE {sql.HAS_POWER}),
levels AS (
    SELECT k::INT AS sigmas, centre + k * spread AS threshold
    FROM range(1, 7) AS choices(k),
        (SELECT {sql.mean("kw")} AS centre, stddev_samp(kw) AS spread FROM present))
SELECT sigmas, threshold, count(kw) AS anomalies, count(DISTINCT meter_id) AS meters,
    100 * count(kw) / (SELECT nullif(count(*), 0) FROM model_ready) AS anomaly_pct
FROM levels LEFT JOIN present ON kw > threshold GROUP BY sigmas, threshold
"""


def sigma_clipped_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the threshold with sigma clipping so that large surges do not mask smaller ones."""
    return thresholds.clip_threshold(load_table(spark, data_dir, "model_ready"))


def meter_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a three-sigma threshold for each meter and count the readings that exceed it."""
    history = load_table(spark, data_dir, "model_ready")
    meter_thresholds = write_table(
        baselines.compute_meter_thresholds(history), scratch_folder(spark, "thresholds")
    )
    return baselines.count_meter_anomalies(history, meter_thresholds)


METER_ANOMALIES_SQL = f"""
WITH readings AS (SELECT meter_id, {sql.POWER_OR_NULL} AS kw FROM model_ready),
meters AS (
    SELECT meter_id, count(*) AS total_rows, {sql.mean("kw")} AS mean_power,
        stddev_samp(kw) AS std_power, mean_power + 3 * std_power AS threshold
    FROM readings GROUP BY meter_id)
SELECT *, 100 * anomalies / total_rows AS anomaly_pct
FROM (SELECT meters.*, count(*) FILTER (kw > threshold) AS anomalies
      FROM meters JOIN readings USING (meter_id) GROUP BY ALL)
"""


def robust_meter_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-meter thresholds from the median and MAD, which are robust to surges."""
    return baselines.robust_thresholds(load_table(spark, data_dir, "model_ready"))


ROBUST_THRESHOLDS_SQL = f"""
WITH centred AS (
    SELECT meter_id, global_active_power AS kw,
        median(kw) OVER (PARTITION BY meter_id) AS median_power
    FROM model_ready WHERE {sql.HAS_POWER}),
spread AS (
    SELECT *, median(abs(kw - median_power)) OVER (PARTITION BY meter_id) AS mad,
        median_power + 3 * 1.4826::DOUBLE * mad AS threshold
    FROM centred)
SELECT meter_id, count(*) AS readings, median_power, mad, threshold,
    count(*) FILTER (kw > threshold) AS anomalies
FROM spread GROUP BY meter_id, median_power, mad, threshold
"""


def seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed readings above their meter's seasonal threshold (by hour and weekday/weekend)."""
    return baselines.detect_seasonal_anomalies(
        load_table(spark, data_dir, "model_ready"),
        load_table(spark, data_dir, "live_readings"),
    )


_SEASONAL_SELECT_SQL = (
    f"SELECT reading_id, meter_id, ts, {POWER}, {sql.HOUR} AS h, {sql.WEEKEND} AS w"
)
SEASONAL_ANOMALIES_SQL = f"""
WITH past AS ({_SEASONAL_SELECT_SQL} FROM model_ready WHERE ts IS NOT NULL AND {sql.HAS_POWER}),
live AS ({_SEASONAL_SELECT_SQL} FROM {sql.DEDUPLICATED_FEED} WHERE ts IS NOT NULL AND {sql.HAS_POWER}),
own AS (
    SELECT meter_id, h, w, {sql.threshold(POWER)} AS own_level
    FROM past GROUP BY meter_id, h, w HAVING count(*) >= 30),
fleet AS (SELECT h, w, {sql.threshold(POWER)} AS fleet_level FROM past GROUP BY h, w)
SELECT reading_id, meter_id, ts, global_active_power,
    CASE WHEN own_level IS NULL THEN 'fleet' ELSE 'meter' END AS baseline,
    coalesce(own_level, fleet_level) AS threshold
FROM live LEFT JOIN own USING (meter_id, h, w) JOIN fleet USING (h, w)
WHERE global_active_power > threshold
"""


def rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical readings above their meter's threshold over a trailing 24-hour window."""
    return baselines.detect_rolling_anomalies(
        load_table(spark, data_dir, "model_ready")
    )


ROLLING_ANOMALIES_SQL = f"""
SELECT reading_id, meter_id, ts, global_active_power, count(*) OVER past AS baseline_rows,
    {sql.threshold(POWER, "OVER past")} AS threshold
FROM model_ready WHERE ts IS NOT NULL AND {sql.HAS_POWER}
WINDOW past AS (
    PARTITION BY meter_id ORDER BY ts
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY baseline_rows >= 30 AND global_active_power > threshold
"""


def multivariate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical Mahalanobis outliers across power, voltage, reactive power and current."""
    return find_mahalanobis_outliers(load_table(spark, data_dir, "model_ready"))


def anomaly_circuit_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each anomaly to the circuit or unmetered load furthest above its baseline."""
    return attribute_anomalies(*_load_history_and_threshold(spark, data_dir))


ATTRIBUTED_ANOMALIES_SQL = f"""
WITH used AS (
    SELECT *, global_active_power > {sql.THRESHOLD} AS is_anomaly, sub_metering_1 * 0.06 AS kw_1,
        sub_metering_2 * 0.06 AS kw_2, sub_metering_3 * 0.06 AS kw_3
    FROM model_ready WHERE {sql.all_finite([POWER, *CIRCUITS])}),
parts AS (
    SELECT *, unnest(['circuit_1', 'circuit_2', 'circuit_3', 'other']) AS main_part,
        unnest([kw_1, kw_2, kw_3, global_active_power - kw_1 - kw_2 - kw_3]) AS part_kw
    FROM used),
compared AS (
    SELECT *, coalesce(
        avg(part_kw) FILTER (NOT is_anomaly) OVER (PARTITION BY meter_id, main_part), 0) AS usual_kw
    FROM parts),
tied AS (
    SELECT * FROM compared WHERE is_anomaly
    QUALIFY part_kw - usual_kw >= max(part_kw - usual_kw) OVER (PARTITION BY reading_id) - 1e-9)
SELECT reading_id, meter_id, ts, global_active_power, main_part, part_kw, usual_kw
FROM tied QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY main_part) = 1
"""


def _load_history_and_threshold(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, float | None]:
    history = load_table(spark, data_dir, "model_ready")
    return history, fit_threshold(history).threshold
