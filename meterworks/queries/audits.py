"""Data quality audits: rejected rows, malformed files, calendar mismatches, gaps and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators import quality
from meterworks.operators.distributions import compute_drift
from meterworks.operators.exports import audit_files
from meterworks.operators.timelines import find_gaps
from meterworks.queries import shared_sql as sql
from meterworks.schema import MEASURES, RAW_COLUMNS
from meterworks.sources.scratch import scratch_folder
from meterworks.sources.tables import load_table, write_table

_CELL_VALUE_SQL = {"date_text": "NULL::DOUBLE", "time_text": "NULL::DOUBLE"} | {
    name: sql.number(name) for name in MEASURES
}
_CELL_IS_VALID_SQL = {"date_text": sql.VALID_DATE, "time_text": sql.VALID_TIME} | {
    name: f"({_CELL_VALUE_SQL[name]} IS NOT NULL)" for name in MEASURES
}


def raw_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the raw rows rejected by cleaning, each with its first invalid column."""
    rejected = quality.get_rejected_rows(load_table(spark, data_dir, "raw_readings"))
    return write_table(rejected, scratch_folder(spark, "rejected"))


REJECTED_ROWS_SQL = f"""
WITH judged AS (
    SELECT *,
        CASE {" ".join(f"WHEN NOT {_CELL_IS_VALID_SQL[c]} THEN '{c}'" for c in RAW_COLUMNS)} END AS bad_column,
        CASE bad_column {" ".join(f"WHEN '{c}' THEN {c}" for c in RAW_COLUMNS)} END AS cell
    FROM raw_readings)
SELECT * EXCLUDE (cell),
    CASE WHEN cell IS NULL OR regexp_full_match(cell, '{sql.WHITESPACE_PATTERN}*[?]?{sql.WHITESPACE_PATTERN}*')
        THEN 'missing' ELSE 'malformed' END AS reason
FROM judged WHERE bad_column IS NOT NULL
"""


def raw_column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, missing, placeholder (``?``) and malformed values in each raw column."""
    return quality.profile_column_quality(load_table(spark, data_dir, "raw_readings"))


COLUMN_QUALITY_SQL = " UNION ALL ".join(f"""
SELECT '{column}' AS column_name, count(*) FILTER ({_CELL_IS_VALID_SQL[column]}) AS valid_cells,
    count(*) FILTER (regexp_full_match(coalesce({column}, ''), '{sql.WHITESPACE_PATTERN}*')) AS absent_cells,
    count(*) FILTER (regexp_full_match({column}, '{sql.WHITESPACE_PATTERN}*[?]{sql.WHITESPACE_PATTERN}*'))
        AS marker_cells,
    count(*) - valid_cells - absent_cells - marker_cells AS malformed_cells,
    min({_CELL_VALUE_SQL[column]}) AS min_value, max({_CELL_VALUE_SQL[column]}) AS max_value
FROM raw_readings""" for column in RAW_COLUMNS)


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows remaining after each cleaning stage, per meter."""
    return quality.count_rows_by_stage(load_table(spark, data_dir, "raw_readings"))


STAGE_COUNTS_SQL = f"""
WITH {sql.CLEAN_CTE},
marked AS (SELECT *, ts IS NOT NULL AND {sql.all_finite(MEASURES)} AS is_clean FROM parsed)
SELECT meter_id, count(*) AS raw_rows, count(ts) AS timed_rows,
    count(ts) FILTER ({sql.HAS_POWER}) AS power_rows, count(*) FILTER (is_clean) AS clean_rows,
    count(*) FILTER (is_clean AND global_active_power <= 12) AS capped_rows,
    100 * clean_rows / raw_rows AS clean_pct
FROM marked GROUP BY meter_id
"""


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check export files for missing columns, inconsistent field counts and duplicate uploads."""
    return audit_files(load_table(spark, data_dir, "raw_exports"))


FILE_AUDIT_SQL = f"""
WITH {sql.file_lines_cte("raw_exports")},
headed AS (
    SELECT *, [lower(trim(x, ' ')) FOR x IN string_split(coalesce(lines[1], ''), ';')] AS names
    FROM files)
SELECT file_id, meter_id, len(lines[2:]) AS data_lines,
    len([x FOR x IN lines IF len(string_split(x, ';')) <> len(names)]) AS ragged_lines,
    len([x FOR x IN {["date", "time", *MEASURES]} IF x NOT IN names])::INT AS missing_columns,
    nullif(first(file_id) OVER (PARTITION BY meter_id, body ORDER BY arrived_at, file_id), file_id)
        AS copy_of
FROM headed
"""


def calendar_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calendar feature values that do not match their timestamp, per table and meter."""
    history_audit, feed_audit = (
        quality.audit_calendar(load_table(spark, data_dir, name)).select(
            F.lit(name).alias("source"), "*"
        )
        for name in ("model_ready", "live_readings")
    )
    return history_audit.unionByName(feed_audit)


CALENDAR_AUDIT_SQL = f"""
WITH checked AS (
    SELECT source, meter_id, ts,
        hour_of_day IS DISTINCT FROM {sql.HOUR} AS h,
        day_of_week IS DISTINCT FROM {sql.WEEKDAY} AS d,
        month_of_year IS DISTINCT FROM {sql.MONTH} AS m,
        is_weekend IS DISTINCT FROM {sql.WEEKEND} AS w
    FROM (SELECT 'model_ready' AS source, * FROM model_ready
          UNION ALL BY NAME SELECT 'live_readings' AS source, * FROM live_readings))
SELECT source, meter_id, count(*) AS readings, count(*) - count(ts) AS untimed,
    count(ts) FILTER (h) AS wrong_hour, count(ts) FILTER (d) AS wrong_day,
    count(ts) FILTER (m) AS wrong_month, count(ts) FILTER (w) AS wrong_weekend,
    count(ts) FILTER (h OR d OR m OR w) AS wrong_rows
FROM checked GROUP BY source, meter_id
"""


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each meter's history longer than twice its most common reading interval."""
    return find_gaps(load_table(spark, data_dir, "model_ready"))


GAPS_SQL = f"""
WITH instants AS (
    SELECT DISTINCT meter_id, ts FROM model_ready WHERE ts IS NOT NULL AND {sql.HAS_POWER}),
intervals AS (
    SELECT meter_id, lag(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS gap_start, ts AS gap_end,
        (epoch_us(ts) - epoch_us(gap_start)) / 1e6 AS gap_seconds
    FROM instants QUALIFY gap_start IS NOT NULL),
usual AS (
    SELECT meter_id, gap_seconds AS usual_seconds FROM intervals GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY count(*) DESC, gap_seconds) = 1)
SELECT * FROM intervals JOIN usual USING (meter_id) WHERE gap_seconds > 2 * usual_seconds
"""


def stuck_meter_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates on which a meter sent 30 or more readings that all had the same power."""
    return quality.find_stuck_days(load_table(spark, data_dir, "model_ready"))


STUCK_DAYS_SQL = f"""
WITH {sql.corrected()}
SELECT meter_id, ts::DATE AS reading_date, count(*) AS readings,
    any_value(global_active_power) AS stuck_kw
FROM corrected GROUP BY 1, 2 HAVING readings >= 30 AND count(DISTINCT global_active_power) = 1
"""


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the feed is late under each allowed-lateness setting, for tuning."""
    return quality.profile_lateness(load_table(spark, data_dir, "live_readings"))


LATENESS_SQL = f"""
SELECT allowed_minutes, count(ts) AS late_readings, count(DISTINCT meter_id) AS late_meters,
    100 * count(ts) / (SELECT nullif(count(ts), 0) FROM {sql.DEDUPLICATED_FEED}) AS late_pct
FROM (SELECT unnest([0, 1, 5, 15, 60, 360, 1440, 10080, 43200]) AS allowed_minutes)
LEFT JOIN {sql.DEDUPLICATED_FEED} ON arrived_at > ts + allowed_minutes * INTERVAL 1 MINUTE GROUP BY 1
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's distribution drift between the training history and the feed."""
    return compute_drift(
        load_table(spark, data_dir, "model_ready"),
        load_table(spark, data_dir, "live_readings"),
    )


DRIFT_SQL = " UNION ALL ".join(f"""(
WITH sides AS (
    SELECT {name} AS x, x AS old, NULL AS live FROM model_ready WHERE isfinite(x)
    UNION ALL SELECT {name} AS x, NULL, x FROM {sql.DEDUPLICATED_FEED} WHERE isfinite(x)),
shares AS (
    SELECT *, count(old) OVER (ORDER BY x) / nullif(count(old) OVER (), 0)
        - count(live) OVER (ORDER BY x) / nullif(count(live) OVER (), 0) AS gap
    FROM sides)
SELECT '{name}' AS measure, count(old) AS history_values, count(live) AS live_values,
    avg(old) AS history_mean, avg(live) AS live_mean,
    (live_mean - history_mean) / nullif(stddev_samp(old), 0) AS mean_shift,
    max(abs(gap)) AS ks_distance
FROM shares)""" for name in MEASURES)
