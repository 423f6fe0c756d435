"""Fleet-wide consumption queries: averages, peaks, correlations and distributions."""

from pyspark.sql import DataFrame, SparkSession

from meterworks.operators import exploration, sql_view
from meterworks.operators.cleaning import clean
from meterworks.queries import shared_sql as sql
from meterworks.schema import POWER, SUPPLY_MEASURES, VOLTAGE
from meterworks.sources.scratch import scratch_folder
from meterworks.sources.tables import load_table, write_csv, write_table


def avg_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mean power of cleaned readings by hour of day."""
    return _write_average_power(spark, data_dir, "hour")


AVERAGE_BY_HOUR_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT hour_of_day, count(*) AS readings, avg(global_active_power) AS avg_consumption_hour
FROM clean GROUP BY 1
"""


def avg_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mean power of cleaned readings by day of month."""
    return _write_average_power(spark, data_dir, "day")


AVERAGE_BY_DAY_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT day_of_month, count(*) AS readings, avg(global_active_power) AS avg_consumption_day
FROM clean GROUP BY 1
"""


def avg_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mean power of cleaned readings by day of week (1 = Sunday)."""
    return _write_average_power(spark, data_dir, "weekday")


AVERAGE_BY_WEEKDAY_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT day_of_week, count(*) AS readings, avg(global_active_power) AS avg_consumption_weekday
FROM clean GROUP BY 1
"""


def power_stats_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register cleaned readings as the ``readings`` view and compute power statistics in SQL."""
    sql_view.offer_view(clean(load_table(spark, data_dir, "raw_readings")))
    return sql_view.power_statistics(spark)


POWER_STATISTICS_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT count(*) AS readings, min(kw) AS min_consumption, max(kw) AS max_consumption,
    avg(kw) AS mean_consumption, stddev_samp(kw) AS std_consumption
FROM (SELECT global_active_power AS kw FROM clean)
"""


def top_peaks_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register cleaned readings as the ``readings`` view and query the top 10 by power."""
    sql_view.offer_view(clean(load_table(spark, data_dir, "raw_readings")))
    return sql_view.highest_peaks(spark)


TOP_PEAKS_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT (row_number() OVER (ORDER BY global_active_power DESC, ts, meter_id))::INT AS peak_no,
    meter_id, ts, global_active_power, hour_of_day, day_of_week, is_weekend
FROM clean QUALIFY peak_no <= 10
"""


def weekly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical mean and peak power by day of week and hour; -1 marks the total rows."""
    return exploration.weekly_profile(load_table(spark, data_dir, "model_ready"))


WEEKLY_PROFILE_SQL = f"""
SELECT coalesce(d, -1) AS day_of_week, coalesce(h, -1) AS hour_of_day, count(*) AS readings,
    avg(kw) AS mean_power, max(kw) AS max_power
FROM (SELECT {sql.WEEKDAY} AS d, {sql.HOUR} AS h, global_active_power AS kw
      FROM model_ready WHERE ts IS NOT NULL AND {sql.HAS_POWER})
GROUP BY CUBE (d, h) HAVING count(*) > 0
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the historical correlation matrix of the four supply measures to CSV and return it."""
    matrix = exploration.correlation_matrix(load_table(spark, data_dir, "model_ready"))
    return write_csv(matrix, scratch_folder(spark, "correlations"))


def _correlation_sql(x_col: str, y_col: str) -> str:
    from_clause = f"FROM model_ready WHERE {sql.all_finite([x_col, y_col])}"
    return f"(SELECT nullif(corr({x_col}, {y_col}), 'NaN') {from_clause}) AS {y_col}"


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{row}' AS measure, "
    + ", ".join(_correlation_sql(row, c) for c in SUPPLY_MEASURES)
    for row in SUPPLY_MEASURES
)


def sampled_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise correlations of the supply measures from a deterministic 1% sample."""
    history = load_table(spark, data_dir, "model_ready")
    return exploration.correlation_pairs(
        exploration.sample_readings(history, SUPPLY_MEASURES)
    )


def voltage_power_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of historical voltage and power pairs for a scatter plot."""
    return exploration.sample_readings(
        load_table(spark, data_dir, "model_ready"), [VOLTAGE, POWER]
    )


def voltage_power_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of the history with 1 V by 0.25 kW bins, without sampling."""
    return exploration.density_grid(load_table(spark, data_dir, "model_ready"))


DENSITY_GRID_SQL = f"""
SELECT floor(voltage)::BIGINT AS voltage_cell, floor(4 * global_active_power)::BIGINT AS power_cell,
    count(*) AS readings, count(DISTINCT meter_id) AS meters
FROM model_ready WHERE {sql.all_finite([VOLTAGE, POWER])} GROUP BY 1, 2
"""


def power_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of historical power with 50 equal-width bins, including empty bins."""
    return exploration.histogram(load_table(spark, data_dir, "model_ready"))


HISTOGRAM_SQL = f"""
WITH present AS (SELECT global_active_power AS kw FROM model_ready WHERE {sql.HAS_POWER}),
span AS (SELECT min(kw) AS lo, max(kw) AS hi FROM present HAVING count(*) > 0),
binned AS (
    SELECT CASE WHEN lo = hi THEN 1 ELSE least(floor(50 * (kw - lo) / (hi - lo)) + 1, 50) END AS bin
    FROM present, span)
SELECT n::INT AS bin_no, lo + (n - 1) * (hi - lo) / 50 AS bin_from,
    lo + n * (hi - lo) / 50 AS bin_to, (SELECT count(*) FROM binned WHERE bin = n) AS readings
FROM range(1, 51) AS bins(n), span
"""


def _write_average_power(spark: SparkSession, data_dir: str, period: str) -> DataFrame:
    averages = exploration.average_power(
        clean(load_table(spark, data_dir, "raw_readings")), period
    )
    saved_averages = write_table(averages, scratch_folder(spark, f"avg-by-{period}"))
    return saved_averages.orderBy(saved_averages.columns[0])
