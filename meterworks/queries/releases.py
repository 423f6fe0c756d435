"""Batch scoring, evaluation and promotion of model versions."""

from pyspark.sql import DataFrame, SparkSession

from meterworks.models import monitoring
from meterworks.models.versions import get_current_version
from meterworks.plans.backfill import backfill_scores
from meterworks.plans.promote import retrain
from meterworks.queries import shared_sql as sql
from meterworks.schema import MODEL_COLUMNS
from meterworks.sources.scratch import scratch_folder
from meterworks.sources.tables import load_table, table_path, write_table

_EVALUATION_FEED_SQL = (
    f"(SELECT * FROM {sql.DEDUPLICATED_FEED} WHERE {sql.all_finite(MODEL_COLUMNS)})"
)


def backfill_history_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full history with the current model version and return the stored scores."""
    history_path = table_path(data_dir, "model_ready")
    versions_path = table_path(data_dir, "scoring_versions")
    return backfill_scores(
        spark, history_path, versions_path, scratch_folder(spark, "scores")
    ).table


HISTORY_SCORES_SQL = f"""
WITH {sql.scoring("model_ready")}
SELECT reading_id, meter_id, ts, version_id, prediction, abs_error, anom_thr, anom_err FROM scored
"""


def alert_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the threshold rule, the error rule, both or neither fire on the feed."""
    version = get_current_version(load_table(spark, data_dir, "scoring_versions"))
    return monitoring.rule_agreement(
        load_table(spark, data_dir, "live_readings"), version
    )


RULE_AGREEMENT_SQL = f"""
WITH {sql.scoring(_EVALUATION_FEED_SQL)}
SELECT anom_thr, anom_err, count(reading_id) AS readings, count(DISTINCT meter_id) AS meters,
    avg(global_active_power) AS mean_power, avg(abs_error) AS mean_abs_error
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS flags(anom_thr, anom_err)
LEFT JOIN scored USING (anom_thr, anom_err)
WHERE EXISTS {sql.CURRENT_VERSION} GROUP BY 1, 2
"""


def prediction_error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's error metrics on the feed by hour of day and weekend flag."""
    version = get_current_version(load_table(spark, data_dir, "scoring_versions"))
    feed_df = load_table(spark, data_dir, "live_readings")
    return monitoring.compute_error_metrics(
        feed_df, version, "hour_of_day", "is_weekend"
    )


def _errors_sql(group_keys: str) -> str:
    return f"""
WITH {sql.scoring(_EVALUATION_FEED_SQL)}
SELECT {group_keys}, count(*) AS readings, avg(global_active_power - prediction) AS bias,
    avg(abs_error) AS mae, sqrt(avg(abs_error ** 2)) AS rmse, sum(anom_err)::BIGINT AS error_alerts
FROM scored GROUP BY {group_keys}
"""


ERRORS_BY_HOUR_SQL = _errors_sql("hour_of_day, is_weekend")


def prediction_error_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's error metrics by meter, e.g. to find miscalibrated sensors."""
    version = get_current_version(load_table(spark, data_dir, "scoring_versions"))
    return monitoring.compute_error_metrics(
        load_table(spark, data_dir, "live_readings"), version, "meter_id"
    )


ERRORS_BY_METER_SQL = _errors_sql("meter_id")


def scoring_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy and alert volume of all usable model versions on the same feed."""
    versions_df = load_table(spark, data_dir, "scoring_versions")
    return monitoring.compare_versions(
        load_table(spark, data_dir, "live_readings"), versions_df
    )


VERSION_COMPARISON_SQL = f"""
WITH {sql.scoring(_EVALUATION_FEED_SQL, sql.USABLE_VERSIONS)}
SELECT version_id, count(reading_id) AS readings, sqrt(avg(abs_error ** 2)) AS rmse,
    avg(abs_error) AS mae, 1 - avg(abs_error ** 2) / nullif(var_pop(global_active_power), 0) AS r2,
    count(*) FILTER (anom_thr = 1) AS threshold_alerts,
    count(*) FILTER (anom_err = 1) AS error_alerts
FROM (SELECT version_id FROM {sql.USABLE_VERSIONS}) LEFT JOIN scored USING (version_id) GROUP BY 1
"""


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain, and promote to a copy of the versions table if better on held-out feed readings."""
    versions_path = scratch_folder(spark, "versions")
    write_table(load_table(spark, data_dir, "scoring_versions"), versions_path)
    history_path = table_path(data_dir, "model_ready")
    feed_path = table_path(data_dir, "live_readings")
    return retrain(spark, history_path, feed_path, versions_path).table
