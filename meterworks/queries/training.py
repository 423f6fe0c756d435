"""Training and validation of active power models on historical readings."""

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.models import features, per_meter, validation
from meterworks.models.forest import (
    feature_importance,
    fit_forest,
    with_forest_prediction,
)
from meterworks.models.linear import TERMS_SCHEMA, fit_linear, load_linear, save_linear
from meterworks.models.next_hour import forecast_next_hour
from meterworks.models.trimming import fit_trimmed
from meterworks.operators.readings import filter_complete
from meterworks.plans.day_ahead import forecast_days
from meterworks.plans.result import finish_job
from meterworks.plans.train import train_models
from meterworks.queries import shared_sql as sql
from meterworks.schema import FEATURES, MODEL_COLUMNS, POWER
from meterworks.sources.scratch import scratch_folder
from meterworks.sources.tables import (
    load_table,
    create_small_dataframe,
    table_path,
    write_table,
)

_PREDICTIONS_SCHEMA = "reading_id bigint, label double, prediction double"


def train_forecast_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the linear and random forest models, and compare them on a 20% holdout."""
    models_dir = scratch_folder(spark, "models")
    history_path = table_path(data_dir, "model_ready")
    return train_models(
        spark, history_path, f"{models_dir}/linear", f"{models_dir}/forest"
    ).table


def labelled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-feature vector, in model input order, and label of each complete reading."""
    return features.to_labelled_vectors(load_table(spark, data_dir, "model_ready"))


LABELLED_VECTORS_SQL = f"""
SELECT reading_id, [{", ".join(FEATURES)}]::DOUBLE[] AS features, global_active_power AS label
FROM model_ready WHERE {sql.all_finite(MODEL_COLUMNS)}
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible random 80/20 train/test split of the complete readings."""
    split_df = features.random_split(
        filter_complete(load_table(spark, data_dir, "model_ready"))
    )
    split_counts = {"train": 0, "test": 0} | dict(
        split_df.groupBy("split_name").count().collect()
    )
    return finish_job(
        "split", split_df.select("reading_id", "meter_id", "split_name"), **split_counts
    ).table


def linear_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the linear model on the training set, and return its intercept and weights."""
    train_df, _ = features.holdout_split(load_table(spark, data_dir, "model_ready"))
    model = fit_linear(train_df)
    if model is None:
        return create_small_dataframe(spark, TERMS_SCHEMA)
    return save_linear(spark, model, scratch_folder(spark, "linear-model"))


def linear_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the linear model, then score the holdout set."""
    train_df, test_df = features.holdout_split(
        load_table(spark, data_dir, "model_ready")
    )
    model = fit_linear(train_df)
    model_path = scratch_folder(spark, "linear-model")
    if model is None:
        return create_small_dataframe(spark, _PREDICTIONS_SCHEMA)
    save_linear(spark, model, model_path)
    return _select_label_and_prediction(
        test_df.withColumn("prediction", load_linear(spark, model_path).prediction())
    )


def forest_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the random forest, then score the holdout set."""
    train_df, test_df = features.holdout_split(
        load_table(spark, data_dir, "model_ready")
    )
    forest = fit_forest(train_df)
    model_path = scratch_folder(spark, "forest")
    if forest is None:
        return create_small_dataframe(spark, _PREDICTIONS_SCHEMA)
    forest.write().overwrite().save(model_path)
    return _select_label_and_prediction(
        with_forest_prediction(test_df, RandomForestRegressionModel.load(model_path))
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance in a random forest trained on all complete readings."""
    train_df = filter_complete(load_table(spark, data_dir, "model_ready"))
    return feature_importance(train_df, fit_forest(train_df))


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree count and depth on the validation set, then test and save the best model."""
    trials_df, best_model = validation.tune_forest(
        load_table(spark, data_dir, "model_ready")
    )
    if best_model:
        best_model.write().overwrite().save(scratch_folder(spark, "forest"))
    return trials_df


def ridge_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ridge regularization of the linear model with five-fold cross-validation."""
    return validation.cross_validate_ridge(load_table(spark, data_dir, "model_ready"))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model by fitting on past data and predicting the following month."""
    return validation.backtest_by_month(load_table(spark, data_dir, "model_ready"))


def per_meter_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and evaluate a linear model for each meter with enough readings."""
    history_df = load_table(spark, data_dir, "model_ready")
    models_df = write_table(
        per_meter.fit_meter_models(history_df), scratch_folder(spark, "meter-models")
    )
    return per_meter.evaluate_meter_models(history_df, models_df)


def trimmed_linear_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim outliers and refit the linear model until convergence, then save the final model."""
    fits_df, model = fit_trimmed(load_table(spark, data_dir, "model_ready"))
    if model:
        save_linear(spark, model, scratch_folder(spark, "trimmed-model"))
    return fits_df


def next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each meter's hourly load in the feed from its last two hours and typical load."""
    return forecast_next_hour(
        load_table(spark, data_dir, "model_ready"),
        load_table(spark, data_dir, "live_readings"),
    )


def day_ahead_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each reporting meter's next 24 hourly loads from the data available at midnight."""
    history_path = table_path(data_dir, "model_ready")
    feed_path = table_path(data_dir, "live_readings")
    return forecast_days(
        spark, history_path, feed_path, scratch_folder(spark, "day-ahead")
    ).table


DAY_AHEAD_FORECASTS_SQL = f"""
WITH pooled AS (
    SELECT meter_id, ts, arrived_at, global_active_power AS kw
    FROM (FROM model_ready UNION ALL BY NAME FROM {sql.DEDUPLICATED_FEED})
    WHERE ts IS NOT NULL AND {sql.HAS_POWER}),
days AS (
    SELECT DISTINCT meter_id, arrived_at::DATE + INTERVAL 1 DAY AS midnight
    FROM pooled WHERE arrived_at IS NOT NULL),
known AS (
    SELECT meter_id, midnight, date_trunc('hour', ts) AS past_hour, avg(kw) AS kw, count(*) AS n
    FROM days JOIN pooled USING (meter_id) WHERE greatest(ts, arrived_at) < midnight GROUP BY ALL),
forecasts AS (
    SELECT meter_id, midnight + h * INTERVAL 1 HOUR AS hour_start,
        coalesce((coalesce(sum(kw) FILTER (hour(past_hour) = h), 0) + avg(kw))
            / (count(kw) FILTER (hour(past_hour) = h) + 1), 0) AS forecast_kw,
        sum(kw * n) / sum(n) AS baseline_kw
    FROM days LEFT JOIN known USING (meter_id, midnight), range(24) AS hours(h) GROUP BY 1, 2),
actuals AS (
    SELECT meter_id, date_trunc('hour', ts) AS hour_start, avg(kw) AS actual_kw
    FROM pooled GROUP BY 1, 2)
SELECT * FROM forecasts LEFT JOIN actuals USING (meter_id, hour_start)
"""


def _select_label_and_prediction(predictions_df: DataFrame) -> DataFrame:
    return predictions_df.select(
        "reading_id", F.col(POWER).alias("label"), "prediction"
    )
