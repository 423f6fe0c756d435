"""Train and save two models from the model-ready table, and evaluate them on a holdout set."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from meterworks.functions.numeric import double
from meterworks.functions.statistics import regression_metrics
from meterworks.models.features import holdout_split
from meterworks.models.forest import fit_forests, with_forest_prediction
from meterworks.models.linear import LinearModel, fit_linear_ml, profile_training_data
from meterworks.plans.result import JobResult, finish_job
from meterworks.schema import POWER
from meterworks.session import run_concurrently
from meterworks.sources.tables import create_small_dataframe


def train_models(
    spark: SparkSession, table_path: str, linear_path: str, forest_path: str
) -> JobResult:
    """Fit and evaluate the linear and random forest models on an 80/20 split of complete readings.

    Both are saved in Spark ML format. If the training set is empty, nothing is saved, existing
    models are left in place, and the metrics are null.
    """
    train, test = holdout_split(spark.read.parquet(table_path))
    train_rows, constant = profile_training_data(train)
    linear_prediction = double(None)
    forest_prediction = double(None)
    save_tasks = []
    if train_rows:
        linear, (forest,) = run_concurrently(
            spark,
            lambda: fit_linear_ml(train, constant),
            lambda: fit_forests(train, train_rows),
        )
        test = with_forest_prediction(test, forest)
        linear_prediction = LinearModel.from_ml(linear).prediction()
        forest_prediction = F.col("prediction")
        save_tasks = [
            lambda: linear.write().overwrite().save(linear_path),
            lambda: forest.write().overwrite().save(forest_path),
        ]
    comparison = test.agg(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.count("*").alias("test_rows"),
        *regression_metrics(F.col(POWER), linear_prediction, "linear_"),
        *regression_metrics(F.col(POWER), forest_prediction, "forest_"),
    )
    metrics, *_ = run_concurrently(spark, comparison.first, *save_tasks)
    table = create_small_dataframe(spark, comparison.schema.toDDL(), [metrics])
    return finish_job("train_models", table, **metrics.asDict())
