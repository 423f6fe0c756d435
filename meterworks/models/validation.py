"""Model evaluation and selection on held-out data."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import accumulate, product
from operator import add
from statistics import fmean

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.functions.chance import md5_bucket
from meterworks.functions.clock import month_start
from meterworks.functions.statistics import regression_metrics, rmse
from meterworks.models.co_moments import co_moments_by
from meterworks.models.features import hash_split
from meterworks.models.forest import fit_forests, with_forest_prediction
from meterworks.models.linear import MODEL_ROW_FIELDS, predict_from_row_weights
from meterworks.operators.readings import filter_complete, filter_timestamped
from meterworks.schema import MODEL_COLUMNS, POWER
from meterworks.session import run_concurrently
from meterworks.sources.tables import create_small_dataframe

PENALTIES = (0.0, 0.001, 0.01, 0.1, 1.0)

_RIDGE_SCHEMA = (
    "penalty_no int, penalty double, mean_rmse double, worst_rmse double, is_best int"
)
_MONTHLY_MODELS_SCHEMA = f"month_start date, train_rows bigint, {MODEL_ROW_FIELDS}"
_TUNING_SCHEMA = (
    "trees int, max_depth int, train_rows bigint, validation_rows bigint, validation_rmse double, "
    "is_best int, test_rmse double"
)


def cross_validate_ridge(
    readings: DataFrame, penalties: Sequence[float] = PENALTIES, num_folds: int = 5
) -> DataFrame:
    """Compute the mean and worst held-out RMSE per ridge penalty, reusing per-fold co-moments."""
    moments_by_fold = co_moments_by(
        filter_complete(readings), [md5_bucket("reading_id", num_folds)]
    )
    splits = [
        (reduce(add, train_folds), held_out)
        for fold, held_out in moments_by_fold.items()
        if (
            train_folds := [
                moments
                for other_fold, moments in moments_by_fold.items()
                if other_fold != fold
            ]
        )
    ]
    fold_rmses = {
        penalty: [held_out.rmse(*train.solve(penalty)) for train, held_out in splits]
        for penalty in penalties
    }
    mean_rmses = {
        penalty: fmean(fold_rmses[penalty]) for penalty in sorted(penalties) if splits
    }
    best_penalty = min(mean_rmses, key=mean_rmses.get, default=None)
    rows = [
        (
            number,
            penalty,
            mean_rmses.get(penalty),
            max(rmses, default=None),
            int(penalty == best_penalty),
        )
        for number, (penalty, rmses) in enumerate(fold_rmses.items(), start=1)
    ]
    return create_small_dataframe(readings.sparkSession, _RIDGE_SCHEMA, rows)


def backtest_by_month(readings: DataFrame, warm_up_months: int = 6) -> DataFrame:
    """Backtest a linear model on each month, training on all preceding months.

    Takes three passes regardless of the number of months: two to aggregate and one to score.
    """
    valid_readings = filter_timestamped(readings, MODEL_COLUMNS).withColumn(
        "month_start", month_start(F.col("ts"))
    )
    moments_by_month = dict(
        sorted(co_moments_by(valid_readings, [F.col("month_start")]).items())
    )
    splits = list(
        zip(list(moments_by_month)[1:], accumulate(moments_by_month.values()))
    )
    model_rows = []
    for (month,), train_moments in splits[warm_up_months - 1 :]:
        intercept, weights = train_moments.solve()
        model_rows.append((month, train_moments.rows, intercept, *weights))
    # Safe to broadcast: one small row per calendar month.
    models = F.broadcast(
        create_small_dataframe(
            readings.sparkSession, _MONTHLY_MODELS_SCHEMA, model_rows
        )
    )
    return (
        valid_readings.join(models, "month_start")
        .withColumn("prediction", predict_from_row_weights())
        .groupBy("month_start", "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            *regression_metrics(F.col(POWER), F.col("prediction")),
        )
    )


def forest_rmse(forest: RandomForestRegressionModel, rows: DataFrame) -> float | None:
    """Return a random forest's RMSE on complete readings, or None if there are no rows."""
    error = F.col(POWER) - F.col("prediction")
    return with_forest_prediction(rows, forest).agg(rmse(error)).first()[0]


def tune_forest(
    readings: DataFrame,
    tree_counts: Sequence[int] = (20, 50),
    depths: Sequence[int] = (5, 10),
) -> tuple[DataFrame, RandomForestRegressionModel | None]:
    """Grid search tree count and depth using a 60/20/20 train/validation/test split.

    Returns one row per parameter combination and the best model, which is the only one evaluated
    on the test set. Ties are broken by fewer trees, then lower depth.
    """
    train, validation, test = hash_split(filter_complete(readings), 6, 2, 2)
    row_counts = run_concurrently(readings.sparkSession, train.count, validation.count)
    param_grid = sorted(product(tree_counts, depths))
    forests, validation_rmses = {}, {}
    if all(row_counts):
        forests = dict(
            zip(param_grid, fit_forests(train, row_counts[0], param_grid), strict=True)
        )
        evaluations = (
            partial(forest_rmse, forest, validation) for forest in forests.values()
        )
        validation_rmses = dict(
            zip(
                forests,
                run_concurrently(readings.sparkSession, *evaluations),
                strict=True,
            )
        )
    best_params = min(sorted(validation_rmses), key=validation_rmses.get, default=None)
    test_rmses = (
        {best_params: forest_rmse(forests[best_params], test)} if best_params else {}
    )
    rows = [
        (
            *params,
            *row_counts,
            validation_rmses.get(params),
            int(params == best_params),
            test_rmses.get(params),
        )
        for params in param_grid
    ]
    return create_small_dataframe(
        readings.sparkSession, _TUNING_SCHEMA, rows
    ), forests.get(best_params)
