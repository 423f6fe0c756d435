"""Random forest regression model for active power."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.defaults import FOREST_BINS, FOREST_DEPTH, FOREST_TREES, SEED
from meterworks.functions.statistics import correlation
from meterworks.models.binned_forest import BinnedReadings, bin_readings, grow_nodes
from meterworks.models.features import assemble_features
from meterworks.models.forest_prediction import get_batch_predictor
from meterworks.schema import FEATURES, MODEL_COLUMNS, MODEL_FIELDS, POWER
from meterworks.session import cached, run_concurrently
from meterworks.sources.scratch import new_intermediate_path, temporary_steps
from meterworks.sources.tables import create_small_dataframe, write_table

_IMPORTANCE_SCHEMA = (
    "feature string, label_correlation double, importance double, importance_rank int"
)

# Use a few large tasks, since each sends statistics for every active node regardless of its size.
# The task count affects the bootstrap, so it depends on the row count and never on cluster size.
_MIN_TASK_ROWS = 10_000
_DEFAULT_TASKS = 8

# Spark ML caches a weight and a node ID per row and tree, and scans them all at every level. Above
# this row count, readings are packed into a compact intermediate table instead.
MAX_CACHED_ROWS = 1_000_000


def fit_forest(
    train: DataFrame,
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
    seed: int = SEED,
) -> RandomForestRegressionModel | None:
    """Fit a random forest regressor on complete readings. Return None if the input is empty."""
    rows = train.count()
    return fit_forests(train, rows, [(trees, depth)], seed)[0] if rows else None


def fit_forests(
    train: DataFrame,
    rows: int,
    param_grid: Sequence[tuple[int, int]] = ((FOREST_TREES, FOREST_DEPTH),),
    seed: int = SEED,
) -> list[RandomForestRegressionModel]:
    """Fit a forest for each (trees, depth) pair, preparing the training data only once.

    ``train`` must contain only complete readings, and ``rows`` is its row count.
    """
    if rows > MAX_CACHED_ROWS:
        with temporary_steps():
            binned = bin_readings(train, rows, seed)
            return [_fit_binned_forest(binned, *params) for params in param_grid]
    if len(param_grid) == 1:
        return [grow_forest(forest_input(train, rows), *param_grid[0], seed)]
    with cached(forest_input(train, rows)) as partitioned_df:
        partitioned_df.count()
        fit_jobs = (
            partial(grow_forest, partitioned_df, *params, seed) for params in param_grid
        )
        return run_concurrently(train.sparkSession, *fit_jobs)


def forest_input(train: DataFrame, rows: int) -> DataFrame:
    """Repartition and sort complete readings for ``grow_forest``.

    ``rows`` is the row count of ``train``. Cache the result when fitting several forests.

    Bootstrap weights depend on row position. Partitioning by ID ensures that a partition recomputed
    after executor loss gets the same weights. Rows with similar power take the same branches, so
    sorting by power keeps those branches' statistics in the CPU cache.
    """
    num_partitions = max(min(_DEFAULT_TASKS, rows // _MIN_TASK_ROWS), 1)
    partitioned_df = train.select("reading_id", *MODEL_COLUMNS).repartition(
        num_partitions, "reading_id"
    )
    return partitioned_df.sortWithinPartitions(POWER, "reading_id")


def grow_forest(
    placed: DataFrame,
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
    seed: int = SEED,
) -> RandomForestRegressionModel:
    """Fit a random forest regressor on the output of ``forest_input``."""
    estimator = RandomForestRegressor(
        labelCol=POWER,
        numTrees=trees,
        maxDepth=depth,
        maxBins=FOREST_BINS,
        seed=seed,
        cacheNodeIds=True,
        checkpointInterval=-1,
    )
    return estimator.fit(assemble_features(placed))


def _fit_binned_forest(
    binned: BinnedReadings, trees: int, depth: int
) -> RandomForestRegressionModel:
    """Fit a forest on binned readings and load it as a Spark ML model.

    Spark ML can only load trees from a saved model, so save a dummy model and overwrite its nodes.
    """
    spark = binned.rows.sparkSession
    model_path = new_intermediate_path(spark)
    dummy_df = create_small_dataframe(spark, MODEL_FIELDS, [[0] * len(MODEL_COLUMNS)])
    grow_forest(dummy_df, trees, depth, binned.seed).save(model_path)
    write_table(grow_nodes(binned, trees, depth), f"{model_path}/data")
    return RandomForestRegressionModel.load(model_path)


def with_forest_prediction(
    readings: DataFrame, forest: RandomForestRegressionModel
) -> DataFrame:
    """Add the forest's ``prediction`` to a batch or streaming DataFrame of complete readings."""
    if predict := get_batch_predictor(forest):
        features = (F.col(name).cast("double") for name in FEATURES)
        return readings.withColumn(forest.getPredictionCol(), predict(*features))
    return forest.transform(assemble_features(readings)).drop("features")


def feature_importance(
    train: DataFrame, forest: RandomForestRegressionModel | None
) -> DataFrame:
    """Rank features by share of variance reduction and report their correlation with power."""
    importances = (
        forest.featureImportances.toArray().tolist()
        if forest
        else [0.0] * len(FEATURES)
    )
    correlations = train.agg(*(correlation(name, POWER) for name in FEATURES)).first()
    features = zip(FEATURES, correlations, importances, strict=True)
    ranked = sorted(features, key=lambda feature: (-feature[2], feature[0]))
    rows = [(*feature, rank) for rank, feature in enumerate(ranked, start=1)]
    return create_small_dataframe(train.sparkSession, _IMPORTANCE_SCHEMA, rows)
