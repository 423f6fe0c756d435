"""Vectorized random forest inference on batches of readings.

Spark ML evaluates all trees for one row at a time, and the full forest overflows the CPU cache.
This module evaluates one tree at a time for a whole batch, producing the same predictions.
"""

import re
from collections.abc import Callable
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark ML's debug string lists nodes depth first and prints numbers at full precision.
_NODE_PATTERN = re.compile(r"(?:If \(feature (\d+) <=|Predict:) ([^\s)]+)")
_CATEGORICAL_SPLIT_MARKER = " in {"

_predictor_cache = WeakKeyDictionary()


def get_batch_predictor(
    forest: RandomForestRegressionModel,
) -> Callable[..., Column] | None:
    """Return a prediction UDF over the feature columns, or None if any split is categorical.

    The UDF is cached, so it is built and sent to the executors only once across micro-batches.
    """
    if forest not in _predictor_cache:
        _predictor_cache[forest] = _build_predictor(forest)
    return _predictor_cache[forest]


def _build_predictor(
    forest: RandomForestRegressionModel,
) -> Callable[..., Column] | None:
    tree_dumps = [(tree.depth, tree.toDebugString) for tree in forest.trees]
    if any(_CATEGORICAL_SPLIT_MARKER in text for _, text in tree_dumps):
        return None
    trees = [(depth, *_parse_node_arrays(text)) for depth, text in tree_dumps]

    @F.arrow_udf("double")
    def forest_prediction(*columns: pa.Array) -> pa.Array:
        values = np.column_stack(columns).astype(float)
        if np.isnan(values).any():
            raise ValueError("a forest cannot predict a reading that lacks a feature")
        row_offsets = np.arange(len(values)) * len(columns)
        total = np.zeros(len(values))
        for depth, features, node_values, children in trees:
            nodes = np.zeros(len(values), int)
            for _ in range(depth):
                goes_right = values.take(
                    row_offsets + features.take(nodes)
                ) > node_values.take(nodes)
                nodes = children.take(nodes + nodes + goes_right)
            total += node_values.take(nodes)
        return pa.array(total / len(trees))

    return forest_prediction


def _parse_node_arrays(debug_string: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parse a tree's debug string into arrays of feature indices, thresholds and child pairs.

    A leaf stores its prediction in place of a threshold and points to itself as both children.
    """
    features, node_values = zip(*_NODE_PATTERN.findall(debug_string), strict=True)
    children = [[node, node] for node in range(len(features))]
    parent_stack = []
    for node, feature in enumerate(features):
        if feature:
            children[node][0] = node + 1
            parent_stack.append(node)
        elif parent_stack:
            children[parent_stack.pop()][1] = node + 1
    feature_indices = [int(feature or 0) for feature in features]
    return np.array(feature_indices), np.array(node_values, float), np.array(children)
