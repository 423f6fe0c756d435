"""Train a random forest regressor on historical data that does not fit in memory.

The algorithm follows Spark ML: quantile binning, a Poisson bootstrap per tree, a random third of
the features per node, and splits that maximize variance reduction. However, each reading is stored
as three numbers and nothing is cached. Each level scans all readings, builds histograms by node
and bin, and shuffles them by tree. Only the best splits and leaf statistics reach the driver.
"""

import math
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.defaults import FOREST_BINS
from meterworks.schema import FEATURES, MODEL_COLUMNS, POWER
from meterworks.sources.scratch import new_intermediate_path
from meterworks.sources.tables import get_overwrite_writer, create_small_dataframe

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in Spark ML, bin edges are computed from a sample. The trees are trained on the full dataset.
_BINNING_SAMPLE_ROWS = 100_000
_ROWS_PER_FILE = 250_000
_ROWS_PER_TASK = 8_000_000
# Pack many readings into each row, since per-row overhead dominates the transfer to Python.
_ROWS_PER_PACK = 100
_ROWS_PER_CHUNK = 20_000
# Number of top levels with few enough nodes that a bitmap per node is cheaper than a lookup.
_NARROW_LEVELS = 7

_BIN_BITS = (FOREST_BINS - 1).bit_length()
_BIN_MASK = 2**_BIN_BITS - 1
_FEATURE_SUBSET_SIZE = math.ceil(len(FEATURES) / 3)
# Relative tolerance below which a difference between two means is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-9

_READING_DTYPE = np.dtype([("lot", "<u8"), ("bins", "<i8"), ("label", "<f8")])
_PACKS_SCHEMA = "pack binary"
_SUMS_SCHEMA = "tree long, sums binary"
_NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


class BinnedReadings(NamedTuple):
    """Packed readings, each with a sampling hash (``lot``), ten bit-packed bins and a label."""

    rows: DataFrame
    edges: list[np.ndarray]
    seed: int


class _LevelSplits(NamedTuple):
    """The split feature (-1 if none) and the left child's last bin, for each tree and node."""

    features: np.ndarray
    cuts: np.ndarray


class _BootstrapSample(NamedTuple):
    """The readings in a tree's bootstrap sample, with their current node assignments."""

    nodes: np.ndarray
    bins: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


def bin_readings(train: DataFrame, rows: int, seed: int) -> BinnedReadings:
    """Bin complete readings and write them to intermediate storage for ``grow_nodes``.

    ``rows`` is the row count of ``train``. A sampling hash depends only on the reading and seed.
    """
    spark = train.sparkSession
    row_hash = F.xxhash64(F.lit(seed), "reading_id", *MODEL_COLUMNS)
    numeric_df = train.select(
        row_hash.alias("lot"), *(F.col(c).cast("double") for c in MODEL_COLUMNS)
    )
    sample = numeric_df.filter(
        F.col("lot") % math.ceil(rows / _BINNING_SAMPLE_ROWS) == 0
    ).toArrow()
    bin_edges = [_compute_bin_edges(sample[name].to_numpy()) for name in FEATURES]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_bins = (
                edges.searchsorted(batch[name].to_numpy())
                for name, edges in zip(FEATURES, bin_edges)
            )
            binned = np.empty(len(batch), _READING_DTYPE)
            binned["bins"] = sum(
                bin_ids << _BIN_BITS * i for i, bin_ids in enumerate(feature_bins)
            )
            binned["lot"], binned["label"] = (
                batch["lot"].to_numpy(),
                batch[POWER].to_numpy(),
            )
            packs = [pack.tobytes() for pack in _pieces(binned, _ROWS_PER_PACK)]
            yield pa.record_batch({"pack": pa.array(packs, pa.binary())})

    path = new_intermediate_path(spark)
    num_cores = spark.sparkContext.defaultParallelism
    writer = get_overwrite_writer(numeric_df.mapInArrow(pack_batches, _PACKS_SCHEMA))
    writer.option("maxRecordsPerFile", _ROWS_PER_FILE // _ROWS_PER_PACK).parquet(path)
    packed_df = spark.read.schema(_PACKS_SCHEMA).parquet(path)
    num_partitions = num_cores * math.ceil(rows / num_cores / _ROWS_PER_TASK)
    return BinnedReadings(packed_df.coalesce(num_partitions), bin_edges, seed)


def grow_nodes(readings: BinnedReadings, trees: int, depth: int) -> DataFrame:
    """Train a forest and return its nodes in Spark ML's saved model format."""
    levels, is_active = [], np.ones((trees, 1), bool)
    while len(levels) < depth and is_active.any():
        levels.append(_grow_level(readings, levels, is_active))
        is_active = (levels[-1].features >= 0).repeat(2, axis=1)

    def update_leaf_stats(sums: np.ndarray, _: int, sample: _BootstrapSample) -> None:
        weighted_labels = sample.weights * sample.labels
        for acc, values in zip(
            sums,
            (sample.weights, weighted_labels, weighted_labels * sample.labels, None),
        ):
            acc += np.bincount(sample.nodes, values, len(acc))

    leaf_stats = _aggregate_per_tree(
        readings,
        levels,
        (trees, 4, 2 ** len(levels)),
        update_leaf_stats,
        lambda sums: sums,
    )
    nodes = (
        (tree, node)
        for tree, sums in enumerate(leaf_stats.reshape(trees, 4, -1))
        for node in _build_subtree(tree, levels, readings.edges, sums)
    )
    return create_small_dataframe(readings.rows.sparkSession, _NODES_SCHEMA, nodes)


def _compute_bin_edges(sample: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values: all of them if bins suffice, else at quantiles."""
    values, counts = np.unique(sample, return_counts=True)
    edge_indices = np.arange(FOREST_BINS - 1)
    if len(values) > FOREST_BINS:
        quantiles = counts.cumsum().searchsorted(
            (edge_indices + 1) * len(sample) / FOREST_BINS
        )
        # Shift duplicate edges caused by a frequent value, so that no bin is wasted.
        edge_indices += np.maximum.accumulate(quantiles - edge_indices).clip(
            max=len(values) - FOREST_BINS
        )
    edge_indices = edge_indices[edge_indices < len(values) - 1]
    return values[edge_indices] / 2 + values[edge_indices + 1] / 2


def _grow_level(
    readings: BinnedReadings, levels: list[_LevelSplits], is_active: np.ndarray
) -> _LevelSplits:
    """Find the best split for each active node within its random feature subset."""
    (trees, num_nodes), rng = is_active.shape, _make_rng(readings.seed, len(levels) + 1)
    feature_subsets = rng.random((trees, len(FEATURES), num_nodes)).argsort(axis=1)[
        :, :_FEATURE_SUBSET_SIZE
    ]
    shifts = (_BIN_BITS * feature_subsets).astype(np.int8)

    def update_histograms(
        sums: np.ndarray, tree: int, sample: _BootstrapSample
    ) -> None:
        # Encode weight and weighted label as a complex number to accumulate both in one operation.
        pairs = np.empty(len(sample.nodes), complex)
        node_offsets = sample.nodes * FOREST_BINS
        pairs.real = sample.weights
        np.multiply(sample.weights, sample.labels, out=pairs.imag)
        for histogram, shift in zip(
            sums.view(complex).reshape(_FEATURE_SUBSET_SIZE, -1),
            shifts[tree].astype(int),
        ):
            indices = _at(shift, sample.nodes)
            np.right_shift(sample.bins, indices, out=indices)
            indices &= _BIN_MASK
            indices += node_offsets
            np.add.at(histogram, indices, pairs)

    shape = (trees, _FEATURE_SUBSET_SIZE, num_nodes, FOREST_BINS, 2)
    best_splits = _aggregate_per_tree(
        readings, levels, shape, update_histograms, _find_best_splits
    ).astype(int)
    subset_indices, cuts = np.divmod(best_splits, FOREST_BINS - 1)
    features = np.take_along_axis(feature_subsets, subset_indices[:, None], axis=1)[
        :, 0
    ]
    return _LevelSplits(np.where(is_active & (best_splits >= 0), features, -1), cuts)


def _find_best_splits(sums: np.ndarray) -> np.ndarray:
    """Return each node's flat (feature, cut) index with the best variance reduction, -1 if none."""
    sums = np.moveaxis(sums, -1, 0)
    left = sums.cumsum(axis=-1)[..., :-1]
    right = sums[..., ::-1].cumsum(axis=-1)[..., -2::-1]
    left_means, right_means = (
        totals / weights.clip(min=1) for weights, totals in (left, right)
    )
    mean_diffs = np.where(
        np.isclose(left_means, right_means, rtol=_ROUNDING_TOLERANCE, atol=0),
        0,
        right_means - left_means,
    )
    gains = np.hstack(left[0] * right[0] * mean_diffs**2)
    return np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), -1)


def _aggregate_per_tree(
    readings: BinnedReadings,
    levels: list[_LevelSplits],
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, int, _BootstrapSample], None],
    finalize: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Route each tree's bootstrap sample through ``levels`` and aggregate its statistics.

    ``accumulate`` updates a partition's sums, and ``finalize`` processes each tree's merged sums.
    """
    trees = shape[0]
    hash_multipliers = _make_rng(readings.seed, 0).integers(
        2**64, size=trees, dtype=np.uint64
    ) | np.uint64(1)
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(12)]
    )
    narrow_levels = levels[:_NARROW_LEVELS]
    wide_levels = levels[_NARROW_LEVELS:]
    # No reading exceeds the last bin, so nodes without a split send all readings left.
    narrow_splits = [
        np.where(
            level.features >= 0,
            level.features * FOREST_BINS + level.cuts,
            FOREST_BINS - 1,
        )
        for level in narrow_levels
    ]
    shifts = [_BIN_BITS * level.features.clip(min=0) for level in wide_levels]
    wide_splits = [
        ((level.features >= 0) * _BIN_MASK << shift, level.cuts << shift)
        for level, shift in zip(wide_levels, shifts, strict=True)
    ]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        weight_lookup = poisson_cdf.searchsorted(np.arange(2**16) / 2**16).astype("u1")
        min_in_bag_hash = np.uint64(int(weight_lookup.searchsorted(1)) << 48)
        for row_hashes, all_bins, labels in _unpack_batches(batches):
            split_bitmaps = _build_split_bitmaps(all_bins)
            for tree, multiplier in enumerate(hash_multipliers):
                tree_hashes = row_hashes * multiplier
                in_bag = np.flatnonzero(tree_hashes >= min_in_bag_hash)
                weights = _at(
                    weight_lookup, (_at(tree_hashes, in_bag) >> np.uint64(48)).view(int)
                )
                all_nodes = _route_to_nodes(
                    split_bitmaps,
                    [level[tree] for level in narrow_splits],
                    len(row_hashes),
                )
                bins = _at(all_bins, in_bag)
                nodes = _at(all_nodes, in_bag).astype(int)
                for masks, thresholds in wide_splits:
                    goes_right = bins & _at(masks[tree], nodes) > _at(
                        thresholds[tree], nodes
                    )
                    nodes += nodes
                    nodes += goes_right
                accumulate(
                    sums[tree],
                    tree,
                    _BootstrapSample(
                        nodes, bins, _at(labels, in_bag), weights.astype(float)
                    ),
                )
        return (
            _to_record_batch(tree, tree_sums) for tree, tree_sums in enumerate(sums)
        )

    def merge_and_finalize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for tree, sums in zip(
                batch["tree"].to_pylist(), batch["sums"], strict=True
            ):
                totals[tree] = totals.get(tree, 0) + np.frombuffer(sums.as_buffer())
        return (
            _to_record_batch(tree, finalize(sums.reshape(shape[1:])))
            for tree, sums in totals.items()
        )

    num_partitions = min(
        trees, readings.rows.sparkSession.sparkContext.defaultParallelism
    )
    by_tree = readings.rows.mapInArrow(compute_partial_sums, _SUMS_SCHEMA).repartition(
        num_partitions, "tree"
    )
    results = dict(by_tree.mapInArrow(merge_and_finalize, _SUMS_SCHEMA).collect())
    return np.stack([np.frombuffer(results[tree]) for tree in range(trees)])


def _build_split_bitmaps(bins: np.ndarray) -> np.ndarray:
    """Build a bitmap of the readings that go right for each (feature, cut), shared by all trees."""
    cuts = np.arange(FOREST_BINS, dtype="u1")[:, None]
    feature_bins = (bins >> _BIN_BITS * i & _BIN_MASK for i in range(len(FEATURES)))
    return np.vstack(
        [np.packbits(bin_ids.astype("u1") > cuts, axis=1) for bin_ids in feature_bins]
    )


def _route_to_nodes(
    split_bitmaps: np.ndarray, splits: list[np.ndarray], count: int
) -> np.ndarray:
    """Assign each of ``count`` readings to a node. Splits are row indices of ``split_bitmaps``."""
    nodes = np.zeros(count, "u1")
    node_bitmaps = np.full_like(split_bitmaps[:1], 255)
    for level in splits:
        child_bitmaps = np.empty((2 * len(level), split_bitmaps.shape[1]), "u1")
        right = np.bitwise_and(
            node_bitmaps, split_bitmaps.take(level, axis=0), out=child_bitmaps[1::2]
        )
        np.bitwise_xor(node_bitmaps, right, out=child_bitmaps[::2])
        nodes += nodes
        nodes += np.unpackbits(np.bitwise_or.reduce(right), count=count)
        node_bitmaps = child_bitmaps
    return nodes


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield sampling hashes, bins and labels in chunks small enough to fit in the CPU cache."""
    for batch in batches:
        binned = np.frombuffer(b"".join(batch["pack"].to_pylist()), _READING_DTYPE)
        for chunk in _pieces(binned, _ROWS_PER_CHUNK):
            yield [chunk[name].copy() for name in _READING_DTYPE.names]


def _pieces(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _at(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` faster than plain indexing. Indices must be in bounds."""
    return values.take(indices, mode="wrap")


def _to_record_batch(tree: int, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"tree": [tree], "sums": [sums.astype(float).tobytes()]})


def _make_rng(seed: int, step: int) -> np.random.Generator:
    return np.random.default_rng([seed % 2**64, step])


def _build_subtree(
    tree: int,
    levels: list[_LevelSplits],
    bin_edges: list[np.ndarray],
    leaf_stats: np.ndarray,
    position: int = 0,
    number: int = 0,
) -> list[tuple]:
    """Build the subtree at ``position`` in the first level, with preorder IDs from ``number``."""
    weight, label_sum, sum_squares, raw_count = leaf_stats.sum(axis=1).tolist()
    mean = label_sum / max(weight, 1)
    variance = max(sum_squares / max(weight, 1) - mean * mean, 0.0)
    node_fields = (
        number,
        mean,
        variance,
        [weight, label_sum, sum_squares],
        int(raw_count),
    )
    if not levels or (feature := int(levels[0].features[tree, position])) < 0:
        return [(*node_fields, -1.0, -1, -1, (-1, [], -1))]

    mid = leaf_stats.shape[1] // 2
    left = _build_subtree(
        tree, levels[1:], bin_edges, leaf_stats[:, :mid], 2 * position, number + 1
    )
    right_id = number + 1 + len(left)
    right = _build_subtree(
        tree, levels[1:], bin_edges, leaf_stats[:, mid:], 2 * position + 1, right_id
    )
    left_fraction = leaf_stats[0, :mid].sum() / weight
    mean_diff = right[0][1] - left[0][1]
    split = (feature, [bin_edges[feature][levels[0].cuts[tree, position]]], -1)
    return [
        (
            *node_fields,
            left_fraction * (1 - left_fraction) * mean_diff * mean_diff,
            number + 1,
            right_id,
            split,
        ),
        *left,
        *right,
    ]
