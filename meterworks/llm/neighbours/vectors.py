"""Helpers for converting vectors to graph nodes and to per-task NumPy matrices."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# Work is partitioned into blocks; this is the memory budget for the nodes of one block.
BLOCK_BYTES = 160 * 2**20


def as_nodes(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and ``node`` for each valid row. Equal vectors share a node.

    A row is invalid if its id or ``embedding`` is null, or if the vector is empty, all zeros, or
    has a null or non-finite component.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = vectors.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    node = F.xxhash64("embedding").alias("node")
    vector = F.col("embedding").alias("vector")
    return valid_df.select(F.col("vec_id").cast("long"), vector, node)


def estimate_node_bytes(dimensions: int, degree: int) -> int:
    """Estimate task memory per node: its vector, plus per-edge scores, neighbours and candidates."""
    return 4 * dimensions + 80 * degree


def count_blocks(df: DataFrame, required_bytes: int, block_bytes: int) -> int:
    """Return the number of blocks for ``required_bytes``, as a multiple of the core count."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return num_cores * (required_bytes // (block_bytes * num_cores) + 1)


def block_id(node: Column, num_blocks: int) -> Column:
    """Return a node's block id. Node ids are hashes, so blocks are roughly equal in size."""
    return F.pmod(node, F.lit(num_blocks)).cast("int")


def group_by_block(df: DataFrame, num_blocks: int) -> GroupedData:
    """Group rows by ``block``, with one partition per block."""
    return df.repartitionById(num_blocks, "block").groupBy("block")


def as_matrix(lists: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Convert a list array to a matrix of at least ``min_width`` columns, right-padded with zeros."""
    values = pc.list_flatten(lists).to_numpy()
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def find_node_indices(nodes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each target's index in ``nodes``, or -1 if absent. ``nodes`` must be unique."""
    return pd.Index(nodes).get_indexer(targets.ravel()).reshape(targets.shape)
