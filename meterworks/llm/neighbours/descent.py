"""Nearest neighbour graph construction using NN-descent (Dong, Charikar and Li, 2011).

Nodes start with random neighbours. Each pass runs a local join that compares a node's forward and
reverse neighbours pairwise, and every node keeps its highest-scoring candidates.

Nodes are partitioned into shards of bounded size, and edges never cross shards. Each vector is
therefore shuffled once, whereas a global graph would need one copy per edge in every pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.batches import to_list_array
from meterworks.llm.neighbours.vectors import (
    BLOCK_BYTES,
    as_matrix,
    as_nodes,
    block_id,
    group_by_block,
    count_blocks,
    estimate_node_bytes,
)
from meterworks.llm.steps import stored

DEGREE = 32
# Convergence threshold: stop once a pass replaces no more than this fraction of the links.
TOLERANCE = 0.01

_LONG_RANGE_LINKS = 4
_LOCAL_JOIN_BATCH_SIZE = 32


@dataclass(frozen=True)
class VectorIndex:
    """A sharded neighbour graph and the mapping from its nodes to input rows.

    Each link is an index into the nodes of the same shard, sorted in ascending order.
    """

    graph: DataFrame  # node, vector, links
    members: DataFrame  # node, vec_id
    dimensions: int
    degree: int
    shards: int = 1


class _Links(NamedTuple):
    takers: np.ndarray
    others: np.ndarray
    scores: np.ndarray
    fresh: np.ndarray

    def at(self, indexer: np.ndarray) -> "_Links":
        return _Links(*(column[indexer] for column in self))


def build_index(
    vectors: DataFrame,
    degree: int = DEGREE,
    tolerance: float = TOLERANCE,
    block_bytes: int = BLOCK_BYTES,
) -> VectorIndex:
    """Index all valid (``vec_id``, ``embedding``) rows. Shorter vectors are zero-padded."""
    rows = as_nodes(vectors)
    num_nodes, max_length = rows.agg(
        F.count_distinct("node"), F.max(F.size("vector"))
    ).first()
    dimensions = max_length or 1
    shards = count_blocks(
        rows, num_nodes * estimate_node_bytes(dimensions, degree), block_bytes
    )
    graph = _build_graph(rows, shards, degree, tolerance)
    return VectorIndex(graph, rows.select("node", "vec_id"), dimensions, degree, shards)


@stored
def _build_graph(
    rows: DataFrame, shards: int, degree: int, tolerance: float
) -> DataFrame:
    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.select(["node", "vector"]).sort_by("node")
        return shard.append_column(
            "links", _run_nn_descent(as_matrix(shard["vector"]), degree, tolerance)
        )

    nodes = rows.select("node", "vector").dropDuplicates(["node"])
    schema = nodes.withColumn("links", F.lit(None).cast("array<int>")).schema
    nodes_by_shard = group_by_block(
        nodes.withColumn("block", block_id(F.col("node"), shards)), shards
    )
    return nodes_by_shard.applyInArrow(build_shard_graph, schema)


def _run_nn_descent(vectors: np.ndarray, degree: int, tolerance: float) -> pa.ListArray:
    """Run NN-descent on a shard and return each vector's adjacency list as shard-local indices."""
    size = len(vectors)
    nodes = np.arange(size)
    # Offset 1 connects all nodes in a ring, so every node is reachable from any other.
    offsets = np.append(1, np.random.default_rng(0).permutation(nodes[2:]))[
        : min(degree, size - 1)
    ]
    initial_targets = (nodes[:, None] + offsets) % size
    initial_scores = np.full(initial_targets.size, -np.inf)
    links = _Links(
        nodes.repeat(len(offsets)),
        initial_targets.ravel(),
        initial_scores,
        np.ones(initial_targets.size, bool),
    )
    while links.fresh.sum() > tolerance * len(links.fresh):
        links = _refine_links(links, vectors, degree)

    # Keep a few random long-range links so that a search can escape a tight cluster.
    (neighbours,) = _to_padded_matrices(links.takers, size, degree, links.others)
    adjacency = np.sort(
        np.hstack(
            [
                neighbours,
                _build_neighbourhoods(links, size, degree)[0],
                initial_targets[:, :_LONG_RANGE_LINKS],
            ]
        )
    )
    keep_mask = (np.diff(adjacency, prepend=-1) > 0) & (adjacency != nodes[:, None])
    return to_list_array(adjacency[keep_mask].astype(np.int32), keep_mask.sum(axis=1))


def _refine_links(links: _Links, vectors: np.ndarray, degree: int) -> _Links:
    """Run one NN-descent pass, merging candidates when they outnumber the links to bound memory."""
    size = len(vectors)
    neighbourhoods, is_new = _build_neighbourhoods(links, size, degree)
    links = links._replace(fresh=np.zeros_like(links.fresh)).at(links.scores > -np.inf)
    thresholds = _get_score_thresholds(links, size, degree)
    candidates = []
    num_pending = 0
    for batch in _iter_node_batches(np.flatnonzero(is_new.any(axis=1))):
        candidates.append(
            _local_join(neighbourhoods[batch], is_new[batch], vectors, thresholds)
        )
        num_pending += len(candidates[-1].takers)
        if num_pending > size * degree:
            links = _merge_candidates(links, candidates, size, degree)
            thresholds = _get_score_thresholds(links, size, degree)
            candidates = []
            num_pending = 0
    return _merge_candidates(links, candidates, size, degree)


def _iter_node_batches(nodes: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(nodes), _LOCAL_JOIN_BATCH_SIZE):
        yield nodes[start : start + _LOCAL_JOIN_BATCH_SIZE]


def _build_neighbourhoods(
    links: _Links, size: int, degree: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's neighbourhood, including the node itself, and a mask of the new links.

    Only each node's top ``degree`` incoming links are used, in both directions. A node therefore
    has at most ``2 * degree`` neighbours and appears in at most that many other neighbourhoods.
    """
    top_indices = _top_k_indices(links.others, links.scores, degree)
    incoming = links.at(top_indices)
    outgoing = links.at(np.sort(top_indices))
    matrices = (
        _to_padded_matrices(
            incoming.others, size, degree, incoming.takers, incoming.fresh
        ),
        _to_padded_matrices(
            outgoing.takers, size, degree, outgoing.others, outgoing.fresh
        ),
        _to_padded_matrices(
            np.arange(size), size, 1, np.arange(size), np.zeros(size, bool)
        ),
    )
    neighbourhoods, new_flags = map(np.hstack, zip(*matrices, strict=True))
    return neighbourhoods, new_flags > 0


def _get_score_thresholds(links: _Links, size: int, degree: int) -> np.ndarray:
    """Return the score a candidate must exceed for each node.

    This is the node's lowest link score, or -inf if it has fewer than ``degree`` links.
    """
    thresholds = np.full(size, -np.inf)
    worst_links = links.at(_ranks(links.takers) == degree - 1)
    thresholds[worst_links.takers] = worst_links.scores
    return thresholds


def _local_join(
    neighbourhoods: np.ndarray,
    is_new: np.ndarray,
    vectors: np.ndarray,
    thresholds: np.ndarray,
) -> _Links:
    """Return candidate links for the pairs in each neighbourhood that exceed the score threshold.

    Pairs in which neither link is new have already been compared and are excluded.
    """
    neighbour_vectors = vectors[neighbourhoods].astype(np.float64)
    scores = neighbour_vectors @ neighbour_vectors.transpose(0, 2, 1)
    source = neighbourhoods[:, :, None]
    target = neighbourhoods[:, None, :]
    is_candidate = (scores > thresholds[source]) & (
        is_new[:, :, None] | is_new[:, None, :]
    )
    is_candidate &= (source != target) & (source >= 0) & (target >= 0)
    group, row, column = np.unravel_index(
        np.flatnonzero(is_candidate), is_candidate.shape
    )
    return _Links(
        neighbourhoods[group, row],
        neighbourhoods[group, column],
        scores[is_candidate],
        np.ones(len(group), bool),
    )


def _merge_candidates(
    links: _Links, candidates: list[_Links], size: int, degree: int
) -> _Links:
    """Merge in candidates that are not already linked and keep each node's top ``degree`` links."""
    merged = _Links(*map(np.concatenate, zip(links, *candidates, strict=True)))
    merged = merged.at(~pd.Index(merged.takers * size + merged.others).duplicated())
    return merged.at(_top_k_indices(merged.takers, merged.scores, degree))


def _top_k_indices(nodes: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each node's top ``k`` scores, ordered by node and descending score."""
    order = np.argsort(-scores)
    # A stable sort by node, several times faster than ``argsort``.
    order = order[
        np.sort(nodes[order] * len(order) + np.arange(len(order))) % len(order)
    ]
    return order[_ranks(nodes[order]) < k]


def _ranks(nodes: np.ndarray) -> np.ndarray:
    """Return each entry's 0-based rank among entries of the same node. ``nodes`` must be sorted."""
    counts = np.bincount(nodes)
    return np.arange(len(nodes)) - (counts.cumsum() - counts).repeat(counts)


def _to_padded_matrices(
    nodes: np.ndarray, size: int, width: int, *columns: np.ndarray
) -> np.ndarray:
    """Convert each column to a matrix with one row per node, padded with -1.

    ``nodes`` must be sorted, and the columns must be aligned with it.
    """
    matrices = np.full((len(columns), size, width), -1, np.int32)
    matrices[:, nodes, _ranks(nodes)] = columns
    return matrices
