"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each edge points from a ``node`` to a smaller ``root``. The number of passes grows with the
logarithm of the component size, and no pass increases the edge count.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.steps import iterate
from meterworks.operators.joins import join_lookup
from meterworks.sources.scratch import materialize

EDGE_SCHEMA = "node long, root long"

_MAX_EDGES_IN_MEMORY = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return an edge from each non-root node to its root, the smallest node in its component."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            np.stack([batch["node"], batch["root"]]) for batch in batches
        )

    return iterate(
        links.distinct().mapInArrow(contract_partition, EDGE_SCHEMA).distinct(),
        _run_contraction_pass,
    )


def contract_edges(edge_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract a stream of 2 x N edge arrays into stars, working in chunks to bound memory use."""
    buffer, num_buffered = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        num_buffered += edges.shape[1]
        if num_buffered >= _MAX_EDGES_IN_MEMORY:
            yield _build_star_edges(np.hstack(buffer))
            buffer, num_buffered = [], 0
    if num_buffered:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, inverse = np.unique(edges, return_inverse=True)
    edges = inverse.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _run_contraction_pass(links: DataFrame, _: int) -> DataFrame | None:
    """Return the edges after one large-star/small-star pass, or None if they already form stars.

    Each node's minimum neighbour is pre-aggregated before the shuffle and added back with a salted
    join, so the centre of a very large star does not become a hot key.
    """
    node = F.col("node")
    neighbour = F.col("other")
    min_neighbour = F.col("lowest")
    symmetric_edges = links.union(links.select("root", "node")).toDF("node", "other")
    degree = F.count("*").alias("degree")
    node_stats = materialize(
        symmetric_edges.groupBy(node).agg(F.min(neighbour).alias("lowest"), degree)
    )
    if node_stats.filter((min_neighbour < node) & (F.col("degree") > 1)).isEmpty():
        return None

    larger_neighbours = join_lookup(
        symmetric_edges.filter(neighbour > node), node_stats, ["node"]
    )
    large_stars = materialize(
        larger_neighbours.select(neighbour, F.least(node, min_neighbour)).toDF(
            "node", "other"
        )
    )
    centres = materialize(
        large_stars.groupBy(node).agg(F.min(neighbour).alias("lowest"))
    )
    small_stars = (
        join_lookup(large_stars, centres, ["node"])
        .filter(neighbour != min_neighbour)
        .select(neighbour, min_neighbour)
    )
    return centres.union(small_stars).toDF("node", "root").distinct()
