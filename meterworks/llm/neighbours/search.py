"""Batched greedy beam search over a nearest-neighbour graph.

Within each shard, a query keeps a beam of the highest-scoring nodes visited so far. Each iteration
expands the nodes that just entered the beam, until every node in the beam has been expanded.

Queries are replicated to every shard, and only each shard's top nodes are returned for global
ranking. Queries run in batches no larger than a shard, so the replicated queries never take more
space than a full index.
"""

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.llm.neighbours.descent import VectorIndex
from meterworks.llm.neighbours.vectors import (
    BLOCK_BYTES,
    as_matrix,
    as_nodes,
    block_id,
    group_by_block,
    estimate_node_bytes,
    find_node_indices,
)
from meterworks.llm.steps import stored
from meterworks.operators.joins import join_lookup
from meterworks.sources.scratch import materialize

NUM_NEIGHBOURS = 20
BEAM_WIDTH = 224

_RESULT_SCHEMA = pa.schema(
    {"query": pa.int64(), "node": pa.int64(), "score": pa.float64()}
)


@stored
def nearest_neighbours(
    queries: DataFrame,
    index: VectorIndex,
    k: int = NUM_NEIGHBOURS,
    beam: int = BEAM_WIDTH,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each valid query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the
    double-precision inner product of the original vectors, with ties broken by the smaller id.
    Rows with the query's own id are excluded; if the index has at most ``k`` other rows, all are
    returned. Rows are deduplicated by id, keeping the highest score. A wider ``beam`` improves
    recall.
    """
    query_nodes = as_nodes(queries).withColumnsRenamed(
        {"node": "query", "vec_id": "query_id"}
    )
    deduped = materialize(
        query_nodes.select("query", "vector").dropDuplicates(["query"])
    )
    num_batches = (
        deduped.count()
        * estimate_node_bytes(index.dimensions, index.degree)
        // block_bytes
        + 1
    )
    batches = (
        deduped.where(block_id(F.col("query"), num_batches) == i)
        for i in range(num_batches)
    )
    batch_results = (
        _search(batch, index, k + 1, max(beam, k + 1)) for batch in batches
    )
    candidates = reduce(DataFrame.union, batch_results)

    members = materialize(limit_node_members(index.members, k))
    top_rows = materialize(
        top_k_rows(join_lookup(candidates, members, ["node"]), "query", k + 1)
    )
    matches = join_lookup(
        query_nodes.drop("vector").distinct(), top_rows.drop("rank"), ["query"]
    )
    neighbours = matches.where(F.col("vec_id") != F.col("query_id"))
    return top_k_rows(neighbours, "query_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )


def top_k_rows(scored_df: DataFrame, query_col: str, count: int) -> DataFrame:
    """Return the top ``count`` distinct ``vec_id`` values per query by ``score``, with ``rank``."""
    deduped = scored_df.groupBy(query_col, "vec_id").agg(F.max("score").alias("score"))
    return _top_k_per_key(deduped, query_col, [F.desc("score"), F.col("vec_id")], count)


def top_k_nodes(scored_df: DataFrame, query_col: str, count: int) -> DataFrame:
    """Return the top ``count`` rows per query by ``score``, including ties at the cutoff."""
    rank = F.rank().over(Window.partitionBy(query_col).orderBy(F.desc("score")))
    return scored_df.withColumn("rank", rank).where(F.col("rank") <= count).drop("rank")


def limit_node_members(members: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ``vec_id`` values per ``node``, as one may be a self-match."""
    return _top_k_per_key(members.distinct(), "node", [F.col("vec_id")], k + 1).drop(
        "rank"
    )


@stored
def _search(queries: DataFrame, index: VectorIndex, count: int, beam: int) -> DataFrame:
    """Return the top ``count`` nodes per ``query`` across all shards, with their ``score``."""
    num_shards = index.shards
    dimensions = index.dimensions

    def search_cogroup(query_table: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_table, shard, dimensions, count, beam)

    replicated = queries.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    graph = index.graph.withColumn("block", block_id(F.col("node"), num_shards))
    cogrouped = group_by_block(replicated, num_shards).cogroup(
        group_by_block(graph, num_shards)
    )
    candidates = materialize(
        cogrouped.applyInArrow(search_cogroup, "query long, node long, score double")
    )
    return top_k_nodes(candidates, "query", count)


def _search_shard(
    queries: pa.Table, shard: pa.Table, dimensions: int, count: int, beam: int
) -> pa.Table:
    """Return each query's top nodes in one shard.

    The entry points are random nodes, plus the query's own node if it is in this shard.
    """
    if not (len(queries) and len(shard)):
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by("node")
    nodes = shard["node"].to_numpy()
    query_nodes = queries["query"].to_numpy()
    vectors = as_matrix(shard["vector"], dimensions)
    links = as_matrix(shard["links"])
    query_vectors = as_matrix(queries["vector"], dimensions)[:, :dimensions].astype(
        np.float64
    )
    entry_points = np.arange(min(count, len(nodes)))

    def search_query(query: np.ndarray, self_idx: int) -> tuple[np.ndarray, np.ndarray]:
        indices, scores = _beam_search(
            query, np.union1d(entry_points, max(self_idx, 0)), vectors, links, beam
        )
        below_cutoff = scores < scores[:count][-1]
        return nodes[indices[~below_cutoff]], scores[~below_cutoff]

    matches, scores = zip(
        *map(search_query, query_vectors, find_node_indices(nodes, query_nodes)),
        strict=True
    )
    columns = [
        query_nodes.repeat([*map(len, matches)]),
        np.concatenate(matches),
        np.concatenate(scores),
    ]
    return pa.table(columns, schema=_RESULT_SCHEMA)


def _beam_search(
    query: np.ndarray,
    frontier: np.ndarray,
    vectors: np.ndarray,
    links: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node indices and scores of the final beam, in descending score order."""
    indices = frontier[:0]
    scores = query[:0]
    unvisited = np.ones(len(vectors), bool)
    while len(frontier):
        unvisited[frontier] = False
        new_scores = np.einsum(
            "ij,j", vectors.take(frontier, axis=0).astype(np.float64), query
        )
        is_better = (
            new_scores > scores[-1]
            if len(indices) == beam
            else np.ones(len(new_scores), bool)
        )
        prev_size = len(indices)
        indices = np.append(indices, frontier[is_better])
        scores = np.append(scores, new_scores[is_better])
        top_positions = np.lexsort((indices, -scores))[:beam]
        indices = indices[top_positions]
        scores = scores[top_positions]
        neighbours = links[indices[top_positions >= prev_size]].ravel()
        frontier = pd.unique(neighbours[unvisited.take(neighbours)])
    return indices, scores


def _top_k_per_key(
    df: DataFrame, key: str, order_by: list[Column], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key, with their ``rank``.

    Spark also applies the limit before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= count)
