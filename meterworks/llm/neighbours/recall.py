"""Measure search recall against brute force and tune the beam width to reach a target recall."""

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.neighbours.descent import VectorIndex
from meterworks.llm.neighbours.search import (
    BEAM_WIDTH,
    NUM_NEIGHBOURS,
    top_k_nodes,
    top_k_rows,
    limit_node_members,
    nearest_neighbours,
)
from meterworks.llm.neighbours.vectors import as_matrix, as_nodes
from meterworks.llm.steps import stored

SAMPLE_QUERIES = 100
# Leaves enough margin that sampling error does not mask a true recall below 0.9.
TARGET_RECALL = 0.95


def search_to_recall(
    queries: DataFrame,
    vectors: DataFrame,
    index: VectorIndex,
    k: int = NUM_NEIGHBOURS,
    beam_width: int = BEAM_WIDTH,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """``nearest_neighbours`` in the index of ``vectors``, with a sampled recall of ``target``.

    A beam finds less the larger the table is, so it is doubled for as long as the result falls
    short. Only a beam with room for every node is not widened further, and that gives a warning.
    """
    while True:
        results = nearest_neighbours(queries, index, k, beam_width)
        recall = measure_recall(results, queries, vectors, k)
        if recall is None or recall >= target_recall:
            return results
        if beam_width >= index.graph.count():
            warnings.warn(f"recall is {recall:.3f} with the widest beam", stacklevel=2)
            return results
        beam_width = 2 * max(beam_width, k + 1)


def measure_recall(
    results: DataFrame,
    queries: DataFrame,
    vectors: DataFrame,
    k: int = NUM_NEIGHBOURS,
    sample_size: int = SAMPLE_QUERIES,
) -> float | None:
    """Return the recall@k of ``results``, or None if there are no true neighbours.

    Samples up to ``sample_size`` queries by hash and compares them with all vectors in one pass.
    """
    sampled_queries = (
        as_nodes(queries)
        .orderBy(F.xxhash64("vec_id"), "node")
        .limit(sample_size)
        .toArrow()
    )
    if not sampled_queries.num_rows:
        return None
    comparison = _find_exact_neighbours(vectors, sampled_queries, k).join(
        results, ["query_id", "vec_id"], "left"
    )
    return comparison.agg(F.avg(F.col("rank").isNotNull().cast("int"))).first()[0]


@stored
def _find_exact_neighbours(vectors: DataFrame, drawn: pa.Table, k: int) -> DataFrame:
    """Find the top ``k`` ``vec_id`` values per ``query_id`` in a small sample by brute force."""
    query_vectors = as_matrix(drawn["vector"]).astype(np.float64)
    query_ids = drawn["vec_id"].to_numpy()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each batch's top ``k + 1`` rows per query (allowing for a self-match) plus ties."""
        for batch in batches:
            batch_vectors = as_matrix(batch["vector"])
            scores = (
                query_vectors[:, : batch_vectors.shape[1]]
                @ batch_vectors[:, : query_vectors.shape[1]].T
            )
            query_idx, row_idx = np.nonzero(
                scores >= np.sort(scores)[:, [-min(k + 1, len(batch_vectors))]]
            )
            columns = [
                query_ids[query_idx],
                batch["node"].take(row_idx),
                scores[query_idx, row_idx],
            ]
            yield pa.record_batch(columns, ["query_id", "node", "score"])

    # Score identical vectors once, or floating-point rounding would decide which are ground truth.
    valid_vectors = as_nodes(vectors)
    candidates = valid_vectors.select("node", "vector").dropDuplicates(["node"])
    scored = candidates.mapInArrow(
        score_batches, "query_id long, node long, score double"
    )
    max_scores = scored.groupBy("query_id", "node").agg(F.max("score").alias("score"))
    members = limit_node_members(valid_vectors.select("node", "vec_id"), k)
    pairs = top_k_nodes(max_scores, "query_id", k + 1).join(members, "node")
    ground_truth = top_k_rows(
        pairs.filter(F.col("vec_id") != F.col("query_id")), "query_id", k
    )
    return ground_truth.select("query_id", "vec_id")
