"""Test ANN recall against brute force. A low graph degree and beam width keep small datasets hard."""

from functools import partial

import numpy as np
import pytest

from meterworks.llm.neighbours.descent import VectorIndex, build_index
from meterworks.llm.neighbours.recall import measure_recall, search_to_recall
from meterworks.llm.neighbours.search import BEAM_WIDTH, nearest_neighbours
from meterworks.llm.queries import embedding_neighbours
from meterworks.session import run_concurrently
from meterworks.sources.tables import create_small_dataframe
from tests.measuring import collect_stage_metrics

SIZE, QUERIES = 3000, 60


def shapes() -> dict[str, np.ndarray]:
    sample_normal = partial(np.random.default_rng(0).normal, size=(SIZE + QUERIES, 16))
    row_ids = np.arange(SIZE + QUERIES)
    datasets = {
        "uniform": sample_normal(),
        "clusters": sample_normal()[row_ids % 30] + 0.15 * sample_normal(),
        "a third near copies": np.where(
            row_ids[:, None] % 3, sample_normal(), 1 + 0.01 * sample_normal()
        ),
    }
    normalized = {
        name: v / np.linalg.norm(v, axis=1, keepdims=True)
        for name, v in datasets.items()
    }
    return normalized | {
        "unequal lengths": sample_normal() * np.exp(0.5 * sample_normal()[:, :1])
    }


def as_table(spark, vectors: np.ndarray, first_id: int):
    return create_small_dataframe(
        spark, "vec_id long, embedding array<double>", enumerate(vectors, first_id)
    )


def recall(spark, vectors: np.ndarray) -> float:
    """Compute recall@10 for held-out queries, using blocks too small to hold all vectors."""
    indexed = vectors[:SIZE]
    queries = vectors[SIZE:]
    block_options = {"block_bytes": 180_000}
    index = build_index(as_table(spark, indexed, 0), degree=16, **block_options)
    assert index.graph.count() == SIZE
    neighbours_df = nearest_neighbours(
        as_table(spark, queries, SIZE), index, k=10, beam=48, **block_options
    )
    ground_truth = np.argsort(-queries @ indexed.T)[:, :10]
    return (
        sum(
            row.vec_id in ground_truth[row.query_id - SIZE]
            for row in neighbours_df.collect()
        )
        / ground_truth.size
    )


@pytest.fixture(scope="module")
def recalls(spark) -> dict[str, float]:
    trials = (
        partial(recall, spark.newSession(), vectors) for vectors in shapes().values()
    )
    return dict(zip(shapes(), run_concurrently(spark, *trials), strict=True))


@pytest.mark.parametrize("shape", shapes())
def test_recall_is_at_least_90_percent(recalls, shape):
    assert recalls[shape] >= 0.9


def test_returns_all_other_vectors_when_k_exceeds_row_count(spark):
    vectors_df = as_table(spark, np.array([[1.0], [-2.0], [3.0]]), 0)
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id = 0"), build_index(vectors_df)
    )
    assert sorted(neighbours_df.collect()) == [(0, 1, 2, 3.0), (0, 2, 1, -2.0)]


def chain(spark, values: list[float]) -> VectorIndex:
    """Build a path-graph index of 1-D vectors with IDs from 0, each node linking to the next."""
    rows = [
        (node, [value], [node, min(node + 1, len(values) - 1)])
        for node, value in enumerate(values)
    ]
    graph_df = create_small_dataframe(
        spark, "node long, vector array<double>, links array<long>", rows
    )
    return VectorIndex(graph_df, graph_df.selectExpr("node", "node AS vec_id"), 1, 1)


def test_search_expands_lowest_scoring_node_in_beam(spark):
    index = chain(spark, [5.0, 4.0, 3.0, 2.0, 9.0])
    neighbours_df = nearest_neighbours(
        as_table(spark, np.ones((1, 1)), 9), index, k=1, beam=4
    )
    assert neighbours_df.collect() == [(9, 1, 4, 9.0)]


def test_nn_descent_runs_until_convergence(spark):
    vectors_df = as_table(spark, shapes()["uniform"][:1000], 0)

    def build_edges(**options: float) -> set[tuple[int, int]]:
        graph_df = build_index(vectors_df, degree=10, **options).graph
        return {(row.node, link) for row in graph_df.collect() for link in row.links}

    converged_edges = build_edges(tolerance=0)
    assert len(build_edges() & converged_edges) / len(converged_edges) >= 0.99


def test_query_widens_beam_until_target_recall_is_reached(spark, tmp_path, monkeypatch):
    def fake_search(queries, index, k, beam):
        rows = [(0, rank, rank) for rank in range(1, beam // BEAM_WIDTH + 1)]
        return create_small_dataframe(
            spark, "query_id long, rank int, vec_id long", rows
        )

    monkeypatch.setattr(
        "meterworks.llm.neighbours.recall.nearest_neighbours", fake_search
    )
    monkeypatch.setattr(
        "meterworks.llm.queries.build_index", lambda _: chain(spark, [1.0] * 999)
    )
    as_table(spark, np.arange(1.0, 4.0)[:, None], 0).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert {
        row.vec_id for row in embedding_neighbours(spark, str(tmp_path)).collect()
    } == {1, 2}


def test_warns_when_target_recall_is_unreachable(spark):
    vectors_df = as_table(spark, np.array([[1.0], [2.0], [9.0]]), 0)
    with pytest.warns(UserWarning, match="recall is 0.000"):
        search_to_recall(
            vectors_df.filter("vec_id = 0"), vectors_df, chain(spark, [1.0, 2.0]), k=1
        )


def test_recall_is_fraction_of_true_neighbours_retrieved(spark):
    vectors_df = as_table(spark, np.array([[9.0], [-1.0], [2.0], [3.0], [4.0]]), 0)
    rows = [(0, 1, 4), (0, 2, 2), (1, 1, 2), (1, 2, 3)]
    neighbours_df = create_small_dataframe(
        spark, "query_id long, rank int, vec_id long", rows
    )
    assert (
        measure_recall(neighbours_df, vectors_df.filter("vec_id < 2"), vectors_df, k=2)
        == 0.75
    )
    assert measure_recall(neighbours_df, vectors_df.limit(0), vectors_df) is None


@pytest.mark.parametrize("shape", shapes())
def test_recall_stays_high_when_shard_size_far_exceeds_beam_width(
    spark, monkeypatch, shape
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    indexed, queries = np.split(shapes()[shape], [SIZE])
    index = build_index(as_table(spark, indexed, 0), degree=16)
    assert index.shards == 1
    neighbours = nearest_neighbours(
        as_table(spark, queries, SIZE), index, k=10, beam=48
    ).collect()
    ground_truth = np.argsort(-queries @ indexed.T)[:, :10]
    assert (
        sum(row.vec_id in ground_truth[row.query_id - SIZE] for row in neighbours)
        / ground_truth.size
        >= 0.9
    )


def test_index_and_search_shuffle_size_is_bounded(spark):
    vectors = np.random.default_rng(0).normal(size=(1000, 64))
    vectors_df = as_table(spark, vectors, 0)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    stages = collect_stage_metrics(
        spark, lambda: nearest_neighbours(queries_df, build_index(vectors_df))
    )
    assert sum(stage.shuffle_bytes for stage in stages) < 6 * vectors.nbytes


def test_query_batching_does_not_change_results(spark):
    vectors_df = as_table(spark, shapes()["uniform"][:300], 0)
    index = build_index(vectors_df)
    batched_rows = nearest_neighbours(vectors_df, index, block_bytes=300_000).collect()
    assert sorted(batched_rows) == sorted(
        nearest_neighbours(vectors_df, index).collect()
    )
    assert len(batched_rows) == 300 * 20
