"""Test the quality network's gradients and its attention to the passages that determine a label."""

import numpy as np
import pytest

from meterworks.llm.quality import classifier
from meterworks.llm.quality.attention import AttentionNetwork
from meterworks.llm.quality.classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from meterworks.llm.quality.passages import PASSAGE_WORDS
from meterworks.sources.tables import create_small_dataframe
from tests.llm.corpus import collect_column_by_id, documents, prose

NUM_PASSAGES = 8


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, "doc_id long, quality int", rows)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    shapes = (weights.shape for weights in AttentionNetwork.untrained(5, rng))
    network = AttentionNetwork(*(0.3 * rng.standard_normal(shape) for shape in shapes))
    instances = rng.standard_normal((8, 5))
    bag_sizes = [3, 1, 4]
    labels = np.array([1, 0, 0.5])

    def compute_loss(model: AttentionNetwork) -> float:
        scores = model.pool(model.encode(instances), bag_sizes).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in (
        network.gradient(instances, bag_sizes, labels)._asdict().items()
    ):
        step = 1e-6 * rng.standard_normal(gradient.shape)
        weights = getattr(network, name)
        model_plus, model_minus = (
            network._replace(**{name: weights + delta}) for delta in (step, -step)
        )
        assert compute_loss(model_plus) - compute_loss(model_minus) == pytest.approx(
            2 * (gradient * step).sum(), rel=1e-5
        )


def test_detects_low_quality_passage_at_any_position_in_held_out_documents(spark):
    def make_text(doc_id: int) -> str:
        passages = [prose(100 * doc_id + i, PASSAGE_WORDS) for i in range(NUM_PASSAGES)]
        if doc_id % 3 == 0:
            passages[doc_id % NUM_PASSAGES] = passages[doc_id % NUM_PASSAGES].upper()
        return " ".join(passages)

    docs_df = documents(spark, map(make_text, range(240)))
    model = fit_quality_model(
        docs_df, make_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(180)])
    )
    test_df = docs_df.filter("doc_id >= 180")
    assert collect_column_by_id(drop_low_quality(test_df, model), "doc_id") == [
        n for n in range(180, 240) if n % 3
    ]
    for row in score_quality(test_df.filter("doc_id % 3 = 0"), model).collect():
        assert sum(row.attention) == pytest.approx(1)
        assert np.argmax(row.attention) == row.doc_id % NUM_PASSAGES


def test_model_fitted_without_labels_still_scores_every_passage(spark):
    docs_df = documents(spark, [None, "", prose(0, 1100 * PASSAGE_WORDS)])
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, make_labels_df(spark, []))
    )
    assert collect_column_by_id(scored_df, "score") == [0.5] * 3
    assert list(map(len, collect_column_by_id(scored_df, "attention"))) == [1, 1, 1100]


@pytest.mark.parametrize(
    ("bound", "size"), [({"max_documents": 7}, 7), ({"max_bytes": 55}, 5)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bound, size):
    monkeypatch.setattr(classifier, "train", lambda bags, *_: len(bags))
    labels_df = make_labels_df(spark, [(doc_id, 1) for doc_id in range(30)])
    assert (
        fit_quality_model(documents(spark, ["ten bytes."] * 30), labels_df, **bound)
        == size
    )
