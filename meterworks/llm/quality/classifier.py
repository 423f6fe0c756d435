"""Train a quality classifier on a bounded labelled sample and use it to score documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterworks.llm.batches import to_utf8_bytes, with_arrow_columns
from meterworks.llm.documents import ROW_KEY, filter_documents, row_key, sanitize_text
from meterworks.llm.quality.attention import AttentionNetwork, train
from meterworks.llm.quality.passages import NUM_FEATURES, extract_passage_features
from meterworks.operators.joins import join_lookup
from meterworks.sources.scratch import materialize, temporary_steps
from meterworks.sources.tables import create_small_dataframe

THRESHOLD = 0.3
SAMPLE_DOCUMENTS = 5_000
SAMPLE_BYTES = 24 * 2**20
TRAINING_STEPS = 500


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    max_bytes: int = SAMPLE_BYTES,
    steps: int = TRAINING_STEPS,
) -> AttentionNetwork:
    """Train a classifier on documents and their binary ``quality`` labels, joined on ``doc_id``.

    Training runs on the driver, on a sample selected by id hash and capped at ``max_documents``
    documents and ``max_bytes`` of text. Documents are deduplicated and their labels averaged.
    Labels other than 0 and 1 are ignored. With no valid labels, the model always scores 0.5.
    """
    keyed_docs = docs.select("doc_id", *row_key(), sanitize_text().alias("text"))
    examples, remaining_bytes = [], max_bytes
    for *example, num_bytes in _sample_labelled_documents(
        keyed_docs, labels, max_documents
    ):
        if num_bytes <= remaining_bytes:
            examples.append(example)
            remaining_bytes -= num_bytes

    key_schema = ", ".join(f"{name} long" for name in ROW_KEY)
    sample_labels = create_small_dataframe(
        docs.sparkSession, f"{key_schema}, label float", examples
    )
    sample = (
        keyed_docs.join(F.broadcast(sample_labels), ROW_KEY)
        .select(*ROW_KEY, "label", "text")
        .distinct()
    )
    sample = sample.toArrow().sort_by([(name, "ascending") for name in ROW_KEY])
    doc_features = (
        list(extract_passage_features(text)) for text in to_utf8_bytes(sample["text"])
    )
    bags = [np.concatenate(chunks, dtype=np.float16) for chunks in doc_features]
    return train(bags, sample["label"].to_numpy(), NUM_FEATURES, steps)


def score_quality(
    docs: DataFrame, model: AttentionNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, ``predicted`` and ``attention``, using only the text and without a shuffle.

    ``score`` is the probability that quality is 1. ``predicted`` is 1 if the score is at least
    ``threshold``, otherwise 0. ``attention`` lists the passage weights in order, showing which
    passages drove the score. Null or empty text is scored as a single empty passage.
    """

    def score_text(text: bytes) -> tuple[float, np.ndarray]:
        encodings = np.concatenate(
            [model.encode(chunk) for chunk in extract_passage_features(text)]
        )
        output = model.pool(encodings, [len(encodings)])
        return output.scores.item(), output.attention

    def score_batch(texts: pa.Array) -> Iterator[tuple]:
        return zip(*map(score_text, to_utf8_bytes(texts)), strict=True)

    scored = with_arrow_columns(
        docs, sanitize_text(), score_batch, "score double, attention array<float>"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: AttentionNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only documents with a quality score of at least ``threshold``."""
    meets_threshold = F.col("predicted") == 1
    return filter_documents(
        docs, lambda texts: score_quality(texts, model, threshold), meets_threshold
    )


def _sample_labelled_documents(
    keyed_docs: DataFrame, labels: DataFrame, count: int
) -> list[Row]:
    """Return the row key, label and byte size of up to ``count`` documents. No text is shuffled."""
    labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    doc_sizes = keyed_docs.select(
        "doc_id", *ROW_KEY, F.octet_length("text").alias("bytes")
    )
    with temporary_steps():
        mean_labels = materialize(labels_by_doc.agg(F.avg("quality").alias("label")))
        labelled = join_lookup(doc_sizes, mean_labels, ["doc_id"]).select(
            *ROW_KEY, "label", "bytes"
        )
        return labelled.distinct().orderBy(ROW_KEY).take(count)
