"""Prepare raw documents for training: filter, deduplicate, decontaminate, redact and tokenize.

Each stage consumes the previous stage's output, and all but the last preserve the input columns
exactly. Labels and benchmark items are read from the data directory. Null text is treated as an
empty string, other nulls pass through, and empty input produces empty output.

    python corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from meterworks.llm.contamination.leaks import drop_contaminated
from meterworks.llm.near_copies.simhash import drop_near_duplicates
from meterworks.llm.pii.spans import redact_pii
from meterworks.llm.quality.classifier import drop_low_quality
from meterworks.llm.queries import (
    load_default_vocabulary,
    build_quality_model,
    read_table,
    tokenize_round_trip,
)
from meterworks.llm.steps import iterate
from meterworks.session import build_session
from meterworks.sources.scratch import temporary_steps
from meterworks.sources.tables import load_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    return drop_low_quality(docs, build_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark word 10-gram, or a shorter benchmark item in full."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped."""
    return redact_pii(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids, the token count, and hashes of the ids and of the decoded text."""
    return tokenize_round_trip(docs, load_default_vocabulary())


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    first_stage, *remaining = (stage for _, stage in STAGES)

    def run_next_stage(docs: DataFrame, index: int) -> DataFrame | None:
        return remaining[index](spark, docs, sf_dir) if index < len(remaining) else None

    return iterate(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir),
        run_next_stage,
    )


def main() -> None:
    """Run the pipeline and write its result to a new Parquet table."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output")
    options = parser.parse_args()
    with temporary_steps():
        run(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
