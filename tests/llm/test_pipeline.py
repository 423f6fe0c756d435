"""Test that each pipeline stage affects exactly the documents it targets. All texts are synthetic."""

import pytest

import corpus_pipeline
from meterworks.sources.tables import load_table, write_table
from tests.asking import parametrize_queries
from tests.llm import brute_force
from tests.llm.corpus import make_noisy_text, prose, write_tables

BENCHMARK_ITEM = prose(500, 30)
INJECTED_DOCS = {
    100: make_noisy_text(100, 200),
    101: prose(1, 3000),
    102: prose(2, 3000) + " more",
    103: f"{prose(103, 150)} {BENCHMARK_ITEM.title()}",
    104: f"{prose(104, 300)} jo@mail.example.com",
}


@pytest.fixture(scope="module")
def planted_corpus(tmp_path_factory) -> str:
    docs = [(n, prose(n, 3000 if n < 3 else 10 * n)) for n in range(40)]
    docs += [(n, make_noisy_text(n, 2 * n)) for n in range(40, 60)]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        documents=[*docs, *INJECTED_DOCS.items()],
        labels=[(n, int(n < 40)) for n in range(60)],
        benchmark=[(0, BENCHMARK_ITEM)],
    )


@parametrize_queries(corpus_pipeline.run, over=["planted_corpus"])
def test_drops_low_quality_duplicate_and_contaminated_docs_and_redacts_pii(answer):
    texts = {row.doc_id: row.text for row in answer.rows}
    assert texts.pop(104) == f"{prose(104, 300)} [EMAIL]"
    assert texts == dict(answer.source("documents")[["doc_id", "text"]].values[:40])
    for row in answer.rows:
        assert row.decoded_sha256 == brute_force.digest(row.text)
        assert row.n_tokens == len(row.token_ids) > 0


@parametrize_queries(corpus_pipeline.run, over=["empty_corpus"])
def test_empty_corpus_returns_no_rows(answer):
    assert answer.rows == []


def test_filter_stages_preserve_schema(spark, odd_corpus, tmp_path):
    docs_df = load_table(spark, odd_corpus, "documents")
    input_dtypes, rows_by_stage = docs_df.dtypes, {}
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = write_table(stage(spark, docs_df, odd_corpus), f"{tmp_path}/{name}")
        assert docs_df.dtypes == input_dtypes
        rows_by_stage[name] = docs_df.select("doc_id", "text").collect()

    def count_clusters(rows: list) -> int:
        fingerprints = [brute_force.fingerprint(text) for _, text in rows]
        return len(
            set(
                map(
                    frozenset,
                    brute_force.cluster_fingerprints(fingerprints, 3).values(),
                )
            )
        )

    deduplicated = rows_by_stage["near_duplicates"]
    assert (
        len(deduplicated)
        == count_clusters(deduplicated)
        == count_clusters(rows_by_stage["quality"])
    )
    benchmark_items = (
        load_table(spark, odd_corpus, "benchmark").select("item_id", "text").collect()
    )
    contamination_rows = brute_force.expected_contamination_rows(
        deduplicated, benchmark_items
    )
    uncontaminated = {
        row
        for row, contamination in zip(deduplicated, contamination_rows)
        if not contamination[-1]
    }
    assert set(rows_by_stage["decontamination"]) == uncontaminated
    assert (
        tokenize(spark, docs_df, odd_corpus).count()
        == len(rows_by_stage["pii"])
        == len(uncontaminated)
    )
