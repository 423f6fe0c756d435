"""Check each query against a brute-force reference or holdout labels on sample, edge-case and empty data."""

import html
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from meterworks.llm import queries
from tests.asking import Answer, parametrize_queries
from tests.comparing import run_sql
from tests.llm import brute_force
from tests.llm.brute_force import digest

DATA_DIR_FIXTURES = ["sample_dir", "odd_corpus", "empty_corpus"]


def table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_input_rows(answer: Answer, table_name: str, *columns: str) -> list[tuple]:
    return table_to_rows(
        pq.read_table(f"{answer.data_dir}/{table_name}.parquet", columns=list(columns))
    )


def texts(answer: Answer) -> list[tuple]:
    return read_input_rows(answer, "documents", "doc_id", "text")


def assert_schema(answer: Answer, expected: str) -> None:
    assert (
        ", ".join(f"{field.name} {field.type}" for field in answer.table.schema)
        == expected
    )


def assert_rows(answer: Answer, expected: list[tuple]) -> None:
    assert Counter(table_to_rows(answer.table)) == Counter(expected)


def assert_matches_sql(answer: Answer, sql: str) -> None:
    expected = run_sql(sql, answer.data_dir)
    assert_schema(
        answer, ", ".join(f"{field.name} {field.type}" for field in expected.schema)
    )
    assert_rows(answer, table_to_rows(expected))


def assert_valid_fold_scores(answer: Answer) -> None:
    def is_held_out(doc_id: int | None) -> bool | None:
        return None if doc_id is None else crc32(str(doc_id).encode()) % 5 == 0

    expected = Counter((doc_id, is_held_out(doc_id)) for doc_id, _ in texts(answer))
    assert Counter(row[:2] for row in answer.rows) == expected
    assert all(0 <= row.score <= 1 for row in answer.rows)


@parametrize_queries(queries.bpe_round_trip, over=DATA_DIR_FIXTURES)
def test_bpe_tokens_match_tokenizers_library(answer):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.VOCABULARY_FILE}"
    )
    expected = []
    for doc_id, text in texts(answer):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text or ""))
        )
    assert_schema(
        answer, "doc_id int64, n_tokens int64, ids_sha256 string, decoded_sha256 string"
    )
    assert_rows(answer, expected)


@parametrize_queries(queries.document_languages, over=DATA_DIR_FIXTURES)
def test_language_detection_is_accurate_on_holdout(answer):
    assert_schema(answer, "doc_id int64, held_out bool, lang_pred string, score double")
    assert_valid_fold_scores(answer)
    labels = {
        doc_id: lang
        for doc_id, lang in read_input_rows(answer, "documents", "doc_id", "lang")
        if lang
    }
    holdout = [row for row in answer.rows if row.held_out and row.doc_id in labels]
    assert sum(row.lang_pred == labels[row.doc_id] for row in holdout) >= 0.95 * len(
        holdout
    )
    non_alpha_ids = (
        doc_id
        for doc_id, text in texts(answer)
        if not any(map(str.isalpha, text or ""))
    )
    undetermined_ids = (row.doc_id for row in answer.rows if row.lang_pred == "und")
    assert Counter(undetermined_ids) == Counter(non_alpha_ids)


@parametrize_queries(queries.page_main_text, over=[*DATA_DIR_FIXTURES, "larger_dir"])
def test_extracted_text_matches_article_element(answer):
    expected = []
    for page_id, url, page in read_input_rows(
        answer, "pages", "page_id", "url", "html"
    ):
        article = "".join(
            re.findall("(?s)<article>(.*)</article>", page or "")
        ).replace("<b>", "")
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_schema(answer, "page_id int64, url string, text string, n_chars int64")
    assert_rows(answer, expected)


@parametrize_queries(queries.simhash_groups, over=DATA_DIR_FIXTURES)
def test_simhash_groups_match_brute_force(answer):
    assert_schema(answer, "doc_id int64, fingerprint string, component_id int64")
    assert_rows(answer, brute_force.expected_simhash_rows(texts(answer)))


@parametrize_queries(queries.embedding_neighbours, over=DATA_DIR_FIXTURES)
def test_nearest_neighbours_are_exact_on_small_table(answer):
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in read_input_rows(
            answer, "embeddings", "vec_id", "embedding"
        )
        if vec_id is not None
        and any(vector or ())
        and np.isfinite(np.array(vector, float)).all()
    }
    ids = sorted(valid_vectors)
    vectors = np.array(
        [
            valid_vectors[vec_id] + [0.0] * (64 - len(valid_vectors[vec_id]))
            for vec_id in ids
        ]
    )
    expected = [
        (
            ids[query],
            rank,
            ids[row],
            pytest.approx(vectors[query] @ vectors[row], 1e-12),
        )
        for query in range(len(ids))
        if ids[query] % 20 == 0
        for rank, row in enumerate(
            brute_force.exact_nearest_neighbours(vectors, query, 20), start=1
        )
    ]
    assert_schema(answer, "query_id int64, rank int32, vec_id int64, score double")
    assert sorted(table_to_rows(answer.table)) == expected


@parametrize_queries(queries.url_verdicts, over=DATA_DIR_FIXTURES)
def test_url_verdicts_match_reference_sql(answer):
    assert_matches_sql(answer, queries.URL_VERDICTS_SQL)


@parametrize_queries(queries.personal_data_spans, over=DATA_DIR_FIXTURES)
def test_base_pii_spans_match_reference_regexes(answer):
    expected = []
    for doc_id, text in texts(answer):
        spans = brute_force.find_pii_spans(text)
        counts = (sum(span[0] == kind for span in spans) for kind in queries.BASE_KINDS)
        expected.append(
            (doc_id, *counts, digest(",".join("%s:%d:%d" % span for span in spans)))
        )
    assert Counter(row[:-1] for row in answer.rows) == Counter(expected)
    for row in answer.rows:
        assert (
            digest(",".join(row.spans.split(",")[: sum(row[1:5])])) == row.base_sha256
        )


@parametrize_queries(queries.repeated_passages, over=DATA_DIR_FIXTURES)
def test_passage_deduplication_matches_brute_force(answer):
    assert_rows(answer, brute_force.expected_repeat_rows(texts(answer)))
    assert_matches_sql(answer, queries.REPEATED_PASSAGES_SQL)


@parametrize_queries(queries.benchmark_leaks, over=DATA_DIR_FIXTURES)
def test_benchmark_contamination_matches_brute_force(answer):
    items = read_input_rows(answer, "benchmark", "item_id", "text")
    assert_rows(answer, brute_force.expected_contamination_rows(texts(answer), items))
    assert_matches_sql(answer, queries.BENCHMARK_LEAKS_SQL)


@parametrize_queries(
    queries.quality_scores, over=["larger_dir", "odd_corpus", "empty_corpus"]
)
def test_quality_classifier_is_accurate_on_holdout(answer):
    assert_schema(answer, "doc_id int64, held_out bool, score double, predicted int32")
    assert_valid_fold_scores(answer)
    assert all(row.predicted == (row.score >= 0.3) for row in answer.rows)
    label_rows = read_input_rows(answer, "labels", "doc_id", "quality")
    labels = {doc_id: quality for doc_id, quality in label_rows if quality in (0, 1)}
    holdout = [row for row in answer.rows if row.held_out and row.doc_id in labels]
    assert sum(row.predicted == labels[row.doc_id] for row in holdout) >= 0.95 * len(
        holdout
    )
