"""Data directory fixtures for the corpus tests."""

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    SCHEMAS,
    make_edge_case_tables,
    write_tables,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        CONFLICTING_COLUMNS,
        **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty-corpus"), **dict.fromkeys(SCHEMAS, ())
    )
