"""Shared data directory fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpora import EDGE_CASE_LABELS, EDGE_CASE_ROWS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), EDGE_CASE_ROWS, EDGE_CASE_LABELS
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], [])
