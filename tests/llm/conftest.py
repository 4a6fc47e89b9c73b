"""Data directory fixtures for typical, edge-case, blank-text and empty corpora."""

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    return corpora.write_tables(
        tmp_path_factory.mktemp("odd_corpus"), corpora.EDGE_CASE_ROWS
    )


@pytest.fixture(scope="session")
def wordless_corpus_dir(tmp_path_factory):
    return corpora.write_tables(
        tmp_path_factory.mktemp("wordless_corpus"), [(1, None), (2, "")]
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return corpora.write_tables(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(
    params=["small_dir", "odd_corpus_dir", "wordless_corpus_dir", "empty_corpus_dir"]
)
def corpus_dir(request):
    return request.getfixturevalue(request.param)
