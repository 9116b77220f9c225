import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, ROWS_WITH_DUPLICATE_IDS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def unruly_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("unruly"), ROWS_WITH_DUPLICATE_IDS)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no-documents"), [], [])


@pytest.fixture(params=["small_dir", "unruly_corpus", "empty_corpus"])
def any_corpus(request):
    """Parametrize a test over the realistic, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
