import pytest

from tests.llm.corpus import write_corpus_tables


@pytest.fixture(scope="session")
def sample(datasets):
    """Return the path to a sample corpus of 1,000 documents."""
    return datasets("sf0.01").folder


@pytest.fixture(scope="session")
def no_rows(tmp_path_factory):
    """Return the path to a folder of empty corpus tables."""
    return write_corpus_tables(tmp_path_factory.mktemp("no_rows"))
