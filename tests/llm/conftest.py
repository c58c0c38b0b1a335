import pytest

from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows, write_corpus
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def corpus_data(spark, tmp_path_factory):
    """A corpus of 1,000 realistic documents with labels, pages and embeddings, plus the edge-case texts."""
    tables = {
        name: read_table_rows(get_data_dir("sf0.01"), name)
        for name in ("documents", "labels", "pages", "embeddings")
    }
    tables["documents"] += list(enumerate(EDGE_CASE_TEXTS, start=1_000_000))
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
