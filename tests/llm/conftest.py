import pytest

from reelstitch.llm.corpus import DOC_KEY, doc_key, read_documents
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    return read_documents(spark, sample_dir)


@pytest.fixture(scope="session")
def odd(spark):
    return with_conflicting_columns(make_documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def empty(spark):
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def in_order():
    """Return a function that collects documents in the `DOC_KEY` order used by the operators."""
    return (
        lambda docs_df: docs_df.select("doc_id", "text", *doc_key())
        .orderBy(*DOC_KEY)
        .collect()
    )
