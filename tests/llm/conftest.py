"""Small corpus fixtures for testing the training-data operators."""

import pytest

from tests.llm.corpora import make_documents_df, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The rows from ``make_edge_case_rows`` as a DataFrame."""
    return make_documents_df(spark, make_edge_case_rows())


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])
