"""Shared fixtures for the corpus operator tests."""

import pytest

from airwarden.llm.subwords import Subwords
from tests.llm.corpora import CLASHING_COLUMNS, DOCUMENT_SCHEMA, EDGE_CASE_ROWS, table


@pytest.fixture(scope="session")
def subwords(spark):
    return Subwords.load(spark)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Return `EDGE_CASE_TEXTS` as documents with duplicates, a null id and colliding column names."""
    extra_columns_ddl = ", ".join(f"`{name}` string" for name in CLASHING_COLUMNS)
    rows = [(*row, *CLASHING_COLUMNS) for row in EDGE_CASE_ROWS]
    return table(spark, rows, f"{DOCUMENT_SCHEMA}, {extra_columns_ddl}")


@pytest.fixture(scope="session")
def no_documents(spark):
    return table(spark, [], DOCUMENT_SCHEMA)
