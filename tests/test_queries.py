"""Test each catalog query that has reference SQL against DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from airwarden.plans.catalog import all_queries, get_reference_sql
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Yield futures for the selected comparisons, run concurrently as small jobs mostly wait."""

    def compare(name, data):
        query, input_dir = QUERIES[name], data_dir(data)
        assert_matches_sql(
            query(spark.newSession(), input_dir), get_reference_sql(query), input_dir
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sf0.001", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, comparisons, name, data):
    comparisons[request.node.name].result()


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []


def test_guide_lists_every_query():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in guide] == []
