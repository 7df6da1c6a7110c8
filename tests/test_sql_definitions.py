"""Tests that each query with a SQL definition returns the same rows in Spark and DuckDB."""

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from shelfmart.plans.index import QUERIES
from tests.support import assert_same_rows, records, run_sql


def definition(name: str) -> str | None:
    sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(sql_module, name.upper(), None)


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Yield a future per selected query. Small queries use one core each, so run them concurrently."""
    tests = [item for item in request.session.items if item.module is request.module]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_query(name: str) -> list[dict]:
        return records(QUERIES[name](spark, data_dir))

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if definition(name)])
def test_query_matches_sql_definition(results, data_dir, name):
    assert_same_rows(results[name].result(), run_sql(data_dir, definition(name)))
