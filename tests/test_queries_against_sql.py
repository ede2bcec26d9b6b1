"""Verify that every query with an exact result returns the same rows as its DuckDB SQL."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from paylens import plans
from tests.support import assert_same_rows, run_sql


def discover_queries_with_sql():
    module_names = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for name in sorted(
        name for name in module_names - {"inputs"} if f"{name}_sql" in module_names
    ):
        query_module = importlib.import_module(f"paylens.plans.{name}")
        for constant, sql in vars(
            importlib.import_module(f"paylens.plans.{name}_sql")
        ).items():
            query = getattr(query_module, constant.lower(), None)
            if (
                constant.isupper()
                and getattr(query, "__module__", None) == query_module.__name__
            ):
                yield pytest.param(query, sql, id=query.__name__)


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected queries, run concurrently as one leaves most cores idle."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for case in cases:
        data_dir = request.getfixturevalue(f"{case['tables']}_dir")
        futures[case["query"], data_dir] = pool.submit(
            run_query, case["query"], data_dir
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small", "awkward", "bare", "empty"])
@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_sql(results, request, query, sql, tables):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    actual = results[query, data_dir].result()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
