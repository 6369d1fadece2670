"""Check that every query with reference SQL returns the same rows as DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymap.cli import available_queries
from tests.support import assert_matches_sql


def _get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES_WITH_SQL = {
    name: query
    for name, query in available_queries().items()
    if _get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since each uses at most one core on tiny tables."""

    def compare(query) -> None:
        assert_matches_sql(query(spark, data_dir), _get_reference_sql(query), data_dir)

    selected_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(compare, QUERIES_WITH_SQL[name]) for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
