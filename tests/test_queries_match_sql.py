"""Tests that each query with a reference SQL statement returns the same result as that statement."""

import inspect
import pkgutil
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from tests.comparing import assert_same_table, run_sql
from tillstar import queries

MODULES = [
    import_module(f"{queries.__name__}.{module.name}")
    for module in pkgutil.iter_modules(queries.__path__)
]
QUERIES_WITH_SQL = {
    name: (query, statement)
    for module in MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
    and (statement := getattr(module, f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, tmp_path_factory, sample_dir) -> str:
    if request.param == "sample":
        return sample_dir("sf0.001")
    tables = {
        name: rows if request.param == "awkward" else []
        for name, rows in generate_edge_case_tables(seed=1).items()
    }
    return write_tables(tmp_path_factory.mktemp(request.param), tables)


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> dict[str, Future]:
    """Return a future per selected query. Queries run concurrently because planning dominates on small tables."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for name, (query, _) in QUERIES_WITH_SQL.items()
            if name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_table(
        results[name].result(), run_sql(QUERIES_WITH_SQL[name][1], data_dir)
    )
