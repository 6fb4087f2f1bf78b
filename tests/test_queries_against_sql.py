"""Test that every query with reference SQL matches the result of running that SQL in DuckDB."""

from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from corate.cli import get_query_registry
from tests.support import assert_same_table, run_in_background, run_sql

QUERIES = get_query_registry()


def get_reference_sql(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def results(request, datasets):
    def run_query(name, dataset):
        return QUERIES[name](dataset.spark, dataset.folder).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = [(params["name"], datasets[params["tables"]]) for params in selected_params]
    yield from run_in_background({case: partial(run_query, *case) for case in cases})


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(results, name, tables, empty_dir):
    expected = run_sql(tables.folder, get_reference_sql(name))
    assert expected.num_rows > 0 or tables.folder == empty_dir
    assert_same_table(results[name, tables].result(), expected)
