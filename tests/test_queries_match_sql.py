"""Check that every query with reference SQL returns the same rows as that SQL.

Each query runs on the sample tables, and on the edge-case tables with size limits low enough to split every group.
"""

from importlib import import_module
from importlib.util import find_spec

import pytest

from faultcast.cli import QUERIES
from tests.compare import assert_same_rows, prefetch_results, run_sql


def _get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def results(request, spark, tight, data_dir, odd_folder):
    setups = {"sample": (spark, f"{data_dir}/sf0.001"), "odd": (tight, odd_folder)}

    def run_query_and_reference(name: str, tables: str):
        session, folder = setups[tables]
        return QUERIES[name](session, folder).toArrow(), run_sql(
            _get_reference_sql(name), folder
        )

    yield from prefetch_results(request, ("name", "tables"), run_query_and_reference)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", [name for name in QUERIES if _get_reference_sql(name)])
def test_query_matches_sql(results, name, tables):
    actual, expected = results[name, tables].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
