"""Check that every query with a reference SQL statement returns the same rows as DuckDB."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, query_duckdb, collect_rows
from tickloom.operators.blocks import BLOCK_ROWS_SETTING
from tickloom.queries.catalog import MODULES, QUERIES

STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in MODULES
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}


def submit_queries(request, test_func, spark, data_dir: str):
    """Submit the queries selected for a test and yield a dict of futures keyed by query name.

    Small Spark jobs spend most of their time waiting, so several run concurrently.
    """
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda query: collect_rows(query(spark, data_dir)), QUERIES[name]
        )
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    yield from submit_queries(request, test_on_generated_tables, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, "40")
    yield from submit_queries(
        request, test_on_odd_rows_with_long_series_cut, session, awkward_dir
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_on_generated_tables(sample_results, sample_dir, name):
    assert_same_rows(
        sample_results[name].result(), query_duckdb(sample_dir, STATEMENTS[name])
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_on_odd_rows_with_long_series_cut(awkward_results, awkward_dir, name):
    # Uses edge-case data and a small block size so that long series span multiple blocks.
    expected = query_duckdb(awkward_dir, STATEMENTS[name])
    assert expected
    assert_same_rows(awkward_results[name].result(), expected)
