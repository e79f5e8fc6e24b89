"""Helpers for comparing query results with each other and with DuckDB."""

import math
from collections.abc import Iterable
from datetime import date
from itertools import repeat

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.sources.datasets import TABLES, get_table_path


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in timezone-naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    naive_fields = [
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(naive_fields)).to_pylist()


def query_duckdb(data_dir: str, query: str) -> list[dict]:
    """Run a SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(get_table_path(data_dir, table)).create_view(table)
        return collect_rows(connection.sql(query).to_arrow_table())


def assert_same_rows(
    actual: DataFrame | Iterable[dict],
    expected: DataFrame | Iterable[dict],
    rel: float = 1e-9,
):
    """Assert that the rows match, ignoring order. Doubles are compared with a tolerance; NaN equals only NaN."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} != {list(expected_row)}"
        assert _is_close(
            list(actual_row.values()), list(expected_row.values()), rel
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"


def _is_close(left, right, rel: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return (
            left == right
            or len(left) == len(right)
            and all(map(_is_close, left, right, repeat(rel)))
        )
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=rel, abs_tol=rel / 100)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def _sort_key(row: dict) -> tuple:
    """Build a sort key with exact values first, so floating-point error rarely affects row order."""
    exact_values = [
        repr(value)
        for value in row.values()
        if isinstance(value, (str, int, bytes, date))
    ]
    doubles = [
        value if isinstance(value, float) else math.inf for value in row.values()
    ]
    return exact_values, [f"{value:.6e}" for value in doubles], list(map(repr, doubles))
