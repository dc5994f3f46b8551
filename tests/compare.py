"""Assertions that compare a DataFrame with expected rows or a DuckDB query, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9
# For statistics near zero, such as correlations, rounding error scales with the largest term.
ABSOLUTE_TOLERANCE = {"correlation": 1e-12, "pooled_beta": 1e-15, "estimate": 1e-15}


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so rounding errors can't reorder rows."""
    exact = [
        v.timestamp() if isinstance(v, datetime) else v
        for v in row
        if type(v) is not float
    ]
    floats = [math.inf if math.isnan(v) else v for v in row if type(v) is float]
    return repr(exact), [(v is None, v != v) for v in row], floats


def _values_match(actual: object, expected: object, absolute: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        is_close = math.isclose(
            actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=absolute
        )
        return both_nan or is_close
    return actual == expected


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    tolerances = [ABSOLUTE_TOLERANCE.get(name, 1e-300) for name in actual.schema.names]
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:10]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row), f"{row} != {expected_row}"
        assert all(
            map(_values_match, row, expected_row, tolerances)
        ), f"{row} != {expected_row}"


def assert_matches_sql(actual: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert that column names, column order, types and rows match the DuckDB query result."""

    def get_schema(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    result = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(query, data_dir)
    assert get_schema(result) == get_schema(
        expected
    ), f"{get_schema(result)} != {get_schema(expected)}"
    assert_rows(result, to_tuples(expected))
