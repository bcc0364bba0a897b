"""Helpers for comparing job results with DuckDB queries over the same files."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter

from orderloom.sources.schemas import SCHEMAS

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_query(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` against the tables in ``data_dir`` and return the rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def sort_rows(rows) -> list[tuple]:
    """Sort rows null-safely, by non-float values first and floating-point values second."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(None if isinstance(value, float) else value) for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(result: DataFrame) -> list[tuple]:
    """Collect the rows of ``result`` in a deterministic order."""
    return sort_rows(result.collect())


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once ``result`` is collected."""
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_writes(inspect: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``inspect`` on each DataFrame before it is written; once stored, its plan is a scan."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer, *args, **kwargs):
        inspect(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", inspect_and_write):
        yield


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal in any order, comparing floats to nine significant digits."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row}\nshould be\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``result`` matches the schema and rows of ``sql``, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        type_names = [str(dtype).lower() for dtype in expected.types]
        type_names = [
            SPARK_TYPE_NAMES.get(type_name, type_name) for type_name in type_names
        ]
        expected_dtypes = list(zip(expected.columns, type_names, strict=True))
        assert (
            result.dtypes == expected_dtypes
        ), f"\n{result.dtypes}\nshould be\n{expected_dtypes}"
        expected_rows = expected.fetchall()
    assert_same_rows(result.collect(), expected_rows)
    return len(expected_rows)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
