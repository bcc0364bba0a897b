"""Helpers for comparing a report with its reference SQL statement."""

from collections.abc import Callable
from pathlib import Path

import duckdb
from pyspark.sql import SparkSession

from orderloom.statements import load_statement
from tests.comparison import (
    SPARK_TYPE_NAMES,
    assert_same_rows,
    get_physical_plan,
    watching_writes,
)
from tests.llm.corpus import PYTHON_PLAN_NODES


def assert_native(rows) -> None:
    """Assert that the plan of ``rows`` has no Python nodes, Cartesian products or nested loop joins."""
    plan = get_physical_plan(rows)
    assert not [
        node for node in (*PYTHON_PLAN_NODES, "Cartesian", "NestedLoop") if node in plan
    ]


def assert_matches_statement(
    spark: SparkSession, report_fn: Callable, data_dir: str
) -> list:
    """Assert that a report runs natively and matches its SQL's schema and rows; return the rows."""
    with watching_writes(assert_native):
        result = report_fn(spark, data_dir)
    assert_native(result)
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        expected = connection.sql(load_statement(report_fn.__name__))
        type_names = (str(dtype).lower() for dtype in expected.types)
        type_names = [
            SPARK_TYPE_NAMES.get(type_name, type_name) for type_name in type_names
        ]
        assert result.dtypes == list(zip(expected.columns, type_names, strict=True))
        rows = result.collect()
        assert_same_rows(rows, expected.fetchall())
    return rows
