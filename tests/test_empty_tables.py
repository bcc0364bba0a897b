"""Tests that jobs succeed on empty input tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

from orderloom.jobs import JOBS

# These jobs profile the tables themselves, so they return rows even for empty input.
FIXED_ROW_COUNTS = {"source_column_profile": 81, "approx_customer_overlap": 10}


def needs_only_tables(name: str) -> bool:
    _, input_param, *other_params = inspect.signature(JOBS[name]).parameters.values()
    reads_tables = input_param.name == "data_dir" and name != "ingest_extract"
    return reads_tables and all(
        param.default is not param.empty for param in other_params
    )


def test_jobs_on_empty_tables(spark, empty_dir):
    def count_output_rows(name: str) -> int:
        return len(JOBS[name](spark, empty_dir).collect())

    job_names = list(filter(needs_only_tables, JOBS))
    with ThreadPoolExecutor(5) as pool:
        row_counts = dict(
            zip(job_names, pool.map(count_output_rows, job_names), strict=True)
        )
    assert {
        name: count for name, count in row_counts.items() if count
    } == FIXED_ROW_COUNTS
