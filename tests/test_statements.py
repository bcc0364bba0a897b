"""Check that every job with a reference SQL statement returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.jobs import JOBS
from orderloom.statements import PACKAGE_DIR, load_statement
from tests.comparison import assert_matches_sql, get_physical_plan, watching_writes

JOBS_WITH_SQL = [name for name in JOBS if any(PACKAGE_DIR.rglob(f"{name}.sql"))]

FORBIDDEN_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_sound_plan(rows) -> None:
    plan = get_physical_plan(rows)
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]


def compare(spark, name: str, data_dir: str) -> int:
    result_df = JOBS[name](spark, data_dir)
    row_count = assert_matches_sql(result_df, load_statement(name), data_dir)
    assert_sound_plan(result_df)
    return row_count


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.function is test_job_matches_its_statement
    ]
    pool = ThreadPoolExecutor(5)
    with watching_writes(assert_sound_plan):
        yield {
            (name, folder): pool.submit(
                compare, spark, name, request.getfixturevalue(folder)
            )
            for name, folder in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_statement(comparisons, name, folder):
    row_count = comparisons[name, folder].result()
    assert (
        row_count or folder != "awkward_dir"
    ), "the awkward tables should give every job work"


def test_unknown_statement_raises_lookup_error():
    with pytest.raises(LookupError):
        load_statement("no_such_job")
