"""Tests for deduplicating dimension rows and recovering missing ones."""

from datetime import datetime

import pytest

from orderloom.mart.report import customer_monthly_report
from orderloom.plans.corrections import (
    collapse_duplicate_dimensions,
    recover_missing_dimensions,
)
from orderloom.storage import Store
from tests.comparison import rows_of
from tests.marketplace import (
    record,
)

NIGHTLY_RUN_TIME = datetime(2024, 2, 1, 3)


@pytest.mark.parametrize(
    "job", [collapse_duplicate_dimensions, recover_missing_dimensions]
)
def test_missing_mart_fails_before_any_write(spark, awkward_dir, storage_dir, job):
    with pytest.raises(FileNotFoundError):
        job(spark, awkward_dir, storage_dir, NIGHTLY_RUN_TIME)
    assert not Store(spark, storage_dir).tables()
