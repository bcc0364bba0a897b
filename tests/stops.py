"""Fault injection helpers that fail a job at a chosen table commit."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from orderloom.storage import files

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def _inject_publish_failure(table: str, *, published: bool):
    original_publish = files.publish

    def publish_with_failure(spark, path, text):
        should_fail = f"/{table}/versions/" in path
        if published or not should_fail:
            original_publish(spark, path, text)
        if should_fail:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with patch.object(files, "publish", publish_with_failure), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield


def stop_before(table: str):
    """Inject and expect a failure after the table's new files are written but before the commit."""
    return _inject_publish_failure(table, published=False)


def stop_after(table: str):
    """Inject and expect a failure immediately after the table's new version is committed."""
    return _inject_publish_failure(table, published=True)
