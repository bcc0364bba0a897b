"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from orderloom.session import build_session
from tests.comparison import get_physical_plan, watching_writes
from tests.marketplace import generate_edge_case_tables, write_tables

# Test queries are too short to benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_dir():
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def storage_dir(tmp_path):
    return str(tmp_path / "storage")


@pytest.fixture
def settings(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def written_plans():
    """Capture the physical plan and input files of every write, including intermediate ones."""
    plans = []
    with watching_writes(
        lambda df: plans.append((get_physical_plan(df), df.inputFiles()))
    ):
        yield plans
