"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderloom.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_session_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be unset only in local mode, which falls back to the system temp directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _get_session_folder(spark: SparkSession) -> str:
    shared_dir = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _session_folders:
        _session_folders[cache_key] = files.create_session_folder(spark, shared_dir)
    return _session_folders[cache_key]


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path on shared storage that is cleaned up on application exit."""
    return f"{_get_session_folder(spark)}/{uuid4().hex}"


def _read_materialized(path: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return the result with its lineage truncated.

    The data is written as Parquet rather than checkpointed, so downstream steps benefit from column
    pruning and Spark has accurate size statistics when choosing a join strategy.
    """
    return _read_materialized(scratch_folder(rows.sparkSession), rows)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on context exit, as streaming jobs require."""
    spark = rows.sparkSession
    with files.temporary_folder(spark, _get_session_folder(spark)) as temp_dir:
        yield _read_materialized(f"{temp_dir}/rows", rows)
