"""File utilities built on the Hadoop FileSystem API, for HDFS, object stores and local disk."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob, or ``[]`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def read_last_file(spark: SparkSession, pattern: str) -> str | None:
    """Read the lexicographically last file matching a glob, or return ``None`` if none match."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    if not matches:
        return None
    with closing(fs.open(matches[len(matches) - 1].getPath())) as stream:
        return bytes(stream.readAllBytes()).decode()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising ``FileExistsError`` if ``new_path`` exists or the rename fails."""
    fs, source_path = _resolve_hadoop_path(spark, path)
    _, target_path = _resolve_hadoop_path(spark, new_path)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"{new_path} was published by another writer")


def publish(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path.toString(), path)


def _create_folder(spark: SparkSession, parent: str) -> tuple[JavaObject, JavaObject]:
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{parent}/orderloom-{uuid4().hex}")
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path


def create_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
    fs, hadoop_path = _create_folder(spark, parent)
    fs.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory in ``parent`` that is deleted when the context exits."""
    fs, hadoop_path = _create_folder(spark, parent)
    try:
        yield hadoop_path.toString()
    finally:
        fs.delete(hadoop_path, True)
