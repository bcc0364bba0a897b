"""Read tables by name and validate them against their declared schemas."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.session import run_concurrently
from orderloom.sources.schemas import SCHEMAS, SOURCE_SCHEMAS
from orderloom.storage import Store, Table

Inputs = str | Mapping[str, str]
"""Input table locations.

Either a single directory, containing the output of a load or one ``<table>.parquet`` file or
directory per table, or a mapping from each table name to a path or a catalog table name.
"""


class SchemaError(ValueError):
    """Raised when a table has no location, or a declared column is missing or of the wrong type."""


def require_declared_columns(name: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` unless ``actual_schema`` has every column declared for table ``name``.

    Without this check, Spark would fill a missing column with nulls, causing the job to drop or
    overwrite rows.
    """
    actual_types = {
        column.name: column.dataType.simpleString() for column in actual_schema
    }
    errors = [
        f"{column.name} should be {expected_type} but is {actual_types.get(column.name, 'missing')}"
        for column in SCHEMAS[name]
        if (expected_type := column.dataType.simpleString())
        != actual_types.get(column.name)
    ]
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")


def read_table(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read a table, validate its schema and select its declared columns."""
    df = _read_input_table(spark, inputs, name)
    require_declared_columns(name, df.schema)
    return df.select(SCHEMAS[name].names)


def _read_input_table(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    if isinstance(inputs, str):
        table = Store(spark, inputs).table(name)
        path = f"{inputs}/{name}.parquet"
    elif name not in inputs:
        raise SchemaError(f"{name}: no place is given for this table")
    elif "/" in inputs[name]:
        table = Table(spark, inputs[name])
        path = inputs[name]
    else:
        # Spark caches a catalog table's file listing, so refresh it to pick up new files.
        spark.catalog.refreshTable(inputs[name])
        return spark.table(inputs[name])
    if table.exists():
        return table.read()
    require_declared_columns(name, spark.read.parquet(path).schema)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, inputs: Inputs, *names: str) -> list[DataFrame]:
    """Read several tables, running file listing and schema validation concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, inputs, name) for name in names)
    )


def read_sources(
    spark: SparkSession, inputs: Inputs, *names: str
) -> dict[str, DataFrame]:
    """Read the given source tables (all by default) into a dict keyed by table name."""
    names = names or tuple(SOURCE_SCHEMAS)
    return dict(zip(names, read_tables(spark, inputs, *names), strict=True))
