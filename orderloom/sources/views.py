"""Expose tables to Spark SQL as temporary views."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.readers import read_table
from orderloom.sources.schemas import SCHEMAS
from orderloom.storage import Store, files


def register_views(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> None:
    """Register input and stored tables as temporary views; stored tables take precedence."""
    file_names = files.list_names(spark, data_dir)
    for name in SCHEMAS:
        if f"{name}.parquet" in file_names:
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
    for name, table in Store(spark, storage_dir or data_dir).tables().items():
        table.read().createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession, data_dir: str, query: str, storage_dir: str | None = None
) -> DataFrame:
    """Run a Spark SQL query against the input and stored tables, referenced by table name."""
    register_views(spark, data_dir, storage_dir)
    return spark.sql(query)
