"""Landing tables that store raw feed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.sources import read_sources, read_tables
from orderloom.sources.schemas import FACT_COLUMNS
from orderloom.staging.conform import (
    EXTERNAL_SOURCE,
    NORMALIZED_SOURCE,
    SOURCES,
    WIDE_SOURCE,
)
from orderloom.storage import Store


def append_order_feeds(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Load the fact columns of all four feeds into one landing table, keeping duplicates and nulls.

    Each feed is written separately, so earlier feeds remain readable if a later write fails.
    """
    feeds = read_sources(spark, data_dir, *(source.feed for source in SOURCES))
    first_df, *remaining_dfs = (
        df.select(lit(name).alias("source_table"), *FACT_COLUMNS)
        for name, df in feeds.items()
    )
    landing_table = Store(spark, storage_dir).table("landed_orders")
    landing_table.drop()
    landing_table.create(first_df)
    for df in remaining_dfs:
        landing_table.append(df)
    return landing_table.read()


def append_partial_columns(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Load the feeds with product columns into one wide table, null-filling missing columns."""
    wide_df, *partial_dfs = read_tables(
        spark, data_dir, WIDE_SOURCE.feed, NORMALIZED_SOURCE.feed, EXTERNAL_SOURCE.feed
    )
    landing_table = Store(spark, storage_dir).table("landed_wide_orders")
    landing_table.replace(wide_df)
    for df in partial_dfs:
        landing_table.append(df)
    return landing_table.read()
