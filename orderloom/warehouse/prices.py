"""Update the product dimension from a shop's catalogue."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from orderloom import defaults
from orderloom.functions.dates import load_timestamp_lit
from orderloom.operators.joins import flag_key_matches
from orderloom.operators.upsert import (
    ACTION_COLUMN,
    CONFLICT,
    REASON_COLUMN,
    validate_changes,
    update_from,
)
from orderloom.sources import read_table
from orderloom.sources.schemas import LOAD_TIMESTAMP_COLUMN
from orderloom.storage import Store, materialize
from orderloom.warehouse.merging import current_rows, store_checked
from orderloom.warehouse.star import PRODUCT


def apply_catalogue(
    products_df: DataFrame, catalogue_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite type and price by product id, recording the outcome in the ``action`` column.

    Products with several types or prices in the catalogue are left unchanged and marked ``conflict``.
    """
    join_key = [PRODUCT.id]
    changes_df = materialize(
        validate_changes(
            catalogue_df.select(*join_key, *PRODUCT.attributes).distinct(), join_key
        )
    )
    valid_df = changes_df.where(col(REASON_COLUMN).isNull()).withColumn(
        LOAD_TIMESTAMP_COLUMN, load_timestamp_lit(run_time)
    )
    updated_df = update_from(
        products_df, valid_df, join_key, [*PRODUCT.attributes, LOAD_TIMESTAMP_COLUMN]
    )
    return (
        flag_key_matches(
            updated_df,
            changes_df.where(col(REASON_COLUMN) == CONFLICT),
            join_key,
            "contested",
        )
        .withColumn(
            ACTION_COLUMN,
            when(col("contested"), CONFLICT).otherwise(col(ACTION_COLUMN)),
        )
        .drop("contested")
    )


def update_product_prices(
    spark: SparkSession,
    data_dir: str,
    storage_dir: str | None = None,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Update the stored products from shop 2's catalogue, without inserting or deleting rows."""
    store = Store(spark, storage_dir)
    products_df = current_rows(store, data_dir, PRODUCT.table)
    catalogue_df = read_table(spark, data_dir, "src2_masters_products")
    return store_checked(
        store, PRODUCT.table, apply_catalogue(products_df, catalogue_df, run_time)
    )
