"""Check the external source's orders against the warehouse before their initial load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.operators.joins import (
    anti_join,
    flag_unique_key_matches,
    flag_key_matches,
)
from orderloom.operators.upsert import REASON_COLUMN
from orderloom.session import run_concurrently
from orderloom.sources import read_sources
from orderloom.staging.conform import EXTERNAL_SOURCE, conform
from orderloom.storage import Store
from orderloom.warehouse.star import CRAFTSMAN, CUSTOMER, PRODUCT, StarSchema


def flag_existing_entities(records_df: DataFrame, star: StarSchema) -> DataFrame:
    """Flag whether each record's customer, craftsman, product and order id are in the warehouse."""
    for dimension in (CUSTOMER, CRAFTSMAN, PRODUCT):
        flag_col = f"known_{dimension.entity}"
        records_df = flag_key_matches(
            records_df, star.rows_of(dimension), dimension.key, flag_col
        )
    return flag_unique_key_matches(
        records_df, star.orders, ["order_id"], "order_id_taken"
    )


def onboard_external_source(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Store the external source's orders, flagging entities that already exist in the warehouse.

    Orders with no matching row in the source's customer table are quarantined.
    """
    store = Store(spark, storage_dir)
    tables = read_sources(spark, data_dir, *EXTERNAL_SOURCE.tables)
    flagged_df = flag_existing_entities(
        conform(EXTERNAL_SOURCE, tables).distinct(), StarSchema.read(spark, data_dir)
    )
    unmatched_df = anti_join(
        tables[EXTERNAL_SOURCE.feed], tables["ext_customers"], ["customer_id"]
    )
    stored_df, _ = run_concurrently(
        spark,
        lambda: store.table("external_orders").replace(flagged_df),
        lambda: store.table("quarantined_external_orders").replace(
            unmatched_df.withColumn(REASON_COLUMN, lit("unknown_customer"))
        ),
    )
    return stored_df
