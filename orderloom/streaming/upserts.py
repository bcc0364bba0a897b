"""Streaming upserts that maintain one current row per key.

The current row is an order-independent aggregate, so a late or duplicate message cannot overwrite
a newer one. The tables are range-partitioned by key, and each micro-batch rewrites only the
partitions it touches.

Replayed batches are rewritten rather than skipped: the upsert is idempotent, and Spark only
advances its state if the batch is consumed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from orderloom.functions.orders import status_to_rank, rank_to_status
from orderloom.operators.joins import flag_unique_key_matches
from orderloom.sources import read_table
from orderloom.sources.schemas import CUSTOMER_COLUMNS
from orderloom.staging.conform import INTERNAL_SOURCES, TWO_TABLE_SOURCE
from orderloom.storage import Store, replace_keys
from orderloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream_to_table,
    stream_feeds,
    stream_table,
)


def stream_order_status_upsert(
    spark: SparkSession,
    data_dir: str,
    storage_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the most advanced status that any internal source has reported for each order."""
    states_table = (
        Store(spark, storage_dir).table("order_states").partitioned_by("order_id")
    )
    updates_df = (
        stream_feeds(
            spark, data_dir, [source.feed for source in INTERNAL_SOURCES], pace
        )
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            F.min("order_created_date").alias("order_created_date"),
            F.max("order_completion_date").alias("order_completion_date"),
            rank_to_status(F.max(status_to_rank("order_status"))).alias("order_status"),
            count("*").alias("messages"),
        )
    )

    def process_batch(batch_df: DataFrame, _batch_id: int | None) -> None:
        replace_keys(states_table, batch_df, "order_id")

    return run_stream_to_table(states_table, updates_df, process_batch, pace, "update")


def stream_customer_upsert(
    spark: SparkSession,
    data_dir: str,
    storage_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each customer's attributes from their latest order at shop 2.

    The table is seeded from the customer dimension. ``is_new`` flags customers not found there.
    """
    dim_customer_df = read_table(spark, data_dir, "d_customer")
    customers_table = (
        Store(spark, storage_dir)
        .table("current_customers")
        .partitioned_by("customer_id")
    )
    customers_table.create(
        dim_customer_df.select(
            *CUSTOMER_COLUMNS,
            lit(None).cast("date").alias("as_of_date"),
            lit(False).alias("is_new"),
        )
    )

    # Break ties on the attribute values so that the result does not depend on arrival order.
    ordering_key = struct("order_created_date", "order_id", *CUSTOMER_COLUMNS[1:])
    updates_df = (
        stream_table(spark, data_dir, TWO_TABLE_SOURCE.feed, pace)
        .dropna(subset=["customer_id", "order_created_date"])
        .groupBy("customer_id")
        .agg(F.max(ordering_key).alias("newest"))
        .select("customer_id", "newest.*")
    )

    def process_batch(batch_df: DataFrame, _batch_id: int | None) -> None:
        upserts_df = flag_unique_key_matches(
            batch_df, dim_customer_df, ["customer_id"], "known"
        ).select(
            *CUSTOMER_COLUMNS,
            col("order_created_date").alias("as_of_date"),
            (~col("known")).alias("is_new"),
        )
        replace_keys(customers_table, upserts_df, "customer_id")

    return run_stream_to_table(
        customers_table, updates_df, process_batch, pace, "update"
    )
