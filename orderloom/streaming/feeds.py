"""Streaming jobs that append deduplicated records from the order feeds.

Previously seen records are looked up in the stored tables rather than held in streaming state. Each
micro-batch is then a regular batch query, which deduplicates before the shuffle and splits skewed
joins; stateful operators do neither. The tables are range-partitioned by order id, and a batch
reads only the partitions it touches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null

from orderloom.operators.joins import join_null_safe, join_lookup
from orderloom.operators.sets import union_with_tag
from orderloom.sources import read_sources
from orderloom.staging.conform import NORMALIZED_SOURCE, SOURCES, WIDE_SOURCE
from orderloom.staging.consolidate import STAGED_ORDERS_TABLE, union_source_records
from orderloom.storage import Store, Table, materialized
from orderloom.streaming.runner import (
    AVAILABLE_NOW,
    FEED_COLUMN,
    TriggerConfig,
    run_stream_to_table,
    stream_feeds,
    stream_table,
)


def _read_stored_for_batch(table: Table, batch_df: DataFrame) -> DataFrame:
    """Return stored rows matching the batch's order ids. A small batch needs no shuffle join."""
    order_ids = batch_df.select("order_id").distinct()
    return join_null_safe(
        table.read(near=batch_df), order_ids, ["order_id"], "left_semi"
    )


def _exclude_known_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    return join_null_safe(df, existing_df, df.columns, "left_anti")


def stream_consolidate_sources(
    spark: SparkSession,
    data_dir: str,
    storage_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the four order feeds into the staging table, dropping duplicate records."""
    staging_table = (
        Store(spark, storage_dir).table(STAGED_ORDERS_TABLE).partitioned_by("order_id")
    )
    feeds = {
        source.feed: stream_table(spark, data_dir, source.feed, pace)
        for source in SOURCES
    }
    lookups = read_sources(
        spark, data_dir, *(name for source in SOURCES for name in source.lookups)
    )

    def process_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        with materialized(batch_df.distinct()) as deduped_df:
            new_df = (
                _exclude_known_rows(
                    deduped_df, _read_stored_for_batch(staging_table, deduped_df)
                )
                if staging_table.exists()
                else deduped_df
            )
            staging_table.append(new_df, batch_id=batch_id)

    return run_stream_to_table(
        staging_table, union_source_records(feeds | lookups), process_batch, pace
    )


def _match_new_reports(reports_df: DataFrame) -> DataFrame:
    """Join the reports of shops 1 and 3 on order id, keeping pairs where either side ``is_new``."""

    def select_shop_reports(feed: str, shop_number: int) -> DataFrame:
        return reports_df.where(col(FEED_COLUMN) == feed).select(
            "order_id",
            col("order_status").alias(f"status_{shop_number}"),
            col("product_price").alias(f"price_{shop_number}"),
            col("is_new").alias(f"is_new_{shop_number}"),
        )

    shop1_df = select_shop_reports(WIDE_SOURCE.feed, 1)
    shop3_df = select_shop_reports(NORMALIZED_SOURCE.feed, 3)
    pairs_df = join_lookup(
        shop1_df.where("is_new_1"), shop3_df, ["order_id"]
    ).unionByName(
        join_lookup(
            shop1_df.where(~col("is_new_1")), shop3_df.where("is_new_3"), ["order_id"]
        )
    )
    values_match = equal_null("status_1", "status_3") & equal_null("price_1", "price_3")
    return pairs_df.drop("is_new_1", "is_new_3").withColumn("agree", values_match)


def stream_double_reported_orders(
    spark: SparkSession,
    data_dir: str,
    storage_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Detect orders reported by both shops 1 and 3, and flag whether status and price match."""
    store = Store(spark, storage_dir)
    matches_table = store.table("double_reported_orders")
    reports_table = store.table("order_reports").partitioned_by("order_id")

    def process_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        with materialized(batch_df.distinct()) as deduped_df:
            existing_df = (
                _read_stored_for_batch(reports_table, deduped_df)
                if reports_table.exists()
                else deduped_df.limit(0)
            )
            tagged_df = union_with_tag(
                {
                    True: _exclude_known_rows(deduped_df, existing_df),
                    False: existing_df,
                },
                "is_new",
            )
            with materialized(tagged_df) as reports_df:
                # Write matches first: once the reports are stored, a replay won't see them as new.
                matches_table.append(_match_new_reports(reports_df), batch_id=batch_id)
                reports_table.append(
                    reports_df.where("is_new").drop("is_new"), batch_id=batch_id
                )

    stream_df = (
        stream_feeds(spark, data_dir, [WIDE_SOURCE.feed, NORMALIZED_SOURCE.feed], pace)
        .dropna(subset="order_id")
        .select(FEED_COLUMN, "order_id", "order_status", "product_price")
    )
    return run_stream_to_table(matches_table, stream_df, process_batch, pace)
