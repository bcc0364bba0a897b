"""Streaming jobs that incrementally refresh reports as orders arrive in the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, sequence

from orderloom.functions.money import platform_fee, total
from orderloom.mart.report import build_monthly_report
from orderloom.sources import read_table, read_tables
from orderloom.storage import Store, materialized, replace_keys
from orderloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream_to_table,
    stream_table,
)
from orderloom.warehouse.star import FACT_TABLE, StarSchema, join_product_prices

WINDOW_DAYS = 7


def stream_refresh_mart(
    spark: SparkSession,
    data_dir: str,
    storage_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a customer report that is exact for the orders received so far.

    Each micro-batch recomputes the affected customers from their stored order history. The history
    and the report are range-partitioned by customer id, and a batch reads and writes only the
    partitions it touches.
    """
    store = Store(spark, storage_dir)
    mart_table = store.table("live_customer_report").partitioned_by("customer_id")
    history_table = store.table("received_orders").partitioned_by("customer_id")
    dimensions = read_tables(spark, data_dir, "d_customer", "d_product", "d_craftsman")

    def process_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        with materialized(batch_df) as orders_df:
            history_table.append(orders_df, batch_id=batch_id)
            affected_ids = orders_df.select("customer_id").dropna().distinct()
            affected_star = StarSchema(
                history_table.read(near=affected_ids), *dimensions
            ).only_customers(affected_ids)
            with materialized(affected_star.orders) as history_df:
                report_df = build_monthly_report(
                    affected_star._replace(orders=history_df)
                )
                replace_keys(
                    mart_table,
                    report_df,
                    "customer_id",
                    covering=affected_ids,
                    batch_id=batch_id,
                )

    return run_stream_to_table(
        mart_table, stream_table(spark, data_dir, FACT_TABLE, pace), process_batch, pace
    )


def _aggregate_window_totals(sales_df: DataFrame) -> DataFrame:
    return (
        sales_df.groupBy("window_start", "product_type")
        .agg(F.sum("q_orders").alias("q_orders"), total("sum_paid").alias("sum_paid"))
        .withColumn("sum_got", platform_fee(col("sum_paid")))
    )


def stream_rolling_platform_fee(
    spark: SparkSession,
    data_dir: str,
    storage_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain sales and platform fee per category over seven-day windows that slide daily.

    The table has one row per day and category, so it is small enough to overwrite on every batch.
    """
    totals_table = Store(spark, storage_dir).table("rolling_platform_fee")
    products_df = read_table(spark, data_dir, "d_product")

    def process_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        order_date = col("order_created_date")
        window_starts = sequence(date_sub(order_date, WINDOW_DAYS - 1), order_date)
        # Pre-aggregate by day so that only daily totals are exploded across their windows.
        sales_df = (
            join_product_prices(batch_df.where(order_date.isNotNull()), products_df)
            .groupBy(order_date, "product_type")
            .agg(count("*").alias("q_orders"), total("product_price").alias("sum_paid"))
            .withColumn("window_start", explode(window_starts))
        )
        if totals_table.exists():
            sales_df = sales_df.unionByName(
                totals_table.read(), allowMissingColumns=True
            )
        totals_table.replace(_aggregate_window_totals(sales_df), batch_id=batch_id)

    orders_df = stream_table(spark, data_dir, FACT_TABLE, pace)
    orders_df = orders_df.select("product_id", "order_created_date")
    return run_stream_to_table(totals_table, orders_df, process_batch, pace)
