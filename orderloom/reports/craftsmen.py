"""Sales reports for craftsmen, the marketplace's sellers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from orderloom.functions.dates import format_period
from orderloom.functions.money import payout, total
from orderloom.functions.orders import order_month
from orderloom.mart.measures import aggregate_measures
from orderloom.operators.joins import join_null_safe, join_lookup
from orderloom.operators.ranking import filter_top_ranks, mode_per_group
from orderloom.sources import read_tables
from orderloom.sources.schemas import LOAD_TIMESTAMP_COLUMN
from orderloom.storage import Store, materialize
from orderloom.warehouse.star import StarSchema, join_product_prices


def craftsman_report(star: StarSchema) -> DataFrame:
    """Build one row per craftsman and month from the orders that match all three dimensions."""
    group_cols = ["craftsman_id", "month"]
    matched_orders = join_lookup(
        star.orders, star.customers, ["customer_id"], "left_semi"
    )
    # Materialize once for three aggregations; this is cheaper than repeating the fact table joins.
    sales = materialize(
        join_product_prices(matched_orders, star.products).drop(
            "order_id", "product_id", LOAD_TIMESTAMP_COLUMN
        )
    )
    sales = sales.select("*", order_month())

    measures = aggregate_measures(sales, group_cols)
    customer_counts = sales.groupBy(group_cols).agg(
        count_distinct("customer_id").alias("q_customers")
    )
    category_counts = sales.groupBy(*group_cols, "product_type").count()
    top_categories = mode_per_group(
        category_counts, group_cols, "product_type", "count"
    )
    return (
        join_null_safe(
            join_null_safe(measures, customer_counts, group_cols),
            top_categories,
            group_cols,
            "left",
        )
        .join(star.craftsmen, "craftsman_id")
        .select(
            "craftsman_id",
            format_period("month").alias("report_period"),
            "craftsman_name",
            "craftsman_email",
            "sum_paid",
            "sum_got",
            payout(col("sum_paid")).alias("sum_payout"),
            "q_orders",
            "q_customers",
            "median_days_complete_order",
            "count_order_done",
            "count_order_not_done",
            col("product_type").alias("top_product_category"),
        )
    )


def craftsman_monthly_report(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Write each craftsman's monthly sales, fee, payout, customers, lead time and top category."""
    report = craftsman_report(StarSchema.read(spark, data_dir))
    return Store(spark, storage_dir).table("craftsman_report").replace(report)


def top_craftsmen_per_category(
    spark: SparkSession, data_dir: str, ranks: int = 10
) -> DataFrame:
    """Find the best-selling craftsmen per category and month, with their share of its sales."""
    orders, products, craftsmen = read_tables(
        spark, data_dir, "f_order", "d_product", "d_craftsman"
    )
    group_cols = ["month", "product_type"]
    valid_products = products.where(
        col("product_type").isNotNull() & (col("product_price") > 0)
    )
    sales = materialize(
        join_product_prices(orders.dropna(subset="order_created_date"), valid_products)
        .groupBy(order_month(), "product_type", "craftsman_id")
        .agg(count("*").alias("q_orders"), total("product_price").alias("sum_paid"))
        .join(craftsmen.select("craftsman_id", "craftsman_name"), "craftsman_id")
    )
    category_totals = sales.groupBy(group_cols).agg(
        F.sum("sum_paid").cast("double").alias("market")
    )
    return (
        filter_top_ranks(sales, group_cols, "sum_paid", ranks, "sales_rank")
        .join(category_totals, group_cols)
        .select(
            format_period("month").alias("report_period"),
            "product_type",
            "craftsman_id",
            "craftsman_name",
            "sales_rank",
            "q_orders",
            "sum_paid",
            (col("sum_paid").cast("double") / col("market")).alias("share"),
        )
    )
