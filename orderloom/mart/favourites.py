"""Each customer's most ordered categories and craftsmen.

Categories and craftsmen are deliberately aggregated separately: an order with an unknown product
still counts towards its craftsman, and vice versa.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from orderloom.functions.dates import format_period
from orderloom.functions.orders import order_month
from orderloom.operators.ranking import (
    rank_by_count,
    filter_top_with_ties,
    mode_per_group,
)
from orderloom.operators.sets import union_with_tag
from orderloom.sources import read_tables
from orderloom.storage import materialize
from orderloom.warehouse.star import StarSchema, join_product_prices


def count_orders_by_category(
    orders: DataFrame, products: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count orders of known products by ``group_cols`` and product type, as ``q_orders``."""
    grouped = join_product_prices(orders, products).groupBy(*group_cols, "product_type")
    return grouped.agg(count("*").alias("q_orders"))


def count_orders_by_craftsman(
    orders: DataFrame, craftsmen: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count orders by ``group_cols`` and known craftsman, as ``q_orders``."""
    counts = orders.groupBy(*group_cols, "craftsman_id").agg(
        count("*").alias("q_orders")
    )
    return counts.join(craftsmen, "craftsman_id", "left_semi")


def get_top_categories(
    orders: DataFrame, products: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the ``top_product_category`` of each group that has a non-null product type."""
    counts = count_orders_by_category(orders, products, group_cols)
    top_categories = mode_per_group(counts, group_cols, "product_type", "q_orders")
    return top_categories.withColumnRenamed("product_type", "top_product_category")


def with_top_craftsman(star: StarSchema) -> DataFrame:
    """Return customers with their all-time ``top_craftsman_id``, breaking ties by smallest id.

    Customers with no orders from a known craftsman are excluded.
    """
    group_cols = ["customer_id"]
    counts = count_orders_by_craftsman(star.orders, star.craftsmen, group_cols)
    top_craftsmen = mode_per_group(counts, group_cols, "craftsman_id", "q_orders")
    return star.customers.join(
        top_craftsmen.toDF(*group_cols, "top_craftsman_id"), group_cols
    )


def customer_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most ordered category and craftsman over their full history."""
    star = StarSchema.read(spark, data_dir)
    top_categories = get_top_categories(star.orders, star.products, ["customer_id"])
    customers = with_top_craftsman(star).join(top_categories, "customer_id", "left")
    return customers.select("customer_id", "top_product_category", "top_craftsman_id")


def rank_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's categories by order count. A null type counts as 0 and ranks last."""
    orders, customers, products = read_tables(
        spark, data_dir, "f_order", "d_customer", "d_product"
    )
    group_cols = ["customer_id"]
    has_product_type = col("product_type").isNotNull()
    counts = (
        count_orders_by_category(orders, products, group_cols)
        .join(customers, group_cols, "left_semi")
        .withColumn("q_products", when(has_product_type, col("q_orders")).otherwise(0))
    )
    ranked = rank_by_count(counts, group_cols, "q_products", "top_product")
    return ranked.select("customer_id", "top_product", "product_type", "q_products")


def rank_craftsmen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's craftsmen by order count."""
    orders, customers, craftsmen = read_tables(
        spark, data_dir, "f_order", "d_customer", "d_craftsman"
    )
    group_cols = ["customer_id"]
    counts = count_orders_by_craftsman(orders, craftsmen, group_cols)
    ranked = rank_by_count(counts, group_cols, "q_orders", "top_craftsman")
    return ranked.join(customers.select(group_cols), group_cols).select(
        "customer_id",
        "top_craftsman",
        "craftsman_id",
        col("q_orders").alias("q_craftsman"),
    )


def monthly_favourites_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's most ordered category and craftsman per month, including ties."""
    star = StarSchema.read(spark, data_dir)
    orders = star.orders.select("*", order_month())
    group_cols = ["customer_id", "month"]

    # Rank categories and craftsmen separately so that no task holds both sets of counts.
    def get_favourites(counts: DataFrame, value_col: str) -> DataFrame:
        top_rows = filter_top_with_ties(
            counts.where(col(value_col).isNotNull()), group_cols, "q_orders", "winners"
        )
        matched = top_rows.join(star.customers.select("customer_id"), "customer_id")
        return materialize(
            matched.withColumn("favourite", col(value_col).cast("string")).drop(
                value_col
            )
        )

    # A shuffle hash join holds only one partition of products per task; a sort-merge join would
    # also buffer that partition's orders.
    products = star.products.hint("shuffle_hash")
    favourites_by_kind = {
        "category": get_favourites(
            count_orders_by_category(orders, products, group_cols), "product_type"
        ),
        "craftsman": get_favourites(
            count_orders_by_craftsman(orders, star.craftsmen, group_cols),
            "craftsman_id",
        ),
    }
    return union_with_tag(favourites_by_kind, "kind").select(
        "customer_id",
        format_period("month").alias("report_period"),
        "kind",
        "favourite",
        "q_orders",
        "winners",
    )
