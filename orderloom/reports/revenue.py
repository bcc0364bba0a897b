"""Platform sales and revenue reports."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_format,
    desc,
    inline,
    lag,
    lit,
    struct,
    trunc,
    when,
)

from orderloom.functions.dates import PERIOD_FORMAT, format_period
from orderloom.functions.logic import first_matching_label
from orderloom.functions.money import AMOUNT, platform_fee, total
from orderloom.functions.orders import order_month
from orderloom.operators.asof import as_of
from orderloom.operators.running import running_totals
from orderloom.operators.sets import union_all
from orderloom.sources import read_tables
from orderloom.warehouse.history import PRICE_FEEDS
from orderloom.warehouse.star import join_product_prices


class RollupLevel(NamedTuple):
    """A rollup level: its time granularity, if any, and whether it groups by product type."""

    unit: str | None
    by_type: bool


ROLLUP_LEVELS = {
    "month_type": RollupLevel("month", True),
    "month": RollupLevel("month", False),
    "year_type": RollupLevel("year", True),
    "year": RollupLevel("year", False),
    "type": RollupLevel(None, True),
    "total": RollupLevel(None, False),
}
PERIOD_FORMATS = {"month": PERIOD_FORMAT, "year": "yyyy"}

# Cumulative revenue thresholds, in percent. A product gets the first class whose threshold
# exceeds the combined revenue share of all higher-ranked products.
ABC_PERCENTAGES = {"A": 80, "B": 95, "C": 100}


def _is_first_purchase(level: RollupLevel) -> Column:
    """Flag each customer's first (month, product type) row within each group of ``level``."""
    keys = ["customer_id", "product_type"] if level.by_type else ["customer_id"]
    prev_month = lag("month").over(
        Window.partitionBy(keys).orderBy("month", "product_type")
    )
    is_first = prev_month.isNull()
    if level.unit:
        is_first |= prev_month < trunc("month", level.unit)
    return is_first & col("customer_id").isNotNull()


def _rollup_contribution(name: str, level: RollupLevel) -> Column:
    """Build a struct of a row's grouping keys at ``level`` and its count of first-time buyers."""
    period = (
        date_format("month", PERIOD_FORMATS[level.unit]) if level.unit else lit(None)
    )
    return struct(
        lit(name).alias("level"),
        period.alias("period"),
        (col("product_type") if level.by_type else lit(None)).alias("product_type"),
        col(f"first_in_{name}").alias("buyers"),
    )


def platform_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, fees, orders and distinct buyers by month, year and type, with subtotals.

    Counting each buyer only at their first purchase in a group makes distinct counts additive. All
    six levels can then be derived from one small aggregate, without shuffling each buyer six times.
    """
    orders, products = read_tables(spark, data_dir, "f_order", "d_product")
    first_flags = {
        f"first_in_{name}": _is_first_purchase(level)
        for name, level in ROLLUP_LEVELS.items()
    }
    contributions = array(
        *(_rollup_contribution(name, level) for name, level in ROLLUP_LEVELS.items())
    )
    q_orders = F.sum("q_orders").alias("q_orders")
    sum_paid = total("sum_paid").alias("sum_paid")
    return (
        join_product_prices(orders.dropna(subset="order_created_date"), products)
        .groupBy("customer_id", order_month(), "product_type")
        .agg(F.count("*").alias("q_orders"), total("product_price").alias("sum_paid"))
        .repartition("customer_id")
        .withColumns(first_flags)
        .groupBy("month", "product_type")
        .agg(q_orders, sum_paid, *(count_if(name).alias(name) for name in first_flags))
        .select(inline(contributions), "q_orders", "sum_paid")
        .groupBy("level", "period", "product_type")
        .agg(q_orders, F.sum("buyers").alias("q_customers"), sum_paid)
        .withColumn("sum_got", platform_fee(col("sum_paid")))
    )


def product_revenue_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sold products by revenue and assign ABC classes by cumulative revenue share."""
    orders, products = read_tables(spark, data_dir, "f_order", "d_product")
    order_counts = orders.groupBy("product_id").agg(F.count("*").alias("q_orders"))
    revenue = (col("q_orders") * col("product_price")).cast(AMOUNT)
    revenue_df = join_product_prices(
        order_counts, products.where(col("product_price") > 0)
    ).select("product_id", "q_orders", revenue.alias("revenue"))
    ranked_df, totals = running_totals(
        revenue_df,
        order=[desc("revenue"), "product_id"],
        weights={"position": lit(1), "earned": col("revenue")},
    )
    total_revenue = lit(totals["earned"])
    preceding_revenue = (col("earned") - col("revenue")).cast(AMOUNT)
    abc_class = first_matching_label(
        {
            name: preceding_revenue * 100 < total_revenue * pct
            for name, pct in ABC_PERCENTAGES.items()
        }
    )
    return ranked_df.select(
        *revenue_df.columns,
        "position",
        (col("earned").cast("double") / total_revenue.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def price_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue and fees at current prices with those at prices as of the order date."""
    orders, products, *feeds = read_tables(
        spark, data_dir, "f_order", "d_product", *PRICE_FEEDS
    )
    product_day_keys = ["product_id", "order_created_date"]
    price_history = (
        union_all(df.select(*product_day_keys, "product_price") for df in feeds)
        .groupBy(product_day_keys)
        .agg(F.min("product_price").alias("price_then"))
    )
    daily_sales = (
        orders.dropna(subset=product_day_keys).groupBy(product_day_keys).count()
    )
    daily_sales = as_of(
        daily_sales, price_history, ["product_id"], "order_created_date", "price_then"
    )

    count = col("count")
    old_price = col("price_then")
    current_price = col("product_price")
    return (
        join_product_prices(daily_sales, products)
        .where(old_price.isNotNull() & current_price.isNotNull())
        .groupBy(
            format_period("order_created_date").alias("report_period"), "product_type"
        )
        .agg(
            F.sum(count).alias("q_orders"),
            F.sum(when(old_price != current_price, count).otherwise(0)).alias(
                "repriced_orders"
            ),
            total(old_price * count).alias("amount_then"),
            total(current_price * count).alias("amount_now"),
        )
        .withColumn(
            "fee_difference", platform_fee(col("amount_now") - col("amount_then"))
        )
    )
