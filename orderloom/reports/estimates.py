"""Approximate reports based on sketches, whose size is bounded regardless of row count."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    zeroifnull,
)

from orderloom.functions.dates import format_period
from orderloom.functions.orders import order_month
from orderloom.functions.text import email_key
from orderloom.operators.joins import join_lookup
from orderloom.operators.sets import union_with_tag
from orderloom.reports.buyers import compute_monthly_spend
from orderloom.reports.fulfilment import ALL_PERIODS, PERCENTILES
from orderloom.sources import read_table, read_tables
from orderloom.sources.schemas import DIMENSION_IDS
from orderloom.storage import materialize
from orderloom.warehouse.identity import CUSTOMER_SOURCE_TABLES
from orderloom.warehouse.star import CUSTOMER, join_product_prices

# Sketch sizes and their error bounds.
HLL_BITS = 14  # 0.8% standard error
THETA_BITS = 16  # 0.4% standard error
QUANTILE_ACCURACY = 2_000  # rank error within 0.05%
MAX_TRACKED_KEYS = 10_000  # count error within 0.03% of the total row count

TRAILING_MONTHS = 12

HEAVY_HITTER_SHARE = 0.0015
"""Leaves margin for sketch error: ids below 0.1% are never reported, ids above 0.2% always are."""

MERGE_GROUPS = 64
"""Number of groups for partial merges, so that no single task merges all of a column's sketches."""


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per category for each month and the trailing twelve months."""
    orders, products = read_tables(spark, data_dir, "f_order", "d_product")
    monthly_sketches = (
        join_product_prices(
            orders.dropna(subset=["order_created_date", "customer_id"]), products
        )
        .groupBy("product_type", order_month())
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", HLL_BITS).alias("buyers"),
        )
    )
    # Explode the monthly sketches, rather than the orders, across the following eleven months.
    is_report_month = col("months_on") == 0
    return (
        monthly_sketches.withColumn(
            "months_on", explode(lit(list(range(TRAILING_MONTHS))))
        )
        .groupBy(
            "product_type",
            format_period(add_months("month", col("months_on"))).alias("report_period"),
        )
        .agg(
            F.max(when(is_report_month, col("orders"))).alias("q_orders"),
            F.max(when(is_report_month, hll_sketch_estimate("buyers"))).alias(
                "customers_month"
            ),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("customers_12_months"),
        )
        .dropna(subset="q_orders")
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of monthly customer spend, per month and over all months."""
    orders, customers, products = read_tables(
        spark, data_dir, "f_order", "d_customer", "d_product"
    )
    sales = join_product_prices(orders, products.dropna(subset="product_price"))
    periods = explode(array(format_period("month"), lit(ALL_PERIODS))).alias(
        "report_period"
    )
    monthly_spend = materialize(
        compute_monthly_spend(sales, customers).select("month", "spend")
    )
    monthly_spend = monthly_spend.select(periods, "spend")
    approx_percentiles = percentile_approx(
        "spend", list(PERCENTILES.values()), QUANTILE_ACCURACY
    )
    estimates = monthly_spend.groupBy("report_period").agg(
        approx_percentiles.alias("estimates")
    )

    # The sketch uses doubles, so a very large estimate may not equal any actual spend. Snap it to
    # the nearer of its two neighbors, which min and max aggregates find without a sort.
    spend = col("spend")
    neighbor_aggs = []
    percentile_cols = []
    for i, name in enumerate(PERCENTILES):
        estimate = col("estimates")[i]
        neighbor_aggs += [
            F.max(estimate).alias(name),
            F.max(when(spend <= estimate, spend)).alias(f"{name}_below"),
            F.min(when(spend >= estimate, spend)).alias(f"{name}_above"),
        ]
        below = col(f"{name}_below")
        above = col(f"{name}_above")
        above_is_nearer = below.isNull() | (above - col(name) < col(name) - below)
        percentile_cols.append(
            when(above_is_nearer, above).otherwise(below).alias(f"{name}_spend")
        )

    # Broadcast the estimates (one row per period); a shuffle join would skew on the ``all`` key.
    by_period = join_lookup(
        monthly_spend, broadcast(estimates), ["report_period"]
    ).groupBy("report_period")
    period_stats = by_period.agg(count("*").alias("q_spends"), *neighbor_aggs)
    return period_stats.select("report_period", "q_spends", *percentile_cols)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers, products and craftsmen with a large share of all orders."""
    orders = read_table(spark, data_dir, "f_order")
    ids = orders.unpivot([], list(DIMENSION_IDS), "column_name", "id")
    max_tracked = lit(MAX_TRACKED_KEYS)
    sketches = (
        ids.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(
            count("*").alias("orders"),
            call_function("approx_top_k_accumulate", col("id"), max_tracked).alias(
                "sketch"
            ),
        )
        .groupBy("column_name")
        .agg(
            F.sum("orders").alias("orders"),
            call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
                "sketch"
            ),
        )
    )
    frequent_items = inline(
        call_function("approx_top_k_estimate", col("sketch"), max_tracked)
    )
    return (
        sketches.select(
            "column_name", "orders", frequent_items.alias("id", "estimated_orders")
        )
        .dropna(subset="id")
        .where(col("estimated_orders") >= HEAVY_HITTER_SHARE * col("orders"))
        .drop("orders")
    )


def approx_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer overlap between each pair of customer tables, matching on email."""
    table_names = sorted([CUSTOMER.table, *CUSTOMER_SOURCE_TABLES])
    emails_by_table = {
        name: df.select(email_key("customer_email").alias("email"))
        for name, df in zip(
            table_names, read_tables(spark, data_dir, *table_names), strict=True
        )
    }

    def pivot_sketch(table_name: str) -> Column:
        return F.max(when(col("table") == table_name, col("sketch"))).alias(table_name)

    # Aggregate down to a single row with one sketch column per table.
    sketches = (
        union_with_tag(emails_by_table, "table")
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("table", "merge_group")
        .agg(theta_sketch_agg("email", THETA_BITS).alias("sketch"))
        .groupBy("table")
        .agg(theta_union_agg("sketch", THETA_BITS).alias("sketch"))
        .agg(*(pivot_sketch(name) for name in table_names))
    )

    def estimate_cardinality(sketch: Column | str, output_col: str) -> Column:
        return zeroifnull(theta_sketch_estimate(sketch)).alias(output_col)

    overlaps = [
        struct(
            lit(table_a).alias("table_a"),
            lit(table_b).alias("table_b"),
            estimate_cardinality(table_a, "customers_a"),
            estimate_cardinality(table_b, "customers_b"),
            estimate_cardinality(
                theta_intersection(table_a, table_b), "shared_customers"
            ),
        )
        for table_a, table_b in combinations(table_names, 2)
    ]
    return sketches.select(inline(array(*overlaps)))
