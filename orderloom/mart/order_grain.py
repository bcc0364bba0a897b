"""The mart's measures at order grain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, least, lit, zeroifnull

from orderloom.functions.dates import format_period
from orderloom.mart.favourites import (
    count_orders_by_category,
    count_orders_by_craftsman,
)
from orderloom.mart.measures import MEASURE_COLUMNS, with_order_measures
from orderloom.mart.report import CUSTOMER_LOAD_TS_COLUMN, REPORT_COLUMNS
from orderloom.operators.joins import salted_join
from orderloom.session import run_concurrently
from orderloom.sources import read_tables
from orderloom.sources.schemas import CUSTOMER_COLUMNS, LOAD_TIMESTAMP_COLUMN
from orderloom.storage import Store, materialize
from orderloom.warehouse.star import StarSchema, join_product_prices

# A customer's legacy rows are salted into splits of about this size. Splits grow larger once their
# number reaches MAX_SPLITS, which is enough to saturate any cluster.
ROWS_PER_SPLIT = 20_000
MAX_SPLITS = 20_000

ROWS_PER_TASK = 1_000_000


def _compute_order_measures(orders: DataFrame, products: DataFrame) -> DataFrame:
    period = format_period("order_created_date").alias("report_period")
    order_measures = with_order_measures(join_product_prices(orders, products))
    return order_measures.select("order_id", "customer_id", *MEASURE_COLUMNS, period)


def customer_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's measures per order, for drilling down from the monthly report."""
    orders, products, customers = read_tables(
        spark, data_dir, "f_order", "d_product", "d_customer"
    )
    return (
        _compute_order_measures(orders, products)
        .join(
            customers.withColumnRenamed(LOAD_TIMESTAMP_COLUMN, CUSTOMER_LOAD_TS_COLUMN),
            "customer_id",
        )
        .select(
            "order_id",
            *CUSTOMER_COLUMNS,
            *MEASURE_COLUMNS,
            "report_period",
            CUSTOMER_LOAD_TS_COLUMN,
        )
    )


def _count_legacy_rows(
    category_counts: DataFrame, craftsman_counts: DataFrame
) -> DataFrame:
    """Count each customer's output ``rows``: orders times categories times craftsmen."""
    rows_per_craftsman = F.sum("q_orders").cast("double") * count("*")
    return (
        category_counts.groupBy("customer_id")
        .agg(rows_per_craftsman.alias("rows"))
        .join(craftsman_counts.groupBy("customer_id").count(), "customer_id")
        .select("customer_id", (col("rows") * col("count")).alias("rows"))
    )


def _find_skewed_customers(row_counts: DataFrame) -> DataFrame:
    """Return the customers who need more than one split, with the split count as ``pieces``."""
    num_splits = least(ceil(col("rows") / ROWS_PER_SPLIT), lit(MAX_SPLITS))
    return row_counts.select("customer_id", num_splits.alias("pieces")).where(
        col("pieces") > 1
    )


def _estimate_num_partitions(row_counts: DataFrame) -> int | None:
    """Estimate the partition count, or return None if it does not exceed default parallelism."""
    num_partitions = int(
        row_counts.agg(zeroifnull(F.sum("rows"))).first()[0] // ROWS_PER_TASK
    )
    return (
        num_partitions
        if num_partitions > row_counts.sparkSession.sparkContext.defaultParallelism
        else None
    )


def customer_mart_as_written(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Build the mart in its legacy layout, for consumers that have not migrated to the monthly one.

    Instead of selecting favourites, this layout repeats every order for each of its customer's
    categories and craftsmen. The result is a Cartesian product per customer, so its measures must
    not be summed.
    """
    star = StarSchema.read(spark, data_dir)
    join_keys = ["customer_id"]
    category_counts, craftsman_counts = run_concurrently(
        spark,
        lambda: materialize(
            count_orders_by_category(star.orders, star.products, join_keys)
        ),
        lambda: materialize(
            count_orders_by_craftsman(star.orders, star.craftsmen, join_keys)
        ),
    )
    right_dfs = [
        star.customers.withColumnRenamed(
            LOAD_TIMESTAMP_COLUMN, CUSTOMER_LOAD_TS_COLUMN
        ),
        category_counts.select(
            *join_keys, col("product_type").alias("top_product_category")
        ),
        craftsman_counts.select(
            *join_keys, col("craftsman_id").alias("top_craftsman_id")
        ),
    ]
    row_counts = materialize(_count_legacy_rows(category_counts, craftsman_counts))
    skewed_customers = materialize(_find_skewed_customers(row_counts))
    orders = _compute_order_measures(star.orders, star.products)
    joined = salted_join(
        orders,
        right_dfs,
        join_keys,
        skewed_customers,
        "order_id",
        _estimate_num_partitions(row_counts),
    )
    mart = Store(spark, storage_dir).table("legacy_customer_report")
    return mart.replace(joined.select("order_id", *REPORT_COLUMNS))
