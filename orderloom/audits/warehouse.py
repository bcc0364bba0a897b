"""Audits of the loaded warehouse, and reconciliation of the mart against it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from orderloom.functions.dates import format_period
from orderloom.functions.logic import first_matching_label, null_safe_equal
from orderloom.functions.money import sum_or_zero
from orderloom.functions.orders import DONE, has_status, order_month
from orderloom.mart.favourites import count_orders_by_craftsman
from orderloom.mart.report import MART_TABLE, build_monthly_report
from orderloom.operators.joins import (
    flag_unique_key_matches,
    flag_key_matches,
    join_lookup,
)
from orderloom.operators.sets import union_all, union_with_tag
from orderloom.sources import read_sources, read_table
from orderloom.sources.schemas import FACT_COLUMNS, LOAD_TIMESTAMP_COLUMN
from orderloom.staging.conform import INTERNAL_SOURCES
from orderloom.storage import Store
from orderloom.warehouse.star import DIMENSIONS, Dimension, StarSchema

NORMAL_LAG_DAYS = 1
"""Loads run nightly, so a change normally reaches the warehouse the next day."""


def warehouse_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys in the fact table that have no matching dimension row, including nulls."""
    star = StarSchema.read(spark, data_dir)

    def find_orphans(dimension: Dimension) -> DataFrame:
        return (
            star.orders.groupBy(dimension.id)
            .agg(
                count("*").alias("q_orders"),
                F.min("order_created_date").alias("first_order_date"),
                F.max("order_created_date").alias("last_order_date"),
            )
            .join(star.rows_of(dimension), dimension.id, "left_anti")
            .withColumnRenamed(dimension.id, "missing_id")
        )

    return union_with_tag(
        {dim.table: find_orphans(dim) for dim in DIMENSIONS}, "dimension"
    )


def source_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each internal order is missing from, matches or differs from the fact table."""
    feeds = read_sources(spark, data_dir, *(source.feed for source in INTERNAL_SOURCES))
    feeds_by_bitmask = {
        1 << bit: df.select(*FACT_COLUMNS) for bit, df in enumerate(feeds.values())
    }
    versions = (
        union_with_tag(feeds_by_bitmask, "feeds")
        .groupBy(*FACT_COLUMNS)
        .agg(bit_or("feeds").alias("feeds"))
    )
    fact = read_table(spark, data_dir, "f_order")
    loaded = fact.select("order_id", struct(*FACT_COLUMNS).alias("loaded"))

    is_match = null_safe_equal(struct(*FACT_COLUMNS), col("loaded"), FACT_COLUMNS)
    outcome = (
        when(count("loaded") == 0, "missing")
        .when(bool_and(is_match), "same")
        .when(bool_or(is_match), "mixed")
        .otherwise("different")
    )
    return (
        join_lookup(versions.dropna(subset="order_id"), loaded, ["order_id"], "left")
        .groupBy("order_id", col("loaded.order_status").alias("warehouse_status"))
        .agg(
            bit_count(bit_or("feeds")).cast("long").alias("feeds"),
            count("*").alias("versions"),
            outcome.alias("outcome"),
        )
        .select("order_id", "feeds", "versions", "outcome", "warehouse_status")
    )


def load_lag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order counts per load date, and the lag between each order's last change and load."""
    load_date = col(LOAD_TIMESTAMP_COLUMN).cast("date")
    lag_days = datediff(
        load_date, greatest("order_created_date", "order_completion_date")
    )
    return (
        read_table(spark, data_dir, "f_order")
        .groupBy(load_date.alias("load_date"))
        .agg(
            count("*").alias("q_orders"),
            count_distinct(LOAD_TIMESTAMP_COLUMN).alias("batches"),
            count_if(has_status(DONE) & (lag_days > NORMAL_LAG_DAYS)).alias(
                "late_orders"
            ),
            avg(lag_days).alias("mean_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )


def reconcile_monthly_totals(mart: DataFrame, star: StarSchema) -> DataFrame:
    """Compare monthly mart and fact table totals, counting excluded orders by reason.

    The two sides are computed independently. If the mart is correct, ``fact_orders`` equals
    ``mart_orders`` plus the three exclusion counts.
    """
    join_keys = ["customer_id"]
    products = star.products.select(
        "product_id", "product_price", lit(True).alias("has_product")
    )
    monthly_totals = (
        star.orders.join(products, "product_id", "left")
        .groupBy(*join_keys, order_month(), "has_product")
        .agg(count("*").alias("orders"), F.sum("product_price").alias("amount"))
    )
    monthly_totals = flag_unique_key_matches(
        monthly_totals, star.customers, join_keys, "has_customer"
    )
    monthly_totals = flag_key_matches(
        monthly_totals,
        count_orders_by_craftsman(star.orders, star.craftsmen, join_keys),
        join_keys,
        "has_craftsman",
    )
    reasons = {
        "no_customer": ~col("has_customer"),
        "no_product": col("has_product").isNull(),
        "no_craftsman": ~col("has_craftsman"),
    }
    fact_totals = monthly_totals.select(
        format_period("month").alias("report_period"),
        first_matching_label(reasons).alias("reason"),
        "orders",
        "amount",
    )
    mart_totals = mart.select("report_period", "q_orders", "sum_paid")

    def sum_counts(column: Column | str, name: str) -> Column:
        return zeroifnull(F.sum(column)).alias(name)

    return (
        union_all([fact_totals, mart_totals], fill_missing=True)
        .groupBy("report_period")
        .agg(
            sum_counts("orders", "fact_orders"),
            sum_counts("q_orders", "mart_orders"),
            *(
                sum_counts(when(col("reason") == name, col("orders")), name)
                for name in reasons
            ),
            sum_or_zero("amount").alias("fact_amount"),
            sum_or_zero("sum_paid").alias("mart_amount"),
        )
    )


def mart_reconciliation(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Reconcile the report's monthly totals with the fact table, accounting for excluded orders.

    Checks the mart stored in ``storage_dir`` if given, otherwise a newly built report.
    """
    star = StarSchema.read(spark, data_dir)
    if storage_dir:
        return reconcile_monthly_totals(
            Store(spark, storage_dir).table(MART_TABLE).read(), star
        )
    return reconcile_monthly_totals(build_monthly_report(star), star)
