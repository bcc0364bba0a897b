"""Order fulfilment reports: daily backlog, overdue orders and completion times."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    percentile,
    posexplode,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from orderloom import defaults
from orderloom.functions.dates import format_period
from orderloom.functions.money import AMOUNT
from orderloom.functions.orders import DONE, completion_days, has_status, order_month
from orderloom.operators.joins import join_lookup
from orderloom.sources import read_table, read_tables
from orderloom.warehouse.star import join_product_prices

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
ALL_PERIODS = "all"

MIN_DURATION_SAMPLES = 5
"""Craftsmen with fewer completed orders fall back to the marketplace-wide median duration."""

OVERDUE_FACTOR = 2


def _compute_daily_deltas(priced_orders: DataFrame) -> DataFrame:
    """Aggregate opened and completed counts and net amount opened per category and ``event_day``.

    Each order produces at most two events, regardless of how long it stays open.
    """
    events = posexplode(array("order_created_date", "order_completion_date"))
    is_completion = col("event") == 1
    price = col("product_price")
    return (
        priced_orders.select("product_type", price, events.alias("event", "event_day"))
        .dropna(subset="event_day")
        .groupBy("product_type", "event_day")
        .agg(
            count_if(~is_completion).alias("opened"),
            count_if(is_completion).alias("completed"),
            F.sum(when(is_completion, -price).otherwise(price)).alias("amount"),
        )
    )


def _compute_daily_balances(
    daily_deltas: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute running balances from the daily deltas and forward-fill days without events."""
    category_window = Window.partitionBy("product_type").orderBy("event_day")
    cumulative_window = category_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Each category's first row also generates the zero-filled days before its first event.
    interval_start = when(row_number().over(category_window) > 1, col("event_day"))
    interval_end = date_sub(lead("event_day").over(category_window), 1)
    balances = daily_deltas.withColumns(
        {
            "open_orders": F.sum(col("opened") - col("completed")).over(
                cumulative_window
            ),
            "open_amount": F.sum("amount").over(cumulative_window),
            "since": greatest(interval_start, lit(first_day)),
            "until": least(interval_end, lit(last_day)),
        }
    )
    is_event_day = col("day") == col("event_day")
    is_on_or_after_event = col("day") >= col("event_day")
    return (
        balances.where(col("since") <= col("until"))
        .withColumn("day", explode(sequence("since", "until")))
        .select(
            "day",
            "product_type",
            when(is_event_day, col("opened")).otherwise(0).alias("opened"),
            when(is_event_day, col("completed")).otherwise(0).alias("completed"),
            when(is_on_or_after_event, col("open_orders"))
            .otherwise(0)
            .alias("open_orders"),
            zeroifnull(when(is_on_or_after_event, col("open_amount")))
            .cast(AMOUNT)
            .alias("open_amount"),
        )
    )


def daily_order_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = defaults.FIRST_TRADING_DAY,
    report_date: date = defaults.REPORT_DATE,
) -> DataFrame:
    """Return opened, completed and open order counts and the open amount per day and category.

    Covers ``first_day`` through the day before ``report_date``. Excludes orders with no creation
    date, done orders with no completion date, and orders completed before they were created.
    """
    orders, products = read_tables(spark, data_dir, "f_order", "d_product")
    created_date = col("order_created_date")
    completion_date = col("order_completion_date")
    is_open = completion_date.isNull() & ~col("order_status").eqNullSafe(DONE)
    valid_orders = orders.where(
        created_date.isNotNull() & (is_open | (completion_date >= created_date))
    )
    daily_deltas = _compute_daily_deltas(join_product_prices(valid_orders, products))
    return _compute_daily_balances(
        daily_deltas, first_day, report_date - timedelta(days=1)
    )


def overdue_open_orders(
    spark: SparkSession, data_dir: str, report_date: date = defaults.REPORT_DATE
) -> DataFrame:
    """Return open orders older than twice their craftsman's median completion time."""
    orders = read_table(spark, data_dir, "f_order")
    duration_counts = (
        orders.where(has_status(DONE) & (completion_days() >= 0))
        .groupBy("craftsman_id", completion_days().alias("days"))
        .count()
    )
    median_days = percentile("days", 0.5, col("count"))
    craftsman_medians = (
        duration_counts.groupBy("craftsman_id")
        .agg(median_days.alias("own_days"), F.sum("count").alias("durations"))
        .where(col("durations") >= MIN_DURATION_SAMPLES)
    )
    open_orders = orders.where(
        col("order_completion_date").isNull() & ~has_status(DONE)
    )
    return (
        join_lookup(open_orders, craftsman_medians, ["craftsman_id"], "left")
        .select(
            "order_id",
            "craftsman_id",
            "customer_id",
            "order_status",
            datediff(lit(report_date), "order_created_date").alias("age_days"),
            coalesce("own_days", duration_counts.agg(median_days).scalar()).alias(
                "usual_days"
            ),
        )
        .where(col("age_days") > OVERDUE_FACTOR * col("usual_days"))
    )


def completion_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 completion times per category, by month and over all time."""
    orders, products = read_tables(spark, data_dir, "f_order", "d_product")
    histogram = (
        join_product_prices(orders.where(completion_days().isNotNull()), products)
        .groupBy("product_type", order_month(), completion_days().alias("days"))
        .count()
    )
    periods = explode(array(format_period("month"), lit(ALL_PERIODS)))
    percentile_values = percentile("days", list(PERCENTILES.values()), col("count"))
    return (
        histogram.withColumn("report_period", periods)
        .groupBy("product_type", "report_period")
        .agg(
            F.sum("count").alias("q_orders"),
            *(
                percentile_values[i].alias(f"{name}_days")
                for i, name in enumerate(PERCENTILES)
            ),
        )
    )
