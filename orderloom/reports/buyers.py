"""Customer reports: spend trends, cohort retention, RFM scores and age bands."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from orderloom import defaults
from orderloom.functions.dates import (
    age_in_years,
    calendar_months_between,
    format_period,
)
from orderloom.functions.money import AMOUNT, platform_fee, total, sum_or_zero
from orderloom.functions.orders import order_month
from orderloom.operators.joins import join_lookup
from orderloom.operators.running import quantile_cuts
from orderloom.sources import read_tables
from orderloom.sources.schemas import LOAD_TIMESTAMP_COLUMN
from orderloom.storage import materialize
from orderloom.warehouse.star import join_product_prices

TABLES = ("f_order", "d_customer", "d_product")

MAX_RFM_SCORE = 5
AGE_BAND_YEARS = 10
PLAUSIBLE_AGE_RANGE = (10, 99)


def compute_monthly_spend(priced_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate dated orders into ``q_orders`` and ``spend`` per known customer and ``month``.

    A customer has at most one row per month, so windows partitioned by customer are safe from skew.
    """
    return (
        priced_orders.dropna(subset="order_created_date")
        .groupBy("customer_id", order_month())
        .agg(count("*").alias("q_orders"), sum_or_zero("product_price").alias("spend"))
        .join(customers.select("customer_id"), "customer_id")
    )


def buying_profiles(
    orders: DataFrame, customers: DataFrame, products: DataFrame, report_date: date
) -> DataFrame:
    """Compute recency, order count and spend per known customer before ``report_date``."""
    return (
        join_product_prices(
            orders.where(col("order_created_date") < report_date), products
        )
        .groupBy("customer_id")
        .agg(
            datediff(lit(report_date), F.max("order_created_date")).alias(
                "recency_days"
            ),
            count("*").alias("q_orders"),
            sum_or_zero("product_price").alias("spend"),
        )
        .join(customers.select("customer_id"), "customer_id")
    )


def customer_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's gap-filled monthly spend with rolling and cumulative totals."""
    orders, customers, products = read_tables(spark, data_dir, *TABLES)
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    gap_months = coalesce(
        calendar_months_between(lead("month").over(customer_window), "month") - 1,
        lit(0),
    )
    is_active_month = col("months_on") == 0
    gap_filled_spend = (
        compute_monthly_spend(join_product_prices(orders, products), customers)
        .withColumn("quiet_months", gap_months)
        .withColumn("months_on", explode(sequence(lit(0), "quiet_months")))
        .select(
            "customer_id",
            add_months("month", col("months_on")).alias("month"),
            when(is_active_month, col("q_orders")).otherwise(0).alias("q_orders"),
            when(is_active_month, col("spend")).otherwise(0).alias("spend"),
        )
    )
    amounts = {
        "spend": col("spend"),
        "spend_change": col("spend") - lag("spend").over(customer_window),
        "spend_3_months": F.sum("spend").over(customer_window.rowsBetween(-2, 0)),
        "spend_to_date": F.sum("spend").over(
            customer_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    return gap_filled_spend.select(
        "customer_id",
        format_period("month").alias("report_period"),
        "q_orders",
        *(amount.cast(AMOUNT).alias(name) for name, amount in amounts.items()),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and platform fees for each first-order-month cohort."""
    orders, customers, products = read_tables(spark, data_dir, *TABLES)
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    # Every customer is active in their first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return (
        compute_monthly_spend(join_product_prices(orders, products, "left"), customers)
        .withColumn("cohort", first_month)
        .groupBy(
            "cohort", calendar_months_between("month", "cohort").alias("months_since")
        )
        .agg(count("*").alias("active_customers"), total("spend").alias("spend"))
        .select(
            format_period("cohort").alias("cohort"),
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (col("active_customers") / cohort_size).alias("retention"),
            platform_fee(col("spend")).alias("sum_got"),
        )
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, report_date: date = defaults.REPORT_DATE
) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and spend, using exact quintiles."""
    rfm_metrics = materialize(
        buying_profiles(*read_tables(spark, data_dir, *TABLES), report_date)
    )
    score_inputs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("q_orders"),
        "spend_score": col("spend"),
    }
    cut_points = quantile_cuts(rfm_metrics, score_inputs, MAX_RFM_SCORE)
    scores = {
        name: sum(
            ((metric > cut_point).cast("int") for cut_point in cut_points[name]),
            start=lit(1),
        )
        for name, metric in score_inputs.items()
    }
    return rfm_metrics.withColumns(scores)


def age_band_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by product category and the customer's age band on the order date."""
    orders, customers, products = read_tables(spark, data_dir, *TABLES)
    age = age_in_years("order_created_date", "customer_birthday")
    age_band = when(age.between(*PLAUSIBLE_AGE_RANGE), age - age % AGE_BAND_YEARS)
    band_order_count = F.sum("q_orders").over(Window.partitionBy("age_band"))
    return (
        join_lookup(
            join_product_prices(orders, products),
            customers.drop(LOAD_TIMESTAMP_COLUMN),
            ["customer_id"],
        )
        .groupBy(age_band.alias("age_band"), "product_type")
        .agg(
            count("*").alias("q_orders"),
            count_distinct("customer_id").alias("q_customers"),
            total("product_price").alias("sum_paid"),
        )
        .withColumn("order_share", col("q_orders") / band_order_count)
    )
