"""The monthly customer report and the mart table that stores it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, lit

from orderloom.functions.dates import format_period
from orderloom.mart.favourites import with_top_craftsman
from orderloom.mart.measures import MEASURE_COLUMNS, aggregate_monthly_measures
from orderloom.operators.joins import flag_unique_key_matches
from orderloom.operators.upsert import INSERT
from orderloom.sources.schemas import CUSTOMER_COLUMNS, LOAD_TIMESTAMP_COLUMN
from orderloom.storage import Store, Table
from orderloom.storage.tables import should_compact
from orderloom.warehouse.star import StarSchema, join_product_prices

MART_TABLE = "customer_report"
MART_KEY = ("customer_id", "report_period")
CUSTOMER_LOAD_TS_COLUMN = "customers_load_dttm"
REPORT_COLUMNS = (
    *CUSTOMER_COLUMNS,
    *MEASURE_COLUMNS,
    "report_period",
    "top_product_category",
    "top_craftsman_id",
    CUSTOMER_LOAD_TS_COLUMN,
)


def build_monthly_report(star: StarSchema) -> DataFrame:
    """Build the report with one row per customer and order creation month.

    Only orders with a known customer and product are included. Favourites are computed over the
    customer's full history.
    """
    customers = with_top_craftsman(star).withColumnRenamed(
        LOAD_TIMESTAMP_COLUMN, CUSTOMER_LOAD_TS_COLUMN
    )
    # Join customers after aggregating to avoid skew: by then each has at most one row per month.
    return (
        aggregate_monthly_measures(join_product_prices(star.orders, star.products))
        .join(customers, "customer_id")
        .withColumn("report_period", format_period("month"))
        .select(*REPORT_COLUMNS)
    )


def get_report_customer_ids(star: StarSchema) -> DataFrame:
    """Return each ``customer_id`` that would appear in the report, without building it."""
    orders = flag_unique_key_matches(
        star.orders, star.products, ["product_id"], "has_product"
    )
    return (
        flag_unique_key_matches(
            orders, star.craftsmen, ["craftsman_id"], "has_craftsman"
        )
        .groupBy("customer_id")
        .agg((bool_or("has_product") & bool_or("has_craftsman")).alias("reported"))
        .where("reported")
        .join(star.customers, "customer_id")
        .select("customer_id")
    )


def with_audit_columns(
    report: DataFrame, action: Column | str, run_id: int | None = None
) -> DataFrame:
    """Select the report columns and add ``last_action`` and ``last_run`` (set by refreshes)."""
    return report.select(
        *REPORT_COLUMNS,
        lit(action).alias("last_action"),
        lit(run_id).cast("int").alias("last_run"),
    )


def rebuild_mart(mart: Table, star: StarSchema, run_id: int | None = None) -> DataFrame:
    """Overwrite the mart with the report built from ``star`` and return the stored rows."""
    report = with_audit_columns(build_monthly_report(star), INSERT, run_id)
    # Repartitioning by period would shuffle each customer's string columns once per month.
    return mart.partitioned_by("report_period").replace(
        report, gather=should_compact(star.orders)
    )


def read_report_or_empty(store: Store, star: StarSchema) -> DataFrame:
    """Read the stored mart, or return an empty DataFrame with its schema if it does not exist."""
    mart = store.table(MART_TABLE)
    return (
        mart.read()
        if mart.exists()
        else with_audit_columns(build_monthly_report(star), INSERT).limit(0)
    )


def customer_monthly_report(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Build the mart: each customer's monthly spend, fee, order counts and favourites."""
    mart = Store(spark, storage_dir).table(MART_TABLE)
    return rebuild_mart(mart, StarSchema.read(spark, data_dir)).select(*REPORT_COLUMNS)
