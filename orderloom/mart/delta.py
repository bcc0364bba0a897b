"""Mart rows of recently changed customers, split by whether they exist in a partner's data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from orderloom.functions.dates import load_timestamp_lit
from orderloom.mart.load_log import LoadLog
from orderloom.mart.measures import MEASURE_COLUMNS
from orderloom.mart.report import CUSTOMER_LOAD_TS_COLUMN, MART_TABLE
from orderloom.operators.joins import flag_key_matches
from orderloom.session import run_concurrently
from orderloom.sources import read_tables
from orderloom.sources.schemas import CUSTOMER_COLUMNS, LOAD_TIMESTAMP_COLUMN
from orderloom.storage import Store

DELTA_TABLE = "mart_delta"
EXISTS_MARKER_COLUMN = "exist_customer_id"


def mart_delta(
    mart: DataFrame,
    customers: DataFrame,
    external_customers: DataFrame,
    watermark: datetime,
) -> DataFrame:
    """Return the mart rows of customers loaded after ``watermark``, with their current attributes.

    ``exist_customer_id`` is the customer's id if it is in ``external_customers``, otherwise null.
    """
    changed_customers = customers.where(
        col(LOAD_TIMESTAMP_COLUMN) > load_timestamp_lit(watermark)
    )
    flagged_customers = flag_key_matches(
        changed_customers, external_customers, ["customer_id"], "listed"
    )
    return (
        mart.select("customer_id", *MEASURE_COLUMNS, "report_period")
        .join(flagged_customers, "customer_id")
        .select(
            *CUSTOMER_COLUMNS,
            *MEASURE_COLUMNS,
            "report_period",
            when(col("listed"), col("customer_id")).alias(EXISTS_MARKER_COLUMN),
            col(LOAD_TIMESTAMP_COLUMN).alias(CUSTOMER_LOAD_TS_COLUMN),
        )
    )


def marker_predicates() -> dict[str, Column]:
    """Return the predicates that consumers apply to the marker column, keyed by name.

    ``equals_null`` is the common ``= NULL`` mistake, included to show that it matches no rows.
    """
    marker = col(EXISTS_MARKER_COLUMN)
    return {
        "equals_customer_id": marker == col("customer_id"),
        "is_not_null": marker.isNotNull(),
        "is_null": marker.isNull(),
        "equals_null": marker == lit(None),
    }


def count_predicate_matches(delta: DataFrame) -> DataFrame:
    """Count the rows and customers that match each marker predicate, returning 0 if none do."""
    customer_counts = delta.groupBy("customer_id", EXISTS_MARKER_COLUMN).count()
    match_counts = [
        struct(
            lit(name).alias("test"),
            zeroifnull(F.sum(when(predicate, col("count")))).alias("delta_rows"),
            count_if(predicate).alias("customers"),
        )
        for name, predicate in marker_predicates().items()
    ]
    return customer_counts.agg(array(*match_counts).alias("outcomes")).select(
        inline("outcomes")
    )


def extract_mart_delta(
    spark: SparkSession, data_dir: str, storage_dir: str
) -> DataFrame:
    """Write mart rows of customers changed since the logged watermark, flagging external matches."""
    store = Store(spark, storage_dir)
    customers, external_customers = read_tables(
        spark, data_dir, "d_customer", "ext_customers"
    )
    watermark = LoadLog(store).latest().load_dttm
    delta = mart_delta(
        store.table(MART_TABLE).read(), customers, external_customers, watermark
    )
    return store.table(DELTA_TABLE).replace(delta)


def split_delta_by_marker(
    spark: SparkSession, data_dir: str, storage_dir: str
) -> DataFrame:
    """Write the mart delta's matched and unmatched customers and return counts per predicate."""
    store = Store(spark, storage_dir)
    delta = extract_mart_delta(spark, data_dir, storage_dir)
    predicates = marker_predicates()

    def write_customers(table_name: str, predicate_name: str) -> None:
        store.table(table_name).replace(
            delta.where(predicates[predicate_name]).select("customer_id").distinct()
        )

    run_concurrently(
        spark,
        lambda: write_customers("matched_customers", "equals_customer_id"),
        lambda: write_customers("unmatched_customers", "is_null"),
    )
    return count_predicate_matches(delta)
