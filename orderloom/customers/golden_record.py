"""Survivorship rules that produce one golden record per customer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct, unix_date, when

from orderloom.functions.text import email_key
from orderloom.sources import read_sources
from orderloom.staging.consolidate import union_source_records

GOLDEN_RECORD_COLUMNS = ("customer_name", "customer_address", "customer_birthday")


def _survivorship_sort_key(column: str) -> Column:
    """Wrap a non-null value in a struct that sorts by latest order date, then smallest value."""
    created_date = col("order_created_date")
    recency = struct(
        created_date.isNull().alias("undated"), (-unix_date(created_date)).alias("days")
    )
    value = col(column)
    return when(value.isNotNull(), struct(recency.alias("age"), value.alias("value")))


def build_golden_records(records: DataFrame) -> DataFrame:
    """Merge order records into one row per email, using each attribute's latest non-null value."""
    return (
        records.withColumn("email_key", email_key("customer_email"))
        .dropna(subset="email_key")
        .groupBy("email_key")
        .agg(
            *(
                F.min(_survivorship_sort_key(column))["value"].alias(column)
                for column in GOLDEN_RECORD_COLUMNS
            ),
            count_distinct("customer_id").alias("source_ids"),
            count_distinct("order_id").alias("q_orders"),
            F.max("order_created_date").alias("last_order_date"),
        )
    )


def customer_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve conflicting customer data across sources into one golden record per email."""
    return build_golden_records(union_source_records(read_sources(spark, data_dir)))
