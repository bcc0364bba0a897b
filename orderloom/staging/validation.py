"""Validate staged order records against business rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.functions.logic import all_matching_labels, any_null
from orderloom.functions.orders import DONE, STATUSES, completion_days, has_status
from orderloom.session import run_concurrently
from orderloom.sources.schemas import DIMENSION_IDS
from orderloom.sources import read_sources
from orderloom.staging.consolidate import stage_orders
from orderloom.storage import Store


def get_validation_rules() -> dict[str, Column]:
    """Return a mapping of rule name to failure condition, in reporting order."""
    status = col("order_status")
    price = col("product_price")
    return {
        "missing_id": any_null(["order_id", *DIMENSION_IDS]),
        "missing_created_date": col("order_created_date").isNull(),
        "unknown_status": status.isNull() | ~status.isin(*STATUSES),
        "completed_before_created": completion_days() < 0,
        "done_without_completion": has_status(DONE)
        & col("order_completion_date").isNull(),
        "bad_price": price.isNull() | (price <= 0),
    }


def validate_records(records: DataFrame) -> DataFrame:
    """Add a ``problems`` column listing each record's failed rules, and an ``is_valid`` flag."""
    failed_rules = all_matching_labels(get_validation_rules())
    return records.withColumns(
        {"problems": failed_rules, "is_valid": failed_rules.isNull()}
    )


def validate_staged_orders(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Write valid and quarantined records to separate tables; return both with their results."""
    store = Store(spark, storage_dir)
    records = validate_records(stage_orders(store, read_sources(spark, data_dir)))
    valid_df, quarantined_df = run_concurrently(
        spark,
        lambda: store.table("valid_orders").replace(records.where(col("is_valid"))),
        lambda: store.table("quarantined_orders").replace(
            records.where(~col("is_valid"))
        ),
    )
    return valid_df.unionByName(quarantined_df)
