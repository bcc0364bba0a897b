"""Dry runs that show how a refresh from the logged watermark would change the stored mart.

None of them modifies the warehouse, the mart or the load log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from orderloom.functions.money import total
from orderloom.mart.changes import get_customer_histories, get_pending_changes
from orderloom.mart.report import build_monthly_report, read_report_or_empty
from orderloom.operators.sets import union_all
from orderloom.operators.upsert import ACTION_COLUMN, INSERT, UPDATE
from orderloom.storage import Store
from orderloom.warehouse.star import CUSTOMER, StarSchema


def _write_upsert_lists(store: Store, customers: DataFrame) -> DataFrame:
    customer_actions = customers.select("customer_id", ACTION_COLUMN)
    return union_all(
        store.table(f"customers_to_{action}").replace(
            customer_actions.where(col(ACTION_COLUMN) == action)
        )
        for action in (INSERT, UPDATE)
    )


def split_delta(spark: SparkSession, data_dir: str, storage_dir: str) -> DataFrame:
    """Write the customers to insert into the mart and those to update to two separate tables."""
    store = Store(spark, storage_dir)
    return _write_upsert_lists(
        store, get_pending_changes(StarSchema.read(spark, data_dir), store).customers
    )


def _recompute(store: Store, data_dir: str, action: str) -> DataFrame:
    customers, histories = get_pending_changes(
        StarSchema.read(store.spark, data_dir), store
    )
    return build_monthly_report(
        get_customer_histories(histories, customers.where(col(ACTION_COLUMN) == action))
    )


def recompute_existing_customers(
    spark: SparkSession, data_dir: str, storage_dir: str
) -> DataFrame:
    """Preview the replacement rows a refresh would write for customers already in the mart."""
    return _recompute(Store(spark, storage_dir), data_dir, UPDATE)


def recompute_new_customers(
    spark: SparkSession, data_dir: str, storage_dir: str
) -> DataFrame:
    """Preview the rows a refresh would insert for customers not yet in the mart."""
    return _recompute(Store(spark, storage_dir), data_dir, INSERT)


def preview_mart_refresh(spark: SparkSession, storage_dir: str) -> DataFrame:
    """After a load, list the customers a refresh would upsert, with their old and new totals.

    ``old_customer_id`` is null for customers that the last load added to the warehouse. Also writes
    the same insert and update lists as ``split_delta``.
    """
    store = Store(spark, storage_dir)
    star = StarSchema.read(spark, storage_dir)
    customers, histories = get_pending_changes(star, store)
    old_id = when(~col(ACTION_COLUMN).eqNullSafe(INSERT), col(CUSTOMER.id)).alias(
        "old_customer_id"
    )
    preview = (
        store.table(CUSTOMER.table)
        .read()
        .select(CUSTOMER.id, old_id, *CUSTOMER.key)
        .join(_write_upsert_lists(store, customers), CUSTOMER.id)
    )
    reports = {
        "old": read_report_or_empty(store, star),
        "new": build_monthly_report(histories),
    }
    for prefix, report in reports.items():
        totals = report.groupBy(CUSTOMER.id).agg(
            count("*").alias(f"{prefix}_rows"),
            F.sum("q_orders").alias(f"{prefix}_q_orders"),
            total("sum_paid").alias(f"{prefix}_sum_paid"),
        )
        preview = preview.join(totals, CUSTOMER.id, "left")
    count_cols = [
        f"{prefix}_{metric}" for metric in ("rows", "q_orders") for prefix in reports
    ]
    id_cols = [CUSTOMER.id, "old_customer_id", *CUSTOMER.key]
    return preview.fillna(0, count_cols).select(
        *id_cols, ACTION_COLUMN, *count_cols, "old_sum_paid", "new_sum_paid"
    )
