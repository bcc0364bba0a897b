"""Backfill and drift repair for the stored mart, and a change feed for incremental refreshes."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, last_day, lit, struct, when

from orderloom import defaults
from orderloom.functions.logic import all_matching_labels, any_of
from orderloom.mart.changes import (
    get_changes_since,
    get_customer_histories,
    get_pending_changes,
)
from orderloom.mart.measures import MEASURE_COLUMNS
from orderloom.mart.report import (
    MART_KEY,
    MART_TABLE,
    REPORT_COLUMNS,
    build_monthly_report,
    read_report_or_empty,
    with_audit_columns,
)
from orderloom.operators.joins import join_null_safe
from orderloom.operators.sets import (
    multiset_symmetric_difference,
    union_all,
    symmetric_difference,
)
from orderloom.operators.upsert import INSERT, UPDATE
from orderloom.storage import Store, Table, materialize, replace_keys
from orderloom.warehouse.star import StarSchema

BACKFILL, REPAIR = "backfill", "repair"

# The average is excluded from comparisons because it is the only column with floating-point error.
COMPARED_COLUMNS = tuple(sorted(set(REPORT_COLUMNS) - {*MART_KEY, "av_sum_per_order"}))


def _created_in_period(period: str) -> Column:
    first_day = lit(date.fromisoformat(f"{period}-01"))
    return col("order_created_date").between(first_day, last_day(first_day))


def backfill(mart: Table, star: StarSchema, periods: Sequence[str]) -> None:
    """Rebuild the given periods (``yyyy-MM``). Other rows are left unchanged, even if stale."""
    in_periods = any_of(_created_in_period(period) for period in periods)
    active_customers = materialize(
        star.orders.where(in_periods).select("customer_id").distinct()
    )
    is_rebuilt = col("report_period").isin(*periods).eqNullSafe(True)
    rebuilt_rows = with_audit_columns(
        build_monthly_report(get_customer_histories(star, active_customers)).where(
            is_rebuilt
        ),
        BACKFILL,
    )
    partitions = mart.spark.range(1, numPartitions=1).select(
        explode(lit(list(periods))).alias("report_period")
    )
    mart.rewrite(
        partitions, lambda stored: stored.where(~is_rebuilt).unionByName(rebuilt_rows)
    )


def repair(mart: Table, star: StarSchema) -> DataFrame:
    """Replace customers whose stored rows differ from the recomputed report; return their ids.

    This compares values rather than load timestamps, so it also detects changes that a watermark
    misses: rows loaded with a null or backdated timestamp, and deleted rows.
    """
    report = materialize(build_monthly_report(star))
    drifted_customers = materialize(_find_mismatched_customers(mart.read(), report))
    if not drifted_customers.isEmpty():
        repaired_rows = report.join(drifted_customers, "customer_id", "left_semi")
        replace_keys(
            mart,
            with_audit_columns(repaired_rows, REPAIR),
            "customer_id",
            covering=drifted_customers,
        )
    return drifted_customers


def _find_mismatched_customers(stored: DataFrame, report: DataFrame) -> DataFrame:
    """Return the customers whose rows differ in any compared column.

    Non-measure columns are constant across a customer's rows in ``report``, so they are compared
    once per customer. This avoids shuffling their string values for every month.
    """
    monthly_cols = [
        *MART_KEY,
        *(name for name in COMPARED_COLUMNS if name in MEASURE_COLUMNS),
    ]
    customer_cols = [
        "customer_id",
        *(name for name in COMPARED_COLUMNS if name not in MEASURE_COLUMNS),
    ]
    differences = (
        multiset_symmetric_difference(
            stored.select(monthly_cols), report.select(monthly_cols)
        ),
        symmetric_difference(
            stored.select(customer_cols), report.select(customer_cols)
        ),
    )
    return union_all(diff.select("customer_id") for diff in differences).distinct()


def diff_reports(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the rows of the ``current`` report that are new or differ from ``previous``."""
    previous_values = previous.select(*MART_KEY, struct(*COMPARED_COLUMNS).alias("old"))
    old = col("old")
    changed_columns = all_matching_labels(
        {column: ~old[column].eqNullSafe(col(column)) for column in COMPARED_COLUMNS}
    )
    return (
        join_null_safe(current, previous_values, MART_KEY, "left")
        .select(
            *MART_KEY,
            when(old.isNull(), INSERT).otherwise(UPDATE).alias("change"),
            when(old.isNotNull(), changed_columns).alias("changed_columns"),
            old["sum_paid"].alias("old_sum_paid"),
            col("sum_paid").alias("new_sum_paid"),
            old["q_orders"].alias("old_q_orders"),
            col("q_orders").alias("new_q_orders"),
        )
        .where((col("change") == INSERT) | col("changed_columns").isNotNull())
    )


def mart_change_feed(
    spark: SparkSession,
    data_dir: str,
    mark: datetime = defaults.WATERMARK,
    storage_dir: str | None = None,
) -> DataFrame:
    """List the mart rows and columns whose values are changed by loads after the watermark.

    If ``storage_dir`` is given, the watermark comes from its load log and its mart is the baseline.
    Otherwise the baseline is a report of the rows loaded up to ``mark``.
    """
    star = StarSchema.read(spark, data_dir)
    if storage_dir:
        store = Store(spark, storage_dir)
        customers, histories = get_pending_changes(star, store)
        previous = read_report_or_empty(store, star).join(
            customers, "customer_id", "left_semi"
        )
    else:
        histories = get_changes_since(star, mark).histories
        previous = build_monthly_report(histories.as_of(mark))
    return diff_reports(previous, build_monthly_report(histories))


def backfill_report_periods(
    spark: SparkSession, data_dir: str, storage_dir: str, periods: Sequence[str]
) -> DataFrame:
    """Rebuild the given mart periods to pick up late-arriving data; flag the backfilled rows."""
    mart = Store(spark, storage_dir).table(MART_TABLE)
    backfill(mart, StarSchema.read(spark, data_dir), periods)
    is_backfilled = col("last_action") == BACKFILL
    return mart.read().select(*REPORT_COLUMNS, is_backfilled.alias("backfilled"))


def repair_mart_drift(
    spark: SparkSession, data_dir: str, storage_dir: str
) -> DataFrame:
    """Reconcile the stored mart with the warehouse; flag the repaired rows."""
    mart = Store(spark, storage_dir).table(MART_TABLE)
    repair(mart, StarSchema.read(spark, data_dir))
    is_repaired = col("last_action") == REPAIR
    return mart.read().select(*REPORT_COLUMNS, is_repaired.alias("repaired"))
