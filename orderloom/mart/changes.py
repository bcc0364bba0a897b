"""Change detection: find warehouse rows loaded after a watermark and the customers they affect."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from orderloom import defaults
from orderloom.functions.dates import load_timestamp_lit
from orderloom.mart.load_log import LoadLog, LogEntry, read_watermark
from orderloom.mart.report import get_report_customer_ids, read_report_or_empty
from orderloom.operators.joins import flag_key_matches, join_lookup
from orderloom.operators.sets import union_all
from orderloom.operators.upsert import ACTION_COLUMN, INSERT, UPDATE
from orderloom.sources.schemas import LOAD_TIMESTAMP_COLUMN
from orderloom.storage import Store, materialize
from orderloom.warehouse.star import CRAFTSMAN, PRODUCT, StarSchema

CHANGE_SOURCES = ("order", "customer", "product", "craftsman")


def build_next_log_entry(
    last_entry: LogEntry, star: StarSchema, run_date: date | None = None
) -> LogEntry | None:
    """Build the log entry for rows loaded after ``last_entry``, or return None if there are none."""
    load_timestamps = union_all(
        table.select(LOAD_TIMESTAMP_COLUMN)
        for table in star.after(last_entry.load_dttm)
    )
    max_load_ts, row_count = load_timestamps.agg(
        F.max(LOAD_TIMESTAMP_COLUMN), count("*")
    ).first()
    return (
        LogEntry(last_entry.id + 1, max_load_ts, run_date, row_count)
        if row_count
        else None
    )


def find_changed_customers(star: StarSchema, mark: datetime) -> DataFrame:
    """Find customers whose own row, orders, products or craftsmen were loaded after ``mark``.

    Returns ``customer_id``, ``max_load_dttm`` and one ``by_`` flag per change source.
    """
    delta = star.after(mark)
    is_changed = col(LOAD_TIMESTAMP_COLUMN) > load_timestamp_lit(mark)
    orders = star.orders.withColumn(
        "order_stamp", when(is_changed, col(LOAD_TIMESTAMP_COLUMN))
    )
    # A single fact table scan covers all change sources. If no product or craftsman has changed,
    # this reduces to a load timestamp filter that is pushed down to the scan.
    for dimension in (PRODUCT, CRAFTSMAN):
        ts_column = f"{dimension.entity}_stamp"
        # Materialize so the size is known: a small change set avoids shuffling the fact table.
        changed_keys = materialize(
            delta.rows_of(dimension).select(
                dimension.id, col(LOAD_TIMESTAMP_COLUMN).alias(ts_column)
            )
        )
        if changed_keys.isEmpty():
            orders = orders.withColumn(ts_column, lit(None).cast("timestamp_ntz"))
        else:
            orders = join_lookup(orders, changed_keys, [dimension.id], "left")
            is_changed |= col(ts_column).isNotNull()

    customer_changes = delta.customers.select(
        "customer_id", col(LOAD_TIMESTAMP_COLUMN).alias("customer_stamp")
    )
    return (
        union_all([orders.where(is_changed), customer_changes], fill_missing=True)
        .groupBy("customer_id")
        .agg(
            F.max(greatest(*(f"{source}_stamp" for source in CHANGE_SOURCES))).alias(
                "max_load_dttm"
            ),
            *(
                (count(f"{source}_stamp") > 0).alias(f"by_{source}")
                for source in CHANGE_SOURCES
            ),
        )
        .join(star.customers.select("customer_id"), "customer_id")
    )


def get_customer_histories(
    star: StarSchema, customers: DataFrame, *, stamped: bool = False
) -> StarSchema:
    """Filter the warehouse to the given customers, scanning the full fact table only once.

    Order columns that a report does not need are dropped: ``order_id`` and, unless ``stamped`` is
    set, the load timestamp.
    """
    filtered_star = star.only_customers(customers)
    unused_columns = ["order_id"] if stamped else ["order_id", LOAD_TIMESTAMP_COLUMN]
    return filtered_star._replace(
        orders=materialize(filtered_star.orders.drop(*unused_columns))
    )


def with_upsert_action(customers: DataFrame, existing: DataFrame) -> DataFrame:
    """Add ``action``: ``update`` for customers with any row in ``existing``, else ``insert``."""
    return (
        flag_key_matches(customers, existing, ["customer_id"], "in_mart")
        .withColumn(ACTION_COLUMN, when(col("in_mart"), UPDATE).otherwise(INSERT))
        .drop("in_mart")
    )


class ChangeSet(NamedTuple):
    """Changed customers who have orders, with their upsert ``action`` and warehouse history."""

    customers: DataFrame
    histories: StarSchema


def _build_change_set(
    star: StarSchema,
    mark: datetime,
    get_existing: Callable[[StarSchema], DataFrame],
    *,
    stamped: bool = False,
) -> ChangeSet:
    changed_customers = materialize(find_changed_customers(star, mark))
    histories = get_customer_histories(star, changed_customers, stamped=stamped)
    customers_with_orders = changed_customers.join(
        histories.orders.select("customer_id").distinct(), "customer_id"
    )
    return ChangeSet(
        materialize(with_upsert_action(customers_with_orders, get_existing(histories))),
        histories,
    )


def get_pending_changes(star: StarSchema, store: Store) -> ChangeSet:
    """Find customers changed after the logged watermark, classified against the stored mart."""
    return _build_change_set(
        star, read_watermark(store), lambda _: read_report_or_empty(store, star)
    )


def get_changes_since(star: StarSchema, mark: datetime) -> ChangeSet:
    """Find customers changed after ``mark``, classified against a report of rows loaded up to it.

    A merge updates the load timestamp of matched rows, so that report is not a snapshot of the
    mart as it was stored at the watermark.
    """
    return _build_change_set(
        star,
        mark,
        lambda histories: get_report_customer_ids(histories.as_of(mark)),
        stamped=True,
    )


def extract_warehouse_delta(
    spark: SparkSession,
    data_dir: str,
    mark: datetime = defaults.WATERMARK,
    storage_dir: str | None = None,
) -> DataFrame:
    """List customers whose report is stale due to loads after the watermark, with change sources.

    If ``storage_dir`` is given, the watermark comes from its load log, and its mart determines
    whether a customer is an insert or an update. Otherwise a customer is an update if they would
    appear in a report of the rows loaded up to ``mark``.
    """
    star = StarSchema.read(spark, data_dir)
    if storage_dir:
        changes = get_pending_changes(star, Store(spark, storage_dir))
    else:
        changes = get_changes_since(star, mark)
    return changes.customers.select(
        "customer_id",
        when(col(ACTION_COLUMN) == UPDATE, col("customer_id")).alias(
            "exist_customer_id"
        ),
        ACTION_COLUMN,
        "max_load_dttm",
        *(f"by_{source}" for source in CHANGE_SOURCES),
    )


def advance_watermark(
    spark: SparkSession,
    data_dir: str,
    storage_dir: str | None = None,
    run_dates: Sequence[date] = defaults.LOG_RUN_DATES,
) -> DataFrame:
    """Log the count and latest load timestamp of new warehouse rows loaded before each run date.

    Runs with no new rows are not logged. This log is separate from the mart's load log, whose
    watermark must only advance when the mart is updated.
    """
    star = StarSchema.read(spark, data_dir)
    load_log = LoadLog(Store(spark, storage_dir), "warehouse_load_log")
    for run_date in run_dates:
        if entry := build_next_log_entry(
            load_log.latest(), star.before(run_date), run_date
        ):
            load_log.record(entry)
    return load_log.read()
