"""Incremental refresh of the stored mart.

Each changed customer is recomputed from their full history: a median cannot be updated from stored
totals, and one new order can change the favourites shown in every month.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from orderloom.mart.changes import (
    get_customer_histories,
    build_next_log_entry,
    with_upsert_action,
    find_changed_customers,
)
from orderloom.mart.load_log import LoadLog
from orderloom.mart.report import (
    MART_TABLE,
    REPORT_COLUMNS,
    build_monthly_report,
    rebuild_mart,
    with_audit_columns,
)
from orderloom.operators.upsert import ACTION_COLUMN, INSERT, KEEP
from orderloom.storage import Store, Table, materialize, replace_keys
from orderloom.warehouse.star import StarSchema


def refresh(
    mart: Table,
    load_log: LoadLog,
    star: StarSchema,
    *,
    run_id: int | None = None,
    run_time: datetime | None = None,
    before_logging: Callable[[], None] | None = None,
) -> int:
    """Recompute the customers changed since the logged watermark, then advance the watermark.

    If the mart does not exist, it is built in full. The watermark advances last, so a failure at
    any point leaves the mart complete and the next refresh repeats the same work. The watermark
    never advances past ``run_time``, so a future-dated row cannot cause later loads to be skipped.
    ``before_logging`` is called before the watermark advances, so a failure cannot skip it.

    Returns the run id, which is stored in the written rows as ``last_run``. It defaults to the id
    of the run's log entry.
    """
    last_entry = load_log.latest()
    run_id = last_entry.id + 1 if run_id is None else run_id
    if run_time is None:
        next_entry = build_next_log_entry(last_entry, star)
    else:
        next_entry = build_next_log_entry(
            last_entry, star.as_of(run_time), run_time.date()
        )

    if not mart.exists():
        rebuild_mart(mart, star, run_id)
    elif next_entry:
        _upsert_changed_customers(mart, star, last_entry.load_dttm, run_id)
    if before_logging:
        before_logging()
    if next_entry:
        load_log.record(next_entry)
    return run_id


def _upsert_changed_customers(
    mart: Table, star: StarSchema, watermark: datetime, run_id: int
) -> None:
    # Ignore rows inserted by a failed attempt of this run, so a retry still treats them as inserts.
    inserted_by_this_run = col("last_run").eqNullSafe(run_id) & (
        col("last_action") == INSERT
    )
    changed_customers = materialize(
        with_upsert_action(
            find_changed_customers(star, watermark),
            mart.read().where(~inserted_by_this_run),
        )
    )
    report = build_monthly_report(get_customer_histories(star, changed_customers)).join(
        changed_customers, "customer_id"
    )
    replace_keys(
        mart,
        with_audit_columns(report, col(ACTION_COLUMN), run_id),
        "customer_id",
        covering=changed_customers,
    )


def refresh_mart(spark: SparkSession, data_dir: str, storage_dir: str) -> DataFrame:
    """Refresh the mart from its logged watermark and return it with this run's action per row."""
    store = Store(spark, storage_dir)
    mart = store.table(MART_TABLE)
    run_id = refresh(mart, LoadLog(store), StarSchema.read(spark, data_dir))
    action = when(col("last_run") == run_id, col("last_action")).otherwise(KEEP)
    return mart.read().select(*REPORT_COLUMNS, action.alias(ACTION_COLUMN))
