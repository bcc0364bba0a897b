"""End-to-end tests for the nightly warehouse load and mart refresh."""

from datetime import datetime
from decimal import Decimal

import pytest
from orderloom.mart.changes import extract_warehouse_delta
from orderloom.mart.load_log import LoadLog, LogEntry
from orderloom.mart.maintenance import mart_change_feed
from orderloom.mart.refresh import refresh_mart
from orderloom.mart.report import MART_TABLE, build_monthly_report
from orderloom.plans.nightly import sources_to_report
from orderloom.sources import read_table
from orderloom.sources.schemas import WAREHOUSE_SCHEMAS
from orderloom.storage import Store
from orderloom.warehouse.prices import update_product_prices
from orderloom.warehouse.star import StarSchema
from tests.comparison import rows_of
from tests.marketplace import (
    LOAD_TIME,
    make_craftsman,
    make_customer,
    make_product,
    record,
    make_example_tables,
    write_tables,
)
from tests.stops import stop_before

FIRST_NIGHT = datetime(2024, 2, 1, 3)
SECOND_NIGHT = datetime(2024, 2, 2, 3)
TOY_PRODUCT = make_product(102, "toys", "25.50")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    records = [
        record(
            3,
            make_customer(1),
            TOY_PRODUCT,
            make_craftsman(11),
            completed="2023-02-09",
            status="done",
        ),
        # The source IDs collide with warehouse IDs; only the names identify these entities as new.
        record(
            8,
            make_customer(1, name="new"),
            make_product(100, name="kite"),
            make_craftsman(10, name="new"),
        ),
        record(
            9,
            make_customer(2, address="here"),
            TOY_PRODUCT,
            make_craftsman(11),
            status="created",
        ),
        record(
            9,
            make_customer(2, address="there"),
            TOY_PRODUCT,
            make_craftsman(11),
            status="delivery",
        ),
        record(10, make_customer(7, email=None), TOY_PRODUCT, make_craftsman(11)),
        record(None, make_customer(1), TOY_PRODUCT, make_craftsman(11)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("night"), src1_wide=records, **make_example_tables()
    )


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    store = Store(spark)
    sources_to_report(spark, data_dir, store.folder, FIRST_NIGHT)
    return store


def snapshot_tables(store: Store) -> dict:
    tables = {
        name: read_table(store.spark, store.folder, name) for name in WAREHOUSE_SCHEMAS
    }
    tables |= {name: store.table(name).read() for name in (MART_TABLE, "load_log")}
    return {name: rows_of(df) for name, df in tables.items()}


def test_new_surrogate_keys_skip_ids_referenced_by_orphaned_orders(loaded):
    written_df = loaded.table("f_order").read().where("last_action <> 'keep'")
    columns = [
        "order_id",
        "order_status",
        "customer_id",
        "product_id",
        "craftsman_id",
        "load_dttm",
    ]
    assert rows_of(written_df.select(columns)) == [
        (3, "done", 1, 102, 11, FIRST_NIGHT),
        (8, "created", 4, 1000, 100, FIRST_NIGHT),
    ]


def test_rejected_rows_are_quarantined_and_not_applied(loaded):
    rejected_orders_df = (
        loaded.table("quarantined_f_order").read().select("order_id", "reason")
    )
    assert set(rows_of(rejected_orders_df)) == {
        (9, "conflict"),
        (10, "unknown_customer"),
        (None, "null_key"),
    }
    rejected_customers_df = (
        loaded.table("quarantined_d_customer")
        .read()
        .select("customer_address", "reason")
    )
    assert dict(rejected_customers_df.collect()) == {
        "7 Old Street": "null_key",
        "here": "conflict",
        "there": "conflict",
    }
    conflicted_customer = (
        loaded.table("d_customer").read().where("customer_id = 2").first()
    )
    assert (conflicted_customer.customer_address, conflicted_customer.load_dttm) == (
        "2 Old Street",
        LOAD_TIME,
    )


def test_load_is_idempotent_across_interruptions_and_reruns(
    spark, data_dir, storage_dir, loaded
):
    LoadLog(Store(spark, storage_dir))
    for table in ("d_product", "f_order", "load_log"):
        with stop_before(table):
            sources_to_report(spark, data_dir, storage_dir, FIRST_NIGHT)
    expected = snapshot_tables(loaded)
    for _ in range(2):
        sources_to_report(spark, data_dir, storage_dir, FIRST_NIGHT)
        assert snapshot_tables(Store(spark, storage_dir)) == expected


def test_second_run_loads_incrementally_into_stored_warehouse(
    spark, data_dir, storage_dir, tmp_path
):
    sources_to_report(spark, data_dir, storage_dir, FIRST_NIGHT)
    repriced_product = make_product(5, name="kite", price="12.00")
    new_record = record(
        11, make_customer(3), repriced_product, make_craftsman(10, name="new")
    )
    next_dir = write_tables(tmp_path / "next", src1_wide=[new_record])
    report_df = sources_to_report(spark, next_dir, storage_dir, SECOND_NIGHT)

    store = Store(spark, storage_dir)
    assert rows_of(report_df) == rows_of(
        build_monthly_report(StarSchema.read(spark, storage_dir))
    )
    upserted_df = store.table(MART_TABLE).read().where("last_run = 2")
    assert rows_of(upserted_df.select("customer_id", "sum_paid", "last_action")) == [
        (3, Decimal(12), "insert"),
        (4, Decimal(12), "update"),
    ]
    assert LoadLog(store).latest()[:2] == (2, SECOND_NIGHT)


def test_run_time_before_watermark_is_rejected(spark, data_dir, storage_dir):
    LoadLog(Store(spark, storage_dir)).record(LogEntry(1, SECOND_NIGHT))
    with pytest.raises(ValueError, match="never reach"):
        sources_to_report(spark, data_dir, storage_dir, FIRST_NIGHT)


def test_update_product_prices_is_idempotent(spark, awkward_dir, storage_dir):
    first_run_rows = rows_of(update_product_prices(spark, awkward_dir, storage_dir))
    assert (
        rows_of(update_product_prices(spark, awkward_dir, storage_dir))
        == first_run_rows
    )
