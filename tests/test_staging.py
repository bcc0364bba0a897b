"""Tests for deduplication, validation and quarantining in the staging jobs."""

import pytest

from orderloom.audits.sources import join_loss_audit
from orderloom.staging.consolidate import consolidate_sources
from orderloom.staging.landing import append_order_feeds
from orderloom.staging.validation import validate_staged_orders
from orderloom.storage import Store
from orderloom.warehouse.onboarding import onboard_external_source
from tests.comparison import rows_of
from tests.marketplace import (
    make_craftsman,
    make_customer,
    make_product,
    record,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    shared_record = record(
        1, make_customer(1, address=None), make_product(1), make_craftsman(1)
    )
    new_address_record = record(
        1, make_customer(1, address="2 New Street"), make_product(1), make_craftsman(1)
    )
    invalid_record = record(
        None, make_customer(1), make_product(1, price="0.00"), make_craftsman(1)
    )
    return write_tables(
        tmp_path_factory.mktemp("sources"),
        src1_wide=[shared_record, shared_record, new_address_record, invalid_record],
        src2_orders_customers=[
            shared_record,
            record(2, make_customer(1), make_product(1), make_craftsman(2)),
        ],
        src2_masters_products=[shared_record, shared_record],
        ext_products_orders=[
            shared_record,
            record(3, make_customer(9), make_product(1), make_craftsman(1)),
        ],
        ext_customers=[shared_record],
    )


def test_consolidation_removes_only_exact_duplicates_and_overwrites_on_rerun(
    spark, small_dir, data_dir, storage_dir
):
    consolidate_sources(spark, small_dir, storage_dir)
    consolidate_sources(spark, data_dir, storage_dir)
    staged_df = spark.sql("SELECT order_id, customer_address FROM staged_orders")
    assert rows_of(staged_df) == [
        (1, "2 New Street"),
        (1, None),
        (None, "1 Old Street"),
    ]


def test_join_loss_audit_lists_dropped_orders(spark, data_dir):
    dropped_df = join_loss_audit(spark, data_dir).select("order_id", "missing_from")
    assert rows_of(dropped_df) == [(2, "src2_masters_products"), (3, "ext_customers")]


def test_valid_and_invalid_records_are_stored_separately(spark, data_dir, storage_dir):
    validate_staged_orders(spark, data_dir, storage_dir)
    store = Store(spark, storage_dir)
    assert rows_of(store.table("valid_orders").read().select("order_id")) == [
        (1,),
        (1,),
    ]
    quarantined_df = store.table("quarantined_orders").read()
    assert rows_of(quarantined_df.select("problems")) == [("missing_id,bad_price",)]


def test_external_orders_without_a_customer_are_quarantined(
    spark, data_dir, storage_dir
):
    assert onboard_external_source(spark, data_dir, storage_dir).count() == 1
    quarantined_df = (
        Store(spark, storage_dir).table("quarantined_external_orders").read()
    )
    assert rows_of(quarantined_df.select("order_id", "reason")) == [
        (3, "unknown_customer")
    ]


def test_append_order_feeds_resets_landing_table_on_rerun(spark, data_dir, storage_dir):
    append_order_feeds(spark, data_dir, storage_dir)
    assert append_order_feeds(spark, data_dir, storage_dir).count() == 8
