"""Tests for building the monthly report and incrementally refreshing the stored mart."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from orderloom.audits.warehouse import mart_reconciliation
from orderloom.mart.changes import advance_watermark
from orderloom.mart.delta import split_delta_by_marker
from orderloom.mart.load_log import INITIAL_WATERMARK, LoadLog, LogEntry
from orderloom.mart.maintenance import backfill, repair
from orderloom.mart.order_grain import customer_mart_as_written
from orderloom.mart.refresh import refresh, refresh_mart
from orderloom.mart.report import MART_TABLE, REPORT_COLUMNS, build_monthly_report
from orderloom.operators.constraints import ConstraintError
from orderloom.storage import Store
from tests.comparison import get_physical_plan, rows_of
from tests.marketplace import (
    LOAD_TIME,
    make_craftsman,
    make_customer,
    make_order,
    make_product,
    make_star_schema,
    make_example_tables,
    write_tables,
)
from tests.stops import stop_before

LATER_LOAD_TIME = datetime(2024, 1, 1, 10, 0, 0, 1)


class Kept:
    """Example tables with their stored mart and load log. Tests modify ``tables`` and rerun."""

    def __init__(self, store: Store) -> None:
        self.store = store
        self.tables = make_example_tables()
        self.mart = store.table(MART_TABLE)
        self.log = LoadLog(store)
        self.refresh()

    @property
    def star(self):
        return make_star_schema(self.store.spark, self.tables)

    def refresh(self, **options) -> dict[int, str]:
        """Refresh the mart and return the action for each customer whose rows were written."""
        run_id = refresh(self.mart, self.log, self.star, **options)
        written_df = self.mart.read().where(f"last_run = {run_id}")
        return dict(written_df.select("customer_id", "last_action").collect())

    def assert_current(self) -> None:
        stored_df = self.mart.read().select(*REPORT_COLUMNS)
        assert rows_of(stored_df) == rows_of(build_monthly_report(self.star))


@pytest.fixture
def kept(spark, storage_dir):
    return Kept(Store(spark, storage_dir))


def test_monthly_report_matches_expected_values(spark):
    report_df = build_monthly_report(make_star_schema(spark, make_example_tables()))
    rows = report_df.orderBy("customer_id", "report_period").collect()
    expected = {
        "customer_id": [1, 1, 2],
        "report_period": ["2023-01", "2023-02", "2023-01"],
        "sum_paid": [150, Decimal("25.5"), 150],
        "sum_got": [15, Decimal("2.55"), 15],
        "q_orders": [2, 2, 2],
        "av_sum_per_order": [75.0, 25.5, 75.0],
        "median_days_complete_order": [3.5, None, None],
        "count_order_in_progress": [0, 1, 0],
        "count_order_delivery": [0, 0, 1],
        "count_order_done": [2, 0, 0],
        "count_order_not_done": [0, 2, 1],
        "top_product_category": ["toys", "toys", "clothes"],
        "top_craftsman_id": [11, 11, 11],
    }
    assert {column: [row[column] for row in rows] for column in expected} == expected


def test_legacy_mart_fans_out_by_order_category_and_craftsman(spark, tmp_path):
    mart_df = customer_mart_as_written(
        spark, write_tables(tmp_path, **make_example_tables())
    )
    assert rows_of(mart_df.groupBy("customer_id").count()) == [
        (1, 4 * 3 * 2),
        (2, 2 * 2 * 2),
    ]


def test_refresh_upserts_only_affected_customers(kept):
    kept.tables["f_order"] += [
        make_order(n, 1, 100, 10, "2023-05-01", loaded=LATER_LOAD_TIME) for n in (8, 9)
    ]
    kept.tables["f_order"].append(
        make_order(10, 3, 100, 50, None, loaded=LATER_LOAD_TIME)
    )
    assert kept.refresh() == {1: "update"}
    kept.assert_current()

    kept.tables["d_product"][1] = make_product(
        101, price="60.00", loaded=datetime(2024, 1, 2)
    )
    assert kept.refresh() == {1: "update", 2: "update"}
    kept.tables["d_craftsman"].append(make_craftsman(50, datetime(2024, 1, 3)))
    kept.tables["d_customer"][1] = make_customer(2, datetime(2024, 1, 4), address=None)
    assert kept.refresh() == {2: "update", 3: "insert"}

    kept.assert_current()
    assert kept.log.latest() == LogEntry(4, datetime(2024, 1, 4), None, 2)


def test_refresh_preserves_other_partitions_and_reads_need_no_join_or_shuffle(kept):
    february_files = {
        path for path in kept.mart.read().inputFiles() if "2023-02" in path
    }
    kept.tables["f_order"].append(make_order(8, 2, 100, 10, loaded=LATER_LOAD_TIME))
    assert kept.refresh() == {2: "update"}
    assert february_files and february_files < set(kept.mart.read().inputFiles())
    plan = get_physical_plan(kept.mart.read().where("report_period = '2023-01'"))
    assert re.search(r"PartitionFilters: \[[^\]]*report_period#\d+ = 2023-01", plan)
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("dimensions_changed", [False, True])
def test_refresh_scans_full_fact_table_at_most_twice(
    spark, kept, tmp_path, settings, written_plans, dimensions_changed
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    kept.tables["f_order"].append(make_order(8, 2, 100, 10, loaded=LATER_LOAD_TIME))
    if dimensions_changed:
        kept.tables["d_product"][0] = make_product(100, loaded=LATER_LOAD_TIME)
        kept.tables["d_craftsman"][0] = make_craftsman(10, LATER_LOAD_TIME)
    refresh_mart(spark, write_tables(tmp_path, **kept.tables), kept.store.folder)
    scans = re.findall(
        r"FileScan.*/f_order\.parquet.*", "".join(plan for plan, _ in written_plans)
    )
    full_scans = [scan for scan in scans if "GreaterThan(load_dttm" not in scan]
    assert (len(scans), len(full_scans)) == (2, 1 + dimensions_changed)


def test_refresh_interrupted_before_logging_is_reprocessed(kept):
    kept.tables["f_order"] += [
        make_order(8 + n, n, 100, 10, loaded=LATER_LOAD_TIME) for n in (2, 3)
    ]
    with stop_before("load_log"):
        kept.refresh()
    kept.assert_current()
    assert kept.log.latest().load_dttm == LOAD_TIME

    assert kept.refresh() == {2: "update", 3: "insert"}
    kept.assert_current()
    assert rows_of(kept.log.read().select("id", "load_dttm")) == [
        (1, LOAD_TIME),
        (2, LATER_LOAD_TIME),
    ]


def test_future_dated_row_does_not_advance_watermark(kept):
    load_times = {8: LATER_LOAD_TIME, 9: datetime(2099, 1, 1)}
    kept.tables["f_order"] += [
        make_order(n, 3, 100, 10, loaded=ts) for n, ts in load_times.items()
    ]
    kept.refresh(run_time=datetime(2024, 1, 2))
    assert kept.log.latest() == LogEntry(2, LATER_LOAD_TIME, date(2024, 1, 2), 1)
    kept.assert_current()


def test_repair_applies_changes_missed_by_watermark(spark, kept, tmp_path):
    missed_orders = [
        make_order(8, 3, 100, 10, loaded=None),
        make_order(9, 3, 100, 10, loaded=LOAD_TIME),
    ]
    kept.tables["f_order"][4:] = missed_orders
    state_before = kept.mart.read().inputFiles(), kept.log.latest()
    refreshed_df = refresh_mart(
        spark, write_tables(tmp_path, **kept.tables), kept.store.folder
    )
    assert rows_of(refreshed_df.select("action").distinct()) == [("keep",)]
    assert (kept.mart.read().inputFiles(), kept.log.latest()) == state_before

    assert rows_of(repair(kept.mart, kept.star)) == [(2,), (3,)]
    kept.assert_current()
    assert repair(kept.mart, kept.star).isEmpty()


def test_reconciliation_detects_order_missing_from_mart(spark, kept, tmp_path):
    kept.tables["f_order"].append(make_order(8, 1, 100, 10, "2023-02-02"))
    reconciliation_df = mart_reconciliation(
        spark, write_tables(tmp_path, **kept.tables), kept.store.folder
    )
    discrepancy_expr = (
        "fact_orders - mart_orders - no_customer - no_product - no_craftsman"
    )
    assert rows_of(
        reconciliation_df.selectExpr("report_period", "no_product", discrepancy_expr)
    ) == [
        ("2023-01", 1, 0),
        ("2023-02", 0, 1),
    ]


def test_backfill_overwrites_requested_periods_even_when_empty(kept):
    orders = kept.tables["f_order"]
    orders[2:4] = [
        make_order(8, 1, 100, 10, "2023-03-31"),
        make_order(9, 1, 100, 10, "2023-04-01"),
    ]
    backfill(kept.mart, kept.star, ["2023-02", "2023-03"])
    stored_df = kept.mart.read().where("customer_id = 1")
    assert rows_of(
        stored_df.select("report_period", "top_product_category", "last_action")
    ) == [
        ("2023-01", "toys", "insert"),
        ("2023-03", "clothes", "backfill"),
    ]


def test_repeated_backfills_do_not_rewrite_other_partitions(kept):
    january_files = {
        path for path in kept.mart.read().inputFiles() if "2023-01" in path
    }
    star = kept.star
    for _ in range(20):
        backfill(kept.mart, star, ["2023-02"])
    assert len(kept.mart.read().inputFiles()) == 2
    assert january_files and january_files < set(kept.mart.read().inputFiles())
    kept.assert_current()


def test_delta_splits_into_matched_and_unmatched_customers(spark, kept, tmp_path):
    changed_customers = [
        make_customer(1, LATER_LOAD_TIME, address="moved"),
        make_customer(2, LATER_LOAD_TIME),
        make_customer(3, LATER_LOAD_TIME),
    ]
    data_dir = write_tables(
        tmp_path, d_customer=changed_customers, ext_customers=[make_customer(1)] * 2
    )
    assert rows_of(split_delta_by_marker(spark, data_dir, kept.store.folder)) == [
        ("equals_customer_id", 2, 1),
        ("equals_null", 0, 0),
        ("is_not_null", 2, 1),
        ("is_null", 1, 1),
    ]
    assert rows_of(kept.store.table("matched_customers").read()) == [(1,)]
    assert rows_of(kept.store.table("unmatched_customers").read()) == [(2,)]
    assert (
        kept.store.table("mart_delta")
        .read()
        .where("customer_address = 'moved'")
        .count()
        == 2
    )


def test_load_log_persists_and_rejects_null_or_non_increasing_entries(
    spark, storage_dir
):
    log = LoadLog(Store(spark, storage_dir))
    assert log.latest().load_dttm == INITIAL_WATERMARK
    log.record(LogEntry(1, LOAD_TIME))
    for entry in [
        (1, LATER_LOAD_TIME),
        (2, None),
        (None, LATER_LOAD_TIME),
        (2, LOAD_TIME),
    ]:
        with pytest.raises(ConstraintError):
            log.record(LogEntry(*entry))
    assert rows_of(LoadLog(Store(spark, storage_dir)).read()) == [
        (1, LOAD_TIME, None, None)
    ]


def test_advance_watermark_resumes_from_stored_log(spark, tmp_path, storage_dir):
    load_times = [LOAD_TIME, LATER_LOAD_TIME, datetime(2024, 2, 1), None]
    data_dir = write_tables(
        tmp_path, d_customer=[make_customer(*args) for args in enumerate(load_times)]
    )
    run_dates = [date(2024, 2, 1), date(2024, 3, 1)]
    advance_watermark(spark, data_dir, storage_dir, run_dates[:1])
    log_df = advance_watermark(spark, data_dir, storage_dir, run_dates)
    assert rows_of(log_df) == [
        (1, LATER_LOAD_TIME, run_dates[0], 2),
        (2, load_times[2], run_dates[1], 1),
    ]


def test_legacy_mart_partition_count_scales_with_output_rows(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr("orderloom.mart.order_grain.ROWS_PER_TASK", 3)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    mart_df = customer_mart_as_written(
        spark, write_tables(tmp_path, **make_example_tables())
    )
    assert mart_df.count() == 32
    assert (
        re.findall(r"Exchange.*_salt#\d+L, (\d+)\)", written_plans[-1][0]) == ["10"] * 4
    )


def test_repair_compares_customer_attributes_separately_from_monthly_rows(
    kept, settings, written_plans
):
    settings({"spark.sql.debug.maxToStringFields": "100"})
    stored_df = kept.mart.read()
    corrupt_address_expr = (
        "if(report_period = '2023-02', null, customer_address) AS customer_address"
    )
    kept.mart.replace(
        stored_df.selectExpr(
            *stored_df.drop("customer_address").columns, corrupt_address_expr
        )
    )
    assert rows_of(repair(kept.mart, kept.star)) == [(1,)]
    kept.assert_current()
    exchanges = re.findall(
        "Exchange.*customer_address.*", "".join(plan for plan, _ in written_plans)
    )
    assert exchanges and not any("report_period" in exchange for exchange in exchanges)
