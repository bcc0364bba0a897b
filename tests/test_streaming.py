"""Verify that streams match batch results regardless of arrival order, batching and restarts."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from time import monotonic, sleep, time

import pyarrow.parquet as pq
import pytest

from orderloom.jobs import JOBS
from orderloom.session import SETTINGS, STATE_STORE_SETTING
from orderloom.sources.schemas import SCHEMAS
from orderloom.statements import load_statement
from orderloom.storage import Store
from orderloom.streaming.reports import stream_rolling_platform_fee
from orderloom.streaming.runner import TriggerConfig, stream_table
from tests.comparison import assert_matches_sql
from tests.marketplace import (
    make_arrow_table,
    generate_edge_case_tables,
    make_craftsman,
    make_customer,
    make_product,
    record,
)
from tests.stops import stop_after, stop_before

NUM_DELIVERIES = 3
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

# Maps each streaming job to the last table it writes in a micro-batch.
STREAM_OUTPUT_TABLES = {
    "stream_consolidate_sources": "staged_orders",
    "stream_double_reported_orders": "order_reports",
    "stream_order_status_upsert": "order_states",
    "stream_customer_upsert": "current_customers",
    "stream_refresh_mart": "live_customer_report",
    "stream_rolling_platform_fee": "rolling_platform_fee",
}


class LandingZone:
    """An input directory where order tables arrive incrementally as files of shuffled rows."""

    def __init__(self, data_dir: Path) -> None:
        self.path, self._pending = str(data_dir), {}
        data_dir.mkdir()
        for name, rows in generate_edge_case_tables(seed=2).items():
            table = make_arrow_table(name, random.Random(0).sample(rows, len(rows)))
            if "order_id" in table.column_names:
                (data_dir / f"{name}.parquet").mkdir()
                self._pending[data_dir / f"{name}.parquet"] = table
            else:
                pq.write_table(table, data_dir / f"{name}.parquet")

    def deliver(self, part: int) -> None:
        for table_dir, table in self._pending.items():
            pq.write_table(table[part::NUM_DELIVERIES], table_dir / "_arriving")
            # Simulate late files: backdate each part to a year before the previous one.
            mtime = time() - part * 365 * 24 * 3600
            os.utime(table_dir / "_arriving", (mtime, mtime))
            (table_dir / "_arriving").rename(table_dir / f"{part}.parquet")


@pytest.fixture
def inbox(tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": "2"})
    return LandingZone(tmp_path / "inbox")


@pytest.mark.parametrize("stop", [stop_before, stop_after])
@pytest.mark.parametrize("name", STREAM_OUTPUT_TABLES)
def test_stream_recovers_from_failure_around_final_write(
    spark, inbox, storage_dir, name, stop
):
    def run_stream():
        return JOBS[name](spark, inbox.path, storage_dir, ONE_FILE_PER_BATCH)

    inbox.deliver(0)
    assert_matches_sql(run_stream(), load_statement(name), inbox.path)
    inbox.deliver(1)
    inbox.deliver(2)
    with stop(STREAM_OUTPUT_TABLES[name]):
        run_stream()
    assert_matches_sql(run_stream(), load_statement(name), inbox.path)


def deliver_records(data_dir: Path, part: int, ids) -> None:
    """Write one record per ID in ``ids``, with its own order and customer, to each streamed table."""
    rows = [
        record(n, make_customer(n), make_product(1), make_craftsman(1)) for n in ids
    ]
    for name in SCHEMAS:
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        if "order_id" in SCHEMAS[name].names or part == 0:
            table_rows = rows[:1] if name in ("d_product", "d_craftsman") else rows
            pq.write_table(
                make_arrow_table(name, table_rows),
                data_dir / f"{name}.parquet/{part}.parquet",
            )


@pytest.mark.parametrize(
    "name", sorted(set(STREAM_OUTPUT_TABLES) - {"stream_rolling_platform_fee"})
)
def test_micro_batch_is_scanned_once_and_touches_only_affected_partitions(
    spark, tmp_path, storage_dir, settings, written_plans, name
):
    settings({"spark.sql.shuffle.partitions": "2"})
    data_dir = tmp_path / "inbox"
    table = Store(spark, storage_dir).table(STREAM_OUTPUT_TABLES[name])
    deliver_records(data_dir, 0, [1, 10**6])
    JOBS[name](spark, str(data_dir), storage_dir)
    unaffected_files = {
        path for path in table.read().inputFiles() if "_range=0/" not in path
    }
    written_plans.clear()
    deliver_records(data_dir, 1, [2])
    JOBS[name](spark, str(data_dir), storage_dir)

    scanned_files = {
        path for _, paths in written_plans for path in paths if "_range=" in path
    }
    assert scanned_files and all("_range=0/" in path for path in scanned_files)
    assert unaffected_files and unaffected_files < set(table.read().inputFiles())
    assert sum(plan.count("Scan ExistingRDD") for plan, _ in written_plans) == 1


def test_many_batches_do_not_rewrite_unaffected_partitions(
    spark, tmp_path, storage_dir, settings
):
    settings({"spark.sql.shuffle.partitions": "1"})
    data_dir = tmp_path / "inbox"
    stream_job = JOBS["stream_order_status_upsert"]
    deliver_records(data_dir, 0, [10**6])
    unaffected_files = set(stream_job(spark, str(data_dir), storage_dir).inputFiles())
    for part in range(1, 21):
        deliver_records(data_dir, part, [part])
    states_df = stream_job(spark, str(data_dir), storage_dir, ONE_FILE_PER_BATCH)
    assert (
        states_df.count()
        == Store(spark, storage_dir).table("order_states").version().number
        == 21
    )
    assert unaffected_files < set(states_df.inputFiles())


def test_stream_table_rejects_stored_table_as_source(spark, storage_dir):
    Store(spark, storage_dir).table("f_order").replace(spark.range(1))
    with pytest.raises(ValueError, match="is a stored table"):
        stream_table(spark, storage_dir, "f_order", ONE_FILE_PER_BATCH)


def test_state_store_defaults_to_rocksdb_when_unset(
    spark, inbox, storage_dir, settings
):
    settings({STATE_STORE_SETTING: SETTINGS[STATE_STORE_SETTING]})
    spark.conf.unset(STATE_STORE_SETTING)
    inbox.deliver(0)
    JOBS["stream_order_status_upsert"](spark, inbox.path, storage_dir)
    assert (
        "RocksDB"
        in Path(storage_dir, "order_states/stream_progress/offsets/0").read_text()
    )
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_stream_starts_on_empty_source_and_polls_for_new_files(
    spark, inbox, storage_dir
):
    assert stream_rolling_platform_fee(spark, inbox.path, storage_dir).isEmpty()
    fee_table = Store(spark, storage_dir).table("rolling_platform_fee")
    with ThreadPoolExecutor(1) as pool:
        trigger = TriggerConfig(poll_interval="200 milliseconds")
        future = pool.submit(
            stream_rolling_platform_fee, spark, inbox.path, storage_dir, trigger
        )
        inbox.deliver(0)
        deadline = monotonic() + 120
        while fee_table.read().isEmpty() and monotonic() < deadline:
            sleep(0.2)
        for query in spark.streams.active:
            query.stop()
    assert_matches_sql(
        future.result(), load_statement("stream_rolling_platform_fee"), inbox.path
    )
