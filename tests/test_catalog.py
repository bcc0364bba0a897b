"""Tests for reading tables in place and publishing results to the catalog."""

from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from orderloom.mart.report import build_monthly_report
from orderloom.plans.nightly import catalog_nightly_load
from orderloom.sources import read_table
from orderloom.sources.schemas import SCHEMAS
from orderloom.storage import Store
from orderloom.warehouse.star import STAR_TABLES, StarSchema
from tests.comparison import rows_of
from tests.marketplace import (
    make_arrow_table,
    make_craftsman,
    make_customer,
    make_product,
    record,
    make_example_tables,
)
from tests.stops import stop_before

FIRST_NIGHT = datetime(2024, 2, 1, 3)
SECOND_NIGHT = datetime(2024, 2, 2, 3)


def deliver(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    (data_dir / table_name).mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        data_dir / table_name / f"{uuid4().hex}.parquet",
    )


@pytest.fixture
def tables(spark, tmp_path):
    """Register the example data as external tables in separate source and warehouse schemas."""
    suffix, qualified_names = uuid4().hex, {}
    for name in SCHEMAS:
        schema = f"{'dwh' if name in STAR_TABLES else 'shops'}_{suffix}"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        deliver(tmp_path, name, make_example_tables().get(name, []))
        qualified_names[name] = f"{schema}.{name}"
        spark.catalog.createTable(
            qualified_names[name], str(tmp_path / name), "parquet", SCHEMAS[name]
        )
    return qualified_names


def test_reads_table_by_catalog_name_path_or_store_directory(
    spark, tables, tmp_path, storage_dir
):
    catalog_df = read_table(spark, tables, "d_customer")
    stored_table = Store(spark, storage_dir).table("people")
    stored_table.replace(catalog_df)
    for location in (str(tmp_path / "d_customer"), stored_table.folder):
        assert rows_of(
            read_table(spark, {"d_customer": location}, "d_customer")
        ) == rows_of(catalog_df)
    assert catalog_df.count() == 3


def test_nightly_load_publishes_each_run_and_preserves_input_files(
    spark, tables, tmp_path, storage_dir
):
    mart = tables["f_order"].replace("f_order", "report")
    store = Store(spark, storage_dir)
    input_files = {path: path.read_bytes() for path in tmp_path.glob("*/*.parquet")}

    def run_and_verify_load(run_time: datetime) -> list[tuple]:
        report = rows_of(
            catalog_nightly_load(spark, tables, mart, storage_dir, run_time)
        )
        reader_session = spark.newSession()
        star = StarSchema(*(reader_session.table(tables[name]) for name in STAR_TABLES))
        assert star.orders.columns == SCHEMAS["f_order"].names
        assert (
            report
            == rows_of(reader_session.table(mart))
            == rows_of(build_monthly_report(star))
        )
        return report

    undated_order = record(
        2**40, make_customer(70), make_product(101), make_craftsman(11), created=None
    )
    deliver(tmp_path, "src1_wide", [undated_order])
    with stop_before("customer_report"):
        run_and_verify_load(FIRST_NIGHT)
    assert len(run_and_verify_load(FIRST_NIGHT)) == 4
    versions = {name: table.version() for name, table in store.tables().items()}
    run_and_verify_load(FIRST_NIGHT)
    assert {name: table.version() for name, table in store.tables().items()} == versions

    deliver(
        tmp_path,
        "src1_wide",
        [record(9, make_customer(3), make_product(101), make_craftsman(11))],
    )
    assert len(run_and_verify_load(SECOND_NIGHT)) == 5
    assert len(spark.catalog.listTables(mart.partition(".")[0], "*_snapshot_*")) == 5
    assert {path: path.read_bytes() for path in input_files} == input_files


def test_missing_table_or_invalid_schema_fails_before_any_write(
    spark, tables, storage_dir
):
    mart = tables["f_order"].replace("f_order", "report")
    overrides_by_error = {
        "TABLE_OR_VIEW_NOT_FOUND": {"ext_customers": tables["ext_customers"] + "_gone"},
        "customer_name should be string but is missing": {
            "d_customer": tables["d_product"]
        },
        "existing schema": {"f_order": "f_order"},
    }
    for message, overrides in overrides_by_error.items():
        with pytest.raises(Exception, match=message):
            catalog_nightly_load(
                spark, tables | overrides, mart, storage_dir, FIRST_NIGHT
            )
    assert not Path(storage_dir).exists()
