"""Tests for reading input tables and CSV extracts."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom.sources import SchemaError, read_table
from orderloom.sources.extracts import ingest_extract, write_extract
from orderloom.sources.schemas import RECORD_COLUMNS, SCHEMAS
from orderloom.sources.views import run_sql
from orderloom.storage import Store
from tests.comparison import rows_of
from tests.marketplace import (
    make_arrow_table,
    make_craftsman,
    make_customer,
    make_product,
    record,
)

# Synthetic strings that could be mistaken for CSV syntax or null markers.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  padded  ",
        "\t",
        "null",
        "NULL",
        "\\N",
        "n/a",
        "#comment",
        "\ufeffmark",
    ),
    *(
        ",",
        '"',
        '""',
        '"quoted"',
        'ends with "',
        '","',
        "back\\slash",
        "ends with \\",
        '\\"',
    ),
    *(
        "\n",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "ends with\r",
        "\n\n",
        "a\0b",
        "e\u0301\U0001f381",
    ),
    "long " * 5_000,
]


def test_read_table_resolves_columns_by_name_and_ignores_extras(spark, tmp_path):
    table = make_arrow_table("ext_customers", [make_customer(1)])
    reordered_table = table.select(table.column_names[::-1]).append_column(
        "note", pa.array(["x"])
    )
    pq.write_table(reordered_table, tmp_path / "ext_customers.parquet")
    df = read_table(spark, str(tmp_path), "ext_customers")
    assert df.schema == SCHEMAS["ext_customers"]
    assert df.first().asDict() == table.to_pylist()[0]


def test_schema_error_reports_all_missing_and_mistyped_columns(spark, tmp_path):
    table = make_arrow_table("ext_customers", [make_customer(1)]).drop_columns(
        "customer_email"
    )
    pq.write_table(
        table.set_column(0, "customer_id", [["1"]]), tmp_path / "ext_customers.parquet"
    )
    expected = (
        "customer_id should be bigint but is string; customer_email .* is missing"
    )
    with pytest.raises(SchemaError, match=expected):
        read_table(spark, str(tmp_path), "ext_customers")


def test_run_sql_resolves_input_tables_and_prefers_stored_tables(
    spark, tmp_path, storage_dir
):
    for name in ("d_customer", "ext_customers"):
        pq.write_table(
            make_arrow_table(name, [make_customer(1)]), tmp_path / f"{name}.parquet"
        )
    store = Store(spark, storage_dir)
    store.table("d_customer").replace(spark.range(2, 3).toDF("customer_id"))
    store.table("vips").replace(spark.range(3, 4).toDF("customer_id"))
    table_names = ("ext_customers", "d_customer", "vips")
    query = " UNION ALL ".join(
        f"SELECT customer_id FROM {name}" for name in table_names
    )
    assert rows_of(run_sql(spark, str(tmp_path), query, storage_dir)) == [
        (1,),
        (2,),
        (3,),
    ]
    assert rows_of(
        run_sql(spark, str(tmp_path), "SELECT customer_id FROM d_customer")
    ) == [(1,)]


def test_extract_round_trip_preserves_all_values(spark, tmp_path):
    records = [
        record(
            order_id,
            make_customer(-(2**63), name=text, email=text, birthday=date(1, 1, 1)),
            make_product(2**63 - 1, text, "-9999999999999.99", description=text),
            make_craftsman(None, birthday=date(9999, 12, 31)),
            created="1582-10-10",
        )
        for order_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    df = spark.createDataFrame(make_arrow_table("src1_wide", records * 2))
    write_extract(df, str(tmp_path / "extract"))
    assert rows_of(ingest_extract(spark, str(tmp_path / "extract"))) == rows_of(df)


def test_malformed_records_are_quarantined(spark, tmp_path, storage_dir):
    # Synthetic records, deliberately corrupted except for the first.
    valid_line = "1,2024-01-01" + "," * 17
    missing_id_line = ",2024-01-01" + "," * 17
    malformed_lines = [
        "n/a,2024-01-01" + "," * 17,
        "2,yesterday" + "," * 17,
        "3,2024-01-01",
    ]
    (tmp_path / "extract").mkdir()
    lines = [",".join(RECORD_COLUMNS), valid_line, missing_id_line, *malformed_lines]
    (tmp_path / "extract" / "orders.csv").write_text("\n".join(lines))

    loaded_df = ingest_extract(spark, str(tmp_path / "extract"), storage_dir)
    quarantined_df = Store(spark, storage_dir).table("quarantined_records").read()
    assert rows_of(loaded_df.select("order_id")) == [(1,)]
    assert set(rows_of(quarantined_df.select("reason", "raw_record"))) == {
        ("no_order_id", None),
        *(("malformed", line) for line in malformed_lines),
    }


def test_extract_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(
        ",".join(reversed(RECORD_COLUMNS)) + "\n" + "," * 18
    )
    with pytest.raises(Exception, match="header does not conform"):
        ingest_extract(spark, str(tmp_path))
