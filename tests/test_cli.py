"""Tests for the command-line interface."""

from datetime import date

import pytest

from orderloom.cli import build_parser, main
from orderloom.jobs import JOBS
from tests.comparison import rows_of
from tests.marketplace import make_example_tables, write_tables


@pytest.mark.parametrize("argv", [[], *([name] for name in JOBS)], ids=" ".join)
def test_help(argv, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*argv, "--help"])
    assert exc_info.value.code == 0
    assert "usage: orderloom" in capsys.readouterr().out


@pytest.mark.parametrize("job", ["update_product_prices"])
def test_job_that_modifies_warehouse_requires_storage_dir(job, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([job, "--data-dir", "in"])
    assert "required: --storage-dir" in capsys.readouterr().err


def test_tables_option_parses_key_value_pairs():
    command = "catalog_nightly_load --tables f_order=dwh.orders a=b.c --mart m.m --storage-dir out"
    options = build_parser().parse_args(command.split())
    assert dict(options.tables) == {"f_order": "dwh.orders", "a": "b.c"}


@pytest.mark.parametrize("form", ["parquet", "csv"])
def test_job_runs_with_options_and_writes_output(spark, tmp_path, form):
    data_dir = write_tables(tmp_path, **make_example_tables())
    output_path = str(tmp_path / "result")
    options = ["--report-date", "2023-02-01", "--output", output_path, "--format", form]
    main(["overdue_open_orders", "--data-dir", data_dir, *options])
    output_df = spark.read.load(output_path, form, header=True, inferSchema=True)
    assert rows_of(output_df.select("order_id", "age_days", "usual_days")) == [
        (5, 22, 2.0)
    ]
