"""Tests for table storage and materialization of intermediate DataFrames."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from orderloom.storage import Store, materialize, materialized, replace_keys
from orderloom.storage.scratch import get_shared_folder
from orderloom.storage.tables import compact_table
from tests.comparison import assert_same_rows, get_physical_plan, rows_of
from tests.marketplace import make_df
from tests.stops import stop_before


@pytest.fixture
def table(spark, storage_dir):
    return Store(spark, storage_dir).table("things")


@pytest.fixture
def things(spark):
    return lambda *rows: make_df(spark, "id long, label string", rows)


def test_replace_accepts_df_derived_from_same_table(table, things):
    original_df = table.replace(things((1, "a")))
    table.replace(original_df.selectExpr("id + 1 AS id", "label"))
    assert rows_of(table.read()) == [(2, "a")]
    assert rows_of(original_df) == [(1, "a")]


def test_create_writes_only_if_table_is_missing_or_dropped(table, things):
    table.drop()
    table.create(things((1, "a")))
    table.create(things((2, "b")))
    assert rows_of(table.read()) == [(1, "a")]
    table.drop()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(things((3, "c")))
    assert rows_of(table.read()) == [(3, "c")]


def test_append_matches_columns_by_name_and_keeps_existing_files(spark, table, things):
    existing_files = set(table.replace(things((1, "a"))).inputFiles())
    table.append(make_df(spark, "label string, id long", [("a", 1)]))
    table.append(make_df(spark, "id long", [(2,)]))
    assert rows_of(table.read()) == [(1, "a"), (1, "a"), (2, None)]
    assert existing_files < set(table.read().inputFiles())


@pytest.mark.parametrize("columns", ["id string", "colour string"])
def test_append_rejects_incompatible_schema(spark, table, things, columns):
    table.replace(things((1, "a")))
    with pytest.raises(ValueError):
        table.append(make_df(spark, columns, [("2",)]))


@pytest.mark.parametrize("column", [None, "id", "label"])
def test_replace_keys_works_with_any_partitioning(table, things, column):
    table = table.partitioned_by(column)
    table.replace(
        things((1, "a"), (1, "b=/ %"), (2, "b=/ %"), (2**40, "c"), (None, None))
    )
    replace_keys(table, things((1, "c"), (None, "e")), "id")
    replace_keys(table, things((-4, "c")), "label")
    replace_keys(table, things((1, "f")), "id", covering=things((1, None), (2, None)))
    assert_same_rows(table.read().collect(), [(1, "f"), (-4, "c"), (None, "e")])
    assert "Join" not in get_physical_plan(table.read())


def test_read_prunes_partitions_by_id_range(spark, table, things):
    df = spark.range(20_000).selectExpr("id", "'a' AS label")
    assert len(table.partitioned_by("id").replace(df).inputFiles()) == 5
    assert table.read(near=things((5, None), (9_000, None))).count() == 2 * 4096
    assert table.read(near=things((None, None), (10**6, None))).collect() == []


def test_sparse_ids_do_not_create_one_partition_per_id(spark, table):
    df = spark.range(5_000).selectExpr("xxhash64(id) AS id")
    assert len(table.partitioned_by("id").replace(df).inputFiles()) <= 8


def test_partitioned_table_can_be_empty(table, things):
    table = table.partitioned_by("id")
    assert table.replace(things()).dtypes == things().dtypes
    replace_keys(table, things((1, "a")), "id")
    replace_keys(table, things(), "id", covering=things((1, None)))
    assert table.exists() and table.read().collect() == []


def test_batch_append_is_idempotent_even_after_compaction(
    spark, table, things, storage_dir
):
    for batch_id in (0, 0, 1):
        table.partitioned_by("id").append(things((batch_id, "a")), batch_id=batch_id)
    assert len(table.read().inputFiles()) == 2
    compact_table(spark, storage_dir, "things")
    table.append(things((1, "a")), batch_id=1)
    assert rows_of(table.read()) == [(0, "a"), (1, "a")]
    assert len(table.read().inputFiles()) == 1


def test_failed_or_interrupted_write_preserves_existing_rows(table, things):
    stored_df = table.replace(things((1, "a")))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            stored_df.selectExpr("id", "string(raise_error('broken row')) AS label")
        )
    with stop_before("things"):
        table.append(things((2, "b")))
    table.append(things((3, "c")))
    assert rows_of(table.read()) == [(1, "a"), (3, "c")]


def test_obsolete_paths_lists_paths_unreferenced_by_current_version(table, things):
    def get_input_dirs(df):
        return {str(Path(urlparse(uri).path).parent) for uri in df.inputFiles()}

    first_df = table.replace(things((1, "a")))
    second_df = table.partitioned_by("label").replace(things((2, "b"), (3, "c")))
    replace_keys(table, things((2, "d")), "id")
    upserted_df, obsolete_mid_write = table.read(), []
    table.replace(
        things((3, "d")),
        check=lambda _: obsolete_mid_write.extend(table.obsolete_paths()),
    )

    versions = sorted(map(str, Path(table.folder, "versions").glob("*.json")))
    superseded_dirs = get_input_dirs(second_df) - get_input_dirs(upserted_df)
    assert set(obsolete_mid_write) == {
        *get_input_dirs(first_df),
        *superseded_dirs,
        *versions[:2],
    }
    write_dirs = {
        str(Path(partition_dir).parent) for partition_dir in get_input_dirs(upserted_df)
    }
    assert set(table.obsolete_paths()) == {
        *get_input_dirs(first_df),
        *write_dirs,
        *versions[:-1],
    }


def test_concurrent_write_conflict_rejects_later_commit(table, things):
    with pytest.raises(FileExistsError):
        table.replace(
            things((1, "slow")), check=lambda _: table.replace(things((2, "quick")))
        )
    assert rows_of(table.read()) == [(2, "quick")]


def test_materialization_writes_to_checkpoint_dir(spark, things):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    retained_paths = get_input_paths(materialize(things((1, "a"))))
    with materialized(things((2, "b"))) as df:
        assert rows_of(df) == [(2, "b")]
        temp_paths = get_input_paths(df)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        path.is_relative_to(checkpoint_dir) for path in retained_paths + temp_paths
    )
    assert all(path.exists() for path in retained_paths)
    assert not any(path.exists() for path in temp_paths)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_id_range_partitions_are_sorted_and_zstd_compressed(spark, table):
    stored_df = table.partitioned_by("id").replace(spark.range(999, -1, -1))
    assert [uri.endswith(".zstd.parquet") for uri in stored_df.inputFiles()] == [True]
    assert [row.id for row in stored_df.collect()] == list(range(1000))


@pytest.mark.parametrize(("file_rows", "gathered"), [(0, False), (10, True)])
def test_large_table_rebalances_retained_rows_only_if_files_are_small(
    table, things, monkeypatch, written_plans, file_rows, gathered
):
    monkeypatch.setattr("orderloom.storage.tables.SMALL_TABLE_ROWS", 1)
    monkeypatch.setattr("orderloom.storage.tables.SMALL_FILE_ROWS", file_rows)
    table.partitioned_by("label").replace(things((1, "a"), (2, "a"), (2, "b")))
    replace_keys(table, things((2, "c")), "id")
    assert rows_of(table.read()) == [(1, "a"), (2, "c")]
    assert ("REBALANCE" in written_plans[-1][0]) == gathered
