"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from orderloom.audits.merges import fact_overwrite_audit
from orderloom.defaults import WATERMARK, RUN_TIME
from orderloom.mart.changes import get_customer_histories
from orderloom.mart.favourites import monthly_favourites_with_ties
from orderloom.mart.report import REPORT_COLUMNS, build_monthly_report, rebuild_mart
from orderloom.operators.joins import join_lookup, salted_join
from orderloom.operators.ranking import filter_top_with_ties, filter_top_ranks
from orderloom.sources import read_sources
from orderloom.staging.consolidate import CLUSTERING_COLUMNS, consolidate, stage_orders
from orderloom.storage import Store
from orderloom.warehouse.star import CUSTOMER, StarSchema
from tests.comparison import get_physical_plan, rows_of
from tests.marketplace import make_df


@pytest.fixture
def like_a_cluster(settings):
    """Simulate large data: disable auto-broadcast and coalescing, and lower AQE size thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


@pytest.fixture
def hot_rows(spark, like_a_cluster):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    df = spark.range(30_000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload")


def test_join_lookup_splits_skewed_partition_unlike_plain_join(spark, hot_rows):
    lookup_df = spark.range(60_000).groupBy((col("id") % 30_000).alias("key")).count()

    def uses_skew_join(joined_df) -> bool:
        result_df = joined_df.groupBy("key").agg(F.max("payload"), F.sum("count"))
        assert len(result_df.collect()) == 20_001
        return "skew=true" in get_physical_plan(result_df)

    assert uses_skew_join(join_lookup(hot_rows, lookup_df, ["key"]))
    assert not uses_skew_join(hot_rows.join(lookup_df, "key"))


def test_salted_join_spreads_hot_key_across_partitions(spark, like_a_cluster):
    df = spark.range(400).selectExpr("id", "if(id < 300, 0, id) AS key")
    lookup_dfs = [
        spark.range(-9, 400).selectExpr("greatest(id, 0) AS key", f"id AS {name}")
        for name in "ab"
    ]
    hot_keys_df = make_df(spark, "key long, pieces int", [(0, 64)])
    joined_df = salted_join(df, lookup_dfs, ["key"], hot_keys_df, "id")
    assert rows_of(joined_df) == rows_of(
        df.join(lookup_dfs[0], "key").join(lookup_dfs[1], "key")
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_filter_top_ranks_applies_limit_before_shuffle(hot_rows):
    plan = get_physical_plan(filter_top_ranks(hot_rows, ["key"], "payload", 10, "rank"))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_report_prunes_unused_columns_and_does_not_force_broadcast(
    spark, small_dir, like_a_cluster
):
    plan = get_physical_plan(build_monthly_report(StarSchema.read(spark, small_dir)))
    for unwanted in ("product_description", "craftsman_name", "order_id", "Broadcast"):
        assert unwanted not in plan


def test_report_joins_fact_to_products_only_once(spark, small_dir, like_a_cluster):
    plan = get_physical_plan(build_monthly_report(StarSchema.read(spark, small_dir)))
    assert len(re.findall(r"Join \[product_id", plan)) == 1
    assert plan.count("FileScan") == 5


def test_filter_top_with_ties_uses_no_window(hot_rows):
    assert "Window" not in get_physical_plan(
        filter_top_with_ties(hot_rows, ["key"], "payload", "winners")
    )


def test_consolidating_one_dimension_prunes_unrelated_columns(spark, small_dir):
    customer_keys_df = (
        consolidate(read_sources(spark, small_dir)).select(*CUSTOMER.key).distinct()
    )
    assert "order_status" not in get_physical_plan(customer_keys_df)


def test_watermark_filter_is_pushed_down_to_scans(spark, small_dir):
    for delta_df in StarSchema.read(spark, small_dir).after(WATERMARK):
        assert re.search(
            r"PushedFilters: \[[^\]]*GreaterThan\(load_dttm",
            get_physical_plan(delta_df),
        )


@pytest.mark.parametrize("per_task", [1, 200])
def test_staged_files_are_sorted_by_clustering_columns(
    spark, awkward_dir, monkeypatch, per_task
):
    monkeypatch.setattr("orderloom.staging.consolidate.RECORDS_PER_TASK", per_task)
    sources = read_sources(spark, awkward_dir)
    if per_task == 1:
        wide_df = sources["src1_wide"]
        sources = {name: df.limit(0) for name, df in sources.items()}
        sources["src1_wide"] = spark.createDataFrame(
            wide_df.take(4) * 2, wide_df.schema
        )
    staged_df = stage_orders(Store(spark), sources)
    assert rows_of(staged_df) == rows_of(consolidate(sources))
    file_dfs = (
        spark.read.parquet(path).select(*CLUSTERING_COLUMNS)
        for path in sorted(staged_df.inputFiles())
    )
    sorted_rows = (
        staged_df.select(*CLUSTERING_COLUMNS).orderBy(*CLUSTERING_COLUMNS).collect()
    )
    assert [row for df in file_dfs for row in df.collect()] == sorted_rows


def test_large_mart_is_written_without_rebalancing_by_period(
    spark, awkward_dir, monkeypatch, written_plans
):
    monkeypatch.setattr("orderloom.storage.tables.SMALL_TABLE_ROWS", 1)
    monkeypatch.setattr("orderloom.storage.tables.SMALL_FILE_ROWS", 0)
    star = StarSchema.read(spark, awkward_dir)
    stored_df = rebuild_mart(Store(spark).table("mart"), star)
    assert "REBALANCE" not in written_plans[-1][0]
    assert rows_of(stored_df.select(*REPORT_COLUMNS)) == rows_of(
        build_monthly_report(star)
    )


def test_customer_histories_prune_columns_unused_by_report(
    spark, awkward_dir, written_plans
):
    star = StarSchema.read(spark, awkward_dir)
    assert get_customer_histories(star, star.customers).orders.count()
    assert not re.search("order_id|load_dttm", written_plans[-1][0])
    assert (
        "load_dttm"
        in get_customer_histories(star, star.customers, stamped=True).orders.columns
    )


def test_overwrite_audit_evaluates_source_union_once(spark, awkward_dir, written_plans):
    audit_df = fact_overwrite_audit(spark, awkward_dir)
    plans = "".join([get_physical_plan(audit_df), *(plan for plan, _ in written_plans)])
    assert plans.count("Union") == 1


def test_monthly_top_category_and_craftsman_are_computed_separately(
    spark, awkward_dir, written_plans
):
    monthly_favourites_with_ties(spark, awkward_dir)
    column_usage = [
        ("product_type" in plan, "craftsman_id" in plan) for plan, _ in written_plans
    ]
    assert column_usage == [(True, False), (False, True)]
