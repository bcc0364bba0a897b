"""Tests that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from itertools import combinations

import pytest

from orderloom.reports import estimates
from orderloom.statements import load_statement
from tests.comparison import get_physical_plan, run_query
from tests.marketplace import make_customer, make_order, make_product, write_tables


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_customers(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in run_query(load_statement("active_customers"), data_dir)
    }
    rows = estimates.approx_active_customers(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        order_count, *customer_counts = exact[row[:2]]
        assert row.q_orders == order_count
        assert list(row[3:]) == pytest.approx(customer_counts, rel=0.05, abs=2)


def test_spend_quantiles(spark, data_dir):
    exact = dict(run_query(load_statement("spends_by_period"), data_dir))
    rows = estimates.approx_spend_quantiles(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for period, count, *quantiles in rows:
        spends = exact[period]
        assert count == len(spends)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in spends
            assert bisect_left(spends, value) <= (probability + 0.005) * count + 1
            assert bisect_right(spends, value) >= (probability - 0.005) * count - 1


def test_spend_quantiles_are_exact_beyond_double_precision(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        d_customer=[make_customer(1)],
        d_product=[make_product(1, price="9999999999999.99")],
        f_order=[make_order(order_id, 1, 1, 1) for order_id in range(101)],
    )
    rows = estimates.approx_spend_quantiles(spark, data_dir).collect()
    assert {value for row in rows for value in row[2:]} == {
        Decimal("1009999999999998.99")
    }


def test_spend_quantiles_plan_avoids_sort_and_uses_broadcast_join(
    spark, awkward_dir, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(estimates.approx_spend_quantiles(spark, awkward_dir))
    assert "Sort" not in plan and "BroadcastHashJoin" in plan


def check_heavy_keys(spark, data_dir):
    rows = estimates.approx_heavy_keys(spark, data_dir).collect()
    estimated_counts = {(column, key): order_count for column, key, order_count in rows}
    assert estimated_counts and len(estimated_counts) == len(rows)
    for column, key, order_count, total_orders in run_query(
        load_statement("orders_by_key"), data_dir
    ):
        estimate = estimated_counts.pop((column, key), None)
        if estimate is None:
            assert order_count < 0.002 * total_orders
        else:
            assert abs(estimate - order_count) <= 0.001 * total_orders <= order_count
    assert not estimated_counts


def test_heavy_keys(spark, data_dir):
    check_heavy_keys(spark, data_dir)


def test_heavy_keys_are_detected_among_many_rare_keys(spark, tmp_path):
    customer_ids = [
        *[-1] * 401,
        *[-2] * 199,
        *[None] * 50_000,
        *range(149_000),
        *[-3] * 401,
    ]
    orders = [
        {"order_id": order_id, "customer_id": customer_id}
        for order_id, customer_id in enumerate(customer_ids)
    ]
    check_heavy_keys(spark, write_tables(tmp_path, f_order=orders))


def check_overlap(spark, data_dir):
    emails_by_table = {
        table: set(emails)
        for table, emails in run_query(load_statement("emails_by_table"), data_dir)
    }
    rows = estimates.approx_customer_overlap(spark, data_dir).collect()
    tables = sorted({name for row in rows for name in row[:2]})
    assert len(tables) == 5 and sorted(row[:2] for row in rows) == list(
        combinations(tables, 2)
    )
    for table_a, table_b, *distinct_counts, overlap in rows:
        emails_a = emails_by_table.get(table_a, set())
        emails_b = emails_by_table.get(table_b, set())
        assert distinct_counts == pytest.approx(
            [len(emails_a), len(emails_b)], rel=0.03, abs=2
        )
        assert overlap == pytest.approx(
            len(emails_a & emails_b), abs=max(2, 0.03 * len(emails_a | emails_b))
        )


def test_customer_overlap(spark, data_dir):
    check_overlap(spark, data_dir)


def test_customer_overlap_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    customers = [{"customer_email": f"{i}@post.example"} for i in range(300_000)]
    tables = {"d_customer": customers[:200_000], "ext_customers": customers[120_000:]}
    check_overlap(spark, write_tables(tmp_path, **tables))
