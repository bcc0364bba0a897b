"""Tests for the graph operators, compared against brute-force references."""

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations, pairwise

import pytest

from orderloom.models.recommendation import recommend_craftsmen
from orderloom.network.craftsmen import craftsman_communities
from orderloom.operators import cooccurrence
from orderloom.operators.components import find_component_roots
from orderloom.operators.modularity import ConvergenceError, detect_communities
from orderloom.operators.pagerank import bipartite_pagerank
from orderloom.session import run_concurrently
from tests.comparison import assert_same_rows, rows_of
from tests.marketplace import make_df, make_order, write_tables


def test_connected_components_handle_long_chains_cycles_and_hubs(spark):
    chain = random.Random(0).sample(range(300), 300)
    cycle = [400, 402, 401, 403, 400]
    hub_edges = [(599, spoke) for spoke in range(500, 599)]
    edges = [
        *pairwise(chain),
        *pairwise(cycle),
        *hub_edges,
        *hub_edges,
        (700, 700),
        (701, None),
    ]
    roots_df = find_component_roots(make_df(spark, "a long, b long", edges), "a", "b")
    components = (range(300), range(400, 404), range(500, 600))
    assert_same_rows(
        roots_df.collect(),
        [(node, component[0]) for component in components for node in component[1:]],
    )


@pytest.mark.parametrize("min_shared", [2, 3, 5])
def test_frequent_pairs_are_exact_with_large_groups_and_tiling(
    spark, monkeypatch, min_shared
):
    monkeypatch.setattr(cooccurrence, "TILE_SIDE", 4)
    rng = random.Random(min_shared)
    sizes = [40, 40, 25, 12, *rng.choices(range(1, 7), k=60)]
    groups = [sorted(rng.sample(range(45), size)) for size in sizes]
    pair_counts = Counter(pair for items in groups for pair in combinations(items, 2))
    members = [(group, item) for group, items in enumerate(groups) for item in items]
    members_df = make_df(spark, "g long, i long", members)
    pairs_df = cooccurrence.find_frequent_pairs(members_df, "g", "i", min_shared)
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    ]
    assert expected
    assert_same_rows(pairs_df.collect(), expected)


def test_two_groups_containing_all_items_generate_no_candidate_pairs(spark):
    large_groups_df = spark.range(200_000).selectExpr("id % 2 AS g", "id DIV 2 AS i")
    members_df = large_groups_df.union(
        make_df(spark, "g long, i long", [(2, 7), (2, 9)])
    )
    assert_same_rows(
        cooccurrence.find_frequent_pairs(members_df, "g", "i", 3).collect(), [(7, 9, 3)]
    )


@pytest.mark.parametrize("steps", [3, 6])
def test_bipartite_pagerank_matches_full_graph_pagerank(spark, steps):
    edges = [(1, 1, 3), (1, 2, 1), (2, 2, 5), (3, 2, 1), (4, 7, 2)]
    weights = defaultdict(dict)
    for left, right, weight in edges:
        weights["left", left]["right", right] = weights["right", right][
            "left", left
        ] = weight
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(steps):
        contributions = {
            node: scores[node] / sum(weights[node].values()) for node in weights
        }
        scores = {
            node: 0.2 / len(weights)
            + 0.8
            * sum(contributions[neighbor] * w for neighbor, w in neighbors.items())
            for node, neighbors in weights.items()
        }
    scores_df = bipartite_pagerank(
        make_df(spark, "a long, b long, w long", edges),
        "a",
        "b",
        "w",
        steps=steps,
        damping=0.8,
    )
    expected = [
        (node, score) for (side, node), score in scores.items() if side == "left"
    ]
    assert_same_rows(scores_df.collect(), expected)


def test_communities_are_detected_despite_hub_customer(spark, tmp_path):
    rng = random.Random(0)
    communities = [range(start, start + 10) for start in (100, 200, 300)]
    edges = [
        *(
            (customer_id, craftsman_id)
            for customer_id in range(150)
            for craftsman_id in rng.sample(communities[customer_id % 3], 3)
        ),
        *(
            (999, craftsman_id)
            for community in communities
            for craftsman_id in community
        ),
        *((1000, 7), (None, 8), (1, None)),
    ]
    orders = [
        make_order(order_id, customer_id, 1, craftsman_id)
        for order_id, (customer_id, craftsman_id) in enumerate(edges)
    ]
    communities_df = craftsman_communities(
        spark, write_tables(tmp_path, f_order=orders)
    )
    expected = [
        (craftsman_id, community[0], 10)
        for community in communities
        for craftsman_id in community
    ]
    assert_same_rows(communities_df.collect(), [*expected, (7, 7, 1), (8, 8, 1)])


def test_craftsmen_with_shared_customers_are_linked_regardless_of_purchase_order(
    spark, tmp_path
):
    histories = {
        customer_id: [1, *range(100 + 4 * customer_id, 104 + 4 * customer_id), 2]
        for customer_id in range(40)
    }
    histories[40] = [1]

    def run_jobs(dir_name: str, reorder) -> tuple[list, list]:
        orders = [
            make_order(
                10 * customer_id + day, customer_id, 1, craftsman_id, f"2023-01-0{day}"
            )
            for customer_id, craftsman_ids in histories.items()
            for day, craftsman_id in enumerate(reorder(craftsman_ids), 1)
        ]
        data_dir = write_tables(tmp_path / dir_name, f_order=orders)
        jobs = craftsman_communities, recommend_craftsmen
        result_dfs = run_concurrently(
            spark, *(partial(job, spark, data_dir) for job in jobs)
        )
        return tuple(map(rows_of, result_dfs))

    communities, recommendations = run_jobs("apart", list)
    assert [
        community for craftsman_id, community, _ in communities if craftsman_id <= 2
    ] == [1, 1]
    assert (40, 1, 2) in recommendations
    assert run_jobs("together", sorted) == (communities, recommendations)


def test_community_detection_scales_to_high_degree_customer(spark):
    wholesale_df = spark.range(100_000).selectExpr("-1L AS buyer", "id AS maker")
    retail_df = spark.range(200).selectExpr("id DIV 2 AS buyer", "id % 10 AS maker")
    communities = detect_communities(wholesale_df.union(retail_df), "buyer", "maker")
    assert communities.right.count() == 100_000
    labels = dict(communities.right.where("node < 10").collect())
    assert len(set(labels.values())) == 5
    assert all(
        labels[craftsman_id] == labels[craftsman_id + 1]
        for craftsman_id in range(0, 10, 2)
    )


def test_community_detection_sweeps_do_not_broadcast_nodes(spark, written_plans):
    detect_communities(
        spark.range(4).selectExpr("id DIV 2 AS a", "id % 2 AS b"), "a", "b"
    )
    sweep_plans = [
        plan for plan, _ in written_plans if "volume" in plan or "partner" in plan
    ]
    assert sweep_plans and not any("Broadcast" in plan for plan in sweep_plans)


def test_community_detection_raises_when_not_converged(spark):
    edges_df = spark.range(4).selectExpr("id DIV 2 AS a", "id % 2 AS b")
    with pytest.raises(ConvergenceError):
        detect_communities(edges_df, "a", "b", max_sweeps=1)
