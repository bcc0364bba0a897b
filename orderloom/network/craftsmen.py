"""Customer overlap, centrality and community detection for craftsmen."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from orderloom.network.dealings import count_customers_per_craftsman, build_interactions
from orderloom.operators.cooccurrence import find_frequent_pairs
from orderloom.operators.joins import join_lookup
from orderloom.operators.modularity import detect_communities
from orderloom.operators.pagerank import bipartite_pagerank
from orderloom.sources import read_table


def craftsman_affinity(
    spark: SparkSession, data_dir: str, min_shared: int = 3
) -> DataFrame:
    """Find pairs of craftsmen who share customers, with their Jaccard similarity and lift."""
    interactions = build_interactions(read_table(spark, data_dir, "f_order"))
    pairs = find_frequent_pairs(interactions, "customer_id", "craftsman_id", min_shared)
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs,
            count_customers_per_craftsman(interactions).toDF(side, f"customers_{side}"),
            [side],
        )

    shared = col("shared")
    customers_a = col("customers_a")
    customers_b = col("customers_b")
    total_customers = interactions.agg(count_distinct("customer_id")).scalar()
    return pairs.select(
        col("a").alias("craftsman_a"),
        col("b").alias("craftsman_b"),
        shared.alias("shared_customers"),
        customers_a,
        customers_b,
        (shared / (customers_a + customers_b - shared)).alias("overlap"),
        (
            shared.cast("double")
            * total_customers
            / (customers_a.cast("double") * customers_b)
        ).alias("lift"),
    )


def craftsman_influence(
    spark: SparkSession, data_dir: str, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score craftsmen by PageRank on the customer-craftsman graph, weighted by order count."""
    interactions = build_interactions(read_table(spark, data_dir, "f_order"))
    scores = bipartite_pagerank(
        interactions,
        "craftsman_id",
        "customer_id",
        "orders",
        steps=steps,
        damping=damping,
    )
    return count_customers_per_craftsman(interactions).join(
        scores.withColumnRenamed("score", "influence"), "craftsman_id"
    )


def craftsman_communities(
    spark: SparkSession, data_dir: str, max_sweeps: int = 100
) -> DataFrame:
    """Group craftsmen who serve the same customers, for joint promotion.

    Returns one row per craftsman with an order. The community ID is its smallest craftsman ID, and
    a craftsman with no shared customers forms a singleton community. Raises ``ConvergenceError`` if
    detection does not converge within ``max_sweeps``; about ten sweeps is typical.
    """
    orders = read_table(spark, data_dir, "f_order")
    interactions = build_interactions(orders)
    memberships = detect_communities(
        interactions, "customer_id", "craftsman_id", max_sweeps
    ).right
    communities = memberships.groupBy("community").agg(
        F.min("node").alias("community_id"), count("*").alias("community_size")
    )
    assignments = join_lookup(
        memberships, communities, ["community"]
    ).withColumnRenamed("node", "craftsman_id")
    return (
        orders.select("craftsman_id")
        .dropna()
        .distinct()
        .join(assignments, "craftsman_id", "left")
        .select(
            "craftsman_id",
            coalesce("community_id", "craftsman_id").alias("community_id"),
            coalesce("community_size", lit(1)).alias("community_size"),
        )
    )
