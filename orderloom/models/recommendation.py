"""Community-based craftsman recommendations for customers.

Customers are clustered into communities using all their interactions. A craftsman's affinity score
(``appeal``) is the number of customers in the community who have ordered from them. Total customer
count breaks ties, which also ranks craftsmen with no orders from that community.

Every craftsman the customer has not ordered from is a candidate, but most can be pruned: for a
customer with d craftsmen, the top k new ones are within the first k + d entries of the community
ranking and the global ranking. The cost is therefore linear in the number of interactions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, row_number

from orderloom import defaults
from orderloom.network.dealings import count_customers_per_craftsman, build_interactions
from orderloom.operators.joins import join_null_safe, join_lookup
from orderloom.operators.modularity import detect_communities
from orderloom.operators.ranges import explode_range
from orderloom.operators.running import number_rows
from orderloom.operators.sets import union_all
from orderloom.sources import read_table
from orderloom.storage import materialize


def _compute_affinity_scores(
    interactions: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Compute each craftsman's ``appeal`` per community, with 0 in the global (null) community."""
    global_counts = count_customers_per_craftsman(interactions)
    community_counts = (
        join_lookup(interactions, memberships, ["customer_id"])
        .groupBy("community", "craftsman_id")
        .agg(F.count("*").alias("appeal"))
    )
    return union_all(
        [
            join_lookup(community_counts, global_counts, ["craftsman_id"]),
            global_counts.withColumn("appeal", lit(0)),
        ],
        fill_missing=True,
    )


def recommend(interactions: DataFrame, memberships: DataFrame, count: int) -> DataFrame:
    """Return up to ``count`` top-ranked craftsmen that each customer has not yet ordered from.

    ``memberships`` maps every ``customer_id`` to its ``community``.
    """
    rank_order = [desc("appeal"), desc("q_customers"), "craftsman_id"]
    scores = materialize(_compute_affinity_scores(interactions, memberships))
    rankings = number_rows(scores, ["community", *rank_order], "entry")
    community_ranges = rankings.groupBy("community").agg(
        F.min("entry").alias("first"), F.max("entry").alias("last")
    )

    depths = interactions.groupBy("customer_id").agg(
        (F.count("*") + count).alias("depth")
    )
    community_depths = union_all(
        [depths.join(memberships, "customer_id"), depths], fill_missing=True
    )
    last_entry = least("last", col("first") + col("depth") - 1)
    candidates = explode_range(
        join_null_safe(community_depths, community_ranges, ["community"]),
        col("first"),
        last_entry,
        "entry",
    )

    pair_cols = ["customer_id", "craftsman_id"]
    position = row_number().over(Window.partitionBy("customer_id").orderBy(*rank_order))
    return (
        join_lookup(candidates.select("customer_id", "entry"), rankings, ["entry"])
        .groupBy(pair_cols)
        .agg(F.max("appeal").alias("appeal"), F.max("q_customers").alias("q_customers"))
        .join(interactions, pair_cols, "left_anti")
        .select("customer_id", position.alias("position"), "craftsman_id")
        .where(col("position") <= count)
    )


def recommend_craftsmen(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.TRAINING_CUTOFF,
    count: int = 5,
    max_sweeps: int = 100,
) -> DataFrame:
    """Recommend new craftsmen to each customer based on orders before the cutoff."""
    history = read_table(spark, data_dir, "f_order").where(
        col("order_created_date") < cutoff
    )
    interactions = build_interactions(history)
    memberships = detect_communities(
        interactions, "customer_id", "craftsman_id", max_sweeps
    ).left
    return recommend(interactions, memberships.toDF("customer_id", "community"), count)
