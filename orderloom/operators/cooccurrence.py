"""Item co-occurrence counts that avoid self-joining the largest groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderloom.operators.joins import join_lookup, disable_broadcast
from orderloom.operators.ranking import filter_top_ranks
from orderloom.storage import materialize

TILE_SIDE = 512
"""Approximate number of a group's items per join key on each side of the tiled self-join."""


def find_frequent_pairs(
    memberships: DataFrame, group_col: str, item_col: str, min_shared: int
) -> DataFrame:
    """Find all item pairs ``a`` < ``b`` whose exact ``shared`` group count is >= ``min_shared``.

    ``memberships`` must hold distinct, non-null (group, item) rows. Two items that share t groups
    still share one after excluding each item's t - 1 largest groups (prefix filtering; Chaudhuri
    et al., "A Primitive Operator for Similarity Joins", 2006). Candidate pairs are generated from
    the smaller prefix groups only, and the excluded suffix groups are checked just for those pairs.
    """
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2, or the result is all pairs of every group"
        )
    memberships = memberships.select(
        col(group_col).alias("group"), col(item_col).alias("item")
    )
    group_sizes = (
        memberships.groupBy("group")
        .agg(count("*").alias("size"))
        .where(col("size") > 1)
    )
    with_sizes = materialize(
        join_lookup(memberships, group_sizes, ["group"])
    ).withColumn("weight", struct("size", "group"))
    suffixes = (
        filter_top_ranks(with_sizes, ["item"], "weight", min_shared - 1, "place")
        .groupBy("item")
        .agg(sort_array(collect_list("weight")).alias("aside"))
    )
    prefixes = join_lookup(with_sizes, suffixes, ["item"]).where(
        col("weight") < col("aside")[0]
    )
    candidates = (
        _generate_candidate_pairs(materialize(prefixes))
        .groupBy("a", "b")
        .agg(count("*").alias("met"))
    )

    # Any shared group not counted yet is in whichever item's suffix starts first in sort order.
    a_suffix_first = col("a.aside")[0] <= col("b.aside")[0]
    probes = candidates.select(
        col("a.item").alias("a"),
        col("b.item").alias("b"),
        "met",
        when(a_suffix_first, col("b.item")).otherwise(col("a.item")).alias("item"),
        when(a_suffix_first, col("a.aside.group"))
        .otherwise(col("b.aside.group"))
        .alias("groups"),
    ).withColumn("group", explode("groups"))
    return (
        join_lookup(probes, with_sizes, ["group", "item"], "left")
        .groupBy("a", "b")
        .agg((F.max("met") + count("size")).alias("shared"))
        .where(col("shared") >= min_shared)
    )


def _generate_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Self-join each group's prefix rows in tiles, so large groups are spread across tasks."""
    num_buckets = ceil(col("size") / TILE_SIDE)

    def build_join_side(alias: str, bucket_col: str, replica_col: str) -> DataFrame:
        return prefixes.select(
            "group",
            struct("item", "aside").alias(alias),
            pmod(xxhash64("item"), num_buckets).alias(bucket_col),
            explode(sequence(lit(0), num_buckets - 1)).alias(replica_col),
        )

    left = build_join_side("a", "row", "column")
    right = build_join_side("b", "column", "row")
    pairs = left.join(disable_broadcast(right), ["group", "row", "column"])
    return pairs.where(col("a.item") < col("b.item"))
