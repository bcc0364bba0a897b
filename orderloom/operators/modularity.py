"""Community detection in bipartite graphs, such as the customer-craftsman graph.

Maximizes the modularity from Barber, "Modularity and community detection in bipartite networks"
(2007). With one side fixed, each node on the other can be assigned its best community
independently, so updates alternate between sides. Communities are merged between sweeps. Each step
is linear in the edge count because a node's neighbors are never self-joined. Sweeps avoid broadcast
joins, which would repeatedly collect tables with one row per node on the driver.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    struct,
    zeroifnull,
)

from orderloom.operators.joins import anti_join, join_lookup
from orderloom.operators.sets import union_all
from orderloom.storage import materialize

_OPPOSITE_SIDE = {"left": "right", "right": "left"}


class Communities(NamedTuple):
    """The ``node`` to ``community`` assignments for each side of the graph."""

    left: DataFrame
    right: DataFrame


class ConvergenceError(RuntimeError):
    """Raised when modularity has not converged within the maximum number of sweeps."""


def detect_communities(
    edges: DataFrame, left_col: str, right_col: str, max_sweeps: int = 100
) -> Communities:
    """Detect communities in materialized, distinct ``edges``, iterating until modularity converges.

    Degree-one nodes say nothing about community structure, yet many of them would isolate their
    neighbor in its own community. They are pruned first and later assigned to that neighbor's.
    """
    edges = core_edges = edges.select(
        col(left_col).alias("left"), col(right_col).alias("right")
    )
    for side in _OPPOSITE_SIDE:
        core_edges = anti_join(
            core_edges, edges.groupBy(side).count().where(col("count") == 1), [side]
        )
    core_communities = _optimise_modularity(materialize(core_edges), max_sweeps)

    def assign_pruned_nodes(
        side: str, assigned: DataFrame, neighbors: DataFrame
    ) -> DataFrame:
        assigned = assigned.select("node", "community")
        other_side = _OPPOSITE_SIDE[side]
        unassigned_edges = anti_join(edges, assigned.toDF(side, "community"), [side])
        labels = neighbors.select(col("node").alias(other_side), "community")
        newly_assigned = (
            join_lookup(unassigned_edges, labels, [other_side], "left")
            .groupBy(col(side).alias("node"))
            .agg(F.min(coalesce("community", "right")).alias("community"))
        )
        return materialize(assigned.union(newly_assigned))

    left_nodes = assign_pruned_nodes(
        "left", core_communities.left, core_communities.right
    )
    return Communities(
        left_nodes, assign_pruned_nodes("right", core_communities.right, left_nodes)
    )


def _optimise_modularity(edges: DataFrame, max_sweeps: int) -> Communities:
    num_edges, with_degrees = edges.count(), edges
    for side in _OPPOSITE_SIDE:
        degrees = edges.groupBy(side).agg(count("*").alias(f"{side}_degree"))
        with_degrees = join_lookup(with_degrees, degrees, [side])
    edges = materialize(with_degrees)
    seed_nodes = degrees.select("right", "right_degree", "right").toDF(
        "node", "degree", "community"
    )

    best, best_score, only_mutual = None, -1, False
    for _ in range(max_sweeps):
        left_nodes = _assign_best_communities(
            _count_community_edges(edges, "left", seed_nodes), num_edges
        )
        edge_counts = materialize(_count_community_edges(edges, "right", left_nodes))
        right_nodes = _assign_best_communities(edge_counts, num_edges)
        score = right_nodes.agg(F.sum("gain")).first()[0] or 0
        if score > best_score:
            best = Communities(left_nodes, right_nodes)
            best_score = score
            only_mutual = False
            merge_candidates = _find_merge_candidates(edge_counts, best, num_edges)
        elif only_mutual or merge_candidates.isEmpty():
            return best
        else:
            only_mutual = True
        seed_nodes = _merge_communities(best.right, merge_candidates, only_mutual)
    raise ConvergenceError(f"the communities still change after {max_sweeps} sweeps")


def _to_exact_decimal(column: Column | str) -> Column:
    """Cast to decimal: count products can overflow a long, and doubles make ties order-dependent."""
    return (col(column) if isinstance(column, str) else column).cast("decimal(18, 0)")


def _sort_merge_join(
    df: DataFrame, lookup: DataFrame, key_col: str, how: str = "inner"
) -> DataFrame:
    return join_lookup(df, lookup.hint("merge"), [key_col], how)


def _count_community_edges(
    edges: DataFrame, side: str, neighbors: DataFrame
) -> DataFrame:
    """Count the edges from each node on ``side`` to each community, and include its ``volume``."""
    other_side = _OPPOSITE_SIDE[side]
    volumes = neighbors.groupBy("community").agg(F.sum("degree").alias("volume"))
    labels = neighbors.select(col("node").alias(other_side), "community")
    node_cols = col(side).alias("node"), col(f"{side}_degree").alias("degree")
    return (
        _sort_merge_join(
            edges, _sort_merge_join(labels, volumes, "community"), other_side
        )
        .groupBy(*node_cols, "community", "volume")
        .count()
    )


def _assign_best_communities(edge_counts: DataFrame, num_edges: int) -> DataFrame:
    """Assign each node to the community with the highest ``gain`` (modularity * num_edges ** 2)."""
    gain = _to_exact_decimal("count") * num_edges - _to_exact_decimal(
        "degree"
    ) * _to_exact_decimal("volume")
    return materialize(
        edge_counts.groupBy("node", "degree")
        .agg(F.max(struct(gain.alias("gain"), "community")).alias("best"))
        .select("node", "degree", "best.*")
    )


def _find_merge_candidates(
    edge_counts: DataFrame, communities: Communities, num_edges: int
) -> DataFrame:
    """Return the best ``partner`` for each ``community`` that can gain modularity by merging.

    ``edge_counts`` is the already aggregated ``_count_community_edges`` output for the right side.
    """
    right_labels = communities.right.select("node", col("community").alias("right_in"))
    edge_counts = _sort_merge_join(
        edge_counts.withColumnRenamed("community", "left_in"), right_labels, "node"
    )
    both_directions = array(array("left_in", "right_in"), array("right_in", "left_in"))
    community_pairs = (
        edge_counts.where(col("left_in") != col("right_in"))
        .select(explode(both_directions).alias("ends"), "count")
        .groupBy(col("ends")[0].alias("community"), col("ends")[1].alias("partner"))
        .agg(F.sum("count").alias("count"))
    )
    degrees = (
        nodes.withColumnRenamed("degree", side)
        for side, nodes in communities._asdict().items()
    )
    volume = struct(
        *(
            _to_exact_decimal(zeroifnull(F.sum(side))).alias(side)
            for side in _OPPOSITE_SIDE
        )
    )
    volumes = union_all(degrees, fill_missing=True).groupBy("community").agg(volume)
    for key_col, volume_col in (("community", "own"), ("partner", "other")):
        community_pairs = _sort_merge_join(
            community_pairs, volumes.toDF(key_col, volume_col), key_col
        )
    expected = col("own.left") * col("other.right") + col("own.right") * col(
        "other.left"
    )
    gain = _to_exact_decimal("count") * num_edges - expected
    partner_is_larger = struct("own", "community") < struct("other", "partner")
    return materialize(
        community_pairs.where(gain > 0)
        .groupBy("community")
        .agg(
            F.max(struct(gain, "partner", partner_is_larger.alias("upwards"))).alias(
                "best"
            )
        )
        .select("community", "best.partner", "best.upwards")
    )


def _merge_communities(
    nodes: DataFrame, merge_candidates: DataFrame, only_mutual: bool
) -> DataFrame:
    """Merge smaller communities into larger ones.

    Several merges into the same community can lower modularity even if each alone would raise it.
    Mutual candidates form disjoint pairs, so merging only those is slower but guarantees a gain.
    """
    merges = merge_candidates.where("upwards")
    if only_mutual:
        reversed_candidates = merge_candidates.toDF("partner", "community", "downwards")
        merges = merges.join(
            reversed_candidates.hint("merge"), ["community", "partner"], "left_semi"
        )
    with_partners = _sort_merge_join(nodes, merges, "community", "left")
    return with_partners.select(
        "node", "degree", coalesce("partner", "community").alias("community")
    )
