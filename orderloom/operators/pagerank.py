"""Weighted PageRank on a bipartite graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderloom.operators.joins import join_lookup
from orderloom.storage import materialize

CHECKPOINT_INTERVAL = 5
"""Iterations between checkpoints. Bounds the plan size and recomputation after executor loss."""


def bipartite_pagerank(
    edges: DataFrame,
    node_col: str,
    neighbor_col: str,
    weight_col: str,
    *,
    steps: int,
    damping: float,
) -> DataFrame:
    """Return the ``score`` of each node in ``node_col`` after exactly ``steps`` iterations.

    ``edges`` holds each undirected edge once and should be materialized. Scores are initialized
    uniformly across both sides. Each side depends only on the other side's previous scores, so each
    iteration computes only the side needed for the final result.
    """
    weighted_degrees = {
        side: edges.groupBy(side).agg(F.sum(weight_col).alias(f"{side}_total"))
        for side in (node_col, neighbor_col)
    }
    num_nodes = weighted_degrees[node_col].union(weighted_degrees[neighbor_col]).count()
    initial_score = 1 / max(num_nodes, 1)
    for side, degrees in weighted_degrees.items():
        edges = join_lookup(edges, degrees, [side])
    edges = materialize(edges)

    source, target = (neighbor_col, node_col) if steps % 2 else (node_col, neighbor_col)
    scores = weighted_degrees[source].select(source, lit(initial_score).alias("score"))
    for step in range(1, steps + 1):
        incoming_score = F.sum(col("score") * col(weight_col) / col(f"{source}_total"))
        scores = (
            join_lookup(edges, scores, [source])
            .groupBy(target)
            .agg(
                ((1 - damping) * initial_score + damping * incoming_score).alias(
                    "score"
                )
            )
        )
        if step % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        source, target = target, source
    return scores
