"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of steps is logarithmic in the length of a chain, and no step increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from orderloom.operators.joins import join_null_safe
from orderloom.storage import materialize


def find_component_roots(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Nodes may be of any orderable type.
    """
    edges = materialize(
        input_edges.where(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("parent"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")


def _get_min_parents(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("node").alias(node_alias)).agg(
        F.min("parent").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    return (
        join_null_safe(edges, _get_min_parents(edges, "parent"), ["parent"], "left")
        .select("node", coalesce("smallest", "parent").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and attach the node's other parents to it."""
    is_smallest = col("parent") == col("smallest")
    return (
        join_null_safe(edges, _get_min_parents(edges, "node"), ["node"])
        .select(
            when(is_smallest, col("node")).otherwise(col("parent")).alias("node"),
            col("smallest").alias("parent"),
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    return (
        edges.select(posexplode(array("node", "parent")).alias("end", "node"))
        .groupBy("node")
        .agg((bool_or(col("end") == 0) & (count("*") > 1)).alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
