"""Exact search for the remaining Jaccard similarity edges between connected components of sets.

Comparing against a pivot leaves two kinds of bucket unresolved. The first contains distinct
documents that share boilerplate; prefix filtering (Bayardo et al., 2007) separates these without
pairwise comparison. The second contains a group of near-duplicates plus some outliers; only the
outliers are compared with the rest, in bounded-size tiles that each emit a spanning forest instead
of all matching pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderloom.llm.execution import map_groups, materialize_and_clean_shuffle
from orderloom.llm.minhash import pairwise_intersection_sizes
from orderloom.operators.joins import join_lookup

_SETS_PER_BLOCK = 400


def find_remaining_edges(
    sets_df: DataFrame, threshold: Fraction, block_shingles: int = 200_000
) -> DataFrame:
    """Return enough edges (``one``, ``other``) to connect all components that have similar sets.

    ``sets_df`` has a unique ``node``, its current ``component`` and its shingle ``set``.
    """
    tiles_df = _assign_tiles(
        _build_candidate_groups(sets_df, threshold), block_shingles
    )
    find_edges = partial(_find_tile_edges, threshold=threshold)
    return map_groups(
        tiles_df, ["family", "tile"], find_edges, "one binary, other binary"
    )


def _build_candidate_groups(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to the candidate groups where it could match another component, if any.

    With shingles sorted by ascending frequency, two similar sets must share a prefix shingle. The
    prefix length is one more than the number of shingles a matching set may be missing. All sets
    with such a shingle go to the group (``family``) of the component that contains most of them,
    which is nearly always the same for all shingles of one set. Most sets end up in no group.
    """
    shingles_df = sets_df.select("node", "component", explode("set").alias("shingle"))
    frequencies_df = shingles_df.groupBy("shingle").agg(count("*").alias("holders"))
    max_distance = 1 - threshold
    prefix_length = expr(
        f"count(*) * {max_distance.numerator} div {max_distance.denominator} + 1"
    ).cast("int")
    rarest_shingles = F.slice(
        sort_array(collect_list(struct("holders", "shingle"))), 1, prefix_length
    )
    prefixes_df = materialize_and_clean_shuffle(
        join_lookup(shingles_df, frequencies_df, ["shingle"])
        .groupBy("node", "component")
        .agg(rarest_shingles.alias("prefix"))
        .select("node", "component", inline("prefix"))
        .where(col("holders") > 1)
    )
    group_id = F.max(struct("count", "component"))["component"].alias("family")
    shared_shingles_df = (
        prefixes_df.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(group_id, count("*").alias("components"))
        .where(col("components") > 1)
    )
    memberships_df = (
        join_lookup(prefixes_df, shared_shingles_df, ["shingle"])
        .select("node", "family")
        .distinct()
    )
    return join_lookup(sets_df, memberships_df, ["node"])


def _assign_tiles(sets_df: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate each set to every tile in which it must be compared.

    The largest component of a candidate group is its core. Outliers and core are hash-partitioned
    into separate blocks, and each tile pairs an outlier block with one later block. Core blocks
    are never compared with each other.
    """
    sets_df = materialize_and_clean_shuffle(sets_df)
    weight = greatest(size("set") / block_shingles, lit(1 / _SETS_PER_BLOCK))

    def count_blocks(total_weight: Column) -> Column:
        return greatest(ceil(total_weight), lit(1)).cast("long")

    layouts_df = (
        sets_df.groupBy("family", "component")
        .agg(F.sum(weight.cast("decimal(20, 8)")).alias("weight"))
        .groupBy("family")
        .agg(
            F.max(struct("weight", "component"))["component"].alias("core"),
            count_blocks(F.max("weight")).alias("core_blocks"),
            count_blocks(F.sum("weight") - F.max("weight")).alias("outlier_blocks"),
        )
    )
    in_core = col("component") == col("core")
    node_hash = xxhash64("node")
    outlier_blocks = col("outlier_blocks")
    core_blocks = col("core_blocks")
    total_blocks = outlier_blocks + core_blocks
    block_id = when(in_core, outlier_blocks + pmod(node_hash, core_blocks))
    block_id = block_id.otherwise(pmod(node_hash, outlier_blocks))
    partner_blocks = sequence(
        lit(0), when(in_core, outlier_blocks).otherwise(total_blocks) - 1
    )
    tile_id = least(block_id, "partner") * total_blocks + greatest(block_id, "partner")
    return (
        join_lookup(sets_df, layouts_df, ["family"])
        .withColumn("partner", explode(partner_blocks))
        .where(col("partner") != block_id)
        .select("family", tile_id.alias("tile"), "component", "set")
    )


def _find_tile_edges(
    tile: Iterator[tuple], threshold: Fraction
) -> Iterator[tuple[bytes, bytes]]:
    components, sets = zip(
        *((component, np.array(shingles)) for component, shingles in tile), strict=True
    )
    sizes = np.array([len(shingles) for shingles in sets])
    intersection_sizes = pairwise_intersection_sizes(sets)
    union_sizes = sizes[:, None] + sizes - intersection_sizes
    adjacency = (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    unvisited = np.ones(len(sets), bool)
    for root, start in sorted(zip(components, range(len(sets)), strict=True)):
        frontier, reached = [start] if unvisited[start] else [], set()
        while len(frontier):
            unvisited[frontier] = False
            reached.update(components[index] for index in frontier)
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
        yield from ((root, other) for other in sorted(reached - {root}))
