"""Exact edit-distance similarity join that avoids an all-pairs comparison.

Two strings are a candidate pair only if they share a signature. The default, cheap signature is
one of k + 1 segments, since k edits leave at least one segment intact (Li et al., "Pass-Join",
2011). Strings that share a skewed segment, such as a common first name, are instead matched on
their deletion neighborhood (all variants with up to k deletions), which costs more per string but
is far more selective. Neither scheme produces false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    factorial,
    floor,
    length,
    levenshtein,
    lit,
    overlay,
    posexplode,
    sequence,
    substring,
    xxhash64,
)

from orderloom.operators.joins import join_lookup, disable_broadcast
from orderloom.operators.sets import union_with_tag
from orderloom.storage import materialize

_SIGNATURE_COLUMN = "_signature"


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    blocking_cols: Sequence[str],
    text_col: str,
    max_edits: int,
) -> DataFrame:
    """Find distinct string pairs that match on ``blocking_cols`` and are within ``max_edits`` edits.

    Returns the blocking columns, ``left_text``, ``right_text`` and ``distance``.
    """

    def select_distinct_texts(df: DataFrame) -> DataFrame:
        return (
            df.select(*blocking_cols, col(text_col).alias("text")).dropna().distinct()
        )

    def join_on_signature(probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
        return join_lookup(
            probe_df.withColumnRenamed("text", "left_text"),
            disable_broadcast(index_df.withColumnRenamed("text", "right_text")),
            join_keys,
        )

    join_keys = [*blocking_cols, _SIGNATURE_COLUMN]
    sides = (
        _segment_signatures(
            select_distinct_texts(left), _probe_segment_positions(max_edits), max_edits
        ),
        _segment_signatures(
            select_distinct_texts(right), _index_segment_positions(max_edits), max_edits
        ),
    )
    skewed_keys = materialize(_find_skewed_signatures(*sides, join_keys, max_edits))
    if skewed_keys.isEmpty():
        candidates = join_on_signature(*sides)
    else:
        unskewed_sides = (
            join_lookup(side, skewed_keys, join_keys, "left_anti") for side in sides
        )
        skewed_sides = (
            join_lookup(side, skewed_keys, join_keys, "left_semi").drop(
                _SIGNATURE_COLUMN
            )
            for side in sides
        )
        candidates = join_on_signature(*unskewed_sides).unionByName(
            join_on_signature(
                *(
                    _deletion_signatures(side.distinct(), max_edits)
                    for side in skewed_sides
                )
            )
        )
    distance = levenshtein("left_text", "right_text", max_edits)
    return (
        candidates.select(
            *blocking_cols, "left_text", "right_text", distance.alias("distance")
        )
        .where(col("distance") >= 0)
        .distinct()
    )


def _index_segment_positions(max_edits: int) -> list[tuple[int, int, int]]:
    return [(0, segment, 0) for segment in range(max_edits + 1)]


def _probe_segment_positions(max_edits: int) -> list[tuple[int, int, int]]:
    """List the positions at which an indexed string's intact segment can occur in a probe string.

    Each position is (probe length minus indexed length, segment, shift). For any match, some
    intact segment i has at most i edits before it and at most k - i after it.
    """
    offsets = range(-max_edits, max_edits + 1)
    return [
        (length_diff, segment, shift)
        for length_diff in offsets
        for segment in range(max_edits + 1)
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    ]


def _segment_signatures(
    texts: DataFrame, positions: list[tuple[int, int, int]], max_edits: int
) -> DataFrame:
    length_diff, segment, shift = (col("_place")[i] for i in range(3))
    indexed_length = length("text") - length_diff

    def segment_offset(segment_index: Column) -> Column:
        return floor(segment_index * indexed_length / (max_edits + 1)).cast("int")

    start = segment_offset(segment) + shift
    stop = segment_offset(segment + 1) + shift
    segment_text = col("text").substr(start + 1, stop - start)
    return (
        texts.withColumn(
            "_place", explode(lit([list(position) for position in positions]))
        )
        .where((indexed_length >= 0) & (start >= 0) & (stop <= length("text")))
        .withColumn(_SIGNATURE_COLUMN, xxhash64(indexed_length, segment, segment_text))
        .drop("_place")
    )


def _find_skewed_signatures(
    probe_df: DataFrame, index_df: DataFrame, join_keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Return signatures whose candidate pairs would outnumber their estimated deletion variants."""
    is_probe = col("side") == "probe"
    pair_count = count_if(is_probe).cast("double") * count_if(~is_probe)
    variant_count = F.sum(
        F.pow(length("text") + 1, max_edits) / factorial(lit(max_edits))
    )
    return (
        union_with_tag({"probe": probe_df, "entry": index_df}, "side")
        .groupBy(*join_keys)
        .agg((pair_count > variant_count).alias("crowded"))
        .where("crowded")
        .select(*join_keys)
    )


def _deletion_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    variant = col("_rest")
    delete_pos = col("_cut")
    variants = texts.withColumns({"_rest": col("text"), "_cut": lit(1)})
    # Deletions are applied left to right; deleting just past the end is a no-op. Within a run of
    # identical characters every deletion gives the same variant, so only the first is tried.
    delete_positions = posexplode(sequence(delete_pos, length(variant) + 1)).alias(
        "_try", "_cut"
    )
    is_run_start = (col("_try") == 0) | (
        substring(variant, delete_pos, 1) != substring(variant, delete_pos - 1, 1)
    )
    for _ in range(max_edits):
        variants = (
            variants.select(*texts.columns, variant, delete_positions)
            .where(is_run_start)
            .withColumn("_rest", overlay(variant, lit(""), delete_pos, 1))
        )
    return variants.select(*texts.columns, xxhash64(variant).alias(_SIGNATURE_COLUMN))
