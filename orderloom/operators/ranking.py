"""Per-group mode, top-N and ranking operators that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, max_by, struct

from orderloom.operators.joins import join_null_safe


def mode_per_group(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Return each group's non-null value with the highest count; ties go to the smallest value."""
    mode_struct = F.min(struct((-col(count_col)).alias("_behind"), value_col))
    return (
        counts.where(col(value_col).isNotNull())
        .groupBy(*group_cols)
        .agg(mode_struct[value_col].alias(value_col))
    )


def filter_top_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    max_rank: int,
    rank_col: str,
) -> DataFrame:
    """Keep rows ranked up to ``max_rank`` per group by descending ``score_col``, including ties.

    Filtering directly on the rank lets Spark apply a window group limit to each partition before
    the shuffle, so a large group is never shuffled in full.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(desc(score_col))
    return (
        df.withColumn(rank_col, F.rank().over(rank_window))
        .where(col(rank_col) <= max_rank)
        .withColumn(rank_col, col(rank_col).cast("long"))
    )


def filter_top_with_ties(
    df: DataFrame, group_cols: Sequence[str], score_col: str, tie_count_col: str
) -> DataFrame:
    """Keep each group's highest-scoring rows and add their count as ``tie_count_col``."""
    top_scores = (
        df.groupBy(*group_cols, score_col)
        .agg(count("*").alias(tie_count_col))
        .groupBy(*group_cols)
        .agg(
            max_by(tie_count_col, score_col).alias(tie_count_col),
            F.max(score_col).alias(score_col),
        )
    )
    return join_null_safe(df, top_scores, [*group_cols, score_col])


def rank_by_count(
    counts: DataFrame, group_cols: Sequence[str], count_col: str, rank_col: str
) -> DataFrame:
    """Rank rows within each group by descending ``count_col``. Ties share a rank and leave a gap.

    The window runs over distinct counts rather than rows, which keeps it small: counts that sum
    to n have fewer than sqrt(2n) + 1 distinct values.
    """
    tie_counts = counts.groupBy(*group_cols, count_col).agg(count("*").alias("_tied"))
    cumulative_window = (
        Window.partitionBy(*group_cols)
        .orderBy(desc(count_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rank = F.sum("_tied").over(cumulative_window) - col("_tied") + 1
    return join_null_safe(
        counts,
        tie_counts.select(*group_cols, count_col, rank.alias(rank_col)),
        [*group_cols, count_col],
    )
