"""Exact medians for high-cardinality, skewed groupings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, row_number, when


def aggregate_with_median(
    df: DataFrame,
    group_cols: Sequence[str],
    totals: Mapping[str, Column],
    value: Column,
    median_col: str,
) -> DataFrame:
    """Compute each group's ``totals`` and the interpolated median of ``value`` as ``median_col``.

    ``totals`` must be sums or counts, and ``value`` should have low cardinality, e.g. a day count.
    Each group is first reduced to one row per distinct value; the median comes from the row where
    the cumulative count reaches the midpoint. Spark's built-in ``median`` builds and serializes
    a hash map for every group instead, which dominates the runtime when most groups are tiny.

    The result is partitioned by the first group column, ready to be joined on it.
    """
    return aggregate_histogram(
        build_histogram(df, group_cols, totals, value),
        group_cols,
        list(totals),
        median_col,
    )


def build_histogram(
    df: DataFrame,
    group_cols: Sequence[str],
    totals: Mapping[str, Column],
    value: Column,
) -> DataFrame:
    """Compute counts and ``totals`` per group and ``value``, partitioned by ``group_cols[0]``."""
    return (
        df.groupBy(*group_cols, value.alias("_value"))
        .agg(
            count(value).alias("_count"),
            *(expr.alias(name) for name, expr in totals.items())
        )
        .repartition(group_cols[0])
    )


def aggregate_histogram(
    histogram: DataFrame,
    group_cols: Sequence[str],
    total_cols: Sequence[str],
    median_col: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Reduce ``build_histogram`` output, possibly finer-grained, to totals and a median per group.

    ``passthrough_cols`` are extra columns to keep, which must be constant within a group.
    """
    value_window = Window.partitionBy(*group_cols).orderBy("_value")
    running_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "_bar": row_number().over(value_window),
            "_seen": F.sum("_count").over(running_window),
            "_size": F.sum("_count").over(full_window),
            "_next": lead("_value").over(value_window),
            **{name: F.sum(name).over(full_window) for name in total_cols},
        }
    )
    running_count = col("_seen")
    total_count = col("_size")
    value = col("_value").cast("double")
    is_median_bin = (2 * (running_count - col("_count")) < total_count) & (
        total_count <= 2 * running_count
    )
    is_first_bin_of_all_null_group = (total_count == 0) & (col("_bar") == 1)
    median = when(
        2 * running_count == total_count, (value + col("_next")) / 2
    ).otherwise(value)
    median_rows = cumulative.where(is_median_bin | is_first_bin_of_all_null_group)
    return median_rows.select(
        *group_cols, *passthrough_cols, *total_cols, median.alias(median_col)
    )
