"""As-of joins for point-in-time lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last

from orderloom.operators.sets import union_with_tag

_OBSERVATION, _ROW = 0, 1


def as_of(
    df: DataFrame,
    observations: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add the latest non-null ``value_col`` observed for each row's key at or before its time.

    Both sides are unioned into one timeline per key and forward-filled, which avoids join fan-out.
    Aggregate both to one row per key and time first, so the date range bounds each partition.
    """
    valid_observations = observations.select(*key_cols, time_col, value_col).dropna()
    timeline = union_with_tag(
        {_ROW: df, _OBSERVATION: valid_observations}, "_kind", fill_missing=True
    )
    running_window = (
        Window.partitionBy(*key_cols)
        .orderBy(time_col, "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            value_col, last(value_col, ignorenulls=True).over(running_window)
        )
        .where(col("_kind") == _ROW)
        .drop("_kind")
    )
