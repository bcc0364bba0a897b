"""SCD Type 2 validity periods from dated observations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number


def build_validity_periods(
    observations: DataFrame, key_col: str, date_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive equal values into versioned periods without gaps or overlaps.

    Observations with a null are ignored, and the minimum is used when a day has several values.
    ``valid_to`` is exclusive, and null for the current period.
    """
    # Reduce to one row per key and day, so the date range bounds each window partition.
    daily = (
        observations.dropna(subset=[key_col, date_col, value_col])
        .groupBy(key_col, col(date_col).alias("valid_from"))
        .agg(F.min(value_col).alias(value_col))
    )
    key_window = Window.partitionBy(key_col).orderBy("valid_from")
    valid_to = lead("valid_from").over(key_window)
    return (
        daily.withColumn(
            "_changed", ~col(value_col).eqNullSafe(lag(value_col).over(key_window))
        )
        .where("_changed")
        .select(
            key_col,
            row_number().over(key_window).cast("long").alias("version"),
            value_col,
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
