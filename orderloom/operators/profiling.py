"""Exact column statistics for many tables at once."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length, lit, posexplode, when

from orderloom.operators.sets import union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row count, null count, distinct count and top value frequency.

    ``max_length`` is set for string columns only. Each table is scanned once, and all tables share
    two shuffles: one to count each value and one to aggregate per column.
    """
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        values = posexplode(array(*(col(name).cast("string") for name in df.columns)))
        unpivoted_dfs.append(
            df.select(values.alias("column", "value")).withColumn(
                "column", col("column") + len(column_metadata)
            )
        )
        column_metadata += [[table_name, name, dtype] for name, dtype in df.dtypes]
    value_counts = union_all(unpivoted_dfs).groupBy("column", "value").count()

    # Add a zero count for every column so that empty tables still appear in the result.
    zero_counts = value_counts.sparkSession.range(
        len(column_metadata), numPartitions=1
    ).select(
        col("id").cast("int").alias("column"),
        lit(None).alias("value"),
        lit(0).alias("count"),
    )
    value, count = col("value"), col("count")
    metadata = lit(column_metadata)[col("column")]
    is_string = metadata[2] == "string"
    return (
        value_counts.unionByName(zero_counts)
        .groupBy("column")
        .agg(
            metadata[0].alias("table_name"),
            metadata[1].alias("column_name"),
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
            when(is_string, F.max(length(value))).cast("long").alias("max_length"),
        )
        .drop("column")
    )
