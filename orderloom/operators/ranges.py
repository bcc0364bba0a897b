"""Explode integer ranges of arbitrary length into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

PIECE_LENGTH = 10_000


def explode_range(df: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Emit one row per integer from ``first`` to ``last`` inclusive, in column ``name``.

    Rows with an empty range are dropped. Long ranges are split into chunks and repartitioned
    across tasks before being exploded.
    """
    chunks = df.where(first <= last).withColumn(
        "_start", explode(sequence(first, last, lit(PIECE_LENGTH)))
    )
    chunk_values = sequence("_start", least(col("_start") + (PIECE_LENGTH - 1), last))
    return (
        chunks.repartition(*chunks.columns)
        .withColumn(name, explode(chunk_values))
        .drop("_start")
    )
