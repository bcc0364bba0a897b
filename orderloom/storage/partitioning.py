"""Partitioning schemes for stored tables."""

from dataclasses import dataclass
from math import sqrt
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftright,
)
from pyspark.sql.types import LongType

NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
"""The value Spark uses in the directory name of the null partition."""

MAX_RANGES = 2**16
"""Modulus for range numbers, which bounds the partition count even when IDs are sparse."""

_RANGE_BITS = (*range(12, 28, 2), *range(28, 64, 5))


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by column value or, given ``range_bits``, by ranges of ``2 ** range_bits`` IDs."""

    column: str
    range_bits: int | None = None

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> Self:
        """Choose range partitioning for ``LongType`` IDs and value partitioning for other columns.

        The number of ranges and their size both grow with the square root of the row count: about
        16,000 ranges for a trillion orders, and about a dozen for a million.
        """
        if not isinstance(df.schema[column].dataType, LongType):
            return cls(column)
        count_aggs = (
            approx_count_distinct(shiftright(column, bits), 0.2) for bits in _RANGE_BITS
        )
        row_count, *range_counts = df.agg(count("*"), *count_aggs).first()
        max_partitions = max(sqrt(row_count) / 32, 8)
        return cls(
            column,
            next(
                b
                for b, n in zip(_RANGE_BITS, range_counts, strict=True)
                if n <= max_partitions
            ),
        )

    @property
    def name(self) -> str:
        """The partition column name."""
        return self.column if self.range_bits is None else f"{self.column}_range"

    @property
    def value(self) -> Column:
        """The expression that computes a row's partition value."""
        if self.range_bits is None:
            return col(self.column)
        return pmod(shiftright(self.column, self.range_bits), lit(MAX_RANGES))

    def labels(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df`` as strings."""
        partition_value = coalesce(self.value.cast("string"), lit(NULL_PARTITION_VALUE))
        return {row[0] for row in df.select(partition_value).distinct().collect()}
