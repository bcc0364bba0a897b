"""Unions and set or multiset differences of DataFrames."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=fill_missing), dfs)


def union_with_tag(
    dfs_by_tag: Mapping[str | int, DataFrame],
    tag_col: str,
    *,
    fill_missing: bool = False
) -> DataFrame:
    """Union DataFrames, prepending a ``tag_col`` column that identifies each row's source."""
    tagged_dfs = (
        df.select(lit(tag).alias(tag_col), "*") for tag, df in dfs_by_tag.items()
    )
    return union_all(tagged_dfs, fill_missing=fill_missing)


def multiset_symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the inputs, using one shuffle."""
    return (
        union_with_tag({1: left, -1: right}, "_side")
        .groupBy(left.columns)
        .agg(F.sum("_side").alias("_surplus"))
        .where(col("_surplus") != 0)
        .drop("_surplus")
    )


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in exactly one of the inputs, using one shuffle."""
    return (
        union_with_tag({1: left, -1: right}, "_side")
        .groupBy(left.columns)
        .agg((F.min("_side") == F.max("_side")).alias("_alone"))
        .where("_alone")
        .drop("_alone")
    )
