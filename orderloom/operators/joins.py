"""Skew-resistant joins that stay parallel when one key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join partition, but only if both sides were shuffled
for that join alone and no later step relies on their partitioning. A plain join loses this
optimization when either side was just grouped by the key, or the result is grouped by it next:
Spark then skips a shuffle and sends the hot key to a single task.

These joins compare keys with ``<=>``. Spark hashes such keys differently from grouping keys, so the
join always gets its own shuffles and can be split. Spark still converts it to a broadcast join when
the right side is small enough at runtime; nothing here forces a broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, sequence, xxhash64

from orderloom.functions.logic import all_of, any_null


def join_null_safe(
    df: DataFrame, other: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key_cols`` with null-safe equality, keeping the key columns from ``df``."""
    aliases = {column: f"_other_{column}" for column in key_cols}
    condition = all_of(
        col(left_col).eqNullSafe(col(right_col))
        for left_col, right_col in aliases.items()
    )
    return df.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``key_cols``. Null keys never match."""
    return join_null_safe(df, lookup.where(~any_null(key_cols)), key_cols, how)


def anti_join(df: DataFrame, other: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the rows whose key is absent from ``other`` or contains a null."""
    return join_lookup(df, other.select(*key_cols).distinct(), key_cols, "left_anti")


def flag_unique_key_matches(
    df: DataFrame, lookup: DataFrame, key_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null flag for whether each row's key is in ``lookup``, which needs unique keys."""
    flagged_keys = lookup.select(*key_cols).withColumn(flag_col, lit(True))
    return join_lookup(df, flagged_keys, key_cols, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def flag_key_matches(
    df: DataFrame, lookup: DataFrame, key_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Like ``flag_unique_key_matches``, but ``lookup`` may contain duplicate keys."""
    return flag_unique_key_matches(
        df, lookup.select(*key_cols).distinct(), key_cols, flag_col
    )


def salted_join(
    df: DataFrame,
    tables: Sequence[DataFrame],
    key_cols: Sequence[str],
    hot_keys: DataFrame,
    row_id_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Inner-join ``tables``, salting each key in ``hot_keys`` into its ``pieces`` buckets.

    Use this for joins that fan out. AQE detects skew from a join's input size, so it misses keys
    that are only large in the output. For the same reason it creates too few partitions unless
    ``num_partitions`` is set.
    """
    num_buckets = coalesce("pieces", lit(1)).cast("long")

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        side = (
            join_lookup(side, hot_keys, key_cols, "left")
            .withColumn("_salt", salt)
            .drop("pieces")
        )
        return (
            side.repartition(num_partitions, *key_cols, "_salt")
            if num_partitions
            else side
        )

    joined = add_salt(df, pmod(xxhash64(row_id_col), num_buckets))
    for table in tables:
        replicated = add_salt(table, explode(sequence(lit(0), num_buckets - 1)))
        joined = joined.join(disable_broadcast(replicated), [*key_cols, "_salt"])
    return joined.drop("_salt")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since Spark may broadcast ``df`` based on its pre-explode size."""
    return df.hint("merge")
