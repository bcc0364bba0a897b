"""Not-null and primary-key constraints, which Parquet does not enforce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

NOT_NULL, PRIMARY_KEY = "not_null", "primary_key"


class ConstraintError(ValueError):
    """Raised when rows about to be written violate a table constraint."""


def find_constraint_violations(
    df: DataFrame, key_col: str, required_cols: Sequence[str]
) -> DataFrame:
    """Report nulls in ``required_cols`` and duplicate values in ``key_col``.

    Returns ``rule``, ``column_name``, ``key_value`` and ``row_count``, computed in a single pass.
    """

    def build_check(
        rule: str, column: str, condition: Column, key_value: Column
    ) -> Column:
        return struct(
            condition.alias("applies"),
            lit(rule).alias("rule"),
            lit(column).alias("column_name"),
            key_value.alias("key_value"),
        )

    checks = [
        build_check(PRIMARY_KEY, key_col, col(key_col).isNotNull(), col(key_col)),
        *(
            build_check(NOT_NULL, column, col(column).isNull(), lit(None))
            for column in required_cols
        ),
    ]
    return (
        df.select(inline(array(*checks)))
        .where("applies")
        .groupBy("rule", "column_name", "key_value")
        .agg(count("*").alias("row_count"))
        .where((col("rule") == NOT_NULL) | (col("row_count") > 1))
    )


def require_primary_key(df: DataFrame, key_col: str) -> None:
    """Raise ``ConstraintError`` if ``key_col`` contains nulls or duplicates."""
    counts = df.groupBy(key_col).count()
    violation = (
        counts.where(col(key_col).isNull() | (col("count") > 1))
        .orderBy(key_col)
        .first()
    )
    if violation:
        raise ConstraintError(
            f"{key_col} must be unique and not null, but is {violation[key_col]} in {violation['count']} row(s)"
        )
