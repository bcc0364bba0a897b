"""Keyed update and upsert operators that return the next version of a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from orderloom.functions.logic import any_null, first_matching_label
from orderloom.operators.joins import join_null_safe, join_lookup

ACTION_COLUMN = "action"
INSERT, UPDATE, KEEP = "insert", "update", "keep"

REASON_COLUMN = "reason"
NULL_KEY, CONFLICT = "null_key", "conflict"


def validate_changes(
    changes: DataFrame,
    key_cols: Sequence[str],
    reject_rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a rejection ``reason`` to deduplicated ``changes``; it is null for valid rows.

    In order of precedence, the reason is ``null_key``, the first match in ``reject_rules``, or
    ``conflict`` if another valid change has the same key, since picking one would be arbitrary.
    """
    reject_reason = first_matching_label(
        {NULL_KEY: any_null(key_cols), **(reject_rules or {})}
    )
    labeled_changes = changes.withColumn(REASON_COLUMN, reject_reason)
    conflicting_keys = (
        labeled_changes.groupBy(*key_cols)
        .agg(count_if(col(REASON_COLUMN).isNull()).alias("_rivals"))
        .where(col("_rivals") > 1)
    )
    return (
        join_null_safe(labeled_changes, conflicting_keys, key_cols, "left")
        .withColumn(
            REASON_COLUMN,
            coalesce(REASON_COLUMN, when(col("_rivals").isNotNull(), CONFLICT)),
        )
        .drop("_rivals")
    )


def update_from(
    target: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Overwrite ``update_cols`` in matched rows, even with nulls, and add an ``action`` column.

    ``changes`` must have at most one row per key; ``target`` may have any number. No rows are
    inserted or deleted.
    """
    new = col("_new")
    updates = changes.select(*key_cols, struct(*update_cols).alias("_new"))
    assignments = {
        name: when(new.isNull(), col(name)).otherwise(new[name]) for name in update_cols
    }
    assignments[ACTION_COLUMN] = when(new.isNull(), KEEP).otherwise(UPDATE)
    return (
        join_lookup(target, updates, key_cols, "left")
        .withColumns(assignments)
        .drop("_new")
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Update ``update_cols`` for existing keys, insert new keys and add an ``action`` column.

    ``key_cols`` must be a primary key of both tables, so there is no key skew and one shuffle is
    enough. It range-partitions by key, so the result can be written by range without reshuffling.
    """
    non_key_cols = [name for name in target.columns if name not in key_cols]
    old, new = col("_old"), col("_new")

    def merge_column(name: str) -> Column:
        use_new_value = new.isNotNull() if name in update_cols else old.isNull()
        return when(use_new_value, new[name]).otherwise(old[name])

    action = when(new.isNull(), KEEP).when(old.isNull(), INSERT).otherwise(UPDATE)
    existing = target.select(
        *key_cols, struct(*non_key_cols).alias("_old"), lit(False).alias("_offered")
    )
    incoming = changes.select(
        *key_cols, struct(*non_key_cols).alias("_new"), lit(True).alias("_offered")
    )
    key_window = Window.partitionBy(*key_cols).orderBy("_offered")
    return (
        existing.unionByName(incoming, allowMissingColumns=True)
        .repartitionByRange(*key_cols)
        .withColumn("_next", lead(new).over(key_window))
        .withColumn("_place", row_number().over(key_window))
        .where(~col("_offered") | (col("_place") == 1))
        .withColumn("_new", coalesce(new, "_next"))
        .withColumns({name: merge_column(name) for name in non_key_cols})
        .select(*target.columns, action.alias(ACTION_COLUMN))
    )
