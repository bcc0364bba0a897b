"""Upsert rows into a stored table by key, using delete-and-insert."""

from pyspark.sql import DataFrame

from orderloom.operators.joins import join_null_safe
from orderloom.storage.scratch import materialized
from orderloom.storage.tables import Table, should_compact


def replace_keys(
    table: Table,
    df: DataFrame,
    key: str,
    *,
    covering: DataFrame | None = None,
    batch_id: int | None = None,
) -> None:
    """Upsert ``df``, replacing all stored rows with the same ``key``; create the table if missing.

    ``covering`` lists the keys to replace explicitly, so keys with no rows in ``df`` can be
    deleted. Only partitions containing an old or new row for the replaced keys are rewritten.
    """
    with materialized(df) as updates_df:
        version = table.version()
        if not version.folders:
            table.append(updates_df, batch_id=batch_id)
            return
        affected_df = keys_df = (
            (updates_df if covering is None else covering).select(key).distinct()
        )
        should_repartition = True
        if (
            version.partitioning
            and (partition_col := version.partitioning.column) != key
        ):
            matched_df = join_null_safe(table.read(), keys_df, [key], "left_semi")
            affected_df = matched_df.select(partition_col).union(
                updates_df.select(partition_col)
            )
            # Retained rows are read partition by partition, so only shuffle them for compaction.
            should_repartition = should_compact(table.read())

        def apply_updates(existing_df: DataFrame) -> DataFrame:
            return join_null_safe(existing_df, keys_df, [key], "left_anti").unionByName(
                updates_df
            )

        table.rewrite(
            affected_df, apply_updates, batch_id=batch_id, gather=should_repartition
        )
