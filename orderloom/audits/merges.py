"""Audits of rows that pass the merge rules but need manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, zeroifnull

from orderloom.functions.logic import all_matching_labels
from orderloom.functions.orders import status_to_rank
from orderloom.operators.sets import union_with_tag
from orderloom.operators.upsert import REASON_COLUMN
from orderloom.storage import Store, materialize
from orderloom.warehouse.fact import resolve_sources, screen_orders
from orderloom.warehouse.merging import current_rows
from orderloom.warehouse.identity import duplicate_ids
from orderloom.warehouse.star import DIMENSIONS, FACT_TABLE, Dimension, StarSchema


def fact_overwrite_audit(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """List suspicious updates that a merge into the fact table would apply.

    ``other_order``: the creation date differs, so the id probably belongs to another company's
    order. ``moves_back``: the status regresses. ``loses_completion``: the completion date is
    overwritten with null.
    """
    store = Store(spark, storage_dir)
    # Validation reads its input twice; materialize to avoid repeating the source and dimension joins.
    resolved = materialize(resolve_sources(store, data_dir))
    accepted = screen_orders(resolved).where(col(REASON_COLUMN).isNull())
    existing = current_rows(store, data_dir, FACT_TABLE)
    checks = {
        "other_order": col("new.order_created_date") != col("old.order_created_date"),
        "moves_back": status_to_rank("new.order_status")
        < status_to_rank("old.order_status"),
        "loses_completion": (
            isnull("new.order_completion_date") & isnotnull("old.order_completion_date")
        ),
    }
    return (
        existing.alias("old")
        .join(accepted.alias("new"), "order_id")
        .select(
            "order_id",
            all_matching_labels(checks).alias("concerns"),
            col("old.order_status").alias("old_status"),
            col("new.order_status").alias("new_status"),
        )
        .dropna(subset="concerns")
    )


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dimension rows that duplicate the natural key of a row with a smaller id.

    New orders always resolve to that ``surviving_id``. ``q_orders`` counts the orders that still
    reference the duplicate and are therefore reported separately.
    """
    star = StarSchema.read(spark, data_dir)

    def find_duplicates(dimension: Dimension) -> DataFrame:
        return (
            duplicate_ids(star.rows_of(dimension), dimension)
            .join(star.orders.groupBy(dimension.id).count(), dimension.id, "left")
            .select(
                col(dimension.id).alias("duplicate_id"),
                "surviving_id",
                zeroifnull("count").alias("q_orders"),
            )
        )

    return union_with_tag(
        {dim.table: find_duplicates(dim) for dim in DIMENSIONS}, "dimension"
    )
