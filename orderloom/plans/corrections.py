"""Dimension corrections that propagate to the fact table and the stored mart.

Both jobs write the dimensions last, which makes them safe to rerun. While a dimension still has
the defect, a rerun completes any interrupted work; once none does, there is nothing to write.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from orderloom.functions.dates import load_timestamp_lit
from orderloom.functions.logic import any_of
from orderloom.mart.changes import get_customer_histories
from orderloom.mart.report import (
    MART_TABLE,
    REPORT_COLUMNS,
    build_monthly_report,
    with_audit_columns,
)
from orderloom.operators.joins import anti_join, flag_unique_key_matches, join_lookup
from orderloom.operators.sets import union_all, union_with_tag
from orderloom.operators.upsert import ACTION_COLUMN, CONFLICT, KEEP, REASON_COLUMN
from orderloom.sources import read_sources
from orderloom.sources.schemas import LOAD_TIMESTAMP_COLUMN
from orderloom.staging.conform import INTERNAL_SOURCES
from orderloom.storage import Store, materialize, replace_keys
from orderloom.warehouse.fact import LAST_ACTION, rewrite_orders
from orderloom.warehouse.identity import duplicate_ids
from orderloom.warehouse.merging import current_star, store_checked
from orderloom.warehouse.star import CUSTOMER, DIMENSIONS, Dimension, StarSchema

COLLAPSED, RECOVERED = "collapsed", "recovered"
UNKNOWN = "unknown"

IdsByDimension = dict[Dimension, DataFrame]
"""Maps each dimension to a DataFrame that is unique on that dimension's id column."""


def collapse_duplicate_dimensions(
    spark: SparkSession, data_dir: str, storage_dir: str, run_time: datetime
) -> DataFrame:
    """Deduplicate dimensions by natural key, keeping the smallest id, and correct the mart.

    Orders are remapped to the surviving id, and ``collapsed_ids`` maps each removed id to it.
    Returns the stored mart, with ``collapsed`` flagging customers who have a remapped order.
    """
    store = _open_store_with_mart(spark, storage_dir)
    star = current_star(store, data_dir)
    duplicates = {
        dim: materialize(duplicate_ids(star.rows_of(dim), dim)) for dim in DIMENSIONS
    }
    _record_survivor_mappings(store, duplicates)

    def remap_to_surviving_ids(orders: DataFrame) -> DataFrame:
        orders = orders.withColumn("moved", lit(False))
        for dimension, ids in duplicates.items():
            assignments = {
                dimension.id: coalesce("surviving_id", dimension.id),
                "moved": col("moved") | col("surviving_id").isNotNull(),
            }
            joined = join_lookup(orders, ids, [dimension.id], "left")
            orders = joined.withColumns(assignments).drop("surviving_id")
        for name, audit_value in (
            (LOAD_TIMESTAMP_COLUMN, load_timestamp_lit(run_time)),
            (LAST_ACTION, COLLAPSED),
        ):
            orders = orders.withColumn(
                name, when(col("moved"), audit_value).otherwise(col(name))
            )
        return orders.drop("moved")

    if not all(ids.isEmpty() for ids in duplicates.values()):
        orders = rewrite_orders(
            store,
            star.orders,
            _find_referencing_orders(star.orders, duplicates),
            remap_to_surviving_ids,
        )
        surviving_ids = {
            dim: ids.select(col("surviving_id").alias(dim.id)).distinct()
            for dim, ids in duplicates.items()
        }
        remapped_orders = _find_referencing_orders(
            orders.where(col(LAST_ACTION) == COLLAPSED), surviving_ids
        )
        affected_customers = union_all(
            df.select(CUSTOMER.id) for df in (remapped_orders, duplicates[CUSTOMER])
        )
        star = star._replace(orders=orders.drop(LAST_ACTION)).with_dimensions(
            {
                dim: anti_join(star.rows_of(dim), ids, [dim.id])
                for dim, ids in duplicates.items()
            }
        )
        _apply_corrections(store, star, affected_customers, COLLAPSED)
    return _read_mart_with_action(store, COLLAPSED)


def recover_missing_dimensions(
    spark: SparkSession, data_dir: str, storage_dir: str, run_time: datetime
) -> DataFrame:
    """Backfill missing dimension rows from the internal sources and correct the mart.

    An id referenced by orders is recovered if the sources hold exactly one version of it. The rest
    are written to ``missing_ids`` as ``unknown`` or ``conflict``. Returns the stored mart, with
    ``recovered`` flagging customers who have an order that references a recovered row.
    """
    store = _open_store_with_mart(spark, storage_dir)
    star = current_star(store, data_dir)
    source_tables = read_sources(
        spark,
        data_dir,
        *(name for source in INTERNAL_SOURCES for name in source.tables),
    )

    def look_up_missing_rows(dimension: Dimension) -> DataFrame:
        join_keys = [dimension.id]
        value_cols = [*dimension.key, *dimension.attributes]
        referenced_ids = star.orders.select(join_keys).dropna().distinct()
        missing_ids = materialize(
            anti_join(referenced_ids, star.rows_of(dimension), join_keys)
        )
        source_records = union_all(
            df.select(*join_keys, struct(*value_cols).alias("version"))
            for df in source_tables.values()
            if set(value_cols) <= set(df.columns)
        )
        versions = (
            join_lookup(source_records, missing_ids, join_keys, "left_semi")
            .groupBy(join_keys)
            .agg(F.min("version").alias("version"), F.max("version").alias("rival"))
        )
        reason = when(col("version").isNull(), UNKNOWN)
        reason = reason.when(col("version") != col("rival"), CONFLICT).alias(
            REASON_COLUMN
        )
        return materialize(
            missing_ids.join(versions, join_keys, "left").select(
                *join_keys, reason, "version.*"
            )
        )

    lookup_results = {
        dimension: look_up_missing_rows(dimension) for dimension in DIMENSIONS
    }
    unresolved_ids = {
        dim.table: df.dropna(subset=REASON_COLUMN).select(
            col(dim.id).alias("missing_id"), REASON_COLUMN
        )
        for dim, df in lookup_results.items()
    }
    store.table("missing_ids").replace(union_with_tag(unresolved_ids, "dimension"))

    recovered_rows = {
        dim: df.where(col(REASON_COLUMN).isNull())
        .drop(REASON_COLUMN)
        .withColumn(LOAD_TIMESTAMP_COLUMN, load_timestamp_lit(run_time))
        for dim, df in lookup_results.items()
    }
    if not all(df.isEmpty() for df in recovered_rows.values()):
        backfilled_dimensions = {
            dim: star.rows_of(dim).unionByName(df) for dim, df in recovered_rows.items()
        }
        affected_orders = _find_referencing_orders(star.orders, recovered_rows)
        _apply_corrections(
            store,
            star.with_dimensions(backfilled_dimensions),
            affected_orders,
            RECOVERED,
        )
    return _read_mart_with_action(store, RECOVERED)


def _open_store_with_mart(spark: SparkSession, storage_dir: str) -> Store:
    store = Store(spark, storage_dir)
    if not store.table(MART_TABLE).exists():
        raise FileNotFoundError(f"there is no mart to correct in {storage_dir}")
    return store


def _record_survivor_mappings(store: Store, duplicates: IdsByDimension) -> None:
    mapping_table = store.table("collapsed_ids")
    mappings_by_table = {
        dim.table: ids.toDF("removed_id", "surviving_id")
        for dim, ids in duplicates.items()
    }
    mappings = union_with_tag(mappings_by_table, "dimension")
    mapping_table.append(
        anti_join(mappings, mapping_table.read(), mappings.columns)
        if mapping_table.exists()
        else mappings
    )


def _find_referencing_orders(
    orders: DataFrame, ids_by_dimension: IdsByDimension
) -> DataFrame:
    """Return the orders that reference any of the given dimension ids, in a single pass."""
    flag_cols = [f"has_listed_{dimension.entity}" for dimension in ids_by_dimension]
    for flag_col, (dimension, ids) in zip(
        flag_cols, ids_by_dimension.items(), strict=True
    ):
        orders = flag_unique_key_matches(orders, ids, [dimension.id], flag_col)
    return orders.where(any_of(map(col, flag_cols))).drop(*flag_cols)


def _apply_corrections(
    store: Store, corrected_star: StarSchema, affected_df: DataFrame, action: str
) -> None:
    customer_ids = materialize(affected_df.select(CUSTOMER.id).distinct())
    report = with_audit_columns(
        build_monthly_report(get_customer_histories(corrected_star, customer_ids)),
        action,
    )
    replace_keys(store.table(MART_TABLE), report, CUSTOMER.id, covering=customer_ids)
    for dimension in DIMENSIONS:
        dimension_df = corrected_star.rows_of(dimension).withColumn(
            ACTION_COLUMN, lit(KEEP)
        )
        store_checked(store, dimension.table, dimension_df)


def _read_mart_with_action(store: Store, action: str) -> DataFrame:
    action_flag = (col("last_action") == action).alias(action)
    return store.table(MART_TABLE).read().select(*REPORT_COLUMNS, action_flag)
