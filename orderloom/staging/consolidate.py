"""Build the staging table of deduplicated order records from all sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from orderloom.operators.sets import union_all
from orderloom.sources import read_sources
from orderloom.staging.conform import SOURCES, conform
from orderloom.storage import Store

STAGED_ORDERS_TABLE = "staged_orders"

CLUSTERING_COLUMNS = (
    "craftsman_email",
    "product_description",
    "customer_email",
    "order_id",
)
"""Sort order that co-locates records with the same craftsman, product or customer strings."""

RECORDS_PER_TASK = 100_000


def union_source_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the order records of all sources, for callers that do not need deduplication."""
    return union_all(conform(source, tables) for source in SOURCES)


def consolidate(
    tables: Mapping[str, DataFrame], *, clustered: bool = False
) -> DataFrame:
    """Union the order records of all sources and remove exact duplicates only.

    If ``clustered``, the deduplication shuffle also sorts by ``CLUSTERING_COLUMNS``, so repeated
    strings compress well in files and later shuffles. Range partitioning avoids skew by spreading
    a high-volume craftsman across partitions.
    """
    records = union_source_records(tables)
    if not clustered:
        return records.distinct()
    order_ids = union_all(tables[source.feed].select("order_id") for source in SOURCES)
    count_aggs = (zeroifnull(agg_func("count")) for agg_func in (F.sum, F.max))
    row_count, max_rows_per_order = (
        order_ids.groupBy("order_id").count().agg(*count_aggs).first()
    )
    if max_rows_per_order > RECORDS_PER_TASK:
        # Range partitioning cannot split identical records, so deduplicate first to avoid skew.
        records = records.distinct()
    partitioned_df = records.repartitionByRange(
        row_count // RECORDS_PER_TASK + 1, *CLUSTERING_COLUMNS
    )
    return partitioned_df.distinct().sortWithinPartitions(*CLUSTERING_COLUMNS)


def stage_orders(store: Store, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Overwrite the staging table in ``store`` and register a temporary view of the same name."""
    staged_df = store.table(STAGED_ORDERS_TABLE).replace(
        consolidate(sources, clustered=True)
    )
    staged_df.createOrReplaceTempView(STAGED_ORDERS_TABLE)
    return staged_df


def consolidate_sources(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Load the four order sources into a single deduplicated staging table."""
    return stage_orders(Store(spark, storage_dir), read_sources(spark, data_dir))
