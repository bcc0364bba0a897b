"""Define the order sources and conform each to the common 19-column order record schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderloom.operators.joins import join_lookup
from orderloom.sources import read_sources
from orderloom.sources.schemas import RECORD_COLUMNS


@dataclass(frozen=True)
class Source:
    """An order feed and the lookup tables that enrich it, each mapped to its join keys."""

    name: str
    feed: str
    lookups: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def tables(self) -> tuple[str, ...]:
        """The names of the feed and its lookup tables."""
        return (self.feed, *self.lookups)


WIDE_SOURCE = Source("source1", "src1_wide")
TWO_TABLE_SOURCE = Source(
    "source2",
    "src2_orders_customers",
    {"src2_masters_products": ("product_id", "craftsman_id")},
)
NORMALIZED_SOURCE = Source(
    "source3",
    "src3_orders",
    {"src3_customers": ("customer_id",), "src3_craftsmen": ("craftsman_id",)},
)
EXTERNAL_SOURCE = Source(
    "external", "ext_products_orders", {"ext_customers": ("customer_id",)}
)

INTERNAL_SOURCES = (WIDE_SOURCE, TWO_TABLE_SOURCE, NORMALIZED_SOURCE)
"""The marketplace's own shops, which use the same IDs as the warehouse."""

SOURCES = (*INTERNAL_SOURCES, EXTERNAL_SOURCE)


def conform_with_duplicate_counts(
    source: Source, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Inner-join the feed to the distinct rows of each lookup table, dropping unmatched rows.

    Exact duplicates in a lookup table are counted before the join, so they cannot cause fan-out.
    ``copies`` is the number of records a plain join would have produced for each output row.
    """
    records = tables[source.feed].withColumn("copies", lit(1).cast("long"))
    for name, join_keys in source.lookups.items():
        lookup_df = tables[name].groupBy(tables[name].columns).count()
        records = (
            join_lookup(records, lookup_df, join_keys)
            .withColumn("copies", col("copies") * col("count"))
            .drop("count")
        )
    return records.select(*RECORD_COLUMNS, "copies")


def conform(source: Source, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a source's conformed order records, preserving duplicates from its feed."""
    return conform_with_duplicate_counts(source, tables).drop("copies")


def _read_distinct_records(
    spark: SparkSession, data_dir: str, source: Source
) -> DataFrame:
    return conform(source, read_sources(spark, data_dir, *source.tables)).distinct()


def conform_wide_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order records of shop 1, whose feed is already denormalized."""
    return _read_distinct_records(spark, data_dir, WIDE_SOURCE)


def conform_two_table_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order records of shop 2, enriched from its product catalog."""
    return _read_distinct_records(spark, data_dir, TWO_TABLE_SOURCE)


def conform_normalized_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order records of shop 3, enriched with craftsman and customer data."""
    return _read_distinct_records(spark, data_dir, NORMALIZED_SOURCE)


def conform_external_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order records of the external company, enriched with customer data."""
    return _read_distinct_records(spark, data_dir, EXTERNAL_SOURCE)
