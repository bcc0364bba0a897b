"""Pre-load audits of the raw source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from orderloom.operators.constraints import find_constraint_violations
from orderloom.operators.joins import anti_join
from orderloom.operators.profiling import profile_columns
from orderloom.operators.sets import union_all, union_with_tag
from orderloom.sources import read_sources
from orderloom.sources.schemas import DIMENSION_IDS
from orderloom.staging.conform import SOURCES

EXPECTED_KEYS = {
    "src1_wide": "order_id",
    "src2_masters_products": "product_id",
    "src2_orders_customers": "order_id",
    "src3_orders": "order_id",
    "src3_craftsmen": "craftsman_id",
    "src3_customers": "customer_id",
    "ext_products_orders": "order_id",
    "ext_customers": "customer_id",
}


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List id columns containing nulls and duplicate key values in the source tables."""
    violations = {
        name: find_constraint_violations(
            df,
            EXPECTED_KEYS[name],
            [column for column in df.columns if column.endswith("_id")],
        )
        for name, df in read_sources(spark, data_dir).items()
    }
    return union_with_tag(violations, "table_name")


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders dropped during consolidation because they have no match in a lookup table."""
    joined_sources = [source for source in SOURCES if source.lookups]
    tables = read_sources(
        spark, data_dir, *(name for source in joined_sources for name in source.tables)
    )
    unmatched = union_all(
        anti_join(tables[source.feed], tables[name], key).select(
            lit(source.feed).alias("source_table"),
            lit(name).alias("missing_from"),
            "order_id",
            *DIMENSION_IDS,
        )
        for source in joined_sources
        for name, key in source.lookups.items()
    )
    return unmatched.groupBy(unmatched.columns).agg(count("*").alias("lost_rows"))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column: nulls, distinct values, skew and text length."""
    return profile_columns(read_sources(spark, data_dir))
