"""Audits of overlaps and conflicts in the consolidated sources."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from orderloom.functions.dates import format_period
from orderloom.functions.logic import all_matching_labels
from orderloom.functions.text import normalize_text
from orderloom.operators.sets import union_with_tag
from orderloom.sources import read_sources
from orderloom.sources.schemas import RECORD_COLUMNS
from orderloom.staging.conform import SOURCES, conform_with_duplicate_counts
from orderloom.staging.consolidate import consolidate
from orderloom.warehouse.star import DIMENSIONS, Dimension


def _unpivot_entities(
    records: DataFrame, get_columns: Callable[[Dimension], dict[str, Column]]
) -> DataFrame:
    """Unpivot each record into three rows with a common schema, one per ``entity``."""
    entities = [
        struct(
            lit(dimension.entity).alias("entity"),
            *(value.alias(name) for name, value in get_columns(dimension).items()),
        )
        for dimension in DIMENSIONS
    ]
    return records.select(inline(array(*entities)))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct records and total occurrences by month and combination of sources."""
    tables = read_sources(spark, data_dir)
    conformed = {
        source.name: conform_with_duplicate_counts(source, tables) for source in SOURCES
    }
    flags = {f"in_{name}": bool_or(col("source") == name) for name in conformed}
    return (
        union_with_tag(conformed, "source")
        .groupBy(*RECORD_COLUMNS)
        .agg(
            F.sum("copies").alias("copies"),
            *(flag.alias(name) for name, flag in flags.items()),
        )
        .groupBy(format_period("order_created_date").alias("report_period"), *flags)
        .agg(count("*").alias("records"), F.sum("copies").alias("copies"))
    )


def source_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that map to more than one person or product in the staged records."""

    def get_identity_columns(dimension: Dimension) -> dict[str, Column]:
        name, detail = dimension.key
        return {
            "id": col(dimension.id),
            "name": normalize_text(name),
            "detail": normalize_text(detail),
        }

    return (
        _unpivot_entities(
            consolidate(read_sources(spark, data_dir)), get_identity_columns
        )
        .dropna()
        .groupBy("entity", "id", "name", "detail")
        .count()
        .groupBy("entity", "id")
        .agg(
            count("*").alias("identities"),
            F.sum("count").alias("staged_rows"),
            (F.sum("count") - F.max("count")).alias("minority_rows"),
        )
        .where(col("identities") > 1)
    )


def upsert_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the natural keys that the merges must reject, with their conflicting attributes."""
    attribute_columns = ("first_attribute", "second_attribute")

    def get_version_columns(dimension: Dimension) -> dict[str, Column]:
        columns = (
            col(name).cast("string") for name in (*dimension.key, *dimension.attributes)
        )
        return dict(
            zip(("key_name", "key_detail", *attribute_columns), columns, strict=True)
        )

    def has_conflict(column: str) -> Column:
        partly_null = count(column).between(1, count("*") - 1)
        return partly_null | (F.min(column) != F.max(column))

    conflicting_attributes = coalesce(
        *(
            when(
                col("entity") == dimension.entity,
                all_matching_labels(
                    dict(
                        zip(
                            dimension.labels,
                            map(has_conflict, attribute_columns),
                            strict=True,
                        )
                    )
                ),
            )
            for dimension in DIMENSIONS
        )
    )
    versions = _unpivot_entities(
        consolidate(read_sources(spark, data_dir)), get_version_columns
    )
    return (
        versions.dropna(subset=["key_name", "key_detail"])
        .groupBy(versions.columns)
        .count()
        .groupBy("entity", "key_name", "key_detail")
        .agg(
            count("*").alias("versions"),
            F.sum("count").alias("staged_rows"),
            conflicting_attributes.alias("differing"),
        )
        .where(col("versions") > 1)
    )
