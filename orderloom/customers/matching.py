"""Fuzzy matching of the external company's customers to warehouse customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from orderloom.functions.dates import nullify_placeholder_birthday
from orderloom.functions.text import normalize_text
from orderloom.operators.joins import join_null_safe, join_lookup
from orderloom.operators.similarity import edit_distance_join
from orderloom.sources import read_tables


def _prepare_match_keys(customers: DataFrame, id_alias: str) -> DataFrame:
    return customers.select(
        col("customer_id").alias(id_alias),
        nullify_placeholder_birthday("customer_birthday").alias("birthday"),
        normalize_text("customer_name").alias("name"),
    ).dropna()


def match_customers(
    external: DataFrame, customers: DataFrame, max_edits: int
) -> DataFrame:
    """Match accounts with the same non-placeholder birthday and names within ``max_edits`` edits.

    ``is_best`` flags each external account's closest match, breaking ties by smallest id.
    """
    external_keys = _prepare_match_keys(external, "external_customer_id").distinct()
    warehouse_keys = _prepare_match_keys(customers, "customer_id")
    pairs = edit_distance_join(
        external_keys, warehouse_keys, ["birthday"], "name", max_edits
    )
    for keys_df, text_column in (
        (external_keys, "left_text"),
        (warehouse_keys, "right_text"),
    ):
        pairs = join_lookup(
            pairs,
            keys_df.withColumnRenamed("name", text_column),
            ["birthday", text_column],
        )

    matches = pairs.groupBy("external_customer_id", "customer_id").agg(
        F.min("distance").alias("distance")
    )
    sort_key = struct("distance", "customer_id")
    best_matches = matches.groupBy("external_customer_id").agg(
        F.min(sort_key).alias("closest")
    )
    return join_null_safe(matches, best_matches, ["external_customer_id"]).select(
        *matches.columns, (sort_key == col("closest")).alias("is_best")
    )


def match_external_customers(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Match external customers to warehouse customers despite different ids and misspelled names."""
    return match_customers(
        *read_tables(spark, data_dir, "ext_customers", "d_customer"), max_edits
    )
