"""Clustering of accounts that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from orderloom.functions.dates import nullify_placeholder_birthday
from orderloom.functions.text import email_key, normalize_text
from orderloom.operators.components import find_component_roots
from orderloom.operators.joins import join_lookup
from orderloom.operators.sets import union_with_tag
from orderloom.sources import read_tables

# Account sources in priority order. A cluster is identified by its highest-priority account.
SOURCE_TABLES = {"warehouse": "d_customer", "external": "ext_customers"}


def _build_match_edges(customers: DataFrame) -> DataFrame:
    """Link each account to the first account with the same email, or the same name and birthday.

    Accounts sharing a match key are connected with one edge each, regardless of group size.
    """
    email = email_key("customer_email")
    name = normalize_text("customer_name")
    birthday = nullify_placeholder_birthday("customer_birthday")
    match_keys = array(
        when(email.isNotNull(), struct(email.alias("text"), lit(None).alias("day"))),
        when(
            (name != "") & birthday.isNotNull(),
            struct(name.alias("text"), birthday.alias("day")),
        ),
    )
    account_keys = customers.select(
        "account", explode(match_keys).alias("trait")
    ).dropna()
    shared_keys = (
        account_keys.groupBy("trait")
        .agg(F.min("account").alias("first"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    return join_lookup(account_keys, shared_keys, ["trait"]).select("account", "first")


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by email, or by name and birthday."""
    tables = read_tables(spark, data_dir, *SOURCE_TABLES.values())
    customers = (
        union_with_tag(dict(enumerate(tables)), "origin", fill_missing=True)
        .dropna(subset="customer_id")
        .withColumn("account", struct("origin", "customer_id"))
    )
    roots = find_component_roots(
        _build_match_edges(customers), "account", "first"
    ).withColumnRenamed("node", "account")
    non_root_counts = roots.groupBy("root").agg(count("*").alias("followers"))

    accounts = join_lookup(
        customers.select("account").distinct(), roots, ["account"], "left"
    )
    accounts = accounts.withColumn("root", coalesce("root", "account"))
    origin_names = lit(list(SOURCE_TABLES))
    return join_lookup(accounts, non_root_counts, ["root"], "left").select(
        origin_names[col("account.origin")].alias("origin"),
        col("account.customer_id").alias("customer_id"),
        origin_names[col("root.origin")].alias("cluster_origin"),
        col("root.customer_id").alias("cluster_customer_id"),
        (zeroifnull("followers") + 1).alias("cluster_size"),
    )
