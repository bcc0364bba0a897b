"""Rebuild SCD Type 2 history from the order feeds, since the dimensions are overwritten in place."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.periods import build_validity_periods
from orderloom.operators.sets import union_all
from orderloom.sources import read_tables
from orderloom.staging.conform import NORMALIZED_SOURCE, TWO_TABLE_SOURCE, WIDE_SOURCE

# Internal feeds that record addresses and prices, respectively, as of the order date.
ADDRESS_FEEDS = (WIDE_SOURCE.feed, TWO_TABLE_SOURCE.feed)
PRICE_FEEDS = (WIDE_SOURCE.feed, NORMALIZED_SOURCE.feed)


def _build_history(
    feeds: Sequence[DataFrame], key_col: str, value_col: str
) -> DataFrame:
    return build_validity_periods(
        union_all(feeds, fill_missing=True), key_col, "order_created_date", value_col
    )


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each customer's address history as validity periods."""
    feeds = read_tables(spark, data_dir, *ADDRESS_FEEDS)
    return _build_history(feeds, "customer_id", "customer_address")


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each product's price history as validity periods."""
    return _build_history(
        read_tables(spark, data_dir, *PRICE_FEEDS), "product_id", "product_price"
    )
