"""The warehouse star schema: one order fact table and three SCD Type 1 dimensions."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.functions.dates import load_timestamp_lit
from orderloom.operators.joins import join_lookup
from orderloom.sources import read_tables
from orderloom.sources.schemas import LOAD_TIMESTAMP_COLUMN

FACT_TABLE = "f_order"


@dataclass(frozen=True)
class Dimension:
    """The definition of a dimension referenced by the order fact table.

    Ids are not consistent across sources, so entities are matched on ``key``, the natural key.
    ``attributes`` are the columns that may change over time.
    """

    entity: str
    key: tuple[str, str]
    attributes: tuple[str, str]

    @property
    def table(self) -> str:
        """The name of the dimension table."""
        return f"d_{self.entity}"

    @property
    def id(self) -> str:
        """The name of the id column in both the dimension and the fact table."""
        return f"{self.entity}_id"

    @property
    def labels(self) -> list[str]:
        """The attribute names without the entity prefix, such as ``address``."""
        return [name.removeprefix(f"{self.entity}_") for name in self.attributes]


CRAFTSMAN = Dimension(
    "craftsman",
    ("craftsman_name", "craftsman_email"),
    ("craftsman_address", "craftsman_birthday"),
)
PRODUCT = Dimension(
    "product",
    ("product_name", "product_description"),
    ("product_type", "product_price"),
)
CUSTOMER = Dimension(
    "customer",
    ("customer_name", "customer_email"),
    ("customer_address", "customer_birthday"),
)

# Products come first: joining on their natural key lets the widest string column be dropped early.
DIMENSIONS = (PRODUCT, CRAFTSMAN, CUSTOMER)

STAR_TABLES = (FACT_TABLE, CUSTOMER.table, PRODUCT.table, CRAFTSMAN.table)


class StarSchema(NamedTuple):
    """A snapshot of the four warehouse tables."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame
    craftsmen: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the warehouse from an input directory or a storage directory."""
        return cls(*read_tables(spark, data_dir, *STAR_TABLES))

    def rows_of(self, dimension: Dimension) -> DataFrame:
        """Return the DataFrame for ``dimension``."""
        tables = {
            CUSTOMER: self.customers,
            PRODUCT: self.products,
            CRAFTSMAN: self.craftsmen,
        }
        return tables[dimension]

    def with_dimensions(self, tables: Mapping[Dimension, DataFrame]) -> Self:
        """Return a copy with all three dimension tables replaced."""
        return self._make(
            [self.orders, tables[CUSTOMER], tables[PRODUCT], tables[CRAFTSMAN]]
        )

    def where(self, condition: Column) -> Self:
        """Filter all four tables by the same load timestamp condition."""
        return self._make(table.where(condition) for table in self)

    def as_of(self, watermark: datetime) -> Self:
        """Exclude rows loaded after ``watermark``."""
        return self.where(
            col(LOAD_TIMESTAMP_COLUMN).isNull()
            | (col(LOAD_TIMESTAMP_COLUMN) <= load_timestamp_lit(watermark))
        )

    def after(self, watermark: datetime) -> Self:
        """Keep rows loaded strictly after ``watermark``, excluding null load timestamps."""
        return self.where(col(LOAD_TIMESTAMP_COLUMN) > load_timestamp_lit(watermark))

    def before(self, cutoff_date: date) -> Self:
        """Exclude rows loaded on or after ``cutoff_date``."""
        return self.where(
            col(LOAD_TIMESTAMP_COLUMN).isNull()
            | (col(LOAD_TIMESTAMP_COLUMN) < load_timestamp_lit(cutoff_date))
        )

    def only_customers(self, selected_df: DataFrame) -> Self:
        """Filter customers and orders to the customer ids in ``selected_df``, which must be unique."""
        customer_ids = selected_df.select(CUSTOMER.id)
        return self._replace(
            orders=join_lookup(self.orders, customer_ids, [CUSTOMER.id], "left_semi"),
            customers=self.customers.join(customer_ids, CUSTOMER.id, "left_semi"),
        )


def join_product_prices(
    orders_df: DataFrame, products_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the current ``product_type`` and ``product_price``. Orders are valued at current prices."""
    return orders_df.join(
        products_df.select(PRODUCT.id, *PRODUCT.attributes), PRODUCT.id, how
    )
