"""Schemas of the source and warehouse tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Each column has the same type in every table that contains it.
COLUMN_TYPES: dict[str, DataType] = {
    "order_id": LongType(),
    "order_created_date": DateType(),
    "order_completion_date": DateType(),
    "order_status": StringType(),
    "craftsman_id": LongType(),
    "craftsman_name": StringType(),
    "craftsman_address": StringType(),
    "craftsman_birthday": DateType(),
    "craftsman_email": StringType(),
    "product_id": LongType(),
    "product_name": StringType(),
    "product_description": StringType(),
    "product_type": StringType(),
    "product_price": DecimalType(15, 2),
    "customer_id": LongType(),
    "customer_name": StringType(),
    "customer_address": StringType(),
    "customer_birthday": DateType(),
    "customer_email": StringType(),
    "load_dttm": TimestampNTZType(),
}


def _columns_with_prefix(prefix: str) -> tuple[str, ...]:
    return tuple(name for name in COLUMN_TYPES if name.startswith(f"{prefix}_"))


def _build_schema(*columns: str) -> StructType:
    return StructType([StructField(name, COLUMN_TYPES[name]) for name in columns])


ORDER_COLUMNS = _columns_with_prefix("order")
CRAFTSMAN_COLUMNS = _columns_with_prefix("craftsman")
PRODUCT_COLUMNS = _columns_with_prefix("product")
CUSTOMER_COLUMNS = _columns_with_prefix("customer")
DIMENSION_IDS = ("craftsman_id", "product_id", "customer_id")
LOAD_TIMESTAMP_COLUMN = "load_dttm"

FACT_COLUMNS = (*ORDER_COLUMNS, *DIMENSION_IDS)
"""Order columns plus the foreign keys to the craftsman, product and customer dimensions."""

RECORD_COLUMNS = (
    *ORDER_COLUMNS,
    *CRAFTSMAN_COLUMNS,
    *PRODUCT_COLUMNS,
    *CUSTOMER_COLUMNS,
)
"""Columns of the order record, the common schema to which every source is conformed."""

RECORD_SCHEMA = _build_schema(*RECORD_COLUMNS)

SOURCE_SCHEMAS = {
    "src1_wide": RECORD_SCHEMA,
    "src2_masters_products": _build_schema(*CRAFTSMAN_COLUMNS, *PRODUCT_COLUMNS),
    "src2_orders_customers": _build_schema(
        *ORDER_COLUMNS, "craftsman_id", "product_id", *CUSTOMER_COLUMNS
    ),
    "src3_orders": _build_schema(
        *ORDER_COLUMNS, "craftsman_id", *PRODUCT_COLUMNS, "customer_id"
    ),
    "src3_craftsmen": _build_schema(*CRAFTSMAN_COLUMNS),
    "src3_customers": _build_schema(*CUSTOMER_COLUMNS),
    "ext_products_orders": _build_schema(
        *ORDER_COLUMNS, *CRAFTSMAN_COLUMNS, *PRODUCT_COLUMNS, "customer_id"
    ),
    "ext_customers": _build_schema(*CUSTOMER_COLUMNS),
}

WAREHOUSE_SCHEMAS = {
    "f_order": _build_schema(*FACT_COLUMNS, LOAD_TIMESTAMP_COLUMN),
    "d_customer": _build_schema(*CUSTOMER_COLUMNS, LOAD_TIMESTAMP_COLUMN),
    "d_product": _build_schema(*PRODUCT_COLUMNS, LOAD_TIMESTAMP_COLUMN),
    "d_craftsman": _build_schema(*CRAFTSMAN_COLUMNS, LOAD_TIMESTAMP_COLUMN),
}

SCHEMAS = SOURCE_SCHEMAS | WAREHOUSE_SCHEMAS
