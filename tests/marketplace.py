"""Builders for small test tables. All people, addresses and products are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.sources.schemas import SCHEMAS
from orderloom.warehouse.star import StarSchema

LOAD_TIME = datetime(2024, 1, 1, 10)


def make_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, schema))


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table from dicts using the declared schema; missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def write_tables(data_dir: Path, **tables) -> str:
    """Write all twelve tables to ``data_dir`` and return its path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_star_schema(spark: SparkSession, tables: dict) -> StarSchema:
    """Build an in-memory star schema from the given table rows."""
    names = ("f_order", "d_customer", "d_product", "d_craftsman")
    return StarSchema(
        *(spark.createDataFrame(make_arrow_table(name, tables[name])) for name in names)
    )


def _make_entity(entity_type: str, entity_id, loaded, attributes: dict) -> dict:
    prefixed = {
        f"{entity_type}_{name}": value
        for name, value in {"id": entity_id, **attributes}.items()
    }
    return {**prefixed, "load_dttm": loaded}


def _make_person(entity_type: str, entity_id, loaded, overrides: dict) -> dict:
    defaults = {
        "name": f"{entity_type} {entity_id}",
        "address": f"{entity_id} Old Street",
        "birthday": date(1980, 1, 1),
        "email": f"{entity_type}{entity_id}@post.example",
    }
    return _make_entity(entity_type, entity_id, loaded, defaults | overrides)


def make_customer(customer_id, loaded=LOAD_TIME, **overrides) -> dict:
    return _make_person("customer", customer_id, loaded, overrides)


def make_craftsman(craftsman_id, loaded=LOAD_TIME, **overrides) -> dict:
    return _make_person("craftsman", craftsman_id, loaded, overrides)


def make_product(
    product_id, product_type="toys", price="10.00", loaded=LOAD_TIME, **overrides
) -> dict:
    defaults = {
        "name": f"product {product_id}",
        "description": "handmade",
        "type": product_type,
    }
    return _make_entity(
        "product",
        product_id,
        loaded,
        defaults | {"price": price and Decimal(price)} | overrides,
    )


def make_order(
    order_id,
    customer_id,
    product_id,
    craftsman_id,
    created="2023-01-05",
    completed=None,
    status="created",
    loaded=LOAD_TIME,
) -> dict:
    return {
        "order_id": order_id,
        "order_created_date": created and date.fromisoformat(created),
        "order_completion_date": completed and date.fromisoformat(completed),
        "order_status": status,
        "customer_id": customer_id,
        "product_id": product_id,
        "craftsman_id": craftsman_id,
        "load_dttm": loaded,
    }


def record(
    order_id, customer: dict, product: dict, craftsman: dict, **order_kwargs
) -> dict:
    """Build a denormalized order record as delivered by a source system."""
    return (
        make_order(order_id, None, None, None, **order_kwargs)
        | customer
        | product
        | craftsman
    )


def make_example_tables() -> dict[str, list[dict]]:
    """Return warehouse tables small enough to verify by hand, with nulls, orphan keys and a tie."""
    return {
        "d_customer": [make_customer(1), make_customer(2), make_customer(3)],
        "d_craftsman": [make_craftsman(10), make_craftsman(11)],
        "d_product": [
            make_product(100, "clothes", "100.00"),
            make_product(101, "toys", "50.00"),
            make_product(102, "toys", "25.50"),
            make_product(103, None, None),
        ],
        "f_order": [
            make_order(1, 1, 100, 10, "2023-01-05", "2023-01-07", "done"),
            make_order(2, 1, 101, 11, "2023-01-31", "2023-02-05", "done"),
            make_order(3, 1, 102, 11, "2023-02-01", None, "in progress"),
            make_order(4, 1, 103, 99, "2023-02-20", None, "created"),
            make_order(5, 2, 100, 11, "2023-01-10", None, "delivery"),
            make_order(6, 2, 101, 10, "2023-01-11", None, None),
            make_order(7, 2, 999, 11, "2023-01-12", "2023-01-13", "done"),
        ],
    }


# Edge-case values: near-duplicates, NFC and NFD forms, characters whose UTF-16 order differs
# from their code point order, and dates and timestamps on and around every boundary the jobs use.
TEXTS = [
    *("", " ", "ann", "Ann", "ann ", "anne"),
    *("\u00e9", "e\u0301", "\uff5e", "\U0001f381", 'a,"b"\n'),
]
EMAILS = [
    "",
    "n/a",
    " a@post.example",
    *(f"{letter}@post.example" for letter in "aAbcdef"),
]
TYPES = ["toys", "toys", "Toys", "toys ", "art", "", "\uff5e", "\U0001f381"]
PRICES = ["0.00", "-5.00", "0.01", "10.00", "10.00", "19.99", "9999999999999.99"]
STATUSES = [
    "created",
    "in progress",
    "delivery",
    *["done"] * 3,
    "Done",
    "done ",
    "",
    "lost",
]
BIRTHDAYS = [
    "1900-01-01",
    "1980-06-15",
    "1980-06-15",
    "2004-02-29",
    "2014-12-01",
    "2060-01-01",
]
DAYS = [
    *(
        "2021-12-20",
        "2022-01-01",
        "2023-02-28",
        "2024-02-28",
        "2024-02-29",
        "2024-06-30",
    ),
    *(
        "2024-07-01",
        "2024-09-30",
        "2024-10-01",
        "2024-11-30",
        "2024-12-01",
        "2024-12-31",
    ),
    "2025-01-01",
]
LOAD_TIMESTAMPS = [
    *(
        "2024-01-01",
        "2024-01-01",
        "2024-01-01",
        "2024-10-01",
        "2024-12-01",
        "2024-12-15",
    ),
    *(
        "2024-12-25T02:00:00",
        "2024-12-25T02:00:00.000001",
        "2024-12-29",
        "2025-01-01T02:00:00",
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all twelve tables from low-cardinality values to force ties, conflicts and duplicates."""
    rng = random.Random(seed)
    ids = [-3, *range(28), 2**40]

    def sample_nullable(values, convert=lambda value: value):
        return None if rng.random() < 0.08 else convert(rng.choice(values))

    def generate_entity(entity_type: str, entity_id) -> dict:
        if entity_type == "product":
            price = sample_nullable(PRICES, Decimal)
            attributes = {
                "description": sample_nullable(TEXTS),
                "type": sample_nullable(TYPES),
                "price": price,
            }
        else:
            birthday = sample_nullable(BIRTHDAYS, date.fromisoformat)
            attributes = {
                "email": sample_nullable(EMAILS),
                "address": sample_nullable(TEXTS),
                "birthday": birthday,
            }
        loaded = sample_nullable(LOAD_TIMESTAMPS, datetime.fromisoformat)
        return _make_entity(
            entity_type,
            entity_id,
            loaded,
            {"name": sample_nullable(TEXTS), **attributes},
        )

    entity_types = ("customer", "craftsman", "product")
    entities = {
        entity_type: [generate_entity(entity_type, entity_id) for entity_id in ids]
        for entity_type in entity_types
    }

    def sample_entity(entity_type: str) -> dict:
        """Return an existing entity, occasionally with one column replaced by a random value."""
        entity = rng.choice(entities[entity_type])
        if rng.random() < 0.1:
            return entity | dict(
                [rng.choice(list(generate_entity(entity_type, None).items()))]
            )
        return entity

    def generate_order(order_id) -> dict:
        created = sample_nullable(DAYS, date.fromisoformat)
        days_to_complete = sample_nullable([-2, 0, 1, 2, 5, 40, None, None])
        return {
            **sample_entity("customer"),
            **sample_entity("craftsman"),
            **sample_entity("product"),
            "order_id": order_id,
            "order_created_date": created,
            "order_completion_date": (
                None
                if days_to_complete is None
                else (created or date(2024, 5, 5)) + timedelta(days_to_complete)
            ),
            "order_status": sample_nullable(STATUSES),
            "load_dttm": sample_nullable(
                LOAD_TIMESTAMPS[:3] * 20 + LOAD_TIMESTAMPS, datetime.fromisoformat
            ),
        }

    orders = [generate_order(order_id) for order_id in range(400)]
    source_records = orders[:60] + [
        generate_order(sample_nullable(range(40, 460, 4))) for _ in range(80)
    ]
    tables = {name: rng.choices(source_records, k=70) for name in SCHEMAS}
    tables["f_order"] = orders
    return tables | {
        f"d_{entity_type}": rng.sample(entities[entity_type], 24)
        for entity_type in entity_types
    }
