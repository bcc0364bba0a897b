"""Small synthetic test corpora, generated from random syllables."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "tor", "vé", "ran", "pu", "zi", "ösh", "bel")
DOCUMENT_SCHEMA = "doc_id long, text string"
PYTHON_PLAN_NODES = ("Python", "Pandas", "Arrow")

# Names that the operators use for their own intermediate columns, and two that need quoting.
COLLIDING_COLUMNS = (
    *(
        "text_hash",
        "doc",
        "found",
        "page",
        "decided",
        "count",
        "data",
        "node",
        "position",
        "words",
    ),
    *("start", "hash", "digest", "item", "shard", "piece", "_text", "a.b", "odd`name"),
)


def generate_text(
    seed: object, words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    """Generate deterministic text that shares no word 5-gram with the text of any other seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(words)
    )


def replace_words(text: str, num_replacements: int, seed: object) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_text((seed, index), 1) + "x"
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return nulls, empty and very long texts, unusual whitespace, and duplicate rows and ids."""
    duplicate_text = generate_text("twice", 90)
    long_line = generate_text("line", 80)
    return [
        (900, None),
        (901, ""),
        (902, " \t\x0b\x0c\r\n\n"),
        (903, "ÉCOLE École école K İ a b\x1cc \U0001f600 \0"),
        (904, "one"),
        (905, " ONE "),
        (906, generate_text("long", 12_000).replace("bel ", "bel\n")),
        (907, "x" * 40_000),
        (908, duplicate_text),
        (908, duplicate_text),
        (909, f"{generate_text('first', 70)}\n{long_line}"),
        (909, f"{long_line}\n{generate_text('second', 70)}"),
        (None, duplicate_text),
        (None, None),
        (-(2**40), f"\t{long_line.upper()} \r\n{long_line}\n"),
    ]


def _to_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a two-partition DataFrame from ``rows`` that needs no Python worker."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema).coalesce(2)


def write_table(
    data_dir: Path, name: str, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> str:
    """Write ``rows`` as a Parquet input table and return the data directory."""
    pq.write_table(_to_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of an input table without Spark."""
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def with_colliding_columns(df: DataFrame, *overwritten_columns: str) -> DataFrame:
    """Add ``COLLIDING_COLUMNS``, plus the columns that an operator is expected to overwrite."""
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in (*COLLIDING_COLUMNS, *overwritten_columns)
        ),
    )


def assert_colliding_columns_preserved(rows: list) -> None:
    """Assert that collected rows have unique column names and unchanged ``COLLIDING_COLUMNS``."""
    assert len(set(rows[0].__fields__)) == len(rows[0])
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"extra"}
