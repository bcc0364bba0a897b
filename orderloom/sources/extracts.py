"""Read and write order extracts in a lossless CSV dialect.

Null is an empty field and an empty string is ``""``. Quotes are escaped by doubling, whitespace is
preserved, and quoted values may span multiple lines.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from orderloom.functions.logic import first_matching_label
from orderloom.operators.upsert import REASON_COLUMN
from orderloom.session import run_concurrently
from orderloom.sources.schemas import RECORD_SCHEMA
from orderloom.storage import Store

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

RECORDS_PER_FILE = 250_000
"""Multiline CSV files are not splittable, so each must be small enough for a single task."""

RAW_RECORD_COLUMN = "raw_record"


def write_extract(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with headers to the directory ``path``, which must not exist."""
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(path)


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files whose headers match ``schema``.

    ``raw_record`` holds the original text of malformed records and is null for all others.
    """
    return (
        spark.read.schema(
            StructType([*schema, StructField(RAW_RECORD_COLUMN, StringType())])
        )
        .options(**CSV_OPTIONS, multiLine=True, enforceSchema=False)
        .option("columnNameOfCorruptRecord", RAW_RECORD_COLUMN)
        # The default nullValue would also read "" as null, so use a sentinel no real value matches.
        .option("nullValue", uuid4().hex)
        .csv(path)
    )


def ingest_extract(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Load CSV orders into a typed table, quarantining malformed records and null order IDs."""
    store = Store(spark, storage_dir)
    reject_reason = first_matching_label(
        {
            "malformed": col(RAW_RECORD_COLUMN).isNotNull(),
            "no_order_id": col("order_id").isNull(),
        }
    )
    records = read_extract(spark, data_dir, RECORD_SCHEMA).withColumn(
        REASON_COLUMN, reject_reason
    )
    valid_df = records.where(col(REASON_COLUMN).isNull()).select(RECORD_SCHEMA.names)
    invalid_df = records.where(col(REASON_COLUMN).isNotNull())
    ingested_df, _ = run_concurrently(
        spark,
        lambda: store.table("ingested_orders").replace(valid_df),
        lambda: store.table("quarantined_records").replace(invalid_df),
    )
    return ingested_df
