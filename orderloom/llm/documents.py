"""Helpers for keying documents and joining per-document results back to the input rows.

A document table has an integer ``doc_id``, a ``text`` and any other columns. Ids may be duplicated
or null, so results use a composite key of the id and a hash of the text. Rows with the same key
get the same result, and each is preserved as a separate output row.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, crc32, inline, xxhash64

DOC_KEY = ("doc_id", "text_hash")


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each document's ``DOC_KEY`` and ``columns``, which must not include a generator."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, xxhash64("text").alias("text_hash"), *columns)


def quoted(name: str) -> str:
    """Quote and escape a column name that may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def merge_columns(
    df: DataFrame, alias: str, new_cols: dict[str, Column]
) -> list[Column]:
    """Return the columns of ``df``, qualified by ``alias``, with ``new_cols`` added or replaced."""
    input_cols = {name.lower(): col(f"{alias}.{quoted(name)}") for name in df.columns}
    return list(
        (
            input_cols | {name: column.alias(name) for name, column in new_cols.items()}
        ).values()
    )


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once per row and add its fields, replacing columns of the same names."""
    # A generator prevents Spark from duplicating the expression for every field reference.
    fields = inline(array(struct))
    field_names = docs.select(fields).columns
    passthrough_cols = (
        quoted(name) for name in docs.columns if name.lower() not in field_names
    )
    return docs.select(*passthrough_cols, fields)


def join_doc_results(
    docs: DataFrame, results: DataFrame, **new_cols: Column
) -> DataFrame:
    """Left join ``results``, which must be unique on ``DOC_KEY``, to add ``new_cols`` to ``docs``.

    The expressions refer to the two sides as ``doc`` and ``found``; ``found`` is all null for an
    unmatched document. A new column replaces an input column of the same name.
    """
    text_hash_col = f"text_hash_{uuid4().hex}"
    same_id = col("doc.doc_id").eqNullSafe(col("found.doc_id"))
    same_text = col(text_hash_col) == col("found.text_hash")
    return (
        docs.withColumn(text_hash_col, xxhash64("text"))
        .alias("doc")
        .join(results.alias("found"), same_id & same_text, "left")
        .select(merge_columns(docs, "doc", new_cols))
    )


def mask_column_names(docs: DataFrame) -> DataFrame:
    """Prefix all columns except ``doc_id`` and ``text`` so that operators cannot overwrite them."""
    return docs.toDF(
        *(name if name in ("doc_id", "text") else f"_{name}" for name in docs.columns)
    )


def restore_column_names(result: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` from an operator's result on ``mask_column_names(docs)``."""
    return result.select(*map(quoted, mask_column_names(docs).columns)).toDF(
        *docs.columns
    )


def drop_duplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate on id and text. Texts are only shuffled if duplicates exist."""
    duplicate_keys = (
        select_with_key(docs).groupBy(*DOC_KEY).count().where(col("count") > 1)
    )
    return docs if duplicate_keys.isEmpty() else docs.dropDuplicates(["doc_id", "text"])


def in_fold(fold: int, folds: int) -> Column:
    """Test whether CRC-32 of the decimal ``doc_id`` modulo ``folds`` is ``fold``; false if null."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
