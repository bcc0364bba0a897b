"""Boilerplate removal by line-level deduplication across documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    when,
)

from orderloom.llm.documents import DOC_KEY, select_with_key, join_doc_results
from orderloom.llm.execution import materialize_and_clean_shuffle
from orderloom.llm.text import WHITESPACE, digest, ascii_lower, let, split_lines
from orderloom.operators.joins import join_lookup


def drop_shared_lines(
    docs_df: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents from all but the first document.

    Lines are compared after trimming whitespace and ASCII lowercasing. Lines shorter than
    ``min_length`` characters after normalization are always kept. The first document is the one
    with the smallest ``doc_id``; it keeps all its copies of the line.

    Returns every input row, with the lines removed from ``text`` and with ``n_lines`` (the original
    count) and ``n_dropped`` added or replaced. A null text counts as one empty line and stays null.
    Rows with the same id count as one document. Rows with a null id are not counted, but still have
    shared lines removed.

    Only hashes and positions are aggregated. The texts are joined once, on the document key.
    """
    line_hashes_df = materialize_and_clean_shuffle(_hash_lines(docs_df, min_length))
    shared_lines_df = (
        line_hashes_df.groupBy("line_hash")
        .agg(
            count_distinct("doc_id").alias("documents"),
            F.min("doc_id").alias("first_id"),
        )
        .where(col("documents") >= min_documents)
    )
    drop_positions_df = materialize_and_clean_shuffle(
        join_lookup(line_hashes_df, shared_lines_df, ["line_hash"])
        .where(~col("doc_id").eqNullSafe(col("first_id")))
        .groupBy(*DOC_KEY)
        .agg(collect_set("position").alias("positions"))
    )
    text = col("doc.text")
    positions = col("found.positions")
    return join_doc_results(
        docs_df,
        drop_positions_df,
        text=when(positions.isNull(), text).otherwise(_remove_lines(text, positions)),
        n_lines=size(split_lines(text)).cast("long"),
        n_dropped=coalesce(array_size(positions), lit(0)).cast("long"),
    )


def _hash_lines(docs_df: DataFrame, min_length: int) -> DataFrame:
    return (
        select_with_key(docs_df, "text")
        .select(*DOC_KEY, posexplode(split_lines("text")).alias("position", "line"))
        .withColumn("line", btrim("line", lit(WHITESPACE)))
        .where(length("line") >= min_length)
        .select(*DOC_KEY, "position", digest(ascii_lower("line")).alias("line_hash"))
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return let(split_lines(text), join_remaining_lines)
