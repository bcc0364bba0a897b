"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the data directory. All stages
but the last preserve the input columns, regardless of their names. Duplicate rows are treated
identically in every stage until near-duplicate removal keeps one of them. Null or empty text fails
the quality rules, but is kept if passed directly to a later stage. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from orderloom.llm.decontamination import flag_contaminated
from orderloom.llm.documents import (
    mask_column_names,
    restore_column_names,
    drop_duplicate_documents,
)
from orderloom.llm.execution import materialize_and_clean_shuffle
from orderloom.llm.near_duplicates import group_near_duplicates
from orderloom.llm.packing import pack_documents
from orderloom.llm.quality import apply_quality_rules
from orderloom.llm.queries import read_corpus_table
from orderloom.llm.shared_lines import drop_shared_lines


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return restore_column_names(
        apply_quality_rules(mask_column_names(docs)).where("kept"), docs
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each shared line only in the first document containing it, and recompute ``n_chars``.

    Documents that lose all their words as a result, such as later exact duplicates, are dropped.
    """
    is_emptied = (col("n_dropped") > 0) & ~col("text").rlike(r"\S")
    cleaned = restore_column_names(
        drop_shared_lines(mask_column_names(docs)).where(~is_emptied), docs
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% five-word shingle similarity)."""
    distinct_docs = drop_duplicate_documents(mask_column_names(docs))
    grouped = group_near_duplicates(distinct_docs, threshold=0.8, shingle_words=5)
    return restore_column_names(grouped.where("kept"), docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain 80% of the shingles of any item in the ``benchmark`` table."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    flagged = flag_contaminated(
        mask_column_names(docs), benchmark, threshold=0.8, shingle_words=5
    )
    return restore_column_names(flagged.where(~col("contaminated")), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs
