"""Queries that run each operator on a full table in a data directory and return a compact report.

The directory contains ``documents.parquet``, ``pages.parquet`` and ``benchmark.parquet``.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from orderloom.llm.decontamination import flag_contaminated
from orderloom.llm.documents import in_fold
from orderloom.llm.language import identify_languages, train_language_automata
from orderloom.llm.near_duplicates import group_near_duplicates
from orderloom.llm.packing import pack_documents
from orderloom.llm.quality import apply_quality_rules
from orderloom.llm.repeated_passages import remove_repeated_passages
from orderloom.llm.scoring import score_documents, train_language_model
from orderloom.llm.shared_lines import drop_shared_lines
from orderloom.llm.text import encode_utf8
from orderloom.llm.unigrams import score_unigrams
from orderloom.llm.urls import ALLOW, BLOCK, apply_url_rules, create_rule_table
from orderloom.llm.warc import index_captures, read_archives, write_archives
from orderloom.storage import scratch_folder

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines that occur in an earlier document, and hash the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return drop_shared_lines(docs, min_documents=2, min_length=10).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(encode_utf8("text"), 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with unigram and context-mixing models trained on 90% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(0, folds=10)
    train_docs = docs.where(~is_held_out)
    scored_docs = score_documents(
        score_unigrams(docs, train_docs), train_language_model(train_docs)
    )
    return scored_docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte windows, and hash the remaining bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_passages(docs, min_bytes=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component at 85% similarity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, threshold=0.85, shingle_words=5).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least 80% of a benchmark item, and which item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "n_items", "item_id", "containment"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and list the records read back. ``gap`` indicates corruption."""
    archive_dir = scratch_folder(spark)
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    return index_captures(read_archives(spark, archive_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "gap"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 75% that is not held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, folds=4)
    return identify_languages(
        docs, train_language_automata(docs.where(~is_held_out))
    ).select("doc_id", is_held_out.alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main counts, whether it is short or repetitive, and its rule results."""
    n_words = col("n_words")
    base_failed = (n_words < 50) | (100 * col("n_repeat_words") > 50 * n_words)
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of ``URL_RULES`` applies to each page's URL. Unmatched URLs are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return apply_url_rules(pages, create_rule_table(spark, URL_RULES)).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in a 2,048-token training sequence."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), capacity=2048
    )
