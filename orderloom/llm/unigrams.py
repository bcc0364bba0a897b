"""A unigram model with additive smoothing, used as a baseline for language model scores."""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    length,
    lit,
    log10,
    octet_length,
    when,
)

from orderloom.llm.documents import DOC_KEY, select_with_key, join_doc_results
from orderloom.llm.execution import materialize_and_clean_shuffle
from orderloom.llm.text import null_to_empty
from orderloom.operators.joins import join_lookup

_END_TOKEN = ""
_MAX_BROADCAST_WORD_BYTES = 32
_BATCH_BYTES = 8 * 2**20
_TOKEN_STATS_SCHEMA = (
    "doc_id long, text_hash long, token string, uses long, logs double"
)


def score_unigrams(
    docs_df: DataFrame,
    training_df: DataFrame,
    smoothing: float = 0.1,
    max_broadcast_words: int = 400_000,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` to each document.

    Tokens are the ASCII-lowercased words plus one end token; a null text has only the end token.
    The score is the sum of log10((c + s) / (N + s * (V + 1))) over all tokens, where s is
    ``smoothing``, and c, N and V are the token's count, the total token count and the vocabulary
    size in ``training_df``. A token is known if c > 0. Duplicate rows are each counted in training
    and each scored. Existing columns with the output names are replaced.

    The most frequent words are broadcast to avoid skew from hot join keys. The rest are joined.
    """
    text = null_to_empty("text").alias("text")
    partial_counts_df = training_df.select(text).mapInArrow(
        _count_tokens, "token string, count long"
    )
    counts_df = materialize_and_clean_shuffle(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )
    total_tokens, vocabulary_size, min_frequent_count = _compute_vocabulary_stats(
        counts_df, max_broadcast_words
    )
    is_short = octet_length("token") <= _MAX_BROADCAST_WORD_BYTES
    is_frequent = (col("count") >= min_frequent_count) & is_short
    frequent = docs_df.sparkSession.sparkContext.broadcast(
        counts_df.where(is_frequent).toArrow()
    )
    compute_stats = partial(
        _compute_token_stats, frequent=frequent, smoothing=smoothing
    )
    token_stats_df = select_with_key(docs_df, text).mapInArrow(
        compute_stats, _TOKEN_STATS_SCHEMA
    )

    is_summary = col("token").isNull()
    count = coalesce("count", lit(0))

    def sum_per_row(value: Column) -> Column:
        """Sum ``value`` per input row. Duplicates share a group and each add one summary row."""
        return F.sum(value) / count_if(is_summary)

    doc_totals_df = (
        join_lookup(token_stats_df, counts_df.where(~is_frequent), ["token"], "left")
        .groupBy(*DOC_KEY)
        .agg(
            sum_per_row(col("uses")).alias("tokens"),
            sum_per_row(when(is_summary | (count > 0), col("uses"))).alias("known"),
            sum_per_row(coalesce("logs", log10(count + smoothing))).alias("logs"),
        )
    )
    log_normalizer = log10(lit(total_tokens + smoothing * (vocabulary_size + 1)))
    return join_doc_results(
        docs_df,
        materialize_and_clean_shuffle(doc_totals_df),
        n_tokens=col("found.tokens").cast("long"),
        n_known=col("found.known").cast("long"),
        train_tokens=lit(total_tokens).cast("long"),
        base_score=col("found.logs") - col("found.tokens") * log_normalizer,
    )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield bounded-size batch slices, each with its tokens and the row index of every token."""
    for batch in batches:
        rows_per_slice = max(batch.num_rows * _BATCH_BYTES // max(batch.nbytes, 1), 1)
        for start in range(0, batch.num_rows, rows_per_slice):
            rows = batch.slice(start, rows_per_slice)
            word_lists = pc.ascii_split_whitespace(pc.ascii_lower(rows["text"]))
            words = pc.list_flatten(word_lists)
            row_indices = pc.list_parent_indices(word_lists)
            is_word = pc.not_equal(words, "")
            end_tokens = pa.repeat(pa.scalar(_END_TOKEN, words.type), rows.num_rows)
            tokens = pa.concat_arrays([words.filter(is_word), end_tokens])
            yield rows, tokens, np.r_[
                row_indices.filter(is_word).to_numpy(), : rows.num_rows
            ]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, tokens, _ in _tokenize_batches(batches):
        yield pa.record_batch(
            pc.value_counts(tokens).flatten(), names=["token", "count"]
        )


def _compute_token_stats(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast, smoothing: float
) -> Iterator[pa.RecordBatch]:
    """Yield a summary row of each document's frequent tokens, plus a row per other occurrence."""
    vocabulary = frequent.value["token"].combine_chunks()
    log_counts = np.log10(frequent.value["count"].to_numpy() + smoothing)

    def build_batch(
        keys: pa.RecordBatch, *columns: pa.Array | np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [*keys.columns, *columns], names=[*DOC_KEY, "token", "uses", "logs"]
        )

    for rows, tokens, row_indices in _tokenize_batches(batches):
        keys, num_rows = rows.select(DOC_KEY), rows.num_rows
        token_ids = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()
        is_frequent = token_ids >= 0
        frequent_counts = np.bincount(row_indices[is_frequent], minlength=num_rows)
        log_sums = np.bincount(
            row_indices[is_frequent], log_counts[token_ids[is_frequent]], num_rows
        ).astype(float)
        yield build_batch(
            keys, pa.nulls(num_rows, tokens.type), frequent_counts, log_sums
        )
        rare_tokens = tokens.filter(~is_frequent)
        ones = np.ones(len(rare_tokens), np.int64)
        null_logs = pa.nulls(len(rare_tokens), pa.float64())
        yield build_batch(
            keys.take(row_indices[~is_frequent]), rare_tokens, ones, null_logs
        )


def _compute_vocabulary_stats(
    counts_df: DataFrame, max_words: int
) -> tuple[int, int, int]:
    """Return total tokens, vocabulary size and a count cutoff met by at most ``max_words``."""
    bit_length = length(F.bin("count")).alias("digits")
    buckets = counts_df.groupBy(bit_length).agg(
        F.count("*").alias("words"), F.sum("count").alias("tokens")
    )
    # Safe to collect: one row per bit length, so fewer than 64 rows.
    buckets = sorted(buckets.collect(), reverse=True)
    running_totals = zip(
        buckets, accumulate(bucket.words for bucket in buckets), strict=True
    )
    min_count = next(
        (
            2**bucket.digits
            for bucket, total_words in running_totals
            if total_words > max_words
        ),
        1,
    )
    return (
        sum(bucket.tokens for bucket in buckets),
        sum(bucket.words for bucket in buckets),
        min_count,
    )
