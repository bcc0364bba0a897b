"""Train a context-mixing language model on a corpus and score documents with it."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby, tee
from math import ceil, log2, log10, sqrt
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from orderloom.llm import counters
from orderloom.llm.context_mixing import (
    NUM_MIXER_STATES,
    ContextEncoder,
    Mixer,
    leave_one_out_levels,
    pack_predictions,
    normalise_text,
    pick,
)
from orderloom.llm.counters import SLICE_SCHEMA, Counters
from orderloom.llm.documents import (
    DOC_KEY,
    drop_duplicate_documents,
    select_with_key,
    with_struct_fields,
    join_doc_results,
)
from orderloom.llm.execution import (
    batch_texts,
    map_groups,
    map_partitions,
    map_values,
    materialize_and_clean_shuffle,
)
from orderloom.llm.text import encode_utf8

_SCORE_SCHEMA = "score double, bits_per_byte double"
_NUM_BYTE_PAIRS = 2**16
_COUNT_BATCH_BYTES = 2**20
_TALLY_BATCH_BYTES = 2**23
_SCORE_BATCH_BYTES = 2**20
_BYTES_IN_LANES = 2**14
_MAX_LANES = 64
_MIN_SLOTS = 2**21
_SLOTS_PER_SQRT_BYTE = 64


class LanguageModel(NamedTuple):
    """A trained model. ``counts`` grows with the corpus, so it is a materialized DataFrame."""

    coder: ContextEncoder
    counts: DataFrame
    mixer: Mixer

    def predictions(self) -> np.ndarray:
        """Collect the two-byte prediction of every slot. The model must fit in memory."""
        table = np.zeros(self.coder.slots, np.int16)
        for slots, counts in counters.collect_sparse_pairs(self.counts):
            table[slots] = pack_predictions(counts, slots // self.coder.shape[1])
        return table


def estimate_table_bits(corpus_bytes: float) -> int:
    """Size the hash tables by Heaps' law: context count grows with the square root of corpus size."""
    return ceil(log2(max(_SLOTS_PER_SQRT_BYTE * sqrt(corpus_bytes), _MIN_SLOTS)))


def train_language_model(
    docs: DataFrame,
    table_bits: int | None = None,
    max_broadcast_slots: int = 2**26,
    block_bytes: int = 2**23,
) -> LanguageModel:
    """Count the contexts of every byte in ``text`` and fit the mixer on the full corpus.

    Each context is hashed into ``2 ** table_bits`` slots, estimated from the corpus size by
    default. Another pass builds a fixed-size histogram of the predictions from these counts against
    the observed outcome of each decision, which determines the mixer's initial weights. Both are
    integer sums, so the model does not depend on partitioning or task retries. A null text is
    treated as empty. With an empty corpus, all bytes start out equally likely.

    Counts are broadcast or fetched per block as in ``score_documents``; both give the same model.
    """
    if table_bits is not None and not 8 <= table_bits <= 40:
        raise ValueError("table_bits must be between 8 and 40")
    texts = docs.select(encode_utf8("text").alias("data"))
    pair_sums = counters.merge_partial_sums(
        map_partitions(texts, _count_byte_pairs, SLICE_SCHEMA)
    )
    pair_counts = counters.collect_dense(pair_sums, _NUM_BYTE_PAIRS).reshape(256, 256)
    corpus_bytes = float(pair_counts.sum())
    encoder = ContextEncoder(
        pair_counts, table_bits or estimate_table_bits(corpus_bytes)
    )

    def count_contexts(rows: Iterator[tuple[bytes]]) -> Iterator[tuple]:
        return counters.partial_sums(_count_decisions(rows, encoder), 2 * encoder.slots)

    counts = counters.merge_partial_sums(
        map_partitions(texts, count_contexts, SLICE_SCHEMA)
    )
    model = LanguageModel(encoder, counts, Mixer())
    if corpus_bytes:
        if encoder.slots > max_broadcast_slots:
            state_counts = _count_states_in_blocks(
                texts, model, ceil(corpus_bytes / block_bytes)
            )
        else:
            state_counts = _count_states_in_memory(texts, model)
        model.mixer.fit(
            *counters.collect_sparse(counters.merge_partial_sums(state_counts))
        )
    return model


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_slots: int = 2**26,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Add ``score``, the log10 probability of the whole text, and its ``bits_per_byte``.

    Scoring uses the text's ASCII-lowercased words followed by an end-of-text marker; a null or
    empty text is only that marker. Every document starts from the trained mixer, so its score is
    independent of other rows. Existing columns with these names are overwritten.

    A model with at most ``max_broadcast_slots`` slots is broadcast, at two bytes per slot, which
    avoids a shuffle. For larger models, texts are grouped into blocks of about ``block_bytes``, and
    each block fetches only the slots it needs. Both strategies give the same scores.
    """
    encoder, mixer = model.coder, model.mixer
    if encoder.slots > max_broadcast_slots:
        return _score_in_blocks(docs, model, block_bytes)
    broadcast_predictions = docs.sparkSession.sparkContext.broadcast(
        model.predictions()
    )

    def score_rows(texts: Iterator[tuple[bytes]]) -> Iterator[tuple[float, float]]:
        return _score_texts(
            texts, encoder, mixer, partial(pick, broadcast_predictions.value)
        )

    return with_struct_fields(
        docs, map_values(score_rows, _SCORE_SCHEMA, encode_utf8("text"))
    )


def _score_texts(
    rows: Iterator[tuple],
    encoder: ContextEncoder,
    trained_mixer: Mixer,
    predict: Callable[[np.ndarray], np.ndarray],
) -> Iterator[tuple[float, float]]:
    """Yield the score and bits per byte of each row's text, preserving input order.

    A single text's arrays are too short to amortize the NumPy call overhead, so texts of similar
    length are batched together.
    """

    def compute_costs(texts: list[bytes]) -> Iterator[float]:
        mixer = trained_mixer.in_lanes(len(texts))
        blocks = encoder.decisions_in_lanes(texts)
        costs = [
            mixer.code_lanes(predict(slots), bits, lengths)
            for slots, bits, lengths in blocks
        ]
        return map(sum, zip(*costs, strict=True))

    for batch in _normalised_batches(rows, _SCORE_BATCH_BYTES):
        lengths, costs = np.array([len(text) for text in batch]), np.empty(len(batch))
        order = lengths.argsort()[::-1]
        groups = batch_texts(
            (batch[index] for index in order), _BYTES_IN_LANES, _MAX_LANES
        )
        costs[order] = [cost for texts in groups for cost in compute_costs(texts)]
        yield from zip(
            (-costs * log10(2)).tolist(), (costs / lengths).tolist(), strict=True
        )


def _score_in_blocks(
    docs: DataFrame, model: LanguageModel, block_bytes: int
) -> DataFrame:
    encoder, mixer = model.coder, model.mixer
    texts = select_with_key(
        drop_duplicate_documents(docs.select("doc_id", "text")),
        encode_utf8("text").alias("data"),
    )
    num_blocks = ceil(
        (texts.agg(F.sum(length("data") + 1)).first()[0] or 1) / block_bytes
    )
    texts = texts.withColumn("block", pmod(xxhash64(*DOC_KEY), lit(num_blocks)))

    def score_block(rows: Iterator[tuple]) -> Iterator[tuple]:
        row_groups = (group for _, group in groupby(rows, lambda row: row[-1] is None))
        predict = _build_predictor(
            encoder, *counters.merge_lookup_results(row[-1] for row in next(row_groups))
        )
        key_rows, text_rows = tee(row[:-1] for row in next(row_groups))
        for (*key, _), scores in zip(
            key_rows, _score_texts(text_rows, encoder, mixer, predict), strict=True
        ):
            yield *key, *scores

    texts_and_counters = texts.unionByName(
        _fetch_block_counters(texts, encoder, model.counts), allowMissingColumns=True
    )
    schema = f"doc_id long, text_hash long, {_SCORE_SCHEMA}"
    scores = materialize_and_clean_shuffle(
        map_groups(
            texts_and_counters,
            ["block"],
            score_block,
            schema,
            order=[isnull("counters")],
        )
    )
    return join_doc_results(
        docs, scores, score=col("found.score"), bits_per_byte=col("found.bits_per_byte")
    )


def _fetch_block_counters(
    texts: DataFrame, encoder: ContextEncoder, counts: DataFrame
) -> DataFrame:
    """Look up both ``counters`` of every slot used by each ``block`` of texts."""

    def build_requests(rows: Iterator[tuple[int, bytes]]) -> Iterator[tuple]:
        first_row = next(rows)
        decision_counts = _count_decisions(chain([first_row], rows), encoder)
        requested_counters = (
            (indices & ~1, frequencies) for indices, frequencies in decision_counts
        )
        return (
            (first_row[0], *row)
            for row in counters.partial_sums(requested_counters, 2 * encoder.slots)
        )

    grouped_texts = texts.select(col("block").alias("group"), "block", "data")
    requests = map_groups(
        grouped_texts, ["group"], build_requests, f"block long, {SLICE_SCHEMA}"
    )
    return counters.look_up_pairs(requests, counts)


def _build_predictor(
    encoder: ContextEncoder, slots: np.ndarray, counts: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a predictor from the ``counts`` of ascending ``slots``, valid for those slots only."""
    predictions = pack_predictions(counts, slots // encoder.shape[1])
    return lambda requested_slots: pick(
        predictions, slots.searchsorted(requested_slots)
    )


def _normalised_batches(
    rows: Iterator[tuple], batch_bytes: int = _COUNT_BATCH_BYTES
) -> Iterator[list[bytes]]:
    return batch_texts((normalise_text(row[-1]) for row in rows), batch_bytes)


def _count_decisions(
    rows: Iterator[tuple], encoder: ContextEncoder
) -> Iterator[Counters]:
    return chain.from_iterable(
        map(encoder.count, _normalised_batches(rows, _TALLY_BATCH_BYTES))
    )


def _count_byte_pairs(texts: Iterator[tuple[bytes]]) -> Iterator[tuple]:
    def count_batch(batch: list[bytes]) -> Counters:
        joined = b" ".join([b"", *batch, b""])
        pairs = np.ndarray(len(joined) - 1, ">u2", joined, strides=(1,))
        return np.arange(_NUM_BYTE_PAIRS), np.bincount(pairs, minlength=_NUM_BYTE_PAIRS)

    return counters.partial_sums(
        map(count_batch, _normalised_batches(texts)), _NUM_BYTE_PAIRS
    )


def _count_partition_states(
    rows: Iterator[tuple],
    encoder: ContextEncoder,
    get_levels: Callable[[np.ndarray], np.ndarray],
) -> Iterator[tuple]:
    batches = _normalised_batches(rows, _TALLY_BATCH_BYTES)
    state_counts = (
        counts for batch in batches for counts in encoder.situations(batch, get_levels)
    )
    return counters.partial_sums(state_counts, NUM_MIXER_STATES)


def _count_states_in_memory(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Return partial counts of the mixer states of all decisions. The model must fit in memory."""
    encoder = model.coder
    table = np.zeros((encoder.slots, 2), np.uint8)
    for slots, counts in counters.collect_sparse_pairs(model.counts):
        table[slots] = leave_one_out_levels(counts)
    broadcast_levels = texts.sparkSession.sparkContext.broadcast(table.ravel())

    def count_states(rows: Iterator[tuple[bytes]]) -> Iterator[tuple]:
        return _count_partition_states(
            rows, encoder, partial(pick, broadcast_levels.value)
        )

    return map_partitions(texts, count_states, SLICE_SCHEMA)


def _count_states_in_blocks(
    texts: DataFrame, model: LanguageModel, num_blocks: int
) -> DataFrame:
    """Return partial state counts like ``_count_states_in_memory``, for a model of any size."""
    encoder = model.coder
    # Assign blocks by row position so that duplicate texts do not skew a single block.
    block_id = pmod(xxhash64(monotonically_increasing_id()), lit(num_blocks))
    texts = materialize_and_clean_shuffle(texts.withColumn("block", block_id))

    def count_states(rows: Iterator[tuple]) -> Iterator[tuple]:
        row_groups = (group for _, group in groupby(rows, lambda row: row[-1] is None))
        slots, counts = counters.merge_lookup_results(
            row[-1] for row in next(row_groups)
        )
        levels = leave_one_out_levels(counts)
        text_rows = (row[:1] for row in next(row_groups))
        yield from _count_partition_states(
            text_rows,
            encoder,
            lambda indices: levels[slots.searchsorted(indices >> 1), indices & 1],
        )

    texts_and_counters = texts.unionByName(
        _fetch_block_counters(texts, encoder, model.counts), allowMissingColumns=True
    )
    return map_groups(
        texts_and_counters,
        ["block"],
        count_states,
        SLICE_SCHEMA,
        order=[isnull("counters")],
    )
