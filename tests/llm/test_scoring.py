"""Test the unigram model against its formula, and the context-mixing model on held-out text."""

import zlib
from collections import Counter
from copy import copy
from functools import cache
from math import log10

import numpy as np
import pytest

from orderloom.llm.context_mixing import Mixer, normalise_text, pick
from orderloom.llm.queries import language_model_scores
from orderloom.llm.scoring import (
    score_documents,
    estimate_table_bits,
    train_language_model,
)
from orderloom.llm.unigrams import score_unigrams
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    edge_case_documents,
    generate_text,
    read_rows,
    table,
    with_colliding_columns,
)

TRAINING_DOCS = [*((i, generate_text(i, 300)) for i in range(40)), (40, None), (41, "")]


def reference_unigram_scores(
    docs: list[tuple], training_docs: list[tuple]
) -> list[tuple]:
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in training_docs for token in tokenize(text))
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    counts_per_doc = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in docs
    ]
    return [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            sum(log10((c + 0.1) / smoothed_total) for c in token_counts),
        )
        for doc_id, token_counts in counts_per_doc
    ]


@cache
def predictions(model) -> np.ndarray:
    return model.predictions()


def compute_block_costs(model, text: bytes) -> list[float]:
    mixer = copy(model.mixer)
    blocks = model.coder.decisions(text)
    return [mixer.code(pick(predictions(model), slots), bits) for slots, bits in blocks]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(table(spark, TRAINING_DOCS), table_bits=16)


@pytest.mark.parametrize(
    ("broadcast", "trained"), [(0, 12), (50, 12), (10**6, 12), (50, 0)]
)
def test_unigram_scores_are_independent_of_broadcast_limit(spark, broadcast, trained):
    docs = edge_case_documents()
    rows = score_unigrams(
        with_colliding_columns(table(spark, docs), "n_known"),
        table(spark, docs[:trained]),
        max_broadcast_words=broadcast,
    ).collect()
    actual = [
        (r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows
    ]
    assert_same_rows(actual, reference_unigram_scores(docs, docs[:trained]))
    assert_colliding_columns_preserved(rows)


@pytest.mark.parametrize("words", [0, 3, 400])
def test_next_byte_probabilities_sum_to_one(model, words):
    prefix = generate_text("unseen", words).encode()
    prefix_cost = sum(compute_block_costs(model, prefix)) if prefix else 0
    costs = np.array(
        [sum(compute_block_costs(model, prefix + bytes([byte]))) for byte in range(256)]
    )
    assert np.exp2(prefix_cost - costs).sum() == pytest.approx(1, abs=2e-3)


def test_batched_counts_match_per_decision_counts(model):
    texts = [normalise_text((text or "").encode()) for _, text in edge_case_documents()]
    batched, per_decision = np.zeros((2, np.prod(model.coder.shape) * 2), np.uint32)
    for indices, increments in model.coder.count(texts):
        np.add.at(batched, indices, increments)
    for text in texts:
        for slots, bits in model.coder.decisions(text):
            np.add.at(per_decision, (2 * slots + bits).ravel(), np.uint32(1))
    assert np.array_equal(batched, per_decision)


def test_mixer_adapts_to_out_of_distribution_document(model):
    text = generate_text("foreign", 4000, syllables=("ak", "ol", "im", "rot")).encode()
    cost_without_adaptation = sum(
        copy(model.mixer).code(pick(predictions(model), slots), bits)
        for slots, bits in model.coder.decisions(text)
    )
    assert sum(compute_block_costs(model, text)) < 0.9 * cost_without_adaptation


def test_training_is_independent_of_partitioning(spark, model):
    retrained_model = train_language_model(
        table(spark, TRAINING_DOCS[::-1]).repartition(3), table_bits=16
    )
    assert np.array_equal(predictions(retrained_model), predictions(model))
    assert compute_block_costs(retrained_model, b"kalo mine\n") == compute_block_costs(
        model, b"kalo mine\n"
    )


def test_mixer_is_fitted_on_every_decision_in_large_corpus(spark, monkeypatch):
    fitted_totals = []
    monkeypatch.setattr(
        Mixer, "fit", lambda _, states, counts: fitted_totals.append(counts.sum())
    )
    texts = [text or "" for _, text in TRAINING_DOCS]
    num_copies = 3 * 2**20 // sum(map(len, texts))
    trained_model = train_language_model(
        table(spark, list(enumerate(texts * num_copies))), table_bits=16
    )
    encoded_texts = (
        trained_model.coder.decisions(normalise_text(text.encode())) for text in texts
    )
    assert fitted_totals == [
        num_copies * sum(len(bits) for blocks in encoded_texts for _, bits in blocks)
    ]


def test_training_without_broadcast_produces_same_mixer(spark, model):
    retrained_model = train_language_model(
        table(spark, TRAINING_DOCS),
        table_bits=16,
        max_broadcast_slots=0,
        block_bytes=20_000,
    )
    text = generate_text("unseen", 300).encode()
    assert compute_block_costs(retrained_model, text) == compute_block_costs(
        model, text
    )


def test_in_distribution_text_has_low_bits_per_byte_and_edge_cases_are_scored(
    spark, model
):
    unseen_text = generate_text("unseen", 300)
    docs = [(1, unseen_text), (2, unseen_text[::-1]), *edge_case_documents()]
    scored_df = score_documents(
        with_colliding_columns(table(spark, docs), "score"), model
    )
    rows = scored_df.collect()
    by_id = {row.doc_id: row for row in rows}
    assert by_id[1].bits_per_byte < 1.6 < 4 < by_id[2].bits_per_byte
    assert by_id[900].score == by_id[901].score == by_id[902].score
    assert by_id[904].score == by_id[905].score
    assert len(rows) == len(docs) and all(-np.inf < row.score < 0 for row in rows)
    assert_colliding_columns_preserved(rows)
    assert "Exchange" not in get_physical_plan(scored_df)


def test_scoring_without_broadcast_produces_same_scores(spark, model):
    docs_df = with_colliding_columns(table(spark, edge_case_documents()), "score")
    joined_rows = score_documents(
        docs_df, model, max_broadcast_slots=0, block_bytes=40_000
    ).collect()
    assert_same_rows(joined_rows, score_documents(docs_df, model).collect())
    assert_colliding_columns_preserved(joined_rows)
    assert (
        score_documents(table(spark, []), model, max_broadcast_slots=0).collect() == []
    )


def test_hash_tables_scale_with_corpus_size_and_can_exceed_memory(spark):
    assert [estimate_table_bits(size) for size in (0, 1e9, 3e10, 1e12, 1e14)] == [
        21,
        21,
        24,
        26,
        30,
    ]
    large_model = train_language_model(table(spark, TRAINING_DOCS), table_bits=36)
    scored_df = score_documents(
        table(spark, [(1, generate_text("unseen", 300))]), large_model
    )
    assert scored_df.first().bits_per_byte < 1.6


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained_model = train_language_model(table(spark, []), table_bits=8)
    scored_df = score_documents(table(spark, [(1, "abc")]), untrained_model)
    assert scored_df.first().bits_per_byte == pytest.approx(8)
    assert score_documents(table(spark, []), untrained_model).collect() == []


def test_report_matches_reference_on_full_table(spark, small_dir):
    docs = read_rows(small_dir, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    rows = language_model_scores(spark, small_dir).collect()
    expected = reference_unigram_scores(
        docs, [doc for doc in docs if doc[0] not in held_out_ids]
    )
    assert_same_rows([(row[0], *row[2:6]) for row in rows], expected)
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 2.4
