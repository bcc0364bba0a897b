"""Check that batched context mixing matches per-text and per-decision processing."""

from collections import Counter
from copy import copy
from functools import partial
from math import log10
from unittest.mock import Mock

import numpy as np
import pytest

from orderloom.llm import context_mixing, scoring
from orderloom.llm.context_mixing import (
    ContextEncoder,
    Mixer,
    leave_one_out_levels,
    pack_predictions,
    normalise_text,
    pick,
)
from tests.llm.corpus import edge_case_documents, generate_text

TEXTS = [normalise_text((text or "").encode()) for _, text in edge_case_documents()]


@pytest.fixture(scope="module")
def coder():
    pair_counts = np.zeros((256, 256))
    data = np.frombuffer(b" ".join(TEXTS), np.uint8)
    np.add.at(pair_counts, (data[:-1], data[1:]), 1)
    return ContextEncoder(pair_counts, table_bits=12)


@pytest.fixture(scope="module")
def counts(coder):
    totals = np.zeros(2 * coder.slots, np.uint32)
    for indices, increments in coder.count(TEXTS):
        np.add.at(totals, indices, increments)
    return totals.reshape(-1, 2).astype(np.float32)


def collect_counts(
    coder: ContextEncoder, counts: np.ndarray, texts: list[bytes]
) -> list[np.ndarray]:
    batches = coder.situations(
        texts, partial(pick, leave_one_out_levels(counts).ravel())
    )
    return [np.concatenate(column) for column in zip(*batches, strict=True)]


def test_count_hashes_each_distinct_window_once(coder, monkeypatch):
    hash_spy = Mock(wraps=coder._hashed)
    monkeypatch.setattr(coder, "_hashed", hash_spy)
    text = normalise_text(generate_text("recurring", 2000).encode())
    list(coder.count([text]))
    distinct_windows = {
        (b" " * 7 + text)[start : start + 8] for start in range(len(text))
    }
    assert (
        sum(len(call.args[0]) for call in hash_spy.call_args_list)
        == len(distinct_windows)
        < len(text)
    )


def test_batched_state_counts_match_per_decision_counts(coder, counts):
    levels = leave_one_out_levels(counts)
    batched = Counter()
    per_decision = Counter()
    for state, frequency in np.column_stack(
        collect_counts(coder, counts, TEXTS)
    ).tolist():
        batched[state] += frequency
    shape = (2, *[context_mixing._NUM_LEVELS] * context_mixing.NUM_CONTEXTS)
    for text in TEXTS:
        for slots, bits in coder.decisions(text):
            per_decision.update(
                np.ravel_multi_index((bits, *levels[slots, bits]), shape).tolist()
            )
    assert batched == per_decision


def test_batched_scoring_shares_lookups_and_matches_per_text_scores(coder, counts):
    trained_mixer = Mixer()
    trained_mixer.fit(*collect_counts(coder, counts, TEXTS))
    predictions = pack_predictions(counts, np.arange(coder.slots) // coder.shape[1])
    lengths = [*range(100), *[1] * 100, *range(100, 2400, 150)]
    texts = [
        *TEXTS,
        *(normalise_text(generate_text(*args).encode()) for args in enumerate(lengths)),
    ]
    # These equal-length texts fall out of sync because one needs many more coding decisions.
    texts += [b"x" * 12_000 + b"\n", b"q7" * 6_000 + b"\n"]

    def score_single_text(text: bytes) -> tuple[float, float]:
        mixer = copy(trained_mixer)
        blocks = coder.decisions(text)
        cost = sum(mixer.code(pick(predictions, slots), bits) for slots, bits in blocks)
        return -cost * log10(2), cost / len(text)

    predict = Mock(wraps=partial(pick, predictions))
    actual = list(
        scoring._score_texts(((text,) for text in texts), coder, trained_mixer, predict)
    )
    assert actual == [score_single_text(text) for text in texts]
    assert predict.call_count < len(texts) / 2
