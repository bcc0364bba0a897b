"""Test repeated passage removal against a brute-force count of every sliding window."""

import hashlib
from collections import Counter
from itertools import groupby
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import repeated_passages
from orderloom.llm.queries import passage_dedup
from orderloom.llm.repeated_passages import remove_repeated_passages
from orderloom.llm.suffix_sort import find_repeated_suffixes, compute_window_anchors
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    replace_words,
    edge_case_documents,
    generate_text,
    read_rows,
    table,
    with_colliding_columns,
)

BINARY_ALPHABET_TEXTS = st.text("ab", min_size=30, max_size=120).map(str.encode)


def brute_force_repeated_passages(docs: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(docs, texts, strict=True):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                removed_mask[start : start + window] = True
        num_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append(
            (doc_id, len(text), int(removed_mask.sum()), num_spans, kept_bytes)
        )
    return results


def summarise_rows(rows: list) -> list[tuple]:
    return [
        (r.doc_id, r.n_bytes, r.n_removed, len(r.removed_spans), r.kept_bytes)
        for r in rows
    ]


@settings(deadline=None)
@given(BINARY_ALPHABET_TEXTS, st.integers(1, 20))
def test_suffix_sort_flags_exactly_the_repeated_windows(data, depth):
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    ones = np.ones(len(windows), int)
    is_repeated = find_repeated_suffixes(
        data, np.arange(len(windows)), ones, ones, depth
    )
    assert is_repeated.tolist() == [windows.count(window) > 1 for window in windows]


@settings(deadline=None)
@given(BINARY_ALPHABET_TEXTS, st.integers(1, 20), st.integers(0, 10))
def test_anchor_depends_only_on_its_window(data, anchor_bytes, extra_bytes):
    window = anchor_bytes + extra_bytes
    starts = range(len(data) - window + 1)
    expected = [
        compute_window_anchors(data[i : i + window], window, anchor_bytes).item()
        for i in starts
    ]
    assert compute_window_anchors(data, window, anchor_bytes).tolist() == expected


def test_matches_brute_force_on_edge_cases_and_boundary_length_repeats(spark):
    exact_text, short_text = (
        generate_text(seed, 90).encode("ascii", "ignore").decode() for seed in "ab"
    )
    base = generate_text("base", 400)
    docs = [
        *edge_case_documents(),
        (1, f"1{exact_text[:400]}2"),
        (2, f"3{exact_text[:400]}4"),
        (3, f"5{short_text[:399]}6"),
        (4, f"7{short_text[:399]}8"),
        (5, "abc" * 134 + "a"),
        (6, "def" * 134),
        (7, f"{generate_text('own', 70)} between {generate_text('own', 70)}"),
        (8, base),
        (9, replace_words(base, 4, seed=1)),
        (10, f"ä{generate_text('cut', 80)}!"),
        (11, f"Ĥ{generate_text('cut', 80)}?"),
    ]
    rows = remove_repeated_passages(
        with_colliding_columns(table(spark, docs), "n_bytes")
    ).collect()
    assert_same_rows(summarise_rows(rows), brute_force_repeated_passages(docs, 400))
    assert_colliding_columns_preserved(rows)
    text_by_id = {row.doc_id: row.text for row in rows}
    assert (text_by_id[900], text_by_id[1], text_by_id[5], text_by_id[10]) == (
        None,
        "12",
        "",
        "\ufffd!",
    )


def test_repartitions_skewed_anchor_without_missing_repeats(spark, monkeypatch):
    search_spy = Mock(wraps=repeated_passages._repeated_windows)
    monkeypatch.setattr(repeated_passages, "_repeated_windows", search_spy)
    texts = (
        f"{generate_text(i % 50, 3)} a very common phrase {generate_text(-(i % 57), 3)}"
        for i in range(60)
    )
    docs = list(enumerate(texts))
    rows = remove_repeated_passages(
        table(spark, docs), 28, suffixes_per_sort=40
    ).collect()
    assert_same_rows(summarise_rows(rows), brute_force_repeated_passages(docs, 28))
    assert search_spy.call_count > 1


def test_periodic_texts_of_any_length_produce_few_distinct_chunks():
    texts = [(length, b"a" * length) for length in range(40, 1_000)]
    chunks = {
        run[4]: run[2]
        for run in repeated_passages._split_anchor_runs(
            texts, window=40, anchor_bytes=31
        )
    }
    assert sorted(chunks.values()) == list(range(1, 11))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []


def test_rejects_zero_min_bytes(spark):
    with pytest.raises(ValueError):
        remove_repeated_passages(table(spark, []), min_bytes=0)


def test_report_matches_brute_force_on_full_table(spark, small_dir):
    expected = brute_force_repeated_passages(
        read_rows(small_dir, "documents", "doc_id", "text"), 400
    )
    expected_report = [
        (*counts, hashlib.sha256(kept_bytes).hexdigest())
        for *counts, kept_bytes in expected
    ]
    assert_same_rows(passage_dedup(spark, small_dir).collect(), expected_report)
