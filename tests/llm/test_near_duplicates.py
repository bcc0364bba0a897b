"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from orderloom.llm import set_links
from orderloom.llm.minhash import (
    pairwise_intersection_sizes,
    hash_shingles,
    compute_signature,
)
from orderloom.llm.near_duplicates import (
    BAND_ROWS,
    compute_num_bands,
    group_near_duplicates,
)
from orderloom.llm.queries import near_duplicate_groups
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

SET_SCHEMA = "node binary, component binary, set array<long>"


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_similar_pairs(sets: list[set], threshold_pct: int) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * len(left | right)
    ]


def reference_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[frozenset]:
    components = [frozenset([node]) for node in range(num_nodes)]
    for src, dst in edges:
        for node in (merged := components[src] | components[dst]):
            components[node] = merged
    return components


def brute_force_near_duplicates(docs: list[tuple], threshold_pct: int) -> list[tuple]:
    shingle_sets = [
        shingles(text) if doc_id is not None else set() for doc_id, text in docs
    ]
    components = reference_components(
        len(docs), find_similar_pairs(shingle_sets, threshold_pct)
    )
    component_ids = [
        min(docs[node][0] for node in component) for component in components
    ]
    return [
        (doc_id, len(shingles(text)), component_id, doc_id == component_id)
        for (doc_id, text), component_id in zip(docs, component_ids, strict=True)
    ]


def to_shingle_hashes(text: str) -> list[int]:
    return hash_shingles(text.encode(), 5).view(np.int64).tolist()


@pytest.mark.parametrize("changes", [2, 10, 40])
def test_minhash_signatures_estimate_jaccard_similarity(changes):
    texts = generate_text("base", 300), replace_words(
        generate_text("base", 300), changes, seed=1
    )
    left, right = map(shingles, texts)
    left_sig, right_sig = (
        compute_signature(hash_shingles(text.encode(), 5), 4000) for text in texts
    )
    assert (left_sig == right_sig).mean() == pytest.approx(
        len(left & right) / len(left | right), abs=0.03
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1])
def test_num_bands_bounds_false_negative_rate(threshold):
    assert (1 - threshold**BAND_ROWS) ** compute_num_bands(threshold, 1e-6) <= 1e-6


def test_intersection_sizes_are_exact_for_large_sets():
    sets = [np.arange(10_000), np.arange(3_000, 12_000), np.arange(-5, 1)]
    assert pairwise_intersection_sizes(sets)[np.triu_indices(3, 1)].tolist() == [
        7_000,
        1,
        0,
    ]


def test_matches_brute_force_on_clusters_chains_boilerplate_and_edge_cases(spark):
    base = generate_text("base", 150)
    boilerplate = generate_text("boilerplate", 100)
    chain = [generate_text("chain", 200)]
    for step in range(8):
        chain.append(replace_words(chain[-1], 2, seed=step))
    words = generate_text("border", 105).split()
    texts = [
        *(replace_words(base, 1 + i % 4, seed=i) for i in range(80)),
        *(f"{boilerplate} {generate_text(i // 2, 25)} {i}" for i in range(40)),
        *reversed(chain),
        *[base.upper().replace("É", "é").replace("Ö", "ö").replace(" ", "\n ")] * 30,
        # A text with 100 shingles, then subsets of 85 (at the threshold) and 84 (just below it).
        *(" ".join(part) for part in (words[:104], words[:89], words[16:104])),
    ]
    docs = [*enumerate(texts), *edge_case_documents()]
    rows = group_near_duplicates(
        with_colliding_columns(table(spark, docs), "Kept"), 0.85
    ).collect()
    actual = [(row.doc_id, row.n_shingles, row.component_id, row.kept) for row in rows]
    assert_same_rows(actual, brute_force_near_duplicates(docs, 85))
    assert_colliding_columns_preserved(rows)


def test_finds_remaining_edges_with_small_blocks(spark):
    texts = [
        replace_words(generate_text(i % 2, 120), 1 + i % 3, seed=i) for i in range(60)
    ]
    all_edges = find_similar_pairs(list(map(shingles, texts)), 80)
    known_edges = all_edges[:8]
    component_ids = [
        min(component) for component in reference_components(60, known_edges)
    ]
    rows = [
        (bytes([i]), bytes([component_ids[i]]), to_shingle_hashes(text))
        for i, text in enumerate(texts)
    ]
    edges_df = set_links.find_remaining_edges(
        table(spark, rows, SET_SCHEMA), Fraction(4, 5), block_shingles=500
    )
    new_edges = [(src[0], dst[0]) for src, dst in edges_df.collect()]
    assert (
        reference_components(60, known_edges + new_edges)
        == reference_components(60, all_edges)
        != reference_components(60, known_edges)
    )


def test_shared_boilerplate_alone_produces_no_candidates(spark):
    texts = [
        f"{generate_text('boilerplate', 100)} {generate_text(i, 30)}" for i in range(50)
    ]
    rows = [
        (bytes([i]), bytes([i]), to_shingle_hashes(text))
        for i, text in enumerate(texts)
    ]
    assert set_links._build_candidate_groups(
        table(spark, rows, SET_SCHEMA), Fraction(4, 5)
    ).isEmpty()


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError):
        group_near_duplicates(table(spark, []), threshold=85)


def test_report_matches_brute_force_on_full_table(spark, small_dir):
    expected = brute_force_near_duplicates(
        read_rows(small_dir, "documents", "doc_id", "text"), 85
    )
    assert_same_rows(near_duplicate_groups(spark, small_dir).collect(), expected)
    assert not all(is_kept for *_, is_kept in expected)
