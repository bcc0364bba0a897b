"""Test best-fit bin packing against a linear scan of all bins, and check sequence packing invariants."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.packing import best_fit_pack, pack_documents, pack_sequences
from orderloom.llm.queries import packed_sequences
from orderloom.llm.tokens import DEFAULT_VOCABULARY, count_tokens, load_encoding
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    edge_case_documents,
    read_rows,
    table,
    with_colliding_columns,
)

SIZED_DOCUMENT_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"


@pytest.fixture(scope="module")
def tokens_in():
    encoding = load_encoding(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes()
    )
    return lambda text: len(encoding.encode_ordinary(text or "")) + 1


def validate_sequences(rows: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.sequence_offset, row.n_tokens)):
        assert row.sequence_offset == sum(
            chunk.n_tokens for chunk in sequences[row.sequence_id]
        )
        assert row.sequence_offset + row.n_tokens <= capacity
        for other in sequences[row.sequence_id]:
            assert row.source is None or row.source != other.source
            assert row.cluster is None or row.cluster != other.cluster
        sequences[row.sequence_id].append(row)
    return sequences


def count_tokens_by_document(rows: list) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row.doc_id] += row.n_tokens
    return totals


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 12), st.integers(0, 15)), min_size=1, max_size=60)
)
def test_assigns_each_item_to_fullest_compatible_bin(items):
    bins = []
    for (length, bitmap), (bin_index, offset) in zip(
        items, best_fit_pack(*zip(*items), 12), strict=True
    ):
        candidate_loads = [
            load
            for load, bin_bitmap in bins
            if load + length <= 12 and not bin_bitmap & bitmap
        ]
        assert offset == max(candidate_loads, default=0)
        if not candidate_loads:
            assert bin_index == len(bins)
            bins.append((0, 0))
        load, bin_bitmap = bins[bin_index]
        assert load == offset and not bin_bitmap & bitmap
        bins[bin_index] = load + length, bin_bitmap | bitmap


def test_skips_fuller_sequences_on_source_or_cluster_conflict(spark):
    docs = [
        (1, 8, "a", 1),
        (2, 7, "b", 2),
        (3, 6, "c", 3),
        (4, 2, "a", 2),
        (5, 21, "a", None),
    ]
    rows = pack_sequences(
        table(spark, docs, SIZED_DOCUMENT_SCHEMA), capacity=10
    ).collect()
    contents = [
        [row[:2] for row in sequence]
        for sequence in validate_sequences(rows, 10).values()
    ]
    assert sorted(contents) == [
        [(1, 0)],
        [(2, 0), (5, 2)],
        [(3, 0), (4, 0)],
        [(5, 0)],
        [(5, 1)],
    ]


def test_spreads_skewed_sources_clusters_and_ids_across_shards(spark):
    docs = [(n, 1 + n % 40, f"s{n % 3 and n % 17}", n % 4 and n) for n in range(2_000)]
    docs += [(7, 5, None, None)] * 1_000 + [(None, None, None, None), (-1, -5, "s0", 0)]
    rows = pack_sequences(
        with_colliding_columns(table(spark, docs, SIZED_DOCUMENT_SCHEMA)),
        32,
        shard_pieces=300,
    ).collect()
    validate_sequences(rows, 32)
    assert sum(row.n_tokens for row in rows) == sum(max(doc[1] or 0, 0) for doc in docs)
    assert sum(row.piece == 0 for row in rows) == len(docs)
    assert max(Counter(row.sequence_id >> 32 for row in rows).values()) < 400


def test_packing_is_independent_of_partitioning(spark):
    docs_df = table(
        spark,
        [(n, 1 + n % 7, f"s{n % 9}", None) for n in range(300)],
        SIZED_DOCUMENT_SCHEMA,
    )
    expected = rows_of(pack_sequences(docs_df, 16, shard_pieces=100))
    assert (
        rows_of(pack_sequences(docs_df.repartition(5), 16, shard_pieces=100))
        == expected
    )


def test_long_text_token_counts_match_unchunked_tokenization(spark, tokens_in):
    docs = [doc for doc in edge_case_documents() if doc[0] != 907] + [
        (1, "<|endoftext|>")
    ]
    rows = count_tokens(
        with_colliding_columns(table(spark, docs), "n_tokens")
    ).collect()
    expected = [(doc_id, tokens_in(text)) for doc_id, text in docs]
    assert_same_rows([(row.doc_id, row.n_tokens) for row in rows], expected)
    assert_colliding_columns_preserved(rows)


def test_packs_all_edge_case_documents_and_separates_duplicates(spark):
    docs = [*edge_case_documents(), (1, " " * 2_000_000)]
    rows = pack_documents(
        with_colliding_columns(table(spark, docs)).selectExpr("*", "null source")
    ).collect()
    validate_sequences(rows, 2048)
    assert sum(row.piece == 0 for row in rows) == len(docs)
    assert len({row.sequence_id for row in rows if row.doc_id == 908}) == 2


def test_custom_cluster_column_separates_cluster_members(spark):
    docs_df = table(spark, list(enumerate("abcd"))).selectExpr(
        "*", "null source", "doc_id % 2 family"
    )
    assert (
        len(
            validate_sequences(
                pack_documents(docs_df, cluster="family").collect(), 2048
            )
        )
        == 2
    )


def test_packing_efficiency_on_full_table(spark, medium_dir, tokens_in):
    rows = packed_sequences(spark, medium_dir).collect()
    token_counts = {
        doc_id: tokens_in(text)
        for doc_id, text in read_rows(medium_dir, "documents", "doc_id", "text")
    }
    assert count_tokens_by_document(rows) == token_counts
    assert sum(token_counts.values()) >= 0.98 * 2048 * len(
        validate_sequences(rows, 2048)
    )
