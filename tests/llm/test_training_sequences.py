"""Test packed token sequences against per-document tokenization."""

from base64 import b64encode
from itertools import pairwise

import pytest

from orderloom.llm.packing import training_sequences
from tests.comparison import assert_same_rows
from tests.llm.corpus import edge_case_documents, table, with_colliding_columns

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
CAPACITY, END = 1000, 256


@pytest.fixture
def single_bytes(tmp_path) -> str:
    """Write a vocabulary in which each byte's token ID is its value, and return the path."""
    path = tmp_path / "bytes.tiktoken"
    path.write_bytes(
        b"\n".join(b"%s %d" % (b64encode(bytes([n])), n) for n in range(END))
    )
    return str(path)


def test_each_document_chunk_appears_in_exactly_one_sequence(spark, single_bytes):
    docs = [
        (doc_id, text, doc_id and f"s{doc_id}")
        for doc_id, text in edge_case_documents()
    ]
    docs_df = with_colliding_columns(
        table(spark, docs, SOURCED_DOCUMENT_SCHEMA), "tokens", "given_id"
    )
    sequences = training_sequences(docs_df, CAPACITY, vocabulary=single_bytes).collect()

    actual, expected = [], []
    for _, tokens, doc_ids, offsets in sequences:
        non_null_ids = [doc_id for doc_id in doc_ids if doc_id]
        assert (
            len(tokens) <= CAPACITY
            and offsets[0] == 0
            and len(set(non_null_ids)) == len(non_null_ids)
        )
        chunks = (
            str(tokens[start:end]) for start, end in pairwise([*offsets, len(tokens)])
        )
        actual += zip(doc_ids, chunks, strict=True)
    for doc_id, text, _ in docs:
        tokens = [*(text or "").encode(), END]
        starts = range(0, len(tokens), CAPACITY)
        expected += [
            (doc_id, str(tokens[start : start + CAPACITY])) for start in starts
        ]
    assert_same_rows(actual, expected)
    assert len(sequences) < len(expected)


def test_empty_input_returns_no_sequences(spark, single_bytes):
    assert (
        training_sequences(
            table(spark, [], SOURCED_DOCUMENT_SCHEMA), vocabulary=single_bytes
        ).collect()
        == []
    )
