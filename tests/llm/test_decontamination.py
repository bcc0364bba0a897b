"""Test the containment search against a brute-force join on all shingles."""

import pytest

from orderloom.llm.decontamination import find_contamination, flag_contaminated
from orderloom.llm.queries import benchmark_contamination
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    replace_words,
    edge_case_documents,
    generate_text,
    table,
    with_colliding_columns,
    write_table,
)
from tests.llm.sql import assert_matches_statement

ITEM_SCHEMA = "item_id long, text string"


def test_finds_near_threshold_items_in_every_size_partition(spark, tmp_path):
    sizes = (5, 6, 9, 14, 20, 21, 36, 37, 68, 69, 200)
    items = [
        (size, f"which of these is true: {generate_text(size, size - 5)}")
        for size in sizes
    ]
    leaked_texts = [
        replace_words(text, n % 3 * (1 + size // 50), n)
        for size, text in items
        for n in range(12)
    ]
    docs = [
        (n, f"{generate_text(-n, 30)} {text} {generate_text(n, 30)}")
        for n, text in enumerate(leaked_texts)
    ]
    edge_case_items = [
        (1, None),
        (2, ""),
        (3, "One"),
        (None, generate_text("twice", 20)),
    ]
    edge_case_items += [(4, generate_text("long", 30))] * 2
    write_table(tmp_path, "benchmark", items + edge_case_items, ITEM_SCHEMA)
    data_dir = write_table(tmp_path, "documents", docs + edge_case_documents())
    rows = assert_matches_statement(spark, benchmark_contamination, data_dir)
    assert {row.doc_id: row.item_id for row in rows if row.contaminated}.items() >= {
        (904, 3),
        (906, 4),
        (908, None),
        (None, None),
    }


def test_threshold_is_inclusive_with_broadcast_disabled(spark):
    words = generate_text("item", 24).split()
    docs_df = table(
        spark,
        [(n, f"{generate_text(n, 500)} {' '.join(words[:n])}") for n in (19, 20, 24)],
    )
    benchmark_df = table(spark, [(7, " ".join(words))], ITEM_SCHEMA)
    matches_df = find_contamination(docs_df, benchmark_df, max_broadcast_hashes=0).drop(
        "text_hash"
    )
    assert_same_rows(matches_df.collect(), [(20, 7, 0.8), (24, 7, 1.0)])


def test_empty_benchmark_flags_no_documents(spark):
    docs_df = with_colliding_columns(table(spark, edge_case_documents()), "item_id")
    rows = flag_contaminated(
        docs_df, with_colliding_columns(table(spark, [], ITEM_SCHEMA))
    ).collect()
    assert [row.contaminated for row in rows] == [False] * len(edge_case_documents())
    assert_colliding_columns_preserved(rows)


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError):
        find_contamination(table(spark, []), table(spark, [], ITEM_SCHEMA), threshold=0)


def test_report_matches_sql_on_full_table(spark, medium_dir):
    rows = assert_matches_statement(spark, benchmark_contamination, medium_dir)
    assert 0 < sum(row.contaminated for row in rows) < len(rows) / 10
