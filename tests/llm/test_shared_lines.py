"""Test line-level deduplication across documents."""

from orderloom.llm.queries import line_dedup
from orderloom.llm.shared_lines import drop_shared_lines
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    edge_case_documents,
    table,
    with_colliding_columns,
    write_table,
)
from tests.llm.sql import assert_matches_statement


def test_keeps_shared_line_only_in_first_document(spark):
    docs = [
        (2, "own\n\t ALL rights reserved\r\nninechars\nÉ is no é here\n"),
        (1, "All rights reserved\nninechars\nall rights reserved\né is no é here"),
        (3, "all rights reserved"),
        (4, "only in this one\nonly in this one"),
        (5, None),
    ]
    rows = drop_shared_lines(
        with_colliding_columns(table(spark, docs), "N_LINES")
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows],
        [
            (1, docs[1][1], 4, 0),
            (2, "own\nninechars\nÉ is no é here\n", 5, 1),
            (3, "", 1, 1),
            (4, docs[3][1], 2, 0),
            (5, None, 1, 0),
        ],
    )
    assert_colliding_columns_preserved(rows)


def test_min_documents_and_min_length_are_configurable(spark):
    docs_df = table(spark, [(1, "a\nb"), (2, "a\nb"), (2, "b"), (3, "a")])
    deduplicated_df = drop_shared_lines(docs_df, min_documents=3, min_length=1).select(
        "doc_id", "text"
    )
    assert_same_rows(
        deduplicated_df.collect(), [(1, "a\nb"), (2, "b"), (2, "b"), (3, "")]
    )


def test_matches_sql_on_edge_cases_frequent_lines_and_long_documents(spark, tmp_path):
    long_text = "\n".join(f"line number {i}" for i in range(50_000))
    footer_docs = [(doc_id, f"{doc_id}\nthe same footer") for doc_id in range(2, 500)]
    docs = [*edge_case_documents(), (0, long_text), (1, long_text), *footer_docs]
    docs += [(500, "éééééééééé\néééééé"), (501, "éééééé")]
    rows = assert_matches_statement(
        spark, line_dedup, write_table(tmp_path, "documents", docs)
    )
    assert max(row.n_dropped for row in rows) == 50_000


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        assert_matches_statement(
            spark, line_dedup, write_table(tmp_path, "documents", [])
        )
        == []
    )


def test_report_matches_sql_on_full_table(spark, medium_dir):
    assert any(
        row.n_dropped for row in assert_matches_statement(spark, line_dedup, medium_dir)
    )
