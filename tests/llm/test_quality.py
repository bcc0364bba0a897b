"""Test the quality rules against a pure-Python reference and ground-truth labels."""

from collections import Counter

import pytest

from orderloom.llm.quality import QUALITY_RULES, QualityRule, apply_quality_rules
from orderloom.llm.queries import quality_verdicts
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    edge_case_documents,
    generate_text,
    read_rows,
    table,
    with_colliding_columns,
    write_table,
)
from tests.llm.sql import assert_native

LINES = [f"the {generate_text(i, 9)}" for i in range(8)]
CLEAN_TEXT = "\n".join(LINES)

# Each text is constructed to fail exactly one rule.
FAILING_TEXT_BY_RULE = {
    "length": " ".join(CLEAN_TEXT.split()[:49]),
    "word_length": CLEAN_TEXT + "x" * 900,
    "symbols": CLEAN_TEXT + "#" * 20,
    "letters": CLEAN_TEXT + "1" * 400,
    "capitals": CLEAN_TEXT.upper().replace("THE", "The"),
    "stop_words": CLEAN_TEXT.replace("the", "thy"),
    "repeated_phrases": f"{CLEAN_TEXT} {' '.join(LINES[:4])}",
    "repeated_lines": "\nmenu\nshop\n".join(LINES),
    "bullet_lines": "\n".join(f"• {line}" for line in LINES),
    "cut_off_lines": CLEAN_TEXT.replace("\n", "... \r\n"),
}


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(len(word.decode()) for word in words),
        sum(byte in b"#*$%&|<>" for byte in data),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def assert_counts_match_reference(spark, data_dir: str) -> list:
    rows = quality_verdicts(spark, data_dir).collect()
    docs = read_rows(data_dir, "documents", "doc_id", "text")
    assert_same_rows(
        [row[:7] for row in rows], [reference_counts(*doc) for doc in docs]
    )
    assert not any(row.base_failed and row.kept for row in rows)
    return rows


def test_each_rule_flags_only_its_failing_text(spark):
    docs_df = table(
        spark, list(enumerate([CLEAN_TEXT, *FAILING_TEXT_BY_RULE.values()]))
    )
    rows = (
        apply_quality_rules(with_colliding_columns(docs_df, "KEPT", "n_words"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.failed_rules for row in rows] == [
        [],
        *([rule.name] for rule in QUALITY_RULES),
    ]
    assert [row.kept for row in rows] == [True] + [False] * len(QUALITY_RULES)
    assert_colliding_columns_preserved(rows)


def test_custom_rules_have_inclusive_bounds(spark):
    docs_df = table(spark, [(n, " ".join("a" * n) or None) for n in range(5)])
    rules = [
        QualityRule("few", "n_words", at_most=3),
        QualityRule("own", "n_stop_words", "n_lines", at_least=2),
    ]
    result_df = apply_quality_rules(docs_df, rules, stop_words=["a"]).orderBy("doc_id")
    assert [row.kept for row in result_df.collect()] == [True, False, True, True, False]
    assert apply_quality_rules(docs_df, [], []).where("kept").count() == 5
    with pytest.raises(ValueError, match="n_emoji"):
        apply_quality_rules(docs_df, [QualityRule("odd", "n_emoji")])


def test_quality_filter_is_single_pass_without_shuffle_or_python_udfs(spark, small_dir):
    filtered_df = apply_quality_rules(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    ).where("kept")
    assert_native(filtered_df)
    assert (
        "Exchange" not in get_physical_plan(filtered_df)
        and get_physical_plan(filtered_df).count("sort_array") == 1
    )


def test_counts_match_reference_on_edge_cases_and_overlapping_trigrams(spark, tmp_path):
    edge_case_texts = [
        "a b c\na b c!\na b c\x01 a b c",
        "1 2 3 1 2 3 0",
        "x\nx \nx\n\n\n",
    ]
    docs = [*edge_case_documents(), *enumerate(["a a a", "a a a a", *edge_case_texts])]
    assert_counts_match_reference(spark, write_table(tmp_path, "documents", docs))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        assert_counts_match_reference(spark, write_table(tmp_path, "documents", []))
        == []
    )


def test_verdicts_match_labels_on_full_table(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = assert_counts_match_reference(spark, medium_dir)
    evaluated_rows = [
        row for row in rows if row.doc_id in labels and not row.base_failed
    ]
    assert (
        sum(row.kept == labels[row.doc_id] for row in evaluated_rows)
        >= 0.99 * len(evaluated_rows)
        > 0
    )
