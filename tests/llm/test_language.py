"""Test cross-parsing against substring search, and language identification on held-out documents."""

import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.automata import (
    LANE_BYTES,
    pack_lanes,
    build_automaton,
    count_phrases,
)
from orderloom.llm.language import identify_languages, train_language_automata
from orderloom.llm.queries import language_predictions
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    edge_case_documents,
    generate_text,
    read_rows,
    table,
    with_colliding_columns,
)

LABELLED_SCHEMA = "lang string, text string"

# Synthetic languages, two of which share an alphabet.
SYLLABLES = {
    "one": ("ka", "lo", "mi"),
    "two": ("ak", "li", "om"),
    "six": ("да", "ни", "語"),
}
EXAMPLES = [
    *(
        (lang, generate_text(n, 200, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(3)
    ),
    *(("one", generate_text(n, 200, SYLLABLES["one"])) for n in range(3, 100)),
    *((None, "unlabelled"), ("void", None), ("void", "12 34")),
]


def count_greedy_phrases(text: bytes, sample: bytes) -> int:
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@pytest.fixture(scope="module")
def automata(spark):
    return train_language_automata(
        table(spark, EXAMPLES, LABELLED_SCHEMA), sample_bytes=8_192
    )


@settings(deadline=None, max_examples=60)
@given(
    st.text("abc", min_size=1), st.text("abcd", min_size=1), st.sampled_from([1, 150])
)
def test_automaton_phrase_counts_match_substring_search(sample, text, repeats):
    sample, text = sample.encode(), text.encode() * repeats
    lanes = [
        text[start : start + LANE_BYTES] for start in range(0, len(text), LANE_BYTES)
    ]
    actual = count_phrases(build_automaton(sample), pack_lanes([text])[0])
    assert actual.tolist() == [count_greedy_phrases(lane, sample) for lane in lanes]


def test_sample_is_bounded_and_ignores_row_order_and_duplicates(spark, automata):
    assert set(automata) == set(SYLLABLES)
    for sample_size, transitions in automata.values():
        assert 4_000 < sample_size <= 8_192 and len(transitions) <= 36 * sample_size
    shuffled_df = table(
        spark, EXAMPLES[::-1] + EXAMPLES[:1] * 500, LABELLED_SCHEMA
    ).repartition(3)
    assert (
        train_language_automata(with_colliding_columns(shuffled_df), sample_bytes=8_192)
        == automata
    )


def test_predicts_from_full_text_and_marks_edge_cases_undetermined(spark, automata):
    texts = [
        generate_text("unseen", 8, syllables).upper()
        for syllables in SYLLABLES.values()
    ]
    texts.append(
        f"{generate_text(1, 1_000, SYLLABLES['one'])} {generate_text(2, 3_000, SYLLABLES['two'])}"
    )
    docs = [*enumerate([*texts, "1 + 2 …"]), *edge_case_documents()]
    predictions_df = identify_languages(
        with_colliding_columns(table(spark, docs), "score"), automata
    )
    rows = predictions_df.collect()
    predicted = {row.doc_id: row.lang_pred for row in rows}
    assert [predicted[doc_id] for doc_id in range(4)] == [*SYLLABLES, "two"]
    assert {predicted[doc_id] for doc_id in (4, 900, 901, 902)} == {"und"}
    assert len(rows) == len(docs) and all(0 <= row.score <= 1 for row in rows)
    assert_colliding_columns_preserved(rows)
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_breaks_ties_alphabetically(spark, automata):
    identical_automata = {"b": automata["one"], "a": automata["one"]}
    assert identify_languages(table(spark, [(1, "kalo")]), identical_automata).first()[
        2:4
    ] == ("a", 0.5)


def test_handles_empty_training_set_and_empty_input(spark, automata):
    empty_automata = train_language_automata(table(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(table(spark, [(1, "kalo")]), empty_automata)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(table(spark, []), automata).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_automata(
            table(spark, EXAMPLES, LABELLED_SCHEMA), max_languages=2
        )


def test_held_out_accuracy_on_full_table(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = language_predictions(spark, medium_dir).collect()
    held_out = {row.doc_id: row.lang_pred for row in rows if row.held_out}
    assert set(held_out) == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert len(rows) == len(labels)
    assert len(held_out.items() & labels.items()) >= 0.98 * len(held_out)
