"""Test the corpus pipeline stage by stage and end to end."""

import corpus_pipeline
from orderloom.llm.execution import materialize_and_clean_shuffle
from tests.llm.corpus import (
    replace_words,
    edge_case_documents,
    generate_text,
    table,
    with_colliding_columns,
    write_table,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM_SCHEMA = "item_id long, text string"
FOOTER = "All rights are reserved"
QUESTION = generate_text("question", 20)


def make_clean_text(seed: object) -> str:
    return " ".join(f"the {generate_text((seed, i), 9)}" for i in range(20))


def add_metadata(docs: list[tuple]) -> list[tuple]:
    return [
        (doc_id, text, None, f"s{doc_id}", len(text or "") or None)
        for doc_id, text in docs
    ]


DOCS = add_metadata(
    [
        (1, f"{make_clean_text(1)}\n{FOOTER}"),
        (2, f"{make_clean_text(2)}\n{FOOTER}"),
        (3, make_clean_text(3).replace(" ", "### ")),
        (4, replace_words(make_clean_text(2), 2, seed=0)),
        (5, f"{make_clean_text(5)} {QUESTION}"),
        *[(6, make_clean_text(6))] * 2,
        (7, None),
        (8, make_clean_text(6)),
    ]
)


def test_each_stage_filters_and_cleans_expected_documents(spark, tmp_path):
    data_dir = write_table(tmp_path, "benchmark", [(1, QUESTION)], ITEM_SCHEMA)
    docs_df = with_colliding_columns(
        table(spark, DOCS, DOCUMENT_SCHEMA),
        "kept",
        "n_lines",
        "contaminated",
        "cluster",
    )
    input_dtypes = docs_df.dtypes
    ids_per_stage = []
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_and_clean_shuffle(stage(spark, docs_df, data_dir))
        rows_by_stage[name] = {row.doc_id: row for row in docs_df.collect()}
        ids_per_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_per_stage == [
        [1, 2, 4, 5, 6, 6, 8],
        [1, 2, 4, 5, 6, 6],
        [1, 2, 5, 6],
        [1, 2, 6],
        [1, 2, 6],
    ]
    first, second = (rows_by_stage["decontamination"][doc_id] for doc_id in (1, 2))
    assert (first.text, second.text, second.n_chars) == (
        DOCS[0][1],
        make_clean_text(2),
        len(make_clean_text(2)),
    )
    assert first.kept == first.n_lines == first.contaminated == "extra"


def test_downstream_stages_handle_unfiltered_edge_cases(spark, tmp_path):
    data_dir = write_table(
        tmp_path, "benchmark", [(1, QUESTION), (None, None)], ITEM_SCHEMA
    )
    docs_df = table(spark, add_metadata(edge_case_documents()), DOCUMENT_SCHEMA)
    for _, stage in corpus_pipeline.STAGES[1:]:
        rows = stage(spark, docs_df, data_dir).collect()
        assert {row.doc_id for row in rows} >= {900, 901, 906, None}


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_table(tmp_path, "benchmark", [(1, QUESTION)], ITEM_SCHEMA)
    data_dir = write_table(tmp_path, "documents", [], DOCUMENT_SCHEMA)
    assert corpus_pipeline.run_pipeline(spark, data_dir).collect() == []
