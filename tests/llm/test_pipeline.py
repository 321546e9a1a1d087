"""Tests that each corpus pipeline stage applies its filter and that the remaining documents are packed."""

import pytest

import corpus_pipeline
from dealsieve.llm.corpus import SCHEMAS
from dealsieve.session import checkpoint, create_local_dataframe
from dealsieve.sources.tables import get_table_path
from tests.helpers import read_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    encode,
    random_text,
    collect_sorted_tuples,
)


def make_documents(rows):
    return [
        (doc_id, text, "en" if i % 2 else None, None, None)
        for i, (doc_id, text) in enumerate(rows)
    ]


def test_each_stage_filters_expected_documents(spark, tmp_path):
    texts = {doc_id: random_text(doc_id, 300) for doc_id in range(10, 20)}
    clean_ids = set(texts)
    texts |= {1: None, 2: "1234 5678", 3: texts[10], 20: replace_words(texts[11], 9)}
    texts[21] = random_text(21, 99) + " " + random_text("item", 30)
    tables = {
        "documents": make_documents(texts.items()),
        "benchmark": [(1, random_text("item", 30))],
    }
    for name, rows in tables.items():
        create_local_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            get_table_path(tmp_path, name)
        )

    pieces_df = corpus_pipeline.run(spark, tmp_path, tmp_path / "out")
    expected_ids_per_stage = [
        clean_ids | {3, 20, 21},
        clean_ids | {20, 21},
        clean_ids | {21},
        clean_ids,
    ]
    for (name, _), expected_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_per_stage, strict=True
    ):
        rows = sorted(tuple(row.values()) for row in read_rows(tmp_path / "out", name))
        assert rows == sorted(
            row for row in tables["documents"] if row[0] in expected_ids
        )
    assert dict(pieces_df.groupBy("doc_id").sum("length").collect()) == {
        doc_id: len(encode(texts[doc_id])) + 1 for doc_id in clean_ids
    }


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [4, 5, 5, 6, 6, 7, 9, None]),
        ("exact_dedup", [2, 3, 4, 6, 6, 7, 8, 9, None]),
        ("jaccard_join", [1, 4, 5, 6, 6, 8, 9, None]),
        ("decontamination", [1, 2, 3, 4, 5, 5, 6, 6, 7, 8, 9, None, None]),
    ],
)
def test_filters_handle_edge_case_rows_and_preserve_extra_columns(
    spark, small_dir, name, expected
):
    docs_df = documents(spark, make_documents(EDGE_CASE_ROWS), SCHEMAS["documents"])
    filtered_df = checkpoint(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, small_dir)
    )
    assert filtered_df.dtypes == docs_df.dtypes and set(filtered_df.collect()) <= set(
        docs_df.collect()
    )
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(filtered_df, "doc_id")
    ] == expected


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    for name in ("documents", "benchmark"):
        create_local_dataframe(spark, [], SCHEMAS[name]).write.parquet(
            get_table_path(tmp_path, name)
        )
    assert corpus_pipeline.run(spark, tmp_path).isEmpty()
