"""Test that exact deduplication by progressive refinement matches grouping by full text."""

import duckdb
import pytest

from dealsieve.llm import queries
from dealsieve.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from dealsieve.llm.queries_sql import EXACT_COPIES
from dealsieve.operators.joins import BROADCAST_LIMIT_SETTING
from dealsieve.sources.tables import get_table_path
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    collect_sorted_tuples,
)


def test_sample_duplicates_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(get_table_path(sample_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(EXACT_COPIES).fetchall()
    assert collect_sorted_tuples(
        queries.exact_copies(spark, sample_dir), "*"
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "broadcast_limit", [2**20, 0], ids=["roomy sieve", "full sieve"]
)
def test_each_refinement_step_separates_distinct_texts(spark, setting, broadcast_limit):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    texts = [
        "ab",
        "abc",
        "abd",
        "Ab",
        "ab ",
        LONG_TEXT + "x",
        LONG_TEXT + "y",
        LONG_TEXT + "x",
        "é",
        "e\u0301",
    ]
    result_df = find_exact_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(result_df.filter("group_size > 1"), "*") == [
        (5, 7, 2, False),
        (7, 7, 2, True),
    ]
    assert result_df.filter("group_size = 1 and kept and keep_id = doc_id").count() == 8


def test_flags_duplicates_in_edge_case_rows(spark):
    empty_text_rows = [(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False)]
    duplicate_rows = [(5, 7, 3, False), (5, 7, 3, False), (7, 7, 3, True)]
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, 6, 6, 8, 9, None)]
    assert collect_sorted_tuples(
        find_exact_duplicates(documents(spark, EDGE_CASE_ROWS)), "*"
    ) == sort_rows(empty_text_rows + duplicate_rows + unique_rows)


def test_keeps_one_row_per_text_and_preserves_schema(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (1, "b"),
        (None, "c"),
        (None, "c"),
        (None, "b"),
        (3, None),
        (4, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (1, "b"),
        (2, "a"),
        (4, ""),
        (None, "c"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
