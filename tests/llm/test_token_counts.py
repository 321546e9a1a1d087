"""Tests that prefix token counts match the result of tokenizing each prefix separately."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, sequence

from dealsieve.llm import queries
from dealsieve.llm.batches import to_byte_buffer, iter_slices
from dealsieve.llm.bpe import WordCache
from dealsieve.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix,
    tokens_in_prefix,
)
from tests.helpers import read_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    encode,
    sort_rows,
    tokenizer,
    get_tokenizer_path,
    collect_sorted_tuples,
)

FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\xa0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        "\u200b",
    ),
    *(
        "the",
        "international",
        "a",
        "é",
        "ß",
        "×",
        "日本",
        "🙂",
        "2024",
        "7",
        "e\u0301",
        "re",
        "s",
    ),
    *("'", "'re", "'ll", "'s", ".", ",", "!!", "----", "<", "<|endoftext|>", "<|endof"),
]


@cache
def byte_steps():
    return WordCache(PrefixCounter(tokenizer()).steps)


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
    ).map("".join)
)
def test_prefix_counts_match_tokenizer(text):
    deltas, _ = to_byte_buffer(byte_steps().translate(pa.array([text])))
    counts = [0, *deltas.view("<i2").cumsum()]
    prefixes = [text[:length] for length in range(len(text) + 1)]
    assert [counts[len(prefix.encode())] for prefix in prefixes] == [
        len(encode(prefix)) for prefix in prefixes
    ]


def test_sample_token_counts_match_tokenizer(spark, sample_dir):
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            n_tokens := len(encode(row["text"])),
            n_tokens > 512,
        )
        for row in read_rows(sample_dir, "documents")
    ]
    counts_df = queries.token_counts(spark, sample_dir)
    assert collect_sorted_tuples(
        counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (10, "a" * 50_000), (11, " " * 5000)], [(1, None)], []]
)
def test_counts_tokens_for_edge_case_rows(spark, rows):
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        count_tokens(documents(spark, rows), 8), "doc_id", "n_bytes", "n_tokens"
    ) == sort_rows(expected)


def test_stored_prefix_table_supports_budget_queries_without_text(spark, tmp_path):
    text = "We're  internationalization experts.\n\nSchön 🙂"
    counts = [len(encode(text[:length])) for length in range(len(text) + 1)]
    assert counts != sorted(counts)
    counts_df = count_tokens(documents(spark, [(1, text)]), budget=4, keep_table=True)
    counts_df.select("prefix_table", "fit_chars", "fit_tokens").write.parquet(
        str(tmp_path / "tables")
    )
    query_df = spark.read.parquet(str(tmp_path / "tables")).withColumn(
        "n", explode(sequence(lit(0), lit(60)))
    )

    def get_max_prefix_length(budget):
        return max(length for length, count in enumerate(counts) if count <= budget)

    actual = collect_sorted_tuples(
        query_df,
        "n",
        *(
            lookup("prefix_table", col("n"))
            for lookup in (tokens_in_prefix, longest_prefix)
        ),
    )
    assert actual == sort_rows(
        (n, len(encode(text[:n])), get_max_prefix_length(n)) for n in range(61)
    )
    assert set(collect_sorted_tuples(query_df, "fit_chars", "fit_tokens")) == {
        (len("We're  international"), 4)
    }


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(x'61ff62') AS text")
    assert count_tokens(invalid_df, 8).first().n_tokens == len(encode("a\ufffdb"))


def test_slices_by_byte_limit_without_splitting_texts(monkeypatch):
    monkeypatch.setattr("dealsieve.llm.batches.SLICE_BYTES", 4)
    texts = pa.array(["skipped", "ab", "cd", "", "far too long", "e"])[1:]
    assert [batch.to_pylist() for batch in iter_slices(texts)] == [
        ["ab", "cd", ""],
        ["far too long"],
        ["e"],
    ]


def test_rejects_non_byte_level_bpe_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(documents(spark, []), 8, get_tokenizer_path("word_bpe_49k.json"))
