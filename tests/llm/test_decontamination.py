"""Test that benchmark leaks are detected at any offset, without false positives."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import array, lit, split, struct, transform, xxhash64

from dealsieve.llm import queries, simhash
from dealsieve.llm.decontamination import LeakSettings, drop_leaks, find_leaks
from dealsieve.operators.joins import BROADCAST_LIMIT_SETTING
from tests.helpers import read_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    sort_rows,
    random_text,
    collect_sorted_tuples,
)


def benchmark(spark, rows):
    return documents(spark, rows, "item_id bigint, text string")


def surround_with_filler(passage, n_words_before):
    return (
        f"{random_text('before', n_words_before)} {passage} {random_text('after', 30)}"
    )


def test_sample_leaks_match_substring_search(spark, sample_dir):
    docs, items = (
        {
            row[id_col]: f" {' '.join(re.findall(r'\w+', row['text'].lower()))} "
            for row in read_rows(sample_dir, table)
        }
        for table, id_col in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = [
        (doc_id, item_id, 1.0)
        for doc_id, text in docs.items()
        for item_id, passage in items.items()
        if passage in text
    ]
    assert collect_sorted_tuples(
        queries.benchmark_leaks(spark, sample_dir), "doc_id", "item_id", "similarity"
    ) == sort_rows(expected)
    assert expected


@pytest.mark.parametrize(
    "shapes",
    [[(1, 1)], [(1, 2), (1, 5), (2, 6), (4, 12), (4, 16), (8, 40), (16, 64), (16, 96)]],
)
def test_window_fingerprints_match_bitwise_majority_without_python_udfs(
    spark, capsys, shapes
):
    text = random_text(1, 100) + " same" * 101
    docs_df = documents(spark, [(1, text)])
    hashed_df = docs_df.select(
        transform(split("text", " "), lambda word: xxhash64(word)).alias("hashes")
    )
    (hashes,) = hashed_df.first()

    def compute_simhash(values):
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in values) > len(values)
        )

    expected = [
        (width, start, compute_simhash(hashes[start : start + width]))
        for stride, width in shapes
        for start in range(0, len(hashes) - width + 1, stride)
    ]
    shapes_col = array(*(struct(*map(lit, shape)) for shape in shapes))
    windows_df = simhash.window_fingerprints(
        hashed_df.withColumn("shapes", shapes_col), shapes
    )
    actual = [
        (width, start, bits % 2**64)
        for width, start, bits in collect_sorted_tuples(
            windows_df, "width", "position", "fingerprint"
        )
    ]
    assert sort_rows(actual) == sort_rows(expected)
    windows_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_fingerprints_within_hamming_radius_share_a_block(spark, radius):
    masks = [
        mask % 2**64
        for mask in spark.range(1).select(simhash.block_masks(radius)).first()[0]
    ]
    assert sum(masks) == 2**64 - 1 and sum(mask.bit_count() for mask in masks) == 64
    for seed in range(500):
        flipped_bits = sum(
            1 << bit for bit in random.Random(seed).sample(range(64), radius)
        )
        assert any(flipped_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize(
    "broadcast_limit", [2**25, 200_000], ids=["one shard", "several shards"]
)
def test_finds_items_of_any_length_at_any_offset(spark, setting, broadcast_limit):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    lengths = [1, 2, 4, 6, 7, 14, 15, 18, 19, 30, 31, 62, 63, 111, 300]
    items = {n: " ".join(f"w{n}x{i}" for i in range(n)) for n in lengths}
    cases = [(n, offset) for n in lengths for offset in range(17)]
    rows = [
        (100 * n + offset, f"{random_text(offset, offset)} {items[n]}")
        for n, offset in cases
    ]
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark, items.items()))
    assert collect_sorted_tuples(leaks_df, *leaks_df.columns[:4]) == sort_rows(
        (100 * n + offset, n, offset, 1.0) for n, offset in cases
    )


def test_finds_minor_edits_but_not_low_overlap_or_reordered_text(spark):
    item = random_text("item", 54)
    words = item.split()
    passages = [
        "“" + item.upper().replace(" ", ",\n") + "”",
        replace_words(item, 27),
        replace_words(item, 17, 35),
        " ".join([*words[:20], "two", "more", *words[20:]]),
        " ".join(words[:44]),
        " ".join(words[:43]),
        replace_words(item, 10, 25, 40),
        " ".join(reversed(words)),
    ]
    docs_df = documents(
        spark,
        [(i, surround_with_filler(passage, i)) for i, passage in enumerate(passages)],
    )
    actual = collect_sorted_tuples(
        find_leaks(docs_df, benchmark(spark, [(1, item)])), "doc_id", "similarity"
    )
    assert actual == [(0, 1.0), (1, 0.9), (2, 0.8), (3, 0.92), (4, 0.8)]


def assert_leaks_match_brute_force(spark, items, passages):
    def count_shingles(text):
        words = text.split()
        return Counter(
            tuple(words[start : start + 5]) for start in range(len(words) - 4)
        )

    item_freq = Counter(shingle for item in items for shingle in count_shingles(item))
    item_weights = [
        {
            shingle: n * math.log1p(len(items) / item_freq[shingle])
            for shingle, n in count_shingles(item).items()
        }
        for item in items
    ]
    rows = list(
        enumerate(
            surround_with_filler(passage, offset)
            for passage in passages
            for offset in range(8)
        )
    )
    expected = {}
    for doc_id, text in rows:
        doc_shingles = count_shingles(text)
        for item_id, weights in enumerate(item_weights):
            similarity = round(
                sum(weights[shingle] for shingle in weights if shingle in doc_shingles)
                / sum(weights.values()),
                12,
            )
            if similarity >= 0.8:
                expected[doc_id, item_id] = similarity
    leaks = find_leaks(
        documents(spark, rows), benchmark(spark, enumerate(items))
    ).collect()
    actual = {(row.doc_id, row.item_id): row.similarity for row in leaks}
    assert len(actual) == len(expected) > 0
    assert actual == pytest.approx(expected)


def test_finds_edited_short_items_at_any_offset(spark):
    # Synthetic items, with each word in turn replaced, deleted, duplicated or preceded by an inserted word.
    items = [random_text(f"item {n}", n) for n in range(9, 31)]
    passages = []
    for words in map(str.split, items):
        for i, word in enumerate(words):
            for replacement in (["changed"], [], [word, word], ["added", word]):
                passages.append(" ".join([*words[:i], *replacement, *words[i + 1 :]]))
    assert_leaks_match_brute_force(spark, items, passages)


def test_finds_short_passages_with_high_tfidf_weight(spark):
    template = random_text("template", 8)
    repeated_phrase = random_text("refrain", 5)
    questions = [random_text(seed, 12) for seed in range(30)]
    items = [
        *(f"{template} {question}" for question in questions),
        " ".join([repeated_phrase] * 8),
    ]
    assert_leaks_match_brute_force(
        spark, items, [*questions, f"{repeated_phrase} {repeated_phrase}"]
    )


@pytest.mark.parametrize(("radius", "n_found"), [(0, 0), (12, 1)])
def test_edit_affecting_every_window_requires_nonzero_hamming_radius(
    spark, radius, n_found
):
    item = random_text("item", 55)
    docs_df = documents(spark, [(1, surround_with_filler(replace_words(item, 27), 9))])
    settings = LeakSettings(radius=radius, min_run=55)
    assert (
        find_leaks(docs_df, benchmark(spark, [(1, item)]), settings).count() == n_found
    )


def test_downweights_shingles_shared_across_items(spark):
    template = random_text("template", 36)
    items_df = benchmark(
        spark,
        [(item_id, f"{template} {random_text(item_id, 8)}") for item_id in range(20)],
    )
    leaks_df = find_leaks(
        documents(spark, [(1, surround_with_filler(template, 5))]),
        items_df,
        LeakSettings(threshold=0.4),
    )
    expected_similarity = 32 * math.log(2) / (32 * math.log(2) + 8 * math.log(21))
    assert [row.similarity for row in leaks_df.collect()] == pytest.approx(
        [expected_similarity] * 20
    )


def test_handles_edge_case_documents_and_items(spark):
    suffix = " ".join(LONG_TEXT.split()[-20:])
    duplicate_text = random_text(5, 40)
    rows = [
        (0, LONG_TEXT),
        (1, suffix),
        (2, duplicate_text),
        (2, duplicate_text),
        (3, duplicate_text),
        (None, random_text("anonymous", 40)),
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS)
    items_df = benchmark(
        spark, [*rows, (4, None), (5, "?"), (6, random_text("first", 40))]
    )
    expected = [(4, 0), (4, 1), (5, 2), (5, 3), (6, 6), (7, 2), (7, 3), (None, None)]
    assert (
        collect_sorted_tuples(find_leaks(docs_df, items_df), "doc_id", "item_id")
        == expected
    )
    clean_rows = [
        row for i, row in enumerate(EDGE_CASE_ROWS) if i in (0, 1, 2, 7, 9, 10, 12)
    ]
    assert collect_sorted_tuples(
        drop_leaks(docs_df, items_df), "doc_id", "text"
    ) == sort_rows(clean_rows)


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "an item")]), (EDGE_CASE_ROWS[4:], [])]
)
def test_empty_input_returns_no_leaks(spark, rows, items):
    assert find_leaks(documents(spark, rows), benchmark(spark, items)).isEmpty()
