"""Tests that sequence packing is lossless and produces contiguous sequences with little padding."""

import zlib
from array import array
from collections import Counter, defaultdict
from itertools import accumulate, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dealsieve.llm import queries
from dealsieve.llm.packing import (
    Piece,
    assemble_sequences,
    solve_subset_sum,
    fill_sequences,
    pack_documents,
)
from tests.helpers import read_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, encode, collect_sorted_tuples


def assert_contiguous(pieces, capacity):
    """Assert that each sequence's pieces are contiguous and within capacity, and return the sequence lengths."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    lengths = []
    for sequence_pieces in sequences.values():
        *offsets, length = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and 0 < length <= capacity
        lengths.append(length)
    return lengths


def make_pieces(*lengths):
    return [
        Piece(doc_id, 0, length, bytes(4 * length), length)
        for doc_id, length in enumerate(lengths)
    ]


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_matches_brute_force_optimum(length_counts, capacity):
    combinations = product(
        *(
            range(0, length * count + 1, length)
            for length, count in length_counts.items()
        )
    )
    selected = solve_subset_sum(length_counts.items(), capacity)
    assert all(count <= length_counts[length] for length, count in selected.items())
    assert sum(length * count for length, count in selected.items()) == max(
        s for s in map(sum, combinations) if s <= capacity
    )


def test_finds_exact_fit_where_greedy_longest_first_fails():
    sequences = fill_sequences(
        make_pieces(5, 4, 4, 3, 2, 2), capacity=10, max_slack=10, pool_tokens=100
    )
    assert [sorted(piece.length for piece in pieces) for pieces in sequences] == [
        [2, 3, 5],
        [2, 4, 4],
    ]


@pytest.mark.parametrize(
    ("max_slack", "expected"), [(3, [[7], [7], [7]]), (2, [[7, 3], [7, 3], [1]])]
)
def test_splits_remainder_only_when_max_slack_is_exceeded(max_slack, expected):
    sequences = fill_sequences(make_pieces(7, 7, 7), 10, max_slack, pool_tokens=100)
    assert [[piece.length for piece in pieces] for pieces in sequences] == expected


def test_packs_sample_documents_losslessly_with_little_padding(spark, sample_dir):
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    tokens_by_doc = {
        row["doc_id"]: array("I", [*encode(row["text"]), 0])
        for row in read_rows(sample_dir, "documents")
    }
    packed_counts = Counter()
    for piece in sorted(pieces):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    lengths = assert_contiguous(pieces, 1024)
    assert sum(lengths) > 0.998 * 1024 * len(lengths)


@pytest.mark.parametrize("rows", [[*EDGE_CASE_ROWS, (10, "a <|endoftext|>b")], []])
def test_packs_edge_case_rows_with_small_token_pool(spark, rows):
    packed_df = pack_documents(
        documents(spark, rows), capacity=50, end_id=0, pool_tokens=60
    )
    pieces = packed_df.coalesce(1).collect()
    assert_contiguous(pieces, 50)
    actual = Counter(
        (p.doc_id, pos, token)
        for p in pieces
        for pos, token in enumerate(array("I", p.ids), p.start)
    )
    assert actual == Counter(
        (doc_id, *entry)
        for doc_id, text in rows
        for entry in enumerate([*encode(text), 0])
    )


def test_packing_is_independent_of_row_order_within_partition(spark):
    results = [
        pack_documents(documents(spark, rows).coalesce(1), 50, 0)
        for rows in (EDGE_CASE_ROWS[4:], EDGE_CASE_ROWS[:3:-1])
    ]
    assert collect_sorted_tuples(results[0], "*") == collect_sorted_tuples(
        results[1], "*"
    )


@pytest.mark.parametrize(
    ("text", "padding"), [("one two", [9] * 7), ("one two three", [])]
)
def test_pads_sequences_unless_length_is_power_of_two(spark, text, padding):
    pieces_df = pack_documents(documents(spark, [(1, text)]), capacity=10, end_id=0)
    (sequence,) = assemble_sequences(pieces_df, capacity=10, pad_id=9).collect()
    assert sequence.input_ids == [*encode(text), 0, *padding]
    assert sequence.piece_lengths == [sequence.n_tokens] == [len(encode(text)) + 1]
