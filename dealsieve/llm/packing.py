"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

Each document is first split into full-length sequences, and its remainder is added to a pool. Every other sequence
starts with the longest remainder in the pool, and a subset-sum solver picks the remainders that best fill the rest.
Packing is local to each partition, so no tokens are shuffled.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from dealsieve.llm.batches import prepare_workers, iter_slices
from dealsieve.llm.bpe import WordCache, pretokenize_plain_word, broadcast_tokenizer
from dealsieve.llm.corpus import valid_utf8_text

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
ID_BYTES = 4
TOKENS_PER_BATCH = 2**20
SEQUENCES_PER_PARTITION = 2**33


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, stored as little-endian 32-bit integers."""

    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int

    def part(self, start: int, stop: int) -> "Piece":
        """Return the slice [`start`, `stop`), with offsets relative to this piece and `stop` clamped to its length."""
        ids = self.ids[start * ID_BYTES : stop * ID_BYTES]
        return Piece(
            self.doc_id, self.start + start, len(ids) // ID_BYTES, ids, self.doc_tokens
        )


def pack_documents(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer: str | None = None,
    max_slack: int = 4,
    pool_tokens: int = 2**22,
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and pack all ids into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` and `length` within the document, `ids`, the document's
    `doc_tokens`, `sequence_id`, and `offset` in the sequence. A remainder is split only to fill a sequence whose
    best fit leaves more than `max_slack` positions unused. Each task buffers `pool_tokens` tokens at a time.

    A null or empty text produces only `end_id`. All rows are packed, including those with null or duplicate ids;
    other columns are ignored. Partitions are sorted first, so task retries produce the same sequences. Sequence
    ids are unique but not consecutive.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("capacity must be positive, and max_slack not negative.")
    prepare_workers(docs.sparkSession)
    spec = broadcast_tokenizer(docs.sparkSession, tokenizer)
    schema = to_arrow_schema(StructType.fromDDL(PIECES_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        documents = _tokenize_batches(
            chain([first_batch], batches), _build_token_id_cache(spec.value), end_id
        )
        first_sequence_id = (
            first_batch["partition"][0].as_py() * SEQUENCES_PER_PARTITION
        )
        indexed_sequences = enumerate(
            fill_sequences(documents, capacity, max_slack, pool_tokens),
            first_sequence_id,
        )
        for sequences in batched(
            indexed_sequences, max(1, TOKENS_PER_BATCH // capacity)
        ):
            rows = []
            for sequence_id, pieces in sequences:
                offset = 0
                for piece in pieces:
                    rows.append((*piece, sequence_id, offset))
                    offset += piece.length
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)

    input_df = docs.select(
        col("doc_id").cast("bigint"),
        valid_utf8_text(),
        spark_partition_id().alias("partition"),
    )
    return input_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, PIECES_SCHEMA
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add `ids_crc32`, the CRC-32 checksum of each piece's token ids, and make `ids` the last column."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, `piece_lengths` for attention masks, and `input_ids`.

    Sequences are padded to `capacity`, except those whose length is a power of two, which batch well as they are.
    """

    @arrow_udf("array<int>")
    def pad_sequences(sequences: pa.Array) -> pa.Array:
        rows = []
        for sequence in sequences:
            ids = np.frombuffer(sequence.as_buffer(), "<i4")
            pad_length = 0 if len(ids).bit_count() == 1 else capacity - len(ids)
            rows.append(np.concatenate([ids, np.full(pad_length, pad_id, np.int32)]))
        return pa.array(rows, pa.list_(pa.int32()))

    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.length").alias("piece_lengths"),
        pad_sequences(ids).alias("input_ids"),
    )


def fill_sequences(
    documents: Iterable[Piece], capacity: int, max_slack: int, pool_tokens: int
) -> Iterator[list]:
    """Yield the pieces of each sequence. The pool stays full until the input is exhausted, to allow tighter packing."""
    pool = _RemainderPool()
    for document in documents:
        for start in range(0, document.length, capacity):
            piece = document.part(start, start + capacity)
            if piece.length == capacity:
                yield [piece]
            else:
                pool.add(piece)
        while pool.n_tokens > max(pool_tokens, capacity):
            yield pool.take_sequence(capacity, max_slack)
    while pool.n_tokens:
        yield pool.take_sequence(capacity, max_slack)


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], target: int
) -> dict[int, int]:
    """Given (length, count) pairs, return how many of each length to take for the largest sum not exceeding `target`.

    Bit s of `reachable_sums` is set if the lengths seen so far can sum to s. The search stops at the first exact
    fit, so earlier lengths are preferred.
    """
    reachable_sums = 1
    target_mask = (2 << target) - 1
    history = []
    for length, available in length_counts:
        history.append((length, reachable_sums))
        for _ in range(min(available, target // length)):
            reachable_sums |= (reachable_sums << length) & target_mask
        if reachable_sums >> target:
            break
    total = reachable_sums.bit_length() - 1
    counts = defaultdict(int)
    for length, previous_sums in reversed(history):
        while not previous_sums >> total & 1:
            counts[length] += 1
            total -= length
    return counts


class _RemainderPool:
    """A buffer of document remainders that have not been packed yet, indexed by length."""

    def __init__(self):
        self.by_length: dict[int, list[Piece]] = defaultdict(list)
        self.n_tokens = 0

    def add(self, piece: Piece) -> None:
        self.by_length[piece.length].append(piece)
        self.n_tokens += piece.length

    def take(self, length: int) -> Piece:
        piece = self.by_length[length].pop()
        if not self.by_length[length]:
            del self.by_length[length]
        self.n_tokens -= length
        return piece

    def take_sequence(self, capacity: int, max_slack: int) -> list[Piece]:
        pieces = [self.take(max(self.by_length))]
        slack = capacity - pieces[0].length
        length_counts = (
            (length, len(self.by_length[length]))
            for length in range(slack, 0, -1)
            if length in self.by_length
        )
        for length, count in solve_subset_sum(length_counts, slack).items():
            pieces += [self.take(length) for _ in range(count)]
            slack -= length * count
        if slack > max_slack and self.by_length:
            piece_to_split = self.take(max(self.by_length))
            pieces.append(piece_to_split.part(0, slack))
            self.add(piece_to_split.part(slack, piece_to_split.length))
        return pieces


@lru_cache(maxsize=1)
def _build_token_id_cache(spec: str) -> WordCache:
    tokenizer = Tokenizer.from_str(spec)
    apply_bpe = tokenizer.model.tokenize

    def encode(word: bytes) -> bytes:
        if pretoken := pretokenize_plain_word(word):
            return array("I", [token.id for token in apply_bpe(pretoken)]).tobytes()
        return array(
            "I", tokenizer.encode(word.decode(), add_special_tokens=False).ids
        ).tobytes()

    return WordCache(encode)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], token_id_cache: WordCache, end_id: int
) -> Iterator[Piece]:
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")
    for batch in batches:
        encoded = chain.from_iterable(
            token_id_cache.translate(texts).to_pylist()
            for texts in iter_slices(batch["text"])
        )
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
            n_tokens = len(ids) // ID_BYTES + 1
            yield Piece(doc_id, 0, n_tokens, ids + end_id_bytes, n_tokens)
