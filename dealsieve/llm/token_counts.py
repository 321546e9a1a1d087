"""Exact token counts for every prefix of a text, computed with dynamic programming.

A prefix that ends mid-word is tokenized differently from the full text, and may even have more tokens than a longer
prefix. Truncating to a token budget therefore requires a count for each prefix; token offsets are not enough.

The algorithm relies on a property of BPE: a token sequence is the encoding of its bytes if and only if the same
holds for every adjacent pair. The last token of a prefix is therefore the unique token that ends there and can
follow the last token of the prefix preceding it, and the count is that shorter prefix's count plus one.
"""

import re
import sys
from array import array
from functools import lru_cache
from itertools import accumulate, batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit
from tokenizers import Tokenizer

from dealsieve.llm.batches import to_byte_buffer, with_text_columns
from dealsieve.llm.bpe import WordCache, pretokenize_plain_word, broadcast_tokenizer

COUNTS_SCHEMA = "n_bytes bigint, n_tokens bigint, fit_chars bigint, fit_tokens bigint"
MAX_CACHED_STATES = 2**18

# Contractions whose prefix is not a single pre-token: "'r" is split into "'" and "r".
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")

# Unlike Python, the tokenizer doesn't treat the four separator control characters as whitespace.
DOUBLE_WHITESPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]{2}")


def count_tokens(
    docs: DataFrame, budget: int, tokenizer: str | None = None, keep_table: bool = False
) -> DataFrame:
    """Add token counts for the full `text` and for its longest prefix with at most `budget` tokens.

    The new columns are `n_bytes`, `n_tokens`, and that prefix's `fit_chars` and `fit_tokens`. With `keep_table`,
    `prefix_table` holds the token count delta for each character as 16-bit integers. Once it is stored,
    `tokens_in_prefix` and `longest_prefix` can query it without the text or the tokenizer.

    Counts match the `tokenizers` library with no tokens added; a special token's string counts as that token. Null
    text is treated as empty and yields zeros. Rows are processed independently of their IDs, without a shuffle.
    Existing columns with the same names are overwritten.
    """
    spec = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def count_batch(texts: pa.Array) -> list:
        data, offsets = to_byte_buffer(texts)
        deltas = to_byte_buffer(_build_byte_step_cache(spec.value).translate(texts))[
            0
        ].view(np.int16)
        is_char_boundary = np.append(data & 0xC0 != 0x80, True)
        stats, tables = [], []
        for start, stop in pairwise(offsets.tolist()):
            counts = np.cumulative_sum(deltas[start:stop], include_initial=True)[
                is_char_boundary[start : stop + 1]
            ]
            fit_chars = np.flatnonzero(counts <= max(budget, 0))[-1]
            stats.append((stop - start, counts[-1], fit_chars, counts[fit_chars]))
            if keep_table:
                tables.append(np.diff(counts).astype("<i2").tobytes())
        return [*np.transpose(stats), *([tables] if keep_table else [])]

    return with_text_columns(
        docs,
        f"{COUNTS_SCHEMA}, prefix_table binary" if keep_table else COUNTS_SCHEMA,
        count_batch,
    )


def tokens_in_prefix(prefix_table: Column | str, n_chars: Column | int) -> Column:
    """Return the token count of a text's first `n_chars` characters, or null if either input is null."""
    return _query_prefix_table(
        prefix_table,
        n_chars,
        lambda counts, length: counts[min(length, len(counts) - 1)],
    )


def longest_prefix(prefix_table: Column | str, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within `budget` tokens, or null if either input is null."""
    return _query_prefix_table(
        prefix_table, budget, lambda counts, limit: np.flatnonzero(counts <= limit)[-1]
    )


def _query_prefix_table(
    prefix_table: Column | str, limit: Column | int, lookup_fn
) -> Column:
    @arrow_udf("bigint")
    def lookup_udf(tables: pa.Array, limits: pa.Array) -> pa.Array:
        results = []
        for table, value in zip(tables.to_pylist(), limits.to_pylist(), strict=True):
            counts = np.cumulative_sum(
                np.frombuffer(table or b"", np.int16), include_initial=True
            )
            results.append(
                None
                if table is None or value is None
                else lookup_fn(counts, max(value, 0))
            )
        return pa.array(results, pa.int64())

    return lookup_udf(prefix_table, lit(limit).cast("bigint"))


@lru_cache(maxsize=1)
def _build_byte_step_cache(spec: str) -> WordCache:
    return WordCache(PrefixCounter(Tokenizer.from_str(spec)).steps)


class PrefixCounter:
    """Counts the tokens in every prefix of a word. A piece is a pre-token, which the tokenizer encodes independently.

    The state of a prefix consists of the partially matched tokens at its end. Each entry stores the preceding token,
    the bytes matched so far, and the token count at its start minus the current count. There are far fewer distinct
    states than words, so state transitions are memoized.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = tokenizer.model.tokenize
        self.tokens = set(tokenizer.get_vocab(with_added_tokens=False))
        self.beginnings = {
            token[:stop]: token[:stop]
            for token in self.tokens
            for stop in range(1, len(token))
        }
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self.special = re.compile(
            ("|".join(map(re.escape, reversed(special_tokens))) or "(?!)").encode()
        )
        self.can_follow = lru_cache(MAX_CACHED_STATES // 4)(self._can_follow)
        self.states: dict[tuple, dict] = {}

    def steps(self, word: bytes) -> bytes:
        """Return the token count delta for each byte of `word`. Cumulative sums are exact at character boundaries."""
        if piece := pretokenize_plain_word(word):
            return self._piece_steps(piece).tobytes()
        counts, start = [0], 0
        for match in self.special.finditer(word):
            # A special token's string is tokenized as ordinary text until its last character is reached.
            base_count = self._ordinary_counts(
                word[start : match.start()].decode(), counts[-1]
            )[-1]
            counts[-1:] = [
                *self._ordinary_counts(word[start : match.end()].decode(), counts[-1])[
                    :-1
                ],
                base_count + 1,
            ]
            start = match.end()
        counts[-1:] = self._ordinary_counts(word[start:].decode(), counts[-1])
        return array(
            "h", [after - before for before, after in pairwise(counts)]
        ).tobytes()

    def _ordinary_counts(self, text: str, initial_count: int) -> list[int]:
        """Return the running token count at each byte offset, starting from `initial_count` at offset 0."""
        counts = [initial_count]
        total = initial_count
        previous = None
        for piece, (start, _) in self.split(text):
            piece_counts = list(accumulate(self._piece_steps(piece), initial=total))
            base_count, total = total, piece_counts[-1]
            if piece in LONG_CONTRACTIONS:
                piece_counts[2] = base_count + 2
            elif previous and DOUBLE_WHITESPACE_PATTERN.match(text, start - 1):
                # All trailing whitespace in a prefix forms a single pre-token.
                prev_piece, prev_base_count = previous
                n_bytes = len(text[start].encode())
                piece_counts[n_bytes] = prev_base_count + sum(
                    self._piece_steps(prev_piece + piece[:n_bytes])
                )
            counts += piece_counts[1:]
            previous = piece, base_count
        return counts

    def _piece_steps(self, piece: str) -> array:
        deltas = array("h")
        state = self._state(("", "", 0))
        for byte in piece:
            state, delta = state.get(byte) or self._advance(state, byte)
            deltas.append(delta)
        return deltas

    def _state(self, partial_matches: tuple) -> dict:
        """Get or create a state, which maps each seen byte to (next state, delta) and None to `partial_matches`."""
        if partial_matches not in self.states:
            if len(self.states) >= MAX_CACHED_STATES:
                self.states = {}
            self.states[partial_matches] = {None: partial_matches}
        return self.states[partial_matches]

    def _advance(self, state: dict, byte: str) -> tuple[dict, int]:
        candidates = [
            (left, prefix + byte, count_offset)
            for left, prefix, count_offset in batched(state[None], 3)
        ]
        for left, token, count_offset in candidates:
            if token in self.tokens and self.can_follow(left, token):
                break
        else:
            raise ValueError(
                "The tokenizer's merges are not in the order in which they build on each other."
            )
        delta, partial_matches = count_offset + 1, []
        for left, prefix, count_offset in candidates:
            if prefix in self.beginnings:
                partial_matches += left, self.beginnings[prefix], count_offset - delta
        state[byte] = self._state((*partial_matches, sys.intern(token), "", 0)), delta
        return state[byte]

    def _can_follow(self, left: str, right: str) -> bool:
        merged = self.merge(left + right)
        return len(merged) == 1 + bool(left) and merged[-1].value == right
