"""Byte-level BPE tokenization, applied once per distinct word rather than once per occurrence."""

import codecs
import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from dealsieve.llm.batches import from_byte_buffer, to_byte_buffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SPACE = 0x20

# Punctuation that is split off the end of a word, so that "word," and "word." share a cache entry.
TRAILING_PUNCTUATION = "!\"#$%&')*,.:;?"
IS_TRAILING_PUNCTUATION = np.isin(np.arange(256), list(TRAILING_PUNCTUATION.encode()))

# Matches a UTF-8 encoded word of Latin-1 letters. The pre-tokenizer never splits such a word.
PLAIN_WORD_PATTERN = re.compile(
    rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++"
)

# Vocabularies map each byte to one character: itself if visible, else the next unused code point from U+0100.
INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
]
BYTE_ALPHABET = "".join(
    chr(256 + INVISIBLE_BYTES.index(b) if b in INVISIBLE_BYTES else b)
    for b in range(256)
)

# Each worker caches the first words it sees, which include the frequent ones, up to about CACHE_MAX_BYTES.
# In case the word distribution shifts, the cache resets after computing CACHE_LIFETIME times that many bytes.
CACHE_MAX_BYTES = 2**24
CACHE_LIFETIME = 32
CACHE_ENTRY_BYTES = 120


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a `tokenizers` JSON file; without `path`, byte_bpe_50k.json in the folder TOKENIZER_DIR.

    Only plain byte-level BPE is accepted, since other tokenizers can't be applied word by word.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR.")
        path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_bpe(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return spark.sparkContext.broadcast(
        json.dumps(spec | {"truncation": None, "padding": None})
    )


def _is_plain_byte_bpe(spec: dict) -> bool:
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        *(
            char <= " " or char in TRAILING_PUNCTUATION
            for token in spec["added_tokens"]
            for char in token["content"]
        ),
    ]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and model.get("type") == "BPE"
        and not any(unsupported_options)
    )


def pretokenize_plain_word(word: bytes) -> str | None:
    """Map a plain word to the byte-level alphabet. Return None for other words, which need the full pre-tokenizer."""
    return (
        codecs.charmap_decode(word, "strict", BYTE_ALPHABET)[0]
        if PLAIN_WORD_PATTERN.fullmatch(word)
        else None
    )


class WordCache(dict):
    """Memoization cache for a word-to-bytes function, bounded by `CACHE_MAX_BYTES`."""

    def __init__(self, compute: Callable[[bytes], bytes]):
        self.compute = compute
        self.n_bytes = 0

    def __missing__(self, word: bytes) -> bytes:
        if self.n_bytes > CACHE_LIFETIME * CACHE_MAX_BYTES:
            self.clear()
            self.n_bytes = 0
        value = self.compute(word)
        self.n_bytes += CACHE_ENTRY_BYTES + len(word) + len(value)
        if self.n_bytes <= CACHE_MAX_BYTES:
            self[word] = value
        return value

    def translate(self, texts: pa.Array) -> pa.Array:
        """Map each word through the cache and concatenate the resulting bytes per text."""
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = from_byte_buffer(
            data, word_offsets, pa.large_binary()
        ).dictionary_encode()
        values = pa.array(
            [self[word] for word in words.dictionary.to_numpy(zero_copy_only=False)],
            pa.large_binary(),
        )
        output, output_offsets = to_byte_buffer(values.take(words.indices))
        return from_byte_buffer(
            output,
            output_offsets[np.searchsorted(word_offsets, text_offsets)],
            pa.large_binary(),
        )


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Texts are split before each space or line feed that starts a whitespace run, and between a letter and trailing
    punctuation. No token spans such a boundary, and the two sides tokenize independently. Non-ASCII whitespace
    has the lead byte C2, E1, E2 or E3, so no split is made after a character with one of those lead bytes.
    """
    maybe_space = data <= SPACE
    maybe_space[1:] |= data[:-1] == 0xC2
    maybe_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == SPACE) | (data[1:] == ord("\n"))) & ~maybe_space[
        :-1
    ]
    is_letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    is_boundary[1:-1] |= is_letter[:-1] & IS_TRAILING_PUNCTUATION.take(data[1:])
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
