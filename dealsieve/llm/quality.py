"""Quality classifier based on supervised subword embeddings (Joulin et al. 2017; Bojanowski et al. 2017).

Each word and each of its character n-grams is hashed to a learned embedding. These are averaged into a document
embedding, which a softmax layer maps to class probabilities. Case and punctuation are preserved because they signal
low-quality text. Each consecutive repeat of a word also contributes a shared repetition embedding.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dealsieve.llm.batches import (
    Words,
    lengths_to_offsets,
    hash_strings,
    iter_slices,
    with_text_columns,
)
from dealsieve.llm.sampling import SampleLimits, collect_labelled_sample

BUCKET_BITS = 18
REPEAT_BUCKET = 2**BUCKET_BITS
MAX_NGRAM = 4
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityModel:
    """An embedding table with one row per hash bucket, and a softmax layer over labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    limits: SampleLimits = SampleLimits(rows=8000, text_bytes=2**25),
    embedding_dim: int = 8,
    n_steps: int = 30_000,
    learning_rate: float = 1.0,
    seed: int = 42,
) -> QualityModel:
    """Train with stochastic gradient descent, one document per step, on a sample capped by `limits`.

    Labels other than 0 and 1 are ignored. If none remain, every text scores 0.5. Training is deterministic.
    """
    texts, targets = collect_labelled_sample(
        docs, labels.filter(labels[label_col].isin(0, 1)), label_col, limits
    )
    bags = [
        bag
        for batch in iter_slices(texts)
        for bag in _iter_feature_bags(Words.of(batch))
    ]
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((REPEAT_BUCKET + 1, embedding_dim), np.float32)
    output = rng.standard_normal((embedding_dim, 2), np.float32)
    bias = np.zeros(2, np.float32)
    for step, row in enumerate(rng.integers(len(bags), size=n_steps) if bags else []):
        buckets, frequencies = bags[row]
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = frequencies @ vectors
        error = _softmax(doc_embedding @ output + bias)
        error[targets[row]] -= 1
        error *= learning_rate * (1 - step / n_steps)
        embeddings[buckets] = vectors - np.outer(frequencies, output @ error)
        # Use a lower learning rate for the output layer: every document updates it, but few update each embedding.
        output -= 0.05 * np.outer(doc_embedding, error)
        bias -= 0.05 * error
    return QualityModel(embeddings, output, bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the probability of label 1 given the full `text`.

    Null texts and texts without words map to the zero vector, so their score depends only on the bias. Rows are
    scored independently, without a shuffle. An existing `score` column is overwritten.
    """
    # The output layer is linear, so projecting the embeddings before averaging gives the same logits more cheaply.
    bucket_logits = (model.embeddings @ model.output).T.copy()
    bias = model.bias

    def score_batch(texts: pa.Array) -> list:
        words = Words.of(texts)
        buckets, offsets = subword_buckets(words.vocabulary)
        doc_indices = words.owners
        n_repeats = _count_repeats(words)
        logit_sums = [
            np.bincount(
                doc_indices,
                np.add.reduceat(logits[buckets], offsets[:-1])[words.codes],
                len(texts),
            )
            + n_repeats * logits[REPEAT_BUCKET]
            for logits in bucket_logits
        ]
        n_vectors = (
            np.bincount(doc_indices, np.diff(offsets)[words.codes], len(texts))
            + n_repeats
        )
        return [_softmax((logit_sums / np.maximum(n_vectors, 1)).T + bias)[:, 1]]

    return with_text_columns(docs, "score double", score_batch)


def subword_buckets(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and the n-grams of <word> into buckets. Word i maps to `buckets[offsets[i]:offsets[i + 1]]`."""
    delimited = "".join(
        [f"<{word}>" for word in vocabulary.to_numpy(zero_copy_only=False)]
    )
    code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    word_offsets = lengths_to_offsets(lengths)
    remaining_chars = np.repeat(word_offsets[1:], lengths) - np.arange(len(code_points))

    # Column 0 holds the word's bucket at its first character; column n - 1 holds the n-gram starting at each row.
    bucket_table = np.full((len(code_points), MAX_NGRAM), -1, np.int32)
    bucket_table[word_offsets[:-1], 0] = hash_strings(vocabulary) >> 64 - BUCKET_BITS
    hashes = code_points * HASH_MULTIPLIER
    for n in range(2, MAX_NGRAM + 1):
        hashes = (hashes ^ np.roll(code_points, 1 - n)) * HASH_MULTIPLIER
        bucket_table[:, n - 1] = np.where(
            remaining_chars >= n, (hashes >> 64 - BUCKET_BITS).astype(np.int32), -1
        )
    bucket_counts = 1 + sum(
        np.maximum(lengths - n + 1, 0) for n in range(2, MAX_NGRAM + 1)
    )
    return bucket_table[bucket_table >= 0], lengths_to_offsets(bucket_counts)


def _count_repeats(words: Words) -> np.ndarray:
    doc_indices = words.owners
    is_repeat = (words.codes[1:] == words.codes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    return np.bincount(doc_indices[1:][is_repeat], minlength=len(words.bounds) - 1)


def _iter_feature_bags(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct buckets and their relative frequencies."""
    buckets, offsets = subword_buckets(words.vocabulary)
    for (start, stop), n_repeats in zip(
        pairwise(words.bounds), _count_repeats(words), strict=True
    ):
        codes = words.codes[start:stop]
        sizes = offsets[codes + 1] - offsets[codes]
        indices = np.arange(sizes.sum()) + np.repeat(
            offsets[codes] - lengths_to_offsets(sizes)[:-1], sizes
        )
        doc_buckets = np.append(
            buckets[indices], np.full(n_repeats, REPEAT_BUCKET, np.int32)
        )
        unique_buckets, counts = np.unique(doc_buckets, return_counts=True)
        yield unique_buckets, (counts / max(len(doc_buckets), 1)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
