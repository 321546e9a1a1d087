"""Toxicity severity scoring with cumulative-link ordinal regression on bag-of-words features.

A text's latent score s is the sum of its hashed features' weights. Given ordered thresholds t, the probability that
its grade exceeds grade k is logistic(s - t[k]). Binary features indicate whether a word or stem is present, repeated,
or densely repeated. Insults are therefore not diluted in long texts, and stems cover word forms unseen in training.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dealsieve.llm.batches import (
    Words,
    from_byte_buffer,
    to_byte_buffer,
    hash_strings,
    iter_slices,
    with_text_columns,
)
from dealsieve.llm.sampling import SampleLimits, collect_labelled_sample

SEVERITY_SCHEMA = "expected_severity double, grade int, toxic boolean, grade_probabilities array<double>"
FEATURE_BITS = 32
STEM_LENGTHS = (4, 5, 6)
DENSE_SHARE = 0.005
LEARNING_RATE = 2.0

TYPOGRAPHIC_PUNCTUATION = "¡¿«»‹›‘’‚“”„–—…"
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model with ascending `grades`, the `thresholds` between them, and `weights` for sorted `features`."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> list:
        """Score `texts` and return the columns defined in `SEVERITY_SCHEMA`."""
        doc_indices, feature_indices = _index_known_features(
            self.features, *word_features(texts)
        )
        scores = np.bincount(doc_indices, self.weights[feature_indices], len(texts))
        cum_probs = _cumulative_probabilities(scores, self.thresholds)
        probabilities = cum_probs[:, :-1] - cum_probs[:, 1:]
        median = self.grades[(cum_probs[:, 1:] >= 0.5).sum(axis=1)]
        return [probabilities @ self.grades, median, median > 0, list(probabilities)]


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits = SampleLimits(rows=12_000),
    max_features: int = 4096,
    l1_penalty: float = 0.03,
    n_steps: int = 300,
) -> SeverityModel:
    """Fit on a sample of labelled documents capped by `limits`. Grades start at 0 for non-toxic text.

    Any number of grades is supported. The `max_features` features most associated with higher grades get non-negative
    weights, so benign words can't offset an insult. `l1_penalty` shrinks most weights to zero. If the sample has only
    one grade, the model always predicts that grade; if it is empty, the model predicts 0.
    """
    texts, targets = collect_labelled_sample(docs, labels, label_col, limits)
    grades, ranks = np.unique(targets if len(targets) else [0], return_inverse=True)
    if len(grades) == 1:
        return SeverityModel(grades, np.empty(0), np.empty(0, np.uint32), np.empty(0))

    batches, row_offset = [], 0
    for batch in iter_slices(texts):
        doc_indices, hashes = word_features(batch)
        batches.append((doc_indices + row_offset, hashes))
        row_offset += len(batch)
    features = _select_top_features(batches, ranks, max_features)
    doc_indices, feature_indices = map(
        np.concatenate,
        zip(
            *(_index_known_features(features, *batch) for batch in batches), strict=True
        ),
    )
    thresholds, weights = _maximize_likelihood(
        doc_indices, feature_indices, ranks, l1_penalty, n_steps
    )
    return SeverityModel(
        grades, thresholds, features[weights > 0], weights[weights > 0]
    )


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add toxicity severity columns computed from the full `text`.

    `grade_probabilities` is the distribution over the model's grades, `expected_severity` is its mean, and `grade` is
    its median, with ties going to the higher grade. `toxic` is true if `grade` is above 0. Null text scores the same
    as text with no weighted features. Rows are scored independently, and existing output columns are overwritten.
    """
    return with_text_columns(docs, SEVERITY_SCHEMA, model.predict)


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of document indices and feature hashes, ignoring case and punctuation."""
    data, offsets = to_byte_buffer(texts)
    words = Words.of(
        from_byte_buffer(
            data.tobytes().translate(PUNCTUATION_TO_SPACE), offsets, pa.large_string()
        )
    )
    normalized = pc.utf8_lower(pc.utf8_trim(words.vocabulary, TYPOGRAPHIC_PUNCTUATION))
    lengths = pc.utf8_length(normalized).to_numpy()[words.codes]
    doc_bits = words.owners << FEATURE_BITS

    def pack_pairs(terms: pa.Array, salt: int) -> np.ndarray:
        return (
            doc_bits
            | ((hash_strings(terms) + salt).astype(np.uint32) << 2)[words.codes]
        )

    stems = [
        pack_pairs(pc.utf8_slice_codeunits(normalized, 0, size), size)[lengths >= size]
        for size in STEM_LENGTHS
    ]
    pairs = np.sort(np.concatenate([pack_pairs(normalized, 0), *stems]))
    run_starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    unique_pairs = pairs[run_starts]
    counts = np.diff(run_starts, append=len(pairs))
    is_dense = (
        counts
        >= np.maximum(2, DENSE_SHARE * np.diff(words.bounds))[
            unique_pairs >> FEATURE_BITS
        ]
    )
    # The two lowest bits encode the feature type: present (0), repeated (1) or densely repeated (2).
    pairs = np.concatenate(
        [unique_pairs, unique_pairs[counts > 1] + 1, unique_pairs[is_dense] + 2]
    )
    return (pairs >> FEATURE_BITS).astype(np.int32), pairs.astype(np.uint32)


def _index_known_features(
    features: np.ndarray, doc_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the (document, hash) pairs whose hash is in `features`, replacing each hash with its feature index."""
    feature_indices = (
        pc.index_in(hashes, value_set=pa.array(features)).fill_null(-1).to_numpy()
    )
    return doc_indices[feature_indices >= 0], feature_indices[feature_indices >= 0]


def _select_top_features(
    batches: list[tuple], ranks: np.ndarray, max_features: int
) -> np.ndarray:
    """Return the features whose mean grade rank is the most standard errors above the overall mean, sorted by hash."""
    ranks_int16 = ranks.astype(np.int16)
    entries = pa.concat_tables(
        pa.table({"feature": hashes, "rank": ranks_int16[rows]})
        for rows, hashes in batches
    )
    totals = entries.group_by("feature", use_threads=False).aggregate(
        [("rank", "sum"), ("rank", "count")]
    )
    features, sums, counts = (
        totals[name].to_numpy() for name in ("feature", "rank_sum", "rank_count")
    )
    scores = (sums - counts * ranks.mean()) / np.sqrt(counts)
    order = np.argsort(-scores, kind="stable")
    return np.sort(
        features[order[(scores[order] > 0) & (counts[order] > 1)][:max_features]]
    )


def _cumulative_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade >= k) for each text and grade k, with a trailing column of zeros."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return 0.5 + 0.5 * np.tanh((scores[:, None] - cutpoints) / 2)


def _maximize_likelihood(
    doc_indices: np.ndarray,
    feature_indices: np.ndarray,
    ranks: np.ndarray,
    l1_penalty: float,
    n_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights with proximal AdaGrad.

    Thresholds are parameterized as the first threshold and the log of each gap, which keeps them ordered.
    """
    rows = np.arange(len(ranks))
    n_grades = ranks.max() + 1
    cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    thresholds = np.log(cdf / (1 - cdf))
    spacing = np.concatenate([thresholds[:1], np.log(np.diff(thresholds))])
    # Frequent features have higher gradient variance, so they get a larger penalty.
    penalties = l1_penalty * np.sqrt(np.bincount(feature_indices))
    weights = np.zeros(len(penalties))
    weight_sq_grads = np.ones_like(weights)
    spacing_sq_grads = np.full_like(spacing, len(ranks))
    for _ in range(n_steps):
        cum_probs = _cumulative_probabilities(
            np.bincount(doc_indices, weights[feature_indices], len(ranks)), thresholds
        )
        p_at_least = cum_probs[rows, ranks]
        p_above = cum_probs[rows, ranks + 1]
        likelihood = np.maximum(p_at_least - p_above, 1e-12)
        d_lower = np.bincount(
            ranks, p_at_least * (1 - p_at_least) / likelihood, n_grades
        )
        d_upper = np.bincount(ranks, p_above * (1 - p_above) / likelihood, n_grades)
        d_spacing = np.cumsum((d_lower[1:] - d_upper[:-1])[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        d_weights = (
            np.bincount(feature_indices, (p_at_least + p_above - 1)[doc_indices])
            + penalties
        )

        weight_sq_grads += d_weights**2
        spacing_sq_grads += d_spacing**2
        weights = np.maximum(
            weights - LEARNING_RATE * d_weights / np.sqrt(weight_sq_grads), 0
        )
        spacing -= LEARNING_RATE / 2 * d_spacing / np.sqrt(spacing_sq_grads)
        thresholds = np.cumsum(np.concatenate([spacing[:1], np.exp(spacing[1:])]))
    return thresholds, weights
