"""Language identification with a recurrent network that classifies every byte of a text.

Each text is split into windows and run through a bidirectional GRU. Per-byte probabilities are mean-pooled over
the document, so a language's score is roughly its share of the text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from dealsieve.llm import gru
from dealsieve.llm.batches import lengths_to_offsets, to_byte_buffer, with_text_columns
from dealsieve.llm.corpus import valid_utf8_text
from dealsieve.operators.joins import Lookup

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

WINDOW_BYTES = 128
WINDOWS_PER_BATCH = 512
EMBEDDING_SIZE = 8

# Each labelled row contributes one passage from a random offset; each training step samples windows from the passages.
PASSAGE_CHARS = 1024
TRAINING_WINDOW_BYTES = 48
TRAINING_WINDOWS = 96
LEARNING_RATE = 0.04


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language of each of its output classes."""

    languages: tuple[str, ...]
    network: gru.ByteGru

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its mean-pooled probability."""
        windows, text_indices, valid_mask = _split_windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_slice, probabilities in self._read(windows):
            np.add.at(
                totals,
                text_indices[batch_slice],
                (probabilities * valid_mask[batch_slice].T[:, None].copy())
                .sum(axis=0)
                .T,
            )
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        languages = np.where(
            has_letter,
            np.array(self.languages, object)[totals.argmax(axis=1)],
            UNDETERMINED,
        )
        return languages, np.where(
            languages == UNDETERMINED,
            0,
            totals.max(axis=1) / totals.sum(axis=1).clip(min=0.5),
        )

    def spans(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's runs of bytes with the same predicted language, as (start, stop, language)."""
        windows, _, valid_mask = _split_windows(texts)
        labels = np.empty(windows.shape, np.int32)
        spans = []
        for batch_slice, probabilities in self._read(windows):
            labels[batch_slice] = probabilities.argmax(axis=1).T
        for text_labels in np.split(labels[valid_mask], to_byte_buffer(texts)[1][1:-1]):
            boundaries = np.flatnonzero(
                np.diff(text_labels, prepend=-1, append=-1)
            ).tolist()
            spans.append(
                [
                    (start, stop, self.languages[text_labels[start]])
                    for start, stop in pairwise(boundaries)
                ]
            )
        return spans

    def _read(self, windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + WINDOWS_PER_BATCH)
            yield batch_slice, self.network.probabilities(windows[batch_slice])


def fit_language_model(
    docs: DataFrame,
    rows_per_language: int = 1000,
    max_rows: int = 20_000,
    n_units: int = 12,
    n_steps: int = 300,
    seed: int = 42,
) -> LanguageModel:
    """Train on a stratified sample of `text` and `lang`: about `rows_per_language` each, at most `max_rows` in total.

    Training is balanced across languages. Rows with no language or no letters are ignored; if no rows remain, the
    model always predicts `und`. The result does not depend on row order. Increase `n_units` and `n_steps` for many
    or closely related languages.
    """
    passages_by_language: dict[str, list[np.ndarray]] = {}
    for row in _sample_passages(docs, rows_per_language, max_rows, seed).collect():
        passages_by_language.setdefault(row.lang, []).append(
            _fold_case(np.frombuffer(row.passage.encode(), np.uint8))
        )

    languages = tuple(passages_by_language) or (UNDETERMINED,)
    rng = np.random.default_rng(seed)
    network = gru.ByteGru.untrained(len(languages), n_units, EMBEDDING_SIZE, rng)
    if len(languages) > 1:
        gru.train(
            network,
            _training_batches(list(passages_by_language.values()), rng),
            n_steps,
            LEARNING_RATE,
        )
    return LanguageModel(languages, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole `text`, and `score`, its probability.

    A text that is null or has no letters gets `und` and 0. Ties are broken by the model's language order.
    Rows are scored independently, and existing columns with the same names are replaced. Requires no shuffle.
    """
    return with_text_columns(docs, "lang_pred string, score double", model.predict)


def label_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_spans`, the single-language UTF-8 byte ranges of `text`. The array is empty for a null text."""
    schema = "lang_spans array<struct<start: bigint, stop: bigint, lang: string>>"
    return with_text_columns(docs, schema, lambda texts: [model.spans(texts)])


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, that score at least `min_score` in one of `languages` (default: all), excluding `und`.

    If the model had no training data and `languages` is not given, only texts without letters are dropped.
    """
    if model.languages == (UNDETERMINED,) and languages is None:
        return docs.filter(col("text").rlike(LETTER_PATTERN))
    allowed_languages = [
        lang
        for lang in (model.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    scored = identify_languages(docs.select("text", struct("*").alias("doc")), model)
    return scored.filter(
        col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
    ).select("doc.*")


def _sample_passages(
    docs: DataFrame, rows_per_language: int, max_rows: int, seed: int
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes in each language, and extract one passage from each.

    A text's rank is estimated from its hash and its language's distinct count, so the rest are dropped without a shuffle.
    """
    valid_docs = (
        docs.select(valid_utf8_text(), col("lang").cast("string"))
        .filter(col("text").rlike(LETTER_PATTERN))
        .dropna()
    )
    valid_docs = valid_docs.withColumn(
        "draw", shiftrightunsigned(xxhash64("text", lit(seed)), 1)
    )
    language_counts = Lookup.of(
        valid_docs.groupBy("lang").agg(approx_count_distinct("draw").alias("n_texts"))
    )
    approx_rank = (col("draw") / 2.0**63 * col("n_texts")).alias("place")
    start = 1 + pmod("draw", greatest(length("text") - PASSAGE_CHARS + 1, lit(1))).cast(
        "int"
    )
    passage = substring("text", start, PASSAGE_CHARS).alias("passage")
    ranked = language_counts.attach(valid_docs, "lang").select(
        approx_rank, "lang", passage
    )
    return (
        ranked.filter(col("place") < rows_per_language)
        .distinct()
        .orderBy("place", "lang")
        .limit(max_rows)
    )


def _split_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return byte windows, their text indices and a valid-byte mask. A text's last window is padded by wrapping around."""
    data, offsets = to_byte_buffer(texts)
    lengths = np.diff(offsets)
    n_windows = -(-lengths // WINDOW_BYTES)
    padded = map(
        np.resize, np.split(_fold_case(data), offsets[1:-1]), n_windows * WINDOW_BYTES
    )
    text_indices = np.repeat(np.arange(len(texts)), n_windows)
    remaining_bytes = (
        lengths[text_indices]
        - (np.arange(len(text_indices)) - lengths_to_offsets(n_windows)[text_indices])
        * WINDOW_BYTES
    )
    return (
        np.concatenate(list(padded)).reshape(-1, WINDOW_BYTES),
        text_indices,
        np.arange(WINDOW_BYTES) < remaining_bytes[:, None],
    )


def _fold_case(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII and Latin-1 letters in UTF-8 data, preserving byte offsets."""
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    is_upper[1:] |= (data[:-1] == 0xC3) & (data[1:] <= 0x9E)
    return data + is_upper * np.uint8(32)


def _training_batches(
    passages: list[list[np.ndarray]], rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield batches of random windows from each language's passages, with their class labels, indefinitely."""
    streams = [
        np.concatenate(
            [np.append(passage, np.uint8(ord("\n"))) for passage in lang_passages]
        )
        for lang_passages in passages
    ]
    data = np.concatenate(streams)
    offsets = lengths_to_offsets([len(stream) for stream in streams])
    while True:
        labels = rng.integers(len(streams), size=TRAINING_WINDOWS)
        lengths = np.diff(offsets)[labels, None]
        positions = (rng.integers(lengths) + np.arange(TRAINING_WINDOW_BYTES)) % lengths
        yield data[offsets[labels, None] + positions], labels
