"""Test that the language, quality and severity models generalize to held-out data."""

import random
import zlib
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from dealsieve.llm import queries
from dealsieve.llm.corpus import in_fold, read_corpus_table
from dealsieve.llm.gru import ByteGru
from dealsieve.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
    label_language_spans,
)
from dealsieve.llm.quality import fit_quality_model, score_quality
from dealsieve.llm.sampling import SampleLimits, collect_labelled_sample
from dealsieve.llm.toxicity import fit_severity_model, score_severity
from dealsieve.sources.tables import get_table_path
from tests.helpers import read_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    collect_sorted_tuples,
)

# Synthetic second language: the same random words mapped to Greek letters.
LATIN_TO_GREEK = str.maketrans("abcdefghiklmnoprstu", "αβγδεζηθικλμνοπρστυ")

# Placeholders for toxic words, keyed by increasing severity grade.
TOXIC_WORDS = {
    1: ("rudeone", "rudetwo"),
    2: ("nastyone", "nastytwo"),
    5: ("vileone", "viletwo"),
}

EDGE_CASE_IDS = sort_rows((doc_id,) for doc_id, _ in EDGE_CASE_ROWS)


def labels(spark, rows):
    return documents(spark, rows, "doc_id bigint, label int")


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def two_languages(spark):
    rows = [(random_text(seed, 50), "latin") for seed in range(30)]
    rows += [
        (random_text(seed, 50).translate(LATIN_TO_GREEK), "greek") for seed in range(10)
    ]
    rows += [(None, "latin"), ("123", "digits"), ("no label", None)]
    return fit_language_model(
        documents(spark, rows, "text string, lang string"), n_steps=40
    )


@pytest.fixture(scope="module")
def graded(spark):
    """Return documents, their severity grades and a model trained on the first 800."""
    rng = random.Random(1)
    grades = rng.choices([0, *TOXIC_WORDS], [5, 2, 2, 1], k=1000)
    rows = [
        (i, f"{random_text(i % 97, 30)} {rng.choice(TOXIC_WORDS.get(grade, ['']))}")
        for i, grade in enumerate(grades)
    ]
    docs_df = documents(spark, rows)
    return (
        docs_df,
        grades,
        fit_severity_model(docs_df, labels(spark, enumerate(grades[:800])), "label"),
    )


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(weights.astype(float) for weights in ByteGru.untrained(3, 4, 5, rng))
    )
    windows = rng.integers(4, size=(3, 7))
    classes = np.array([0, 2, 1])
    _, gradients = network.gradient(windows, classes)
    for weights, gradient in zip(network, gradients, strict=True):
        perturbation = 1e-6 * rng.standard_normal(weights.shape)
        weights += perturbation
        loss_plus = network.gradient(windows, classes)[0]
        weights -= 2 * perturbation
        loss_minus = network.gradient(windows, classes)[0]
        weights += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.vdot(gradient, perturbation), rel=1e-5
        )


def test_language_predictions_ignore_held_out_labels(spark, sample_dir, tmp_path):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    mislabelled_df = docs_df.withColumn(
        "lang", when(in_fold(2, 4), "wrong").otherwise(col("lang"))
    )
    mislabelled_df.repartition(3).write.parquet(get_table_path(tmp_path, "documents"))
    predictions = queries.document_languages(spark, tmp_path).collect()

    true_langs = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: assign_fold(doc_id, 4) == 2 for doc_id in true_langs
    }
    assert {row.lang_pred for row in predictions} == set(true_langs.values())
    assert (
        fmean(
            row.lang_pred == true_langs[row.doc_id]
            for row in predictions
            if row.held_out
        )
        >= 0.97
    )


def test_language_score_and_spans_cover_full_text(spark, two_languages):
    latin_text = random_text("start", 400)
    greek_text = random_text("rest", 800).translate(LATIN_TO_GREEK)
    docs_df = documents(spark, [(1, latin_text + greek_text), (2, None)])
    mixed_row, empty_row = sorted(
        label_language_spans(
            identify_languages(docs_df, two_languages), two_languages
        ).collect()
    )
    n_bytes = len((latin_text + greek_text).encode())
    assert (mixed_row.lang_pred, mixed_row.score) == (
        "greek",
        pytest.approx(1 - len(latin_text) / n_bytes, abs=0.02),
    )
    latin_span, greek_span = mixed_row.lang_spans
    assert [latin_span, greek_span] == [
        (0, latin_span.stop, "latin"),
        (latin_span.stop, n_bytes, "greek"),
    ]
    assert latin_span.stop == pytest.approx(len(latin_text), abs=16)
    assert empty_row.lang_spans == []


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, two_languages):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (10, random_text(10, 40).translate(LATIN_TO_GREEK))]
    )
    predictions_df = identify_languages(docs_df, two_languages)
    assert collect_sorted_tuples(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score"
    ) == [(doc_id, 0) for doc_id in (1, 2, 3, 8, None)]
    filtered_df = filter_by_language(docs_df, two_languages, 0.99, ["latin"])
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(filtered_df, "doc_id", "score") == [
        (doc_id, "extra") for doc_id in (4, 5, 5, 6, 6, 7, None)
    ]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("some text", "only")], ("only", 1))]
)
def test_language_model_handles_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(documents(spark, rows, "text string, lang string"))
    assert collect_sorted_tuples(
        identify_languages(documents(spark, [(1, "words")]), model),
        "lang_pred",
        "score",
    ) == [expected]
    assert identify_languages(documents(spark, []), model).isEmpty()
    filtered_df = filter_by_language(
        documents(spark, [(1, "words"), (2, "123"), (3, None)]), model, 0.5
    )
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(1,)]


def test_quality_predictions_ignore_held_out_labels(spark, sample_dir, tmp_path):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    flipped_quality = when(in_fold(0, 5), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        get_table_path(tmp_path, "labels")
    )
    read_corpus_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        get_table_path(tmp_path, "documents")
    )
    predictions = {
        row.doc_id: row for row in queries.quality_scores(spark, tmp_path).collect()
    }

    assert len(predictions) == len(read_rows(sample_dir, "documents"))
    assert all(
        row[1::2] == (assign_fold(doc_id, 5) == 0, row.score >= 0.3)
        for doc_id, row in predictions.items()
    )
    for quality in (0, 1):
        held_out_ids = [
            row.doc_id
            for row in labels_df.collect()
            if row.quality == quality and predictions[row.doc_id].held_out
        ]
        assert (
            fmean(predictions[doc_id].predicted == quality for doc_id in held_out_ids)
            >= 0.9
        )


def test_quality_score_uses_full_text_and_subwords_of_unseen_words(spark):
    rows = [
        (seed, random_text(seed, 30).replace(" ", " " if seed % 2 else "$$$ "))
        for seed in range(60)
    ]
    labels_df = labels(
        spark, [*((seed, seed % 2) for seed in range(60)), (0, 7), (None, 1), (2, None)]
    )
    model = fit_quality_model(documents(spark, rows), labels_df, "label", n_steps=3000)
    noisy_text = random_text("clean", 500) + LONG_TEXT.replace(" ", "$$$ ")
    scores = collect_sorted_tuples(
        score_quality(documents(spark, [*EDGE_CASE_ROWS, (10, noisy_text)]), model),
        "doc_id",
        "score",
    )

    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score <= 1 for _, score in scores
    )
    scores = dict(scores)
    assert scores[1] == scores[2] == scores[3] and scores[4] > 0.9 and scores[10] < 0.1


def test_empty_labels_yield_neutral_quality_and_no_toxicity(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    empty_labels_df = labels(spark, [])
    quality_model = fit_quality_model(docs_df, empty_labels_df, "label")
    severity_model = fit_severity_model(docs_df, empty_labels_df, "label")
    scored_df = score_severity(score_quality(docs_df, quality_model), severity_model)
    assert set(
        collect_sorted_tuples(scored_df, "score", "expected_severity", "toxic")
    ) == {(0.5, 0, False)}
    assert score_severity(
        score_quality(documents(spark, []), quality_model), severity_model
    ).isEmpty()


def test_ordinal_severity_model_predicts_held_out_grades(graded):
    docs_df, grades, model = graded
    assert list(model.grades) == [0, 1, 2, 5] and (np.diff(model.thresholds) > 0).all()
    held_out_rows = score_severity(docs_df.filter("doc_id >= 800"), model).collect()
    assert fmean(row.grade == grades[row.doc_id] for row in held_out_rows) >= 0.98
    assert (
        fmean(abs(row.expected_severity - grades[row.doc_id]) for row in held_out_rows)
        < 0.25
    )
    for row in held_out_rows:
        assert (
            sum(row.grade_probabilities) == pytest.approx(1)
            and min(row.grade_probabilities) >= 0
        )
        assert row.expected_severity == pytest.approx(
            np.dot(row.grade_probabilities, model.grades)
        )


def test_flags_only_toxic_text_regardless_of_position_case_or_punctuation(
    spark, graded
):
    scored_df = score_severity(
        documents(spark, [*EDGE_CASE_ROWS, (10, f"{LONG_TEXT},“VILEONE”!")]), graded[2]
    )
    assert (
        collect_sorted_tuples(scored_df.filter("not toxic"), "doc_id") == EDGE_CASE_IDS
    )
    assert collect_sorted_tuples(scored_df.filter("toxic"), "doc_id", "grade") == [
        (10, 5)
    ]


def test_detects_held_out_toxic_documents(spark, large_dir, tmp_path):
    labels_df = read_corpus_table(spark, large_dir, "labels")
    labels_df.filter(~in_fold(0, 5)).write.parquet(get_table_path(tmp_path, "labels"))
    (tmp_path / "documents.parquet").symlink_to(get_table_path(large_dir, "documents"))
    predictions = dict(
        queries.toxicity_severity(spark, tmp_path).select("doc_id", "toxic").collect()
    )
    held_out_rows = labels_df.filter(in_fold(0, 5)).collect()
    assert fmean(predictions[row.doc_id] for row in held_out_rows if row.toxic) >= 0.9
    assert (
        fmean(predictions[row.doc_id] for row in held_out_rows if not row.toxic) <= 0.01
    )


def test_sample_respects_limits_and_is_independent_of_row_order(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((seed, random_text(seed, 20)) for seed in range(10, 200)),
    ]
    label_rows = [(doc_id, 1) for doc_id, _ in rows]

    def sample_texts(limits, step=1):
        texts, _ = collect_labelled_sample(
            documents(spark, rows[::step]),
            labels(spark, label_rows[::step]),
            "label",
            limits,
        )
        return texts.to_pylist()

    assert len(
        sample := sample_texts(SampleLimits(rows=50))
    ) == 50 and sample == sample_texts(SampleLimits(rows=50), step=-1)
    sample = sample_texts(SampleLimits(rows=500, text_bytes=5000))
    assert 4800 < len("".join(sample).encode()) <= 5000 and set(sample) <= {
        text or "" for _, text in rows
    }
