"""Tests of data profiles and metrics against hand-calculated results for small tables."""

import math
from datetime import timedelta

import pytest

from dealsieve.plans import (
    evaluation,
    monitoring,
    pitches,
    preparation,
    profiling,
    tracking,
)
from tests.awkward_tables import MONDAY
from tests.helpers import write_table

STARTUP_COLUMNS = (
    "funding_stage",
    "sector",
    "initial_funding_amount",
    "tier1_location",
    "high_traction",
)
STARTUPS = [
    ("Series A", "Health", 2e6, 1, 1),
    ("Series A", "Health", 4e6, 1, 1),
    ("Series A", "", 10e6, 0, 0),
    ("Series A", None, math.inf, 0, 1),
    ("Seed", "", 1e6, 2, 0),
    ("Seed", "Health", math.nan, 0, -1),
]
PITCH_COLUMNS = ("funding_stage", "sector", "initial_funding_amount", "team_size")
PITCHES = [
    ("Seed", "b", 170.0, 2),
    ("Seed", "a", 300.0, 0),
    ("Series A", "B", 10.0, 2),
    ("seed", "b", None, 1),
]
RANGE_COLUMNS = ("funding_stage", "min_funding", "max_funding")
RANGES = [("Pre-seed", 0.0, 100.0), ("Seed", 100.0, 200.0), ("Series A", 500.0, 500.0)]
SCORE_COLUMNS = ("model_name", "split", "probability", "true_label")
SCORES = [
    *(
        ("tree", "val", *score)
        for score in [
            (0.5, 1),
            (0.9, 0),
            (0.5, 0),
            (0.4, 1),
            (0.1, 0),
            (-1.0, 1),
            (0.7, -1),
        ]
    ),
    ("tree", "test", 0.2, 0),
]


def make_rows_with_ids(id_column, columns, rows):
    return [
        {id_column: row_id, **dict(zip(columns, row, strict=True))}
        for row_id, row in enumerate(rows)
    ]


def assert_rows_approx_equal(df, expected):
    assert sorted(map(tuple, df.collect())) == [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("worked")
    write_table(
        path, "startups", make_rows_with_ids("startup_id", STARTUP_COLUMNS, STARTUPS)
    )
    write_table(path, "pitches", make_rows_with_ids("pitch_id", PITCH_COLUMNS, PITCHES))
    write_table(
        path, "stage_ranges", make_rows_with_ids("stage_index", RANGE_COLUMNS, RANGES)
    )
    return write_table(
        path,
        "model_scores",
        make_rows_with_ids("startup_id", SCORE_COLUMNS, SCORES) * 2,
    )


def test_heuristic_baseline_does_not_select_funding_at_threshold_or_infinity(
    spark, folder
):
    assert_rows_approx_equal(
        profiling.heuristic_baseline(spark, folder), [(5, 2, 1, 0.5, 0.6, -16.666667)]
    )


def test_empty_strings_infinity_and_unknown_labels_are_not_counted_as_missing(
    spark, folder
):
    report_df = profiling.column_missing_report(spark, folder).filter(
        "n_present > 0 and column_name != 'tier1_location'"
    )
    expected = [
        ("funding_stage", 0),
        ("high_traction", 0),
        ("initial_funding_amount", 1),
        ("sector", 1),
    ]
    assert_rows_approx_equal(report_df.select("column_name", "n_missing"), expected)


def test_stage_report_includes_stages_without_companies(spark, folder):
    expected = [
        ("Pre-seed", 0, 0, 0, None, None, 0.6),
        ("Seed", 1, 2, 1, 0.0, 1e6, 0.6),
        ("Series A", 2, 4, 4, 0.75, 4e6, 0.6),
    ]
    assert_rows_approx_equal(profiling.stage_report(spark, folder), expected)


def test_empty_string_is_a_segment_and_null_counts_only_in_overall_rate(spark, folder):
    expected = [
        ("overall", "all", 5, 3, 0.6),
        ("sector", "", 2, 0, 0.0),
        ("sector", "Health", 2, 2, 1.0),
    ]
    assert_rows_approx_equal(profiling.success_rate_by_segment(spark, folder), expected)


def test_tier1_lift_excludes_non_binary_tier_flags(spark, folder):
    expected = [
        ("high_traction", 2, 2, 1.0, 0.5, 0.5, 100.0),
        ("initial_funding_amount", 2, 1, 3e6, 10e6, -7e6, -70.0),
    ]
    assert_rows_approx_equal(profiling.tier1_lift(spark, folder), expected)


def test_median_is_interpolated_for_even_count(spark, folder):
    medians_df = preparation.fit_medians(spark, folder).filter(
        "feature in ('initial_funding_amount', 'team_size')"
    )
    assert_rows_approx_equal(
        medians_df, [("initial_funding_amount", 4, 1, 3e6), ("team_size", 0, 5, None)]
    )


def test_funding_range_position_at_threshold_is_not_top_funded(spark, folder):
    expected = [
        (0, 170.0, False, 0.7, False),
        (1, 200.0, True, 1.0, True),
        (2, 500.0, True, None, None),
    ]
    assert_rows_approx_equal(
        pitches.funding_range_position(spark, folder),
        [*expected, (3, None, None, None, None)],
    )


def test_value_counts_breaks_ties_by_code_point(spark, folder):
    sector_counts_df = (
        pitches.value_counts(spark, folder)
        .filter("column_name = 'sector'")
        .drop("column_name")
    )
    assert_rows_approx_equal(
        sector_counts_df, [("B", 1, 0.25, 2), ("a", 1, 0.25, 3), ("b", 2, 0.5, 1)]
    )


def test_capital_efficiency_excludes_zero_team_size(spark, folder):
    summary_df = pitches.numeric_summary(spark, folder).filter(
        "feature = 'capital_efficiency'"
    )
    assert_rows_approx_equal(
        summary_df, [("capital_efficiency", 2, 45.0, 45.0, 56.568542, 5.0, 85.0)]
    )


def test_confusion_matrix_uses_inclusive_threshold_and_deduplicates_scores(
    spark, folder
):
    assert_rows_approx_equal(
        evaluation.confusion_matrix(spark, folder),
        [("tree", 1, 2, 1, 1, 0.4, 0.3333333, 0.5, 0.4)],
    )


def test_auc_is_null_for_single_class_split(spark, folder):
    expected = [
        ("tree", "test", 1, 1.0, 0.0, 0.0, 0.0, None, 0.0),
        ("tree", "val", 5, 0.4, 0.3333333, 0.5, 0.4, 0.4166667, 0.4),
    ]
    assert_rows_approx_equal(evaluation.evaluate_splits(spark, folder), expected)


def test_temporal_halves_orders_by_event_time_with_nulls_last(spark, tmp_path):
    timestamps = [None, MONDAY, MONDAY, MONDAY - timedelta(days=1), MONDAY]
    log_rows = make_rows_with_ids(
        "log_id",
        ("ts", "prediction", "probability"),
        [(ts, 1, 0.5) for ts in timestamps],
    )
    halves_df = monitoring.temporal_halves(
        spark, write_table(tmp_path, "prediction_log", log_rows)
    ).drop("ts")
    expected = [
        (0, 5, "current"),
        (1, 2, "reference"),
        (2, 3, "current"),
        (3, 1, "reference"),
        (4, 4, "current"),
    ]
    assert_rows_approx_equal(halves_df, expected)


def test_segment_precision_flags_only_below_minimum_and_excludes_small_segments(
    spark, tmp_path
):
    counts_by_sector = {"on": (10, 3), "below": (5, 1), "small": (4, 0)}
    rows = [
        (sector, 1, 0.9, int(i < n_positives))
        for sector, (n_rows, n_positives) in counts_by_sector.items()
        for i in range(n_rows)
    ]
    log_rows = make_rows_with_ids(
        "log_id", ("sector", "prediction", "probability", "high_traction"), rows
    )
    precision_df = monitoring.live_segment_precision(
        spark, write_table(tmp_path, "prediction_log", log_rows)
    )
    assert_rows_approx_equal(
        precision_df,
        [
            ("sector", "below", 5, 5, 1, 0.2, True),
            ("sector", "on", 10, 10, 3, 0.3, False),
        ],
    )


def test_run_comparison_uses_last_metric_value_even_if_nan(spark, tmp_path):
    metrics_by_run = {
        "a": [("val_auc", 0.6), ("train_auc", 0.9), ("val_auc", 0.7)],
        "b": [("val_auc", 0.6), ("val_auc", math.nan), ("auc_roc", 0.8)],
        "c": [("auc_roc", 0.8)],
    }
    runs = [
        {"run_id": run_id, "metrics": metrics}
        for run_id, metrics in metrics_by_run.items()
    ]
    comparison_df = tracking.run_comparison(
        spark, write_table(tmp_path, "experiment_runs", runs)
    )
    expected = [("a", 0.7, 0.2), ("b", None, None), ("c", 0.8, None)]
    assert_rows_approx_equal(
        comparison_df.select("run_id", "auc", "overfit_gap"), expected
    )
