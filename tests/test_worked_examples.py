"""Tests against hand-calculated results for small tables, mostly covering boundary values."""

import math
from datetime import timedelta

import pytest

from dealsieve.plans import audits, evaluation, ingestion, monitoring, pitches, scoring
from tests.awkward_tables import MONDAY
from tests.helpers import write_table

HIGH_TRACTION_OUTCOME = {
    "team_size_at_pitch": 4,
    "team_size_now": 5,
    "revenue": 500_000.0,
    "mrr": 25_000.0,
}


def halves(data_dir, column, reference, current):
    rows = [
        {"log_id": i, "prediction": 1, "probability": 0.5, column: v}
        for i, v in enumerate([*reference, *current])
    ]
    return write_table(data_dir, "prediction_log", rows)


def scores(data_dir, **scores_by_model):
    rows = [
        {
            "model_name": name,
            "split": "val",
            "startup_id": i,
            "probability": probability,
            "true_label": label,
        }
        for name, model_scores in scores_by_model.items()
        for i, (probability, label) in enumerate(model_scores)
    ]
    return write_table(data_dir, "model_scores", rows)


def make_tied_scores(n_positives, n_rows):
    return [(0.5, int(i < n_positives)) for i in range(n_rows)]


def write_outcome_reports(data_dir, *rows):
    defaults = {"reported_at": MONDAY, **HIGH_TRACTION_OUTCOME}
    return write_table(
        data_dir,
        "outcomes",
        ({"report_id": i, **defaults, **row} for i, row in enumerate(rows)),
    )


def collect_sorted_tuples(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_psi_assigns_value_on_bin_edge_to_lower_bin(spark, tmp_path):
    # Bin edges 1 and 2 give counts of 2, 2, 0 (reference) and 1, 2, 1 (current); smoothing adds 0.5 to each.
    psi_df = monitoring.psi_drift(
        spark, halves(tmp_path, "team_size", [1, 1, 2, 2], [1, 2, 2, 3])
    )
    assert psi_df.filter("feature = 'team_size'").first()[1:] == pytest.approx(
        (4, 4, 3, 0.2926251)
    )


@pytest.mark.parametrize(
    ("current", "distance"), [("ba", 0.0), ("cd", 0.8325546), ("aa", 0.4645014)]
)
def test_jensen_shannon_distance(spark, tmp_path, current, distance):
    drift_df = monitoring.js_drift(spark, halves(tmp_path, "sector", "ab", current))
    assert collect_sorted_tuples(
        drift_df.filter("feature = 'sector'"), "js_distance"
    ) == [pytest.approx((distance,))]


def test_wasserstein_distance_and_ks_statistic(spark, tmp_path):
    # The empirical CDFs differ by 1/2 from 0 to 1 and from 3 to 4, although the means are equal.
    data_dir = halves(
        tmp_path, "initial_funding", [0.0, 4.0, math.nan], [1.0, 3.0, None]
    )
    funding_filter = "feature = 'initial_funding'"
    assert monitoring.wasserstein_drift(spark, data_dir).filter(funding_filter).first()[
        1:
    ] == (2, 2, 1.0, 0.5)
    assert (
        monitoring.ks_drift(spark, data_dir).filter(funding_filter).first().ks_statistic
        == 0.5
    )


def test_threshold_sweep_treats_score_equal_to_threshold_as_positive(spark, tmp_path):
    sweep_df = evaluation.threshold_sweep(
        spark, scores(tmp_path, tree=[(0.2, 0), (0.29, 1), (0.58, 1), (0.58, 0)])
    )
    by_threshold = {row.threshold_pct: row[2:] for row in sweep_df.collect()}
    assert by_threshold[20] == pytest.approx((4, 2, 1 / 2, 1, 2 / 3, False))
    assert by_threshold[21] == pytest.approx((3, 2, 2 / 3, 1, 0.8, True))
    assert by_threshold[29] == pytest.approx((3, 2, 2 / 3, 1, 0.8, False))
    assert by_threshold[30] == by_threshold[58] == (2, 1, 0.5, 0.5, 0.5, False)
    assert by_threshold[59] == (0, 0, 0, 0, 0, False)


def test_tied_scores_share_roc_point_and_get_half_credit_in_auc(spark, tmp_path):
    data_dir = scores(tmp_path, tree=[(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)])
    points = collect_sorted_tuples(
        evaluation.roc_curve(spark, data_dir), "point_number", "threshold", "tpr", "fpr"
    )
    assert points == [
        (0, None, 0, 0),
        (1, 0.9, 0.5, 0),
        (2, 0.5, 1, 0.5),
        (3, 0.1, 1, 1),
    ]
    assert evaluation.roc_auc(spark, data_dir).first().auc == 0.875


def test_model_selection_at_status_thresholds(spark, tmp_path):
    data_dir = scores(
        tmp_path,
        random_forest=make_tied_scores(7, 20),
        decision_tree=make_tied_scores(7, 20),
        logistic_regression=make_tied_scores(3, 10),
        new=make_tied_scores(2, 5),
    )
    ranking = collect_sorted_tuples(
        evaluation.model_selection(spark, data_dir),
        "model_rank",
        "model_name",
        "status",
        "meets_minimum",
    )
    assert ranking == [
        (1, "new", "target_met", True),
        (2, "decision_tree", "close", True),
        (3, "random_forest", "close", True),
        (4, "logistic_regression", "not_above_baseline", False),
    ]


def test_tier_gap_of_exactly_five_percentage_points_is_material(spark, tmp_path):
    write_table(
        tmp_path,
        "startups",
        ({"startup_id": i, "tier1_location": int(i < 20)} for i in range(30)),
    )
    gap = audits.tier_gap(
        spark, scores(tmp_path, tree=make_tied_scores(7, 20) + make_tied_scores(3, 10))
    ).first()
    assert gap[1:] == pytest.approx((20, 10, 0.35, 0.30, 0.05, False, True))


def test_outcome_labels_use_latest_report_even_if_label_is_unknown(spark, tmp_path):
    data_dir = write_outcome_reports(
        tmp_path,
        {"company_id": 1},
        {"company_id": 2, "reported_at": MONDAY + timedelta(days=1), "mrr": math.nan},
        {"company_id": 2},
        {"company_id": 3},
        {"company_id": 3, "revenue": 499_999.99, "team_size_at_pitch": 0},
    )
    expected = [(1, 0, 1, 0.25, 1), (2, 1, 2, 0.25, -1), (3, 4, 2, None, 0)]
    assert (
        collect_sorted_tuples(ingestion.outcome_labels(spark, data_dir), "*")
        == expected
    )


def test_shortlist_precision_uses_only_known_outcomes(spark, tmp_path):
    log_rows = [
        {
            "log_id": i,
            "company_id": i,
            "ts": MONDAY,
            "probability": 0.5,
            "high_traction": 1,
        }
        for i in range(102)
    ]
    log_rows += [
        {
            "log_id": 200,
            "company_id": 0,
            "ts": MONDAY + timedelta(days=7, microseconds=-1),
            "probability": 0.1,
        },
        {
            "log_id": 201,
            "company_id": 5,
            "ts": MONDAY + timedelta(days=7),
            "probability": 0.1,
        },
    ]
    write_table(tmp_path, "prediction_log", log_rows)
    write_outcome_reports(
        tmp_path,
        *({"company_id": company_id} for company_id in (0, 100, 101)),
        {"company_id": 1, "mrr": 0.0},
    )
    weekly_rows = collect_sorted_tuples(
        scoring.weekly_shortlist_precision(spark, tmp_path), "*"
    )
    assert [row[1:] for row in weekly_rows] == [(100, 2, 1, 0.5), (1, 0, 0, None)]


def test_confidence_band_lower_bound_is_inclusive(spark, tmp_path):
    data_dir = halves(tmp_path, "probability", [0.7, 0.6999, 0.5], [0.15, -1.0])
    share_by_band = dict(
        collect_sorted_tuples(
            monitoring.confidence_band_report(spark, data_dir), "confidence", "share"
        )
    )
    assert share_by_band == {
        "Very High": 0.25,
        "High": 0.5,
        "Medium": 0,
        "Low": 0.25,
        "Very Low": 0,
    }


def test_funding_checks_by_stage_and_location(spark, tmp_path):
    rows = [
        ("Seed", "NYC", 10.0),
        ("Seed", "nyc", 0.0),
        ("Seed", "NYC", math.nan),
        ("seed", None, 8.0),
    ]
    columns = ("funding_stage", "location", "initial_funding_amount")
    write_table(
        tmp_path, "pitches", (dict(zip(columns, row, strict=True)) for row in rows)
    )
    assert collect_sorted_tuples(
        pitches.pitch_funding_checks(spark, tmp_path), "*"
    ) == [
        ("Pre-seed", "median", 0, None, None, None),
        ("Seed", "median", 2, 5.0, None, None),
        ("Series A", "median", 0, None, None, None),
        ("other", "mean", 2, 4.0, None, None),
        ("tier1", "mean", 1, 10.0, 6.0, 150.0),
    ]
