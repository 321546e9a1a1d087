"""Tests that approximate statistics stay within their error bounds, even for tightly clustered or tied values."""

import random
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from dealsieve.features import NUMERIC_FEATURES
from dealsieve.plans import monitoring, pitches, preparation
from dealsieve.plans.monitoring_sql import KS_DRIFT
from dealsieve.plans.pitches_sql import EFFICIENCY_PERCENTILE
from tests import brute_force
from tests.awkward_tables import MONDAY, STAGE_RANGES
from tests.helpers import read_rows, collect_rows, run_sql, write_table


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset that exceeds sketch capacity, with a third of the values tied and the rest within 1e-6 of each other."""
    data_dir = tmp_path_factory.mktemp("crowded")
    rng = random.Random(7)
    for part in range(3):
        rows = []
        for row_id in range(part, 15_000, 3):
            label = rng.randrange(2)
            value = 0.5 + 1e-7 * rng.choice(
                [1, rng.gauss(label, 1), rng.gauss(row_id / 9000, 1)]
            )
            keys = {
                "startup_id": row_id,
                "pitch_id": row_id,
                "log_id": row_id,
                "ts": MONDAY + timedelta(days=row_id // 1000),
            }
            values = dict.fromkeys(
                ("probability", "initial_funding", "initial_funding_amount"), value
            )
            rows.append(
                {
                    **keys,
                    **values,
                    "team_size": 1,
                    "prediction": 1,
                    "high_traction": label,
                }
            )
        for name in ("startups", "pitches", "prediction_log"):
            write_table(data_dir, name, rows, part)
    return write_table(data_dir, "stage_ranges", STAGE_RANGES)


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_medians_are_within_rank_error(spark, folder):
    startups = [
        row for row in read_rows(folder, "startups") if row["high_traction"] in (0, 1)
    ]
    estimates = preparation.approx_feature_medians(spark, folder).collect()
    assert [row.feature for row in estimates] == list(NUMERIC_FEATURES)
    for feature, n_values, estimate in estimates:
        values = np.array(
            [row[feature] for row in startups if brute_force.is_finite(row[feature])]
        )
        assert n_values == len(values)
        if n_values:
            assert max(np.mean(values < estimate), np.mean(values > estimate)) <= 0.501
        else:
            assert estimate is None


def test_approx_weekly_auc_is_within_tolerance(spark, folder):
    rows_by_week = {}
    for row in read_rows(folder, "prediction_log"):
        if (
            row["ts"]
            and row["high_traction"] in (0, 1)
            and row["probability"] is not None
        ):
            if 0 <= row["probability"] <= 1:
                rows_by_week.setdefault(
                    row["ts"].date() - timedelta(days=row["ts"].weekday()), []
                ).append(row)
    estimates = monitoring.approx_roc_auc(spark, folder).collect()
    assert sorted(row.week_start for row in estimates) == sorted(rows_by_week)
    for week_start, n_positive, n_negative, estimate in estimates:
        labels = [row["high_traction"] for row in rows_by_week[week_start]]
        assert (n_positive, n_negative) == (labels.count(1), labels.count(0))
        assert estimate == pytest.approx(
            brute_force.auc(rows_by_week[week_start], label="high_traction"), abs=0.003
        )


def test_approx_ks_statistic_is_within_tolerance(spark, folder):
    estimates = {
        row.feature: row for row in monitoring.approx_ks_drift(spark, folder).collect()
    }
    for exact in run_sql(folder, KS_DRIFT):
        assert (
            estimates[exact["feature"]].n_values
            == exact["n_reference"] + exact["n_current"]
        )
        assert estimates[exact["feature"]].ks_estimate == pytest.approx(
            exact["ks_statistic"], abs=0.003
        )


def test_approx_percentiles_are_within_tolerance_and_monotonic(spark, folder):
    exact = {
        row["pitch_id"]: row["efficiency_percentile"]
        for row in run_sql(folder, EFFICIENCY_PERCENTILE)
    }
    rows = collect_rows(pitches.approx_efficiency_percentile(spark, folder))
    assert {
        row["pitch_id"]: row["percentile_estimate"] for row in rows
    } == pytest.approx(exact, abs=0.002)

    cdf_points = sorted(
        {(row["capital_efficiency"], row["percentile_estimate"]) for row in rows}
        - {(None, None)}
    )
    assert all(
        lower[0] < higher[0] and 0 <= lower[1] <= higher[1] <= 1
        for lower, higher in pairwise(cdf_points)
    )
