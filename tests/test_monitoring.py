"""Tests for statistical significance, exact threshold comparisons and monitoring report output."""

import math
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from dealsieve.functions.numeric import compare_rate_gap
from dealsieve.functions.significance import chi_square_p_value, kolmogorov_p_value
from dealsieve.plans import monitoring
from dealsieve.plans.ingestion_sql import OUTCOME_LABELS
from dealsieve.plans.inputs_sql import LOG_HALVES
from dealsieve.plans.monitoring_sql import (
    DATASET_DRIFT_VERDICT,
    LIVE_SEGMENT_PRECISION,
    MONITOR_PREDICTIONS,
)
from dealsieve.plans.scoring_sql import SCORE_AND_LOG_APPLICANTS
from dealsieve.session import create_local_dataframe
from tests.helpers import (
    assert_same_rows,
    read_csv,
    read_json,
    collect_rows,
    run_sql,
    write_table,
)


def chi_square_tail(statistic, dof):
    """Compute the chi-square tail probability by numerically integrating the density over sqrt(statistic)."""
    sqrt_x = np.linspace(math.sqrt(statistic), math.sqrt(statistic + dof) + 12, 400_001)
    log_scale = (1 - dof / 2) * math.log(2) - math.lgamma(dof / 2)
    tail = np.trapezoid(
        np.exp(log_scale + (dof - 1) * np.log(sqrt_x) - sqrt_x**2 / 2), sqrt_x
    )
    return 0.0 if tail < 1e-9 else float(tail)


def make_log_rows(rows):
    return [
        {"log_id": i, "prediction": 1, "probability": 0.5, **row}
        for i, row in enumerate(rows)
    ]


def test_chi_square_p_values_match_numerical_integration(spark):
    multiples = (0.01, 1.0, 1.1, 7.9, 8.1, 36.0)
    cases = [
        (multiple * dof, dof)
        for dof in (1, 2, 3, 8, 15, 4001)
        for multiple in multiples
    ]
    df = create_local_dataframe(spark, cases, "statistic double, degrees bigint")
    actual = df.select(chi_square_p_value(col("statistic"), col("degrees"))).collect()
    assert [p for (p,) in actual] == pytest.approx(
        [chi_square_tail(*case) for case in cases], rel=1e-7
    )


def test_p_value_edge_cases(spark):
    df = create_local_dataframe(
        spark,
        [(0.0, 0), (0.0, 3), (None, 0), (None, 3)],
        "statistic double, degrees bigint",
    )
    actual = df.select(chi_square_p_value(col("statistic"), col("degrees"))).collect()
    assert [p for (p,) in actual] == [1.0, 1.0, None, None]

    df = create_local_dataframe(
        spark, [(0.019,), (0.13581,), (0.9,), (None,)], "statistic double"
    )
    actual = df.select(
        kolmogorov_p_value(col("statistic"), lit(200), lit(200))
    ).collect()
    assert [p for (p,) in actual] == [1.0, pytest.approx(0.05, abs=1e-5), 0.0, None]


@pytest.mark.parametrize("tables", ["small_dir", "sample_dir", "awkward_dir"])
def test_chi_square_drift_uses_full_contingency_table(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    log_rows = run_sql(data_dir, f"SELECT * FROM {LOG_HALVES}")
    for result in monitoring.chi2_drift(spark, data_dir).collect():
        counts = Counter((row["in_reference"], row[result.feature]) for row in log_rows)
        levels = {level for _, level in counts} - {None}
        observed = np.array(
            [
                [counts[in_reference, level] for level in levels]
                for in_reference in (True, False)
            ]
        )
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        statistic = ((observed - expected) ** 2 / expected).sum()
        expected_stats = (
            *observed.sum(axis=1),
            len(levels),
            statistic,
            chi_square_tail(statistic, len(levels) - 1),
        )
        assert result[1:] == pytest.approx(expected_stats, rel=1e-7)


def test_identical_reference_and_current_distributions_show_no_drift(spark, tmp_path):
    rows = [
        {
            "sector": f"s{i % 3}",
            "location": "NYC",
            "initial_funding": i / 7,
            "team_size": 3,
        }
        for i in range(11)
    ]
    write_table(
        tmp_path,
        "prediction_log",
        make_log_rows(rows + [row | {"funding_stage": "Seed"} for row in rows]),
    )
    results = {
        row.feature: row
        for row in monitoring.drift_report_page(spark, tmp_path).collect()
    }

    assert results.pop("funding_stage")[2:8] == (0, 11, "Chi-square", None, None, None)
    assert {
        (row.statistic, row.p_value, row.drift_score, row.dataset_drift)
        for row in results.values()
    } == {(0.0, 1.0, 0.0, False)}


@pytest.mark.parametrize(
    ("first", "second", "limit", "sign"),
    [
        ((35, 100), (30, 100), 0.05, 0),
        ((3, 10), (40, 100), 0.10, 0),
        ((4 * 10**14 + 1, 10**15), (3 * 10**14, 10**15), 0.10, 1),
        ((1, 3), (1, 4), 0.10, -1),
        ((0, 0), (1, 4), 0.10, None),
    ],
)
def test_rate_gap_comparison_is_exact(spark, first, second, limit, sign):
    df = create_local_dataframe(
        spark, [(*first, *second)], "a bigint, b bigint, c bigint, d bigint"
    )
    assert df.select(compare_rate_gap(("a", "b"), ("c", "d"), limit)).first()[0] == sign


def test_monitoring_overwrites_previous_report(
    spark, awkward_dir, sample_dir, tmp_path
):
    monitoring.monitor_predictions(spark, awkward_dir, tmp_path)
    report = collect_rows(monitoring.monitor_predictions(spark, sample_dir, tmp_path))
    assert_same_rows(read_json(tmp_path, "reports/monitoring"), report)
    actual = {
        (row["segment"], int(row["n_hits"]))
        for row in read_csv(tmp_path, "reports/live_precision")
    }
    assert actual == {
        (row["segment"], row["n_hits"])
        for row in run_sql(sample_dir, LIVE_SEGMENT_PRECISION)
    }


def test_monitoring_logs_missing_labels_and_positive_rate_drift(
    spark, tmp_path, caplog
):
    write_table(
        tmp_path,
        "prediction_log",
        make_log_rows([{"prediction": 0}, {"prediction": 1, "high_traction": -1}]),
    )
    monitoring.monitor_predictions(spark, tmp_path)
    assert "No label is known yet" in caplog.text
    assert "moved by 100.0 points" in caplog.text


def test_monitoring_raises_when_prediction_log_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="prediction_log is missing"):
        monitoring.monitor_predictions(spark, tmp_path)


class TagCounter(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.tags = Counter()
        self.feed(page)

    def handle_starttag(self, tag, attributes):
        self.tags[tag] += 1


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_drift_page_covers_all_columns_and_rows(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    results = collect_rows(monitoring.drift_report_page(spark, data_dir, tmp_path))
    expected = run_sql(data_dir, DATASET_DRIFT_VERDICT)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in results], expected
    )
    for row in results:
        for count_col in ("n_reference", "n_current"):
            assert (
                sum(bucket[count_col] for bucket in row["distribution"])
                == row[count_col]
            )

    tags = TagCounter((tmp_path / "drift_report.html").read_text(encoding="utf-8")).tags
    assert (tags["section"], tags["b"]) == (6, 0)
    assert tags["tr"] == 4 + 7 + sum(1 + len(row["distribution"]) for row in results)


def test_drift_page_groups_rare_values_into_one_bucket(spark, tmp_path):
    write_table(
        tmp_path,
        "prediction_log",
        make_log_rows({"sector": f"s{i % 50}"} for i in range(100)),
    )
    buckets = (
        monitoring.drift_report_page(spark, tmp_path)
        .filter("feature = 'sector'")
        .first()
        .distribution
    )
    assert (len(buckets), *buckets[-1]) == (21, "(all other values)", 30, 30)


@pytest.mark.parametrize(("n_positive", "status"), [(4, "No alert"), (5, "Alert")])
def test_drift_page_shows_rate_alert_even_when_distributions_are_stable(
    spark, tmp_path, n_positive, status
):
    predictions = [int(i < n) for n in (3, n_positive) for i in range(10)]
    write_table(
        tmp_path,
        "prediction_log",
        make_log_rows({"prediction": prediction} for prediction in predictions),
    )
    monitoring.drift_report_page(spark, tmp_path, tmp_path / "out")
    page = (tmp_path / "out" / "drift_report.html").read_text(encoding="utf-8")
    assert (
        f"</span> {status}</strong>: the positive rate went from 30.00% to {n_positive}0.00%"
        in page
    )
    assert "Stable</strong>: 0 of 6 columns" in page


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "empty_dir"])
def test_monitoring_cycle_matches_individual_steps_and_is_idempotent(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    output_dir = tmp_path / "out"
    labels = {
        row["company_id"]: row["high_traction"]
        for row in run_sql(data_dir, OUTCOME_LABELS)
    }
    log_rows = [
        row
        | {
            "log_id": row["application_id"],
            "high_traction": labels.get(row["company_id"], -1),
        }
        for row in run_sql(data_dir, SCORE_AND_LOG_APPLICANTS)
    ]
    report_sql = f"""
        SELECT 'drift' AS section, measure AS item, reference_rows + current_rows AS n_rows, reference_mean,
               current_mean, drift, NULL::DOUBLE AS live_precision, alert FROM ({MONITOR_PREDICTIONS})
        UNION ALL SELECT dimension, segment, n_rows, NULL, NULL, NULL, live_precision, below_floor
        FROM ({LIVE_SEGMENT_PRECISION})"""
    expected = run_sql(write_table(tmp_path, "prediction_log", log_rows), report_sql)
    files_per_run = []
    for _ in range(2):
        assert_same_rows(
            collect_rows(monitoring.run_monitoring_cycle(spark, data_dir, output_dir)),
            expected,
        )
        files_per_run.append(
            set(output_dir.glob("applications/prediction_log.parquet/*/*.parquet"))
        )
    assert files_per_run[0] == files_per_run[1]

    page = (output_dir / "monitoring_report.html").read_text(encoding="utf-8")
    assert "EdTech (sector) and Singapore (location)" in page and (
        "No label is known yet" in page
    ) == (not log_rows)
    segments = [row for row in expected if row["section"] != "drift"]
    assert page.count("Below floor") == sum(row["alert"] for row in segments)
    assert all(f"{row['live_precision']:.4f}" in page for row in segments)
