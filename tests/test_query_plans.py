"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest

from dealsieve.operators.daily_drift import Reference, build_cdf_ranges, value_profile
from dealsieve.plans import audits, evaluation, monitoring, pitches, preparation
from dealsieve.session import create_local_dataframe
from dealsieve.sources.output import Output


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(job):
        result_df = job(spark, small_dir)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        preparation.stratified_split,
        preparation.stratified_folds,
        preparation.class_weights,
        preparation.impute_medians,
        preparation.encode_with_fitted_layout,
        pitches.lift_score,
        pitches.approx_efficiency_percentile,
    ],
)
def test_row_wise_jobs_avoid_shuffles_sorts_and_python_udfs(plan_of, job):
    assert not re.search(
        r"\bExchange|\bSort\b|\bWindow|Python|NestedLoop|Cartesian", plan_of(job)
    )


def test_top_k_limits_rows_before_shuffle_and_pushes_down_filters(plan_of):
    plan = plan_of(evaluation.precision_at_k)
    assert "row_number(), 100, Partial" in plan
    assert all(
        "EqualTo(split,val)" in filters
        for filters in re.findall("PushedFilters: .*", plan)
    )


def test_running_totals_avoid_window_and_second_shuffle(plan_of):
    assert not re.search(r"\bExchange|\bSort\b|\bWindow", plan_of(evaluation.roc_curve))


@pytest.mark.parametrize(
    "job", [audits.segment_precision_at_k, audits.tier_gap, monitoring.psi_drift]
)
def test_reused_dataframes_are_not_rescanned_or_rejoined(plan_of, job):
    assert not re.search("Scan parquet|SortMergeJoin", plan_of(job))


def test_requests_are_deduplicated_after_parsing(plan_of):
    (shuffle_input,) = re.findall(
        r"\) Exchange\nInput .*", plan_of(preparation.encode_with_fixed_vocabulary)
    )
    assert "body" not in shuffle_input


def test_drift_page_scans_log_once_each_for_numerics_categoricals_and_means(
    spark, small_dir, monkeypatch
):
    scan_count = spark.sparkContext.accumulator(0)
    log_df = monitoring.log_halves(spark, small_dir).coalesce(1)
    instrumented_df = log_df.mapInArrow(
        lambda batches: scan_count.add(1) or batches, log_df.schema
    )
    monkeypatch.setattr(monitoring, "log_halves", lambda *_: instrumented_df)
    monitoring.drift_report_page(spark, small_dir)
    assert scan_count.value == 3


def test_daily_drift_lookup_does_not_shuffle_reference(plan_of, tmp_path):
    def look_up_reference_counts(spark, data_dir):
        profile = value_profile(monitoring.load_logged_predictions(spark, data_dir))
        reference = Reference.of(
            Output(spark, tmp_path).table("ranges", build_cdf_ranges(profile))
        )
        return reference.with_counts(
            create_local_dataframe(
                spark, [("probability", 0.5)], "measure string, value double"
            )
        )

    assert not re.search(r"\bExchange|\bSort\b", plan_of(look_up_reference_counts))


def test_downstream_filters_do_not_reparse_request_bodies(plan_of):
    assert plan_of(preparation.encode_with_fixed_vocabulary).count("from_json(") == 2


def test_reference_current_split_avoids_window_and_prunes_columns(plan_of):
    plan = plan_of(monitoring.segment_rate_drift)
    (schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", schema)) == {
        "log_id",
        "ts",
        "sector",
        "location",
        "prediction",
        "probability",
    }
    assert "Window" not in plan
