"""End-to-end tests for experiment tracking, model packaging, releases and retraining."""

from dataclasses import replace

import pandas as pd
import pytest

from dealsieve.models.package import Package
from dealsieve.models.serving import SmokeTestError, load_deployed, smoke_test
from dealsieve.models.store import ModelStore
from dealsieve.plans import audits, releases, scoring, tracking
from dealsieve.plans.ingestion_sql import OUTCOME_LABELS
from dealsieve.plans.inputs import load_startup_splits
from tests import awkward_tables, brute_force
from tests.helpers import (
    assert_same_rows,
    read_json,
    read_rows,
    collect_rows,
    run_sql,
    write_table,
)


def read_run_metrics(data_dir):
    """Return the metrics of every logged run, keyed by run ID."""
    runs = read_rows(data_dir, "experiment_runs")
    return {
        run["run_id"]: {entry["key"]: entry["value"] for entry in run["metrics"]}
        for run in runs
    }


def test_tracked_runs_are_logged_and_match_saved_models(
    spark, small_dir, sample_dir, tmp_path
):
    previous_runs = releases.run_tracked_experiment(
        spark, small_dir, tmp_path, experiment="trial"
    ).collect()
    runs = releases.run_tracked_experiment(spark, sample_dir, tmp_path).collect()
    logged_metrics = read_run_metrics(tmp_path)
    val_df = (
        load_startup_splits(spark, sample_dir)
        .where("split = 'val'")
        .withColumnRenamed("high_traction", "true_label")
    )

    assert (
        set(logged_metrics) == {run.run_id for run in previous_runs + runs}
        and len(logged_metrics) == 6
    )
    for run in runs:
        package = Package.load(spark, tmp_path / "models" / run.run_id)
        expected = brute_force.metrics(collect_rows(package.score(val_df)))
        for key, name in [
            ("auc", "auc"),
            ("f1", "f1_score"),
            ("precision_at_100", "precision_at_100"),
        ]:
            assert (
                run[f"val_{key}"]
                == logged_metrics[run.run_id][f"val_{key}"]
                == pytest.approx(expected[name])
            )
        assert len(logged_metrics[run.run_id]) == 16
        assert run.val_auc >= (0.52 if run.model_name == "Decision Tree" else 0.60)

    best_run = max(runs, key=lambda run: run.val_precision_at_100)
    assert [run for run in runs if run.is_best] == [best_run]
    assert (
        read_json(tmp_path, "experiment_results")["best_model"]["run_id"]
        == best_run.run_id
    )
    versions = {
        row["run_id"]: row["version_number"]
        for row in read_rows(tmp_path, "model_registry")
    }
    assert [versions[run.run_id] for run in previous_runs + runs] == [1, 1, 1, 2, 2, 2]
    assert tracking.best_run_per_experiment(spark, tmp_path).count() == 2


def test_published_package_replaces_previous_and_reproduces_scores(
    spark, small_dir, sample_dir, tmp_path
):
    releases.train_and_package_model(spark, small_dir, tmp_path)
    scores = collect_rows(releases.train_and_package_model(spark, sample_dir, tmp_path))
    run_id = (tmp_path / "run_id.txt").read_text()
    trees = read_rows(tmp_path / "deployed", "forest_trees")

    assert (
        {row["model_version"] for row in scores}
        == {tree["run_id"] for tree in trees}
        == {run_id}
    )
    assert len(trees) == 100 and len(read_run_metrics(tmp_path)) == 2
    auc = brute_force.auc([row for row in scores if row["split"] == "val"])
    assert read_run_metrics(tmp_path)[run_id]["auc_roc"] == pytest.approx(
        auc, abs=1e-12
    )
    assert auc >= 0.60

    holdout_metrics = brute_force.metrics(
        [row for row in scores if row["split"] != "train"]
    )
    audit_df = audits.audit_deployed_model(
        spark, sample_dir, model_dir=tmp_path / "deployed"
    )
    assert audit_df.where(
        "dimension = 'Overall'"
    ).first().mean_precision == pytest.approx(holdout_metrics["precision_at_100"])


def test_release_and_subsequent_scoring_use_new_model(spark, sample_dir, tmp_path):
    responses = collect_rows(releases.release_and_score(spark, sample_dir, tmp_path))
    trees = read_rows(tmp_path / "deployed", "forest_trees")
    requests = brute_force.valid_requests(read_rows(sample_dir, "score_requests"))
    expected = [
        {"request_id": row["request_id"], **brute_force.build_response(trees, row)}
        for row in requests
    ]
    assert_same_rows(responses, expected)

    scores_pdf = pd.DataFrame(
        [
            (resp["probability"], req["pmf_score"])
            for resp, req in zip(expected, requests, strict=True)
        ]
    )
    assert scores_pdf.corr("spearman")[0][1] > 0.3
    rescored_df = scoring.score_request_batch(spark, sample_dir, model_dir=tmp_path)
    assert_same_rows(
        collect_rows(rescored_df.where("status = 'scored'").drop("status")), expected
    )


def test_package_is_not_published_when_smoke_test_fails(
    spark, awkward_dir, tmp_path, monkeypatch
):
    releases.release_and_score(spark, awkward_dir, tmp_path)
    deployed_run_id = (tmp_path / "run_id.txt").read_text()
    original_load = ModelStore.load
    monkeypatch.setattr(
        ModelStore,
        "load",
        lambda store, run_id: replace(original_load(store, run_id), run_id="bad"),
    )

    with pytest.raises(SmokeTestError, match="too short"):
        releases.release_and_score(spark, awkward_dir, tmp_path)
    assert (
        (tmp_path / "run_id.txt").read_text()
        == read_json(tmp_path, "deployed/manifest")["run_id"]
        == deployed_run_id
    )


def test_smoke_test_rejects_out_of_range_probabilities(spark, tmp_path):
    write_table(
        tmp_path,
        "forest_trees",
        [{"tree_id": 0, "run_id": "made-up", "nodes": [awkward_tables.leaf(1.5)]}],
    )
    with pytest.raises(SmokeTestError, match="answered the sample request"):
        smoke_test(spark, load_deployed(spark, tmp_path))


def test_retraining_labels_first_applications_and_scores_every_company(
    spark, large_dir, tmp_path
):
    companies = collect_rows(releases.retrain_on_outcomes(spark, large_dir, tmp_path))
    first_applications_sql = f"""
        SELECT company_id, first(application_id ORDER BY submitted_at, application_id) AS application_id,
               coalesce(any_value(high_traction), -1) AS high_traction
        FROM applicants LEFT JOIN ({OUTCOME_LABELS}) USING (company_id)
        WHERE company_id IS NOT NULL GROUP BY company_id"""
    expected = run_sql(large_dir, first_applications_sql)

    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in companies], expected
    )
    assert all(
        (row["split"] == "unlabelled") == (row["high_traction"] == -1)
        for row in companies
    )
    assert len(read_rows(tmp_path, "outcome_training_set")) == len(companies)
    auc = brute_force.auc(
        [row for row in companies if row["split"] == "val"], label="high_traction"
    )
    ((run_id, metrics),) = read_run_metrics(tmp_path).items()
    assert 0.60 <= auc <= 0.85 and metrics["auc_roc"] == pytest.approx(auc)
    assert (tmp_path / "models" / run_id).is_dir() and not (
        tmp_path / "run_id.txt"
    ).exists()
