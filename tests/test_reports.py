"""Tests for job side outputs: exports, audit details, experiment documents and the model registry."""

import json
from datetime import datetime, timedelta

import pytest

from dealsieve.operators.fairness import compute_dispersion
from dealsieve.operators.joins import BROADCAST_LIMIT_SETTING
from dealsieve.plans import audits, audits_sql, evaluation, pitches, tracking
from dealsieve.session import create_local_dataframe
from tests.awkward_tables import MONDAY
from tests.brute_force import is_finite
from tests.helpers import (
    assert_same_rows,
    read_csv,
    read_json,
    read_rows,
    collect_rows,
    run_sql,
    write_table,
)


def cast_like(text, expected_value):
    """Cast a CSV field to the type of its expected value."""
    if expected_value is None:
        return text or None
    return (
        text == "true"
        if isinstance(expected_value, bool)
        else type(expected_value)(text)
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (pitches.build_pitch_dataset, "pitch_dataset"),
        (evaluation.comparison_matrix, "model_comparison"),
        (evaluation.wide_predictions, "val_predictions"),
        (audits.audit_deployed_model, "fairness_summary"),
    ],
)
def test_csv_export_overwrites_previous_and_round_trips(
    spark, small_dir, awkward_dir, tmp_path, job, name
):
    job(spark, small_dir, tmp_path)
    result_df = job(spark, awkward_dir, tmp_path)
    expected = {str(row[result_df.columns[0]]): row for row in collect_rows(result_df)}
    csv_rows = read_csv(tmp_path, name)
    assert len(csv_rows) == len(expected)
    for csv_row in csv_rows:
        row = expected[csv_row[result_df.columns[0]]]
        assert {
            column: cast_like(text, row[column]) for column, text in csv_row.items()
        } == row


def test_failed_quality_rules_warn_without_failing_job(
    spark, awkward_dir, tmp_path, caplog
):
    assert pitches.build_pitch_dataset(spark, awkward_dir, tmp_path).count() == len(
        read_rows(awkward_dir, "pitches")
    )
    assert "Quality rule funding_range failed" in caplog.text
    for name, n_rows in {"quality": 10, "classes": 1, "numbers": 4, "gaps": 12}.items():
        assert len(read_json(tmp_path, f"reports/pitch_{name}")) == n_rows
    assert read_csv(tmp_path, "reports/pitch_categories")


def test_quality_rules_pass_at_exact_thresholds(spark, tmp_path):
    stages = ["Pre-seed"] * 25 + ["Seed"] * 55 + ["Series A"] * 20
    rows = [
        {
            "pitch_id": i,
            "funding_stage": stage,
            "sector": f"s{i % 4}",
            "location": "NYC" if stage == "Series A" else "Berlin",
            "initial_funding_amount": 5000.0 if stage == "Series A" else 100.0,
            "team_size": None if i < 6 else (2, 20)[i % 2],
            "months_since_founded": (3, 36)[i % 2],
            "high_traction": int(i < 17),
        }
        for i, stage in enumerate(stages)
    ]
    rules = pitches.dataset_quality_rules(
        spark, write_table(tmp_path, "pitches", rows)
    ).collect()
    assert [rule.passed for rule in rules] == [True] * 10


def test_audit_lists_every_segment_as_evaluated_or_skipped(
    spark, awkward_dir, tmp_path
):
    audits.audit_deployed_model(spark, awkward_dir, tmp_path)
    evaluated, skipped = (
        read_csv(tmp_path, name) for name in ("fairness_details", "skipped_segments")
    )
    expected = run_sql(awkward_dir, audits_sql.DEPLOYED_SEGMENT_PRECISION)
    assert_same_rows(
        evaluated,
        [{name: str(value) for name, value in row.items()} for row in expected],
    )

    labelled_rows = [
        row
        for row in read_rows(awkward_dir, "startups")
        if row["high_traction"] in (0, 1)
    ]
    segments = {
        (name.title(), row[name])
        for row in labelled_rows
        for name in ("sector", "location")
    }
    assert sorted(
        (row["category"], row["name"]) for row in evaluated + skipped
    ) == sorted(segment for segment in segments if segment[1] is not None)


@pytest.mark.parametrize("broadcast_limit", [10**6, 0])
def test_flags_only_low_precision_segments_meeting_min_size(
    spark, setting, tmp_path, broadcast_limit
):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    sector_counts = {
        "weak": (2, 10),
        "on the floor": (3, 10),
        "too small": (0, 9),
        None: (0, 10),
    }
    rows = [
        (sector, int(i < n_positives))
        for sector, (n_positives, n_rows) in sector_counts.items()
        for i in range(n_rows)
    ]
    common_fields = {
        "model_name": "random_forest",
        "split": "val",
        "probability": 0.5,
        "location": "",
    }
    for table in ("startups", "model_scores"):
        labelled_rows = (
            {"startup_id": i, "sector": sector, "true_label": label}
            for i, (sector, label) in enumerate(rows)
        )
        write_table(tmp_path, table, (row | common_fields for row in labelled_rows))
    segments = [
        ("weak", "NYC"),
        ("on the floor", ""),
        ("too small", "weak"),
        (None, None),
    ]
    applications = (
        {"application_id": i, "sector": pair[0], "location": pair[1]}
        for i, pair in enumerate(segments)
    )
    write_table(tmp_path, "applicants", applications)

    flags = sorted(
        audits.review_flags_from_audit(spark, tmp_path, tmp_path / "out").collect()
    )
    assert [row[1:] for row in flags] == [
        (True, False, True),
        (False, True, True),
        (False,) * 3,
        (False,) * 3,
    ]
    failing_segments = sorted(
        tuple(row.values()) for row in read_rows(tmp_path / "out", "failing_segments")
    )
    assert failing_segments == [
        ("location", "", 39, 5 / 39),
        ("sector", "weak", 10, 0.2),
    ]


@pytest.mark.parametrize(
    ("precisions", "max_cv_pct", "is_even"),
    [
        ([0.34, 0.46], 15, False),
        ([0.34, 0.46], 16, True),
        ([0.35, 0.45], 15, True),
        ([0.0, 0.0], 15, False),
    ],
)
def test_coefficient_of_variation_must_be_below_threshold(
    spark, precisions, max_cv_pct, is_even
):
    audit_df = create_local_dataframe(
        spark,
        [(p, True) for p in precisions],
        "precision_at_100 double, passes_floor boolean",
    )
    assert (
        compute_dispersion(audit_df, [], max_cv_pct).first().passes_variance is is_even
    )


def entries_to_dict(entries):
    return {entry["key"]: entry["value"] for entry in entries or [] if entry}


def expected_documents(runs):
    experiments = {}
    for run in sorted(runs, key=lambda run: (run["started_at"], run["run_id"])):
        name = entries_to_dict(run["tags"]).get("model_type")
        metrics = {
            key: value
            for key, value in entries_to_dict(run["metrics"]).items()
            if is_finite(value)
        }
        if (
            run["status"] == "FINISHED"
            and name is not None
            and "val_precision_at_100" in metrics
        ):
            metric_keys = {
                "precision_at_100": "precision_at_100",
                "auc_roc": "auc",
                "f1_score": "f1",
            }
            model = {
                "name": name,
                "run_id": run["run_id"],
                **{
                    field: metrics.get(f"val_{key}")
                    for field, key in metric_keys.items()
                },
            }
            experiments.setdefault(run["experiment_name"], {})[name] = (
                run,
                model,
                metrics,
            )
    for experiment, models in experiments.items():
        run, best_model, metrics = min(
            models.values(),
            key=lambda m: (
                -m[1]["precision_at_100"],
                m[0]["started_at"],
                m[0]["run_id"],
            ),
        )
        size_keys = {
            "train_samples": "n_train_samples",
            "val_samples": "n_val_samples",
            "n_features": "n_features",
        }
        yield {
            "experiment_name": experiment,
            "training_date": run["started_at"],
            "dataset_info": {name: metrics.get(key) for name, key in size_keys.items()},
            "best_model": best_model
            | {"beats_target": best_model["precision_at_100"] >= 0.4},
            "all_models": [
                m[1] | {"accuracy": m[2].get("val_accuracy")}
                for _, m in sorted(models.items())
            ],
        }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_experiment_documents_match_runs_and_summary_columns(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    rows = tracking.experiment_result_documents(spark, data_dir, tmp_path).collect()
    expected = {
        doc["experiment_name"]: doc
        for doc in expected_documents(read_rows(data_dir, "experiment_runs"))
    }

    assert sorted(row.experiment_name for row in rows) == sorted(expected)
    for row in rows:
        document = json.loads(row.document)
        document["training_date"] = datetime.fromisoformat(document["training_date"])
        assert document == expected[row.experiment_name]
        best_model_values = [
            document["best_model"][key]
            for key in ("name", "run_id", "precision_at_100", "beats_target")
        ]
        assert row[1:-1] == (len(document["all_models"]), *best_model_values)
    part_files = (tmp_path / "experiment_documents.json").glob("part-*")
    lines = [
        line
        for path in part_files
        for line in path.read_text(encoding="utf-8").splitlines()
    ]
    assert sorted(lines) == sorted(row.document for row in rows)


def test_late_arriving_run_does_not_renumber_registered_versions(spark, tmp_path):
    def make_run(run_id, day, precision):
        return {
            "run_id": run_id,
            "started_at": MONDAY + timedelta(days=day),
            "status": "FINISHED",
            "tags": [{"key": "model_type", "value": "Random Forest"}],
            "metrics": [{"key": "val_precision_at_100", "value": precision}],
        }

    first = make_run("b", 1, 0.3)
    second = make_run("c", 2, 0.4)
    late = make_run("a", 0, 0.4)
    for runs in ([first, second], [first, second], [second, late]):
        source_dir = write_table(tmp_path / "in", "experiment_runs", runs)
        registry = tracking.register_model_versions(
            spark, source_dir, tmp_path / "out"
        ).collect()
    assert sorted(map(tuple, registry)) == [
        ("random-forest", 1, "b", 0.3, False, False),
        ("random-forest", 2, "c", 0.4, False, True),
        ("random-forest", 3, "a", 0.4, True, False),
    ]
