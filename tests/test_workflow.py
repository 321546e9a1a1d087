"""Integration tests for running jobs from the CLI and chaining their outputs."""

import csv
from types import SimpleNamespace

import pytest

from dealsieve import cli
from dealsieve.features import CATEGORICAL_FEATURES
from dealsieve.plans import ingestion, monitoring, scoring
from dealsieve.session import get_shared_dir
from dealsieve.sources.tables import COMPANY_COLUMN_TYPES, TABLE_SCHEMAS
from dealsieve.streaming import predictions, requests
from tests.awkward_tables import MONDAY
from tests.brute_force import is_finite
from tests.helpers import assert_same_rows, read_rows, collect_rows


def test_cli_help_lists_every_job_with_description():
    help_text = " ".join(cli.build_parser().format_help().split())
    for name, job in cli.get_jobs().items():
        assert f"{name} {job.__doc__.split()[0]}" in help_text


def test_cli_saves_result_under_job_name_by_default(spark, small_dir, tmp_path, capsys):
    cli.run(
        spark,
        [
            "seeded_sample",
            "--input",
            small_dir,
            "--output",
            str(tmp_path),
            "--size",
            "3",
        ],
    )
    assert len(read_rows(tmp_path, "seeded_sample")) == 3
    assert "draw_number" in capsys.readouterr().out


def test_csv_import_assigns_ids_in_file_order(spark, setting, small_dir, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", 9000)
    startups = [
        {
            name: (
                row[name]
                if name in CATEGORICAL_FEATURES or is_finite(row[name])
                else None
            )
            for name in COMPANY_COLUMN_TYPES
        }
        for row in read_rows(small_dir, "startups")
    ]
    (tmp_path / "in").mkdir()
    for filename, rows in {
        "a.csv": startups[:400],
        "b.csv": [*startups[400:], {"team_size": "many"}],
    }.items():
        with (tmp_path / "in" / filename).open(
            "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, sorted(COMPANY_COLUMN_TYPES))
            writer.writeheader()
            writer.writerows(rows)

    cli.run(
        spark,
        [
            "import_csv_files",
            "--input",
            str(tmp_path / "in"),
            "--output",
            str(tmp_path),
        ],
    )
    expected = [
        {"startup_id": i + (2 if i < 400 else 3), **row}
        for i, row in enumerate(startups)
    ]
    assert_same_rows(read_rows(tmp_path, "startups"), expected, tolerance=0)
    assert [row["reason"] for row in read_rows(tmp_path, "rejected_startups")] == [
        "team_size:type"
    ]


def test_csv_import_preserves_existing_ids_and_allows_missing_columns(spark, tmp_path):
    (tmp_path / "log.csv").write_text(
        f"flagged,log_id,ts\nTrue,{2**63 - 1},2025-01-06T01:00:00+01:00\n"
    )
    (row,) = collect_rows(
        ingestion.import_csv_files(spark, tmp_path / "log.csv", table="prediction_log")
    )
    assert row == dict.fromkeys(TABLE_SCHEMAS["prediction_log"]) | {
        "log_id": 2**63 - 1,
        "ts": MONDAY,
        "flagged": True,
    }


@pytest.mark.parametrize("text", ["", "sector,colour\nSaaS,red\n"])
def test_csv_import_rejects_invalid_header(spark, tmp_path, text):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(ValueError, match="header"):
        ingestion.import_csv_files(spark, tmp_path / "a.csv")


def test_csv_import_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("sector,location\nSaaS,NYC\n")
    (tmp_path / "b.csv").write_text("location,sector\nNYC,SaaS\n")
    with pytest.raises(ValueError, match="header"):
        ingestion.import_csv_files(spark, tmp_path)


def test_scored_application_log_feeds_monitoring_and_shortlist_jobs(
    spark, small_dir, tmp_path
):
    n_logged = scoring.score_and_log_applicants(spark, small_dir, tmp_path).count()
    report = monitoring.monitor_predictions(spark, tmp_path / "applications").first()
    assert report.reference_rows + report.current_rows == n_logged
    assert not scoring.weekly_shortlist(spark, tmp_path / "applications").isEmpty()


def test_sliding_rates_stream_consumes_scoring_stream_log(spark, small_dir, tmp_path):
    n_logged = requests.stream_score_requests(spark, small_dir, tmp_path).count()
    windows = collect_rows(
        predictions.stream_sliding_rates(spark, tmp_path / "requests")
    )
    assert sum(window["n_rows"] for window in windows) == 7 * n_logged


def test_append_prediction_log_rejects_same_input_and_output_dir(spark, awkward_dir):
    with pytest.raises(ValueError, match="must differ"):
        ingestion.append_prediction_log(spark, awkward_dir, f"file:{awkward_dir}/")


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
