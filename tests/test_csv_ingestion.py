"""Tests for CSV and log batch ingestion: validation, rejected records and idempotent reruns."""

import csv
from datetime import UTC, datetime
from unittest.mock import Mock

import pytest

from dealsieve.plans.ingestion import (
    append_prediction_log,
    ingest_startup_csv,
    load_company_files,
    merge_outcomes_into_log,
)
from dealsieve.plans.ingestion_sql import MERGE_OUTCOMES_INTO_LOG
from dealsieve.sources.csv_lines import DELIVERY_NULL_VALUES
from dealsieve.sources.stored import KeyedTable
from dealsieve.sources.tables import (
    COMPANY_COLUMN_TYPES,
    LOG_COLUMN_TYPES,
    TABLE_SCHEMAS,
    read_table,
)
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    read_json,
    read_rows,
    collect_rows,
    run_sql,
    write_table,
)


def make_company_line(**overrides):
    defaults = {
        name: "text" if dtype == "string" else "1"
        for name, dtype in COMPANY_COLUMN_TYPES.items()
    }
    return ",".join((defaults | overrides).values())


def make_log_line(**overrides):
    defaults = dict(
        zip(
            LOG_COLUMN_TYPES,
            "2025-03-09T02:30:00Z,SaaS,NYC,Seed,4,1e6,1,0.5,True,-1".split(","),
            strict=True,
        )
    )
    return ",".join((defaults | overrides).values())


# Synthetic lines, most deliberately malformed, paired with the expected rejection reason (None if valid).
COMPANY_LINES = [
    (make_company_line(), None),
    (make_company_line(), None),
    (
        make_company_line(
            sector='"Food, ""Fast"""',
            location=" NYC\t",
            funding_stage="na",
            team_diversity='""""',
        ),
        None,
    ),
    (
        make_company_line(
            sector='"NA"',
            location='""',
            team_size="null",
            burn_rate="NaN",
            high_traction="",
        ),
        None,
    ),
    (
        make_company_line(
            team_size="8.0",
            months_since_founded='"-2147483648"',
            burn_rate="+.5e1",
            pmf_score="2.",
        ),
        None,
    ),
    (make_company_line(sector=f'"{"long, " * 20_000}"'), None),
    (make_company_line(team_size="8.5"), "team_size:type"),
    (make_company_line(team_size="2147483648"), "team_size:type"),
    (make_company_line(burn_rate=" 1"), "burn_rate:type"),
    (make_company_line(burn_rate="1d"), "burn_rate:type"),
    (make_company_line(burn_rate="1e999"), "burn_rate:type"),
    (make_company_line(burn_rate="Infinity"), "burn_rate:type"),
    (make_company_line(burn_rate='"1,000"', hot_sector="yes"), "burn_rate:type"),
    (make_company_line(sector='"open'), "line:open_quote"),
    (make_company_line() + ",", "line:field_count"),
    (make_company_line()[:-2], "line:field_count"),
    (" ", "line:field_count"),
]
LOG_LINES = [
    (make_log_line(), None),
    (
        make_log_line(
            ts="2025-01-01T00:10:00.000001+05:45", sector="NA", flagged="False"
        ),
        None,
    ),
    (make_log_line(ts="2024-02-29T23:59:59.5-19:30"), None),
    ("," * 9, None),
    (make_log_line(ts="2025-02-29T00:00:00Z"), "ts:type"),
    (make_log_line(ts="2025-01-01T24:00:00Z"), "ts:type"),
    (make_log_line(ts="2025-01-01T23:59:60Z"), "ts:type"),
    (make_log_line(ts="0000-01-01T00:00:00Z"), "ts:type"),
    (make_log_line(ts="2025-01-01T00:00:00"), "ts:type"),
    (make_log_line(ts="2025-01-01 00:00:00Z"), "ts:type"),
    (make_log_line(ts="2025-01-01T00:00:00.1234567Z"), "ts:type"),
    (make_log_line(ts="2025-01-01T00:00:00+25:00"), "ts:type"),
    (make_log_line(probability="NaN"), "probability:type"),
    (make_log_line(flagged="true"), "flagged:type"),
    (",".join(LOG_COLUMN_TYPES), "line:header"),
    ("", "line:empty"),
]


def expected_companies(data_dir):
    lines = read_rows(data_dir, "startup_lines")
    parsed = (
        (
            line,
            brute_force.parse_csv_record(
                line["line_text"], COMPANY_COLUMN_TYPES, DELIVERY_NULL_VALUES
            ),
        )
        for line in lines
    )
    return [{"line_id": line["line_id"], **record} for line, record in parsed if record]


def expected_log(data_dir):
    rows_by_id = {row["log_id"]: row for row in read_rows(data_dir, "prediction_log")}
    for line in read_rows(data_dir, "log_lines"):
        if record := brute_force.parse_csv_record(
            line["line_text"], LOG_COLUMN_TYPES, [""]
        ):
            rows_by_id.setdefault(
                line["log_id"], {"log_id": line["log_id"], "company_id": None, **record}
            )
    return list(rows_by_id.values())


def test_sample_csv_ingestion_matches_reference_parser(spark, sample_dir, tmp_path):
    expected = expected_companies(sample_dir)
    assert_same_rows(
        collect_rows(ingest_startup_csv(spark, sample_dir, tmp_path)), expected
    )
    assert read_json(tmp_path, "reports/delivery_profile")[0]["n_rows"] == len(expected)


@pytest.mark.parametrize("ansi", [True, False])
def test_each_line_is_accepted_skipped_or_rejected_exactly_once(
    spark, setting, tmp_path, ansi
):
    setting("spark.sql.ansi.enabled", ansi)
    texts = [text for text, _ in COMPANY_LINES] + ["", ",".join(COMPANY_COLUMN_TYPES)]
    lines = [
        {"line_id": i, "file_name": "a.csv", "line_text": text}
        for i, text in enumerate(texts)
    ]
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    ingest_startup_csv(
        spark, write_table(input_dir, "startup_lines", lines[::2]), output_dir
    )
    companies_df = ingest_startup_csv(
        spark, write_table(input_dir, "startup_lines", lines), output_dir
    )

    assert_same_rows(collect_rows(companies_df), expected_companies(input_dir))
    rejected = [
        lines[i] | {"reason": reason}
        for i, (_, reason) in enumerate(COMPANY_LINES)
        if reason
    ]
    assert_same_rows(read_rows(output_dir, "rejected_startup_lines"), rejected)


def test_appending_sample_log_batch_is_idempotent(spark, sample_dir, tmp_path):
    for _ in range(2):
        assert_same_rows(
            collect_rows(append_prediction_log(spark, sample_dir, tmp_path)),
            expected_log(sample_dir),
        )


@pytest.mark.parametrize("ansi", [True, False])
def test_log_append_preserves_existing_rows_and_records_rejection_reasons(
    spark, setting, tmp_path, ansi
):
    setting("spark.sql.ansi.enabled", ansi)
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    lines = [{"log_id": i, "line_text": text} for i, (text, _) in enumerate(LOG_LINES)]
    write_table(
        input_dir,
        "log_lines",
        [*lines, *lines, {"log_id": 99, "line_text": make_log_line()}],
    )
    write_table(
        input_dir,
        "prediction_log",
        [{"log_id": 99, "company_id": 7, "ts": datetime(1969, 12, 31, tzinfo=UTC)}],
    )

    assert_same_rows(
        collect_rows(append_prediction_log(spark, input_dir, output_dir)),
        expected_log(input_dir),
    )
    rejected = [
        line | {"reason": reason}
        for line, (_, reason) in zip(lines, LOG_LINES, strict=True)
        if reason
    ]
    assert_same_rows(read_rows(output_dir, "rejected_log_lines"), rejected)


def test_merge_outcomes_updates_only_labels_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    labels = {
        row["log_id"]: row["high_traction"]
        for row in run_sql(awkward_dir, MERGE_OUTCOMES_INTO_LOG)
    }
    expected = [
        row | {"high_traction": labels[row["log_id"]]}
        for row in read_rows(awkward_dir, "prediction_log")
    ]

    for change_types in ({"kept", "filled", "corrected"}, {"kept"}):
        merged = collect_rows(merge_outcomes_into_log(spark, awkward_dir, tmp_path))
        assert {row["label_change"] for row in merged} == change_types
        assert_same_rows(
            collect_rows(read_table(spark, tmp_path, "prediction_log")), expected
        )


@pytest.mark.parametrize("job", [ingest_startup_csv, append_prediction_log])
def test_empty_input_produces_empty_table(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_label_change_log_is_preserved_after_failed_publish_and_reruns(
    spark, awkward_dir, tmp_path, monkeypatch
):
    expected = run_sql(awkward_dir, MERGE_OUTCOMES_INTO_LOG)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "_publish", Mock(side_effect=OSError))
        merge_outcomes_into_log(spark, awkward_dir, tmp_path)
    for _ in range(2):
        labels_df = merge_outcomes_into_log(spark, awkward_dir, tmp_path).select(
            "log_id", "high_traction"
        )
        assert dict(labels_df.collect()) == {
            row["log_id"]: row["high_traction"] for row in expected
        }
        label_changes = [
            {name: row[name] for name in expected[0]}
            for row in read_rows(tmp_path, "label_changes")
        ]
        assert_same_rows(
            label_changes, [row for row in expected if row["label_change"] != "kept"]
        )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_newlines_commas_and_quotes_in_quoted_fields(
    spark, tmp_path, line_end
):
    texts = [
        "two\nlines",
        "\nedges\n",
        "\n\n",
        'a, "b"\n9,c',
        '"',
        "back\\",
        '\\"',
        " NA",
        "#1",
        "a\rb",
        "e\u0301",
    ]
    null_row = dict.fromkeys(TABLE_SCHEMAS["startups"])
    rows = [
        null_row | {"startup_id": i, "sector": text, "pmf_score": 0.1 + 0.2}
        for i, text in enumerate(texts)
    ]
    null_marker_rows = [
        {"startup_id": 100 + i, "sector": marker, "team_size": marker}
        for i, marker in enumerate(DELIVERY_NULL_VALUES)
    ]
    (tmp_path / "in").mkdir()
    for name, records, quoting in [
        ("a.csv", rows, csv.QUOTE_MINIMAL),
        ("b.csv", null_marker_rows, csv.QUOTE_ALL),
    ]:
        with (tmp_path / "in" / name).open("w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(
                file, list(null_row), lineterminator=line_end, quoting=quoting
            )
            writer.writeheader()
            writer.writerows([*records, {"startup_id": 200, "team_size": "many"}])
            file.write(f"300,cut off{line_end}")

    loaded = collect_rows(load_company_files(spark, tmp_path / "in", tmp_path))
    assert_same_rows(
        loaded,
        rows
        + [null_row | {"startup_id": row["startup_id"]} for row in null_marker_rows],
        tolerance=0,
    )
    reasons = sorted(row["reason"] for row in read_rows(tmp_path, "rejected_startups"))
    assert reasons == ["line:field_count"] * 2 + ["team_size:type"] * 2
    assert read_json(tmp_path, "reports/load_profile")[0]["n_rows"] == 16
