"""Tests for request validation, encoding and scoring against a pure-Python reference implementation."""

import json

import pytest

from dealsieve.features import DEFAULTS, FEATURES, NUMERIC_FEATURES, SERVICE_VOCABULARY
from dealsieve.plans.ingestion import validate_requests
from dealsieve.plans.preparation import encode_with_fixed_vocabulary
from dealsieve.plans.scoring import score_and_log_applicants, score_request_batch
from dealsieve.plans.scoring_sql import SCORE_AND_LOG_APPLICANTS
from tests import awkward_tables, brute_force
from tests.helpers import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
    write_table,
)

VALID_BODY = json.dumps(DEFAULTS)
MALFORMED_BODY_REASONS = ["body:malformed"]


def make_body_with_fields(raw_fields):
    """Append raw JSON fields to a valid request body. For duplicate keys, the last value takes precedence."""
    return f"{VALID_BODY[:-1]}, {raw_fields}}}"


# Synthetic request bodies, most deliberately invalid, paired with their expected rejection reasons.
BODY_CASES = [
    (f" \n{VALID_BODY}\t", []),
    (
        make_body_with_fields(
            '"team_size": 4.0, "burn_rate": "1.5e3", "has_customers": true, "pmf_score": false'
        ),
        [],
    ),
    (make_body_with_fields('"team_size": 1e30, "burn_rate": -0.0, "sector": ""'), []),
    (make_body_with_fields(r'"sector": "Santé 🚀", "Sector": 5, "_stamp": [1]'), []),
    (
        make_body_with_fields(
            f'"old": {{"sector": null, "a": 1, "a": 2}}, "notes": "{"é " * 20_000}"'
        ),
        [],
    ),
    (
        make_body_with_fields(
            '"sector": 5, "location": ["NYC"], "funding_stage": true'
        ),
        [f"{n}:type" for n in FEATURES[:3]],
    ),
    (
        make_body_with_fields('"hot_sector": 2, "location": null'),
        ["location:missing", "hot_sector:range"],
    ),
    (
        make_body_with_fields('"sector": {"a": 1, "a": 2}, "location": "{\\": \\"}"'),
        ["sector:type"],
    ),
    (
        make_body_with_fields(
            '"pmf_score": [{"a": 1, "a": "2"}], "burn_rate" : "7", "x": ["a", ":"]'
        ),
        ["pmf_score:type"],
    ),
    (make_body_with_fields('"team_size": 0.5'), ["team_size:type"]),
    (make_body_with_fields('"team_size": false'), ["team_size:range"]),
    (make_body_with_fields('"burn_rate": "-1"'), ["burn_rate:range"]),
    *(
        (make_body_with_fields(f'"pmf_score": {value}'), ["pmf_score:type"])
        for value in [
            '"true"',
            '" 1"',
            '"1\\n"',
            '"+1"',
            '"01"',
            '"NaN"',
            '""',
            "1e999",
            '"1e999"',
            "[1]",
            "{}",
        ]
    ),
    ("{}", [f"{name}:missing" for name in FEATURES]),
    *(
        (make_body_with_fields(f'"x": {value}'), MALFORMED_BODY_REASONS)
        for value in ["NaN", "01", "'a'", '"a\tb"', "1,", r'"\x"']
    ),
    (make_body_with_fields('"sector": "a\tb"'), MALFORMED_BODY_REASONS),
    *(
        (VALID_BODY + suffix, MALFORMED_BODY_REASONS)
        for suffix in [" x", "}", "]", VALID_BODY, f",{VALID_BODY}", ',{"_stamp":"0"}]']
    ),
    *(
        (body, MALFORMED_BODY_REASONS)
        for body in [
            None,
            "",
            "null",
            "5",
            '"text"',
            f"[{VALID_BODY}]",
            VALID_BODY[:-1],
            VALID_BODY[:15],
        ]
    ),
]


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("ansi", [True, False])
def test_validation_reports_expected_rejection_reasons(spark, setting, tmp_path, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    write_table(
        tmp_path,
        "score_requests",
        ({"request_id": i, "body": body} for i, (body, _) in enumerate(BODY_CASES)),
    )
    actual = {
        row["request_id"]: row["reasons"]
        for row in collect_rows(validate_requests(spark, tmp_path))
    }
    for request_id, (body, reasons) in enumerate(BODY_CASES):
        assert actual[request_id] == reasons == brute_force.parse_request(body)[1], body


def test_requests_are_routed_to_typed_table_or_quarantine(spark, folder, tmp_path):
    requests = read_rows(folder, "score_requests")
    reasons_by_id = {
        row["request_id"]: brute_force.parse_request(row["body"])[1] for row in requests
    }
    expected = [
        {"request_id": key, "is_valid": not reasons, "reasons": reasons}
        for key, reasons in reasons_by_id.items()
    ]
    assert_same_rows(collect_rows(validate_requests(spark, folder, tmp_path)), expected)

    typed_rows = [
        {name: row[name] for name in row if name != "body"}
        for row in brute_force.valid_requests(requests)
    ]
    assert_same_rows(read_rows(tmp_path, "accepted_requests"), typed_rows, tolerance=0)
    quarantined = {
        row["request_id"]: row["body"]
        for row in read_rows(tmp_path, "rejected_requests")
    }
    assert quarantined == {
        row["request_id"]: row["body"]
        for row in requests
        if reasons_by_id[row["request_id"]]
    }


@pytest.mark.parametrize("job", [validate_requests, score_request_batch])
def test_quarantine_accumulates_rejected_requests_across_batches(spark, tmp_path, job):
    write_table(tmp_path, "forest_trees", awkward_tables.FOREST_TREES)
    for request_ids in ([1, 2], [2, 3]):
        write_table(
            tmp_path,
            "score_requests",
            ({"request_id": key, "body": "{}"} for key in request_ids),
        )
        assert (
            sorted(
                row.request_id
                for row in job(spark, tmp_path, tmp_path / "out").collect()
            )
            == request_ids
        )
    assert sorted(
        row["request_id"] for row in read_rows(tmp_path / "out", "rejected_requests")
    ) == [1, 2, 3]


def test_fixed_vocabulary_encoding_produces_46_features(spark, folder):
    expected = [
        {
            "request_id": row["request_id"],
            "inputs": [row[name] for name in NUMERIC_FEATURES]
            + [
                float(row[name] == value)
                for name, values in SERVICE_VOCABULARY.items()
                for value in values
            ],
            "n_unknown": sum(
                row[name] not in values for name, values in SERVICE_VOCABULARY.items()
            ),
        }
        for row in brute_force.valid_requests(read_rows(folder, "score_requests"))
    ]
    assert all(len(row["inputs"]) == 46 for row in expected)
    assert_same_rows(
        collect_rows(encode_with_fixed_vocabulary(spark, folder)), expected
    )


def test_responses_match_reference_tree_traversal(spark, folder, tmp_path):
    requests = read_rows(folder, "score_requests")
    trees = read_rows(folder, "forest_trees")
    rejected_response = {
        "status": "rejected",
        **dict.fromkeys(brute_force.build_response(trees, DEFAULTS)),
    }
    responses = {row["request_id"]: rejected_response for row in requests}
    for row in brute_force.valid_requests(requests):
        responses[row["request_id"]] = {
            "status": "scored",
            **brute_force.build_response(trees, row),
        }
    expected = [{"request_id": key, **response} for key, response in responses.items()]

    assert_same_rows(
        collect_rows(score_request_batch(spark, folder, tmp_path)), expected
    )
    assert_same_rows(read_rows(tmp_path, "responses"), expected)


@pytest.mark.parametrize("trees", [None, []])
def test_scoring_raises_when_no_model_is_deployed(spark, awkward_dir, tmp_path, trees):
    if trees is not None:
        write_table(tmp_path, "forest_trees", trees)
    with pytest.raises(FileNotFoundError, match="No model is deployed"):
        score_request_batch(spark, awkward_dir, model_dir=tmp_path)


def test_scoring_rejects_trees_from_multiple_runs(spark, awkward_dir, tmp_path):
    first_tree, *other_trees = awkward_tables.FOREST_TREES
    write_table(
        tmp_path, "forest_trees", [first_tree | {"run_id": "another"}, *other_trees]
    )
    with pytest.raises(ValueError, match="mixes the runs"):
        score_request_batch(spark, awkward_dir, model_dir=tmp_path)


@pytest.mark.parametrize("child", [0, 3])
def test_scoring_rejects_tree_with_cycle_or_missing_node(
    spark, awkward_dir, tmp_path, child
):
    nodes = [
        awkward_tables.split("pmf_score", 0.5, 1, child),
        awkward_tables.leaf(0.1),
        awkward_tables.leaf(0.9),
    ]
    write_table(
        tmp_path, "forest_trees", [{"tree_id": 0, "run_id": "made-up", "nodes": nodes}]
    )
    with pytest.raises(ValueError, match="do not form trees"):
        score_request_batch(spark, awkward_dir, model_dir=tmp_path)


def test_prediction_log_deduplicates_overlapping_application_batches(
    spark, awkward_dir, tmp_path
):
    applications = read_rows(awkward_dir, "applicants")
    for batch_id, batch in enumerate(
        [applications[:250], applications[150:], applications[150:]]
    ):
        source_dir = write_table(tmp_path / str(batch_id), "applicants", batch)
        log_df = score_and_log_applicants(
            spark, source_dir, tmp_path / "out", model_dir=awkward_dir
        )

    expected = run_sql(awkward_dir, SCORE_AND_LOG_APPLICANTS)
    assert_same_rows(collect_rows(log_df), expected)
    unscored_ids = {row["application_id"] for row in applications} - {
        row["application_id"] for row in expected
    }
    assert (
        {
            row["application_id"]
            for row in read_rows(tmp_path / "out", "refused_applications")
        }
        == unscored_ids
        != set()
    )
