"""Tests that every job with reference SQL matches DuckDB on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dealsieve.cli import get_jobs
from dealsieve.operators.joins import BROADCAST_LIMIT_SETTING
from tests.helpers import assert_same_rows, collect_rows, run_sql, get_job_sql

JOBS_WITH_SQL = {name: job for name, job in get_jobs().items() if get_job_sql(job)}
DATASET_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir")


@pytest.fixture(scope="module", params=JOBS_WITH_SQL)
def job_runs(request, spark):
    """Return a job's reference SQL and one future per dataset. Runs are concurrent, as no single run uses all cores."""
    job = JOBS_WITH_SQL[request.param]
    data_dirs = {
        dataset: request.getfixturevalue(dataset) for dataset in DATASET_FIXTURES
    }
    with ThreadPoolExecutor() as pool:
        futures = {
            dataset: pool.submit(
                lambda path: collect_rows(job(spark, path)), data_dirs[dataset]
            )
            for dataset in DATASET_FIXTURES
        }
    return get_job_sql(job), futures


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
def test_job_matches_reference_sql(request, job_runs, tables):
    sql, futures = job_runs
    assert_same_rows(
        futures[tables].result(), run_sql(request.getfixturevalue(tables), sql)
    )


@pytest.mark.parametrize(
    "other", [[], [{"a": 1, "b": 0.50001}], [{"a": 1, "b": None}], [{"b": 0.5, "a": 1}]]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"a": 1, "b": 0.5}], other)


@pytest.mark.parametrize(
    "name",
    [
        "efficiency_percentile",
        "encode_with_fitted_layout",
        "global_score_rank",
        "merge_outcomes_into_log",
        "register_model_versions",
        "review_flags_from_audit",
    ],
)
def test_job_matches_reference_sql_with_broadcast_joins_disabled(
    spark, setting, awkward_dir, name
):
    setting(BROADCAST_LIMIT_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    job = JOBS_WITH_SQL[name]
    assert_same_rows(
        collect_rows(job(spark, awkward_dir)), run_sql(awkward_dir, get_job_sql(job))
    )
