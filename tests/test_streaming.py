"""Test that streaming results are independent of micro-batch boundaries, input order and restarts."""

import json
import os
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from dealsieve.features import DEFAULTS
from dealsieve.plans.ingestion import append_prediction_log, merge_outcomes_into_log
from dealsieve.sources.output import Output
from dealsieve.sources.revisions import revising
from dealsieve.sources.tables import read_table
from dealsieve.streaming import outcomes, predictions, requests
from dealsieve.streaming.log_follower import LogFollower, LogRewrittenError
from dealsieve.streaming.runner import Pace
from tests import brute_force
from tests.awkward_tables import MONDAY
from tests.helpers import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
    get_job_sql,
    write_table,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture
def stop_after_batch(monkeypatch):
    """Run a job and fail it after the given micro-batch is written but before it is committed to the checkpoint."""

    def run(job, failing_batch_id):
        original_foreach_batch = DataStreamWriter.foreachBatch

        def patched_foreach_batch(writer, handler):
            def process_then_fail(batch_df, batch_id):
                handler(batch_df, batch_id)
                if batch_id == failing_batch_id:
                    raise RuntimeError("stopped by the test")

            return original_foreach_batch(writer, process_then_fail)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)
            job()

    return run


@pytest.fixture
def run_in_pieces(spark, awkward_dir, tmp_path, stop_after_batch):
    """Run a job on a table split randomly into three files, replaying the second and delivering the third late."""

    def run(job, table, **options):
        rows = read_rows(awkward_dir, table)
        random.Random(2).shuffle(rows)
        source_dir = tmp_path / "in"
        output_dir = tmp_path / "out"
        for part in (0, 1):
            write_table(source_dir, table, rows[part::3], part)
        stop_after_batch(
            lambda: job(
                spark, source_dir, output_dir, pace=ONE_FILE_PER_BATCH, **options
            ),
            1,
        )
        write_table(source_dir, table, rows[2::3], 2)
        return collect_rows(
            job(spark, source_dir, output_dir, pace=ONE_FILE_PER_BATCH, **options)
        )

    return run


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (predictions.stream_sliding_rates, "prediction_log"),
        (predictions.stream_segment_precision, "prediction_log"),
        (predictions.stream_weekly_shortlist, "prediction_log"),
        (outcomes.stream_outcome_upsert, "outcomes"),
    ],
)
def test_restarted_stream_matches_batch_result(run_in_pieces, awkward_dir, job, table):
    assert_same_rows(run_in_pieces(job, table), run_sql(awkward_dir, get_job_sql(job)))


def test_each_valid_request_is_scored_exactly_once(
    run_in_pieces, awkward_dir, tmp_path
):
    raw_requests = read_rows(awkward_dir, "score_requests")
    trees = read_rows(awkward_dir, "forest_trees")
    expected = [
        {
            "request_id": row["request_id"],
            "ts": row["received_at"],
            **{name: row[name] for name in ("sector", "location", "funding_stage")},
            "team_size": int(row["team_size"]) if row["team_size"] < 2**31 else None,
            "initial_funding": row["initial_funding_amount"],
            **{
                name.removesuffix("_for_review"): value
                for name, value in brute_force.build_response(trees, row).items()
            },
        }
        for row in brute_force.valid_requests(raw_requests)
    ]
    assert_same_rows(
        run_in_pieces(
            requests.stream_score_requests, "score_requests", model_dir=awkward_dir
        ),
        expected,
    )
    processed_ids = [
        row["request_id"]
        for row in expected + read_rows(tmp_path / "out", "unscored_requests")
    ]
    assert sorted(processed_ids) == sorted({row["request_id"] for row in raw_requests})


def test_each_request_is_counted_once_by_first_rejection_reason(
    run_in_pieces, awkward_dir
):
    verdicts = {}
    for row in read_rows(awkward_dir, "score_requests"):
        first_reason, *_ = brute_force.parse_request(row["body"])[1] or ["accepted"]
        verdicts[row["request_id"]] = (
            row["received_at"].date(),
            first_reason.removeprefix("body:").partition(":")[0],
        )
    counts = Counter(verdicts.values()).items()
    expected = [
        {"received_date": day, "verdict": verdict, "n_requests": n}
        for (day, verdict), n in counts
    ]
    assert_same_rows(
        run_in_pieces(requests.stream_validate_requests, "score_requests"), expected
    )


@pytest.mark.parametrize(
    "job", [requests.stream_score_requests, requests.stream_validate_requests]
)
def test_empty_request_stream_returns_empty_table(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_drift_alerts_and_baseline_persist_across_restart(
    spark, awkward_dir, tmp_path, stop_after_batch
):
    log_rows = read_rows(awkward_dir, "prediction_log")
    source_dir = tmp_path / "in"
    output_dir = tmp_path / "out"

    def run_stream():
        return predictions.stream_drift_alerts(
            spark, source_dir, output_dir, pace=ONE_FILE_PER_BATCH
        )

    for part in (0, 1):
        write_table(source_dir, "prediction_log", log_rows[part::2], part)
    stop_after_batch(run_stream, 0)
    drift_ts = MONDAY + timedelta(days=100)
    new_rows = [
        {"log_id": 10_000 + i, "ts": drift_ts, "prediction": 1, "probability": 1.0}
        for i in range(500)
    ]
    write_table(source_dir, "prediction_log", new_rows, 2)
    daily_drift = collect_rows(run_stream())

    expected = run_sql(awkward_dir, get_job_sql(predictions.stream_drift_alerts))
    assert_same_rows(
        [row for row in daily_drift if row["log_date"] != drift_ts.date()], expected
    )
    alerts = {
        row["measure"]: (row["n_values"], row["alert"])
        for row in daily_drift
        if row["log_date"] == drift_ts.date()
    }
    assert (alerts["prediction"], alerts["team_size"]) == ((500, True), (0, None))


def test_interval_trigger_processes_new_files_until_stopped(
    spark, awkward_dir, tmp_path
):
    reports = read_rows(awkward_dir, "outcomes")
    source_dir = write_table(tmp_path / "in", "outcomes", reports[::2], 0)
    write_table(tmp_path, "outcomes", reports[1::2])

    def wait_for_batches(n):
        deadline = time.monotonic() + 120
        while (
            sum(
                progress.numInputRows > 0
                for query in spark.streams.active
                for progress in query.recentProgress
            )
            < n
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            outcomes.stream_outcome_upsert,
            spark,
            source_dir,
            pace=Pace(interval="1 second"),
        )
        try:
            wait_for_batches(1)
            (tmp_path / "outcomes.parquet").rename(
                tmp_path / "in" / "outcomes.parquet" / "part-1.parquet"
            )
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(
        collect_rows(future.result()),
        run_sql(awkward_dir, get_job_sql(outcomes.stream_outcome_upsert)),
    )


def test_daily_window_is_emitted_once_after_one_day_watermark_delay(spark, tmp_path):
    source_dir = tmp_path / "in"
    output_dir = tmp_path / "out"

    def ingest_batch(part, *hours):
        timestamps = [MONDAY + timedelta(hours=hour) for hour in hours]
        write_table(
            source_dir,
            "prediction_log",
            [{"ts": ts, "prediction": 1, "probability": 0.5} for ts in timestamps],
            part,
        )
        daily_rates = predictions.stream_daily_rates(
            spark, source_dir, output_dir
        ).collect()
        return sorted(
            ((row.log_date - MONDAY.date()).days, row.n_rows) for row in daily_rates
        )

    assert ingest_batch(0, 1, 47.999) == []
    assert ingest_batch(1, 23.9999, 48) == [(0, 2)]
    assert ingest_batch(2, 2, 25, 72) == [(0, 2), (1, 2)]


@pytest.mark.parametrize("files_per_batch", [1, 4, None])
def test_daily_rates_drop_no_rows_when_files_are_out_of_order(
    spark, tmp_path, stop_after_batch, files_per_batch
):
    source_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    for mtime_offset, week in enumerate([4, 1, 3, 2, 0]):
        hours = range(168 * week, 168 * (week + 1), 6)
        rows = [
            {
                "log_id": h,
                "ts": MONDAY + timedelta(hours=h),
                "prediction": 1,
                "probability": 0.5,
            }
            for h in hours
        ]
        write_table(source_dir, "prediction_log", rows, week)
        os.utime(
            source_dir / "prediction_log.parquet" / f"part-{week}.parquet",
            (time.time() - 100 + mtime_offset,) * 2,
        )

    def run_stream():
        return predictions.stream_daily_rates(
            spark, source_dir, output_dir, pace=Pace(files_per_batch=files_per_batch)
        )

    stop_after_batch(run_stream, 0)
    assert sorted(row[:2] for row in run_stream().collect()) == [
        (MONDAY.date() + timedelta(day), 4) for day in range(33)
    ]


def test_interval_trigger_publishes_daily_rates_between_sleeps(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        predictions,
        "time",
        mock_time := Mock(**{"sleep.side_effect": [None, InterruptedError]}),
    )
    with pytest.raises(InterruptedError):
        predictions.stream_daily_rates(
            spark, awkward_dir, tmp_path, pace=Pace(interval="5 minutes")
        )
    mock_time.sleep.assert_called_with(300)
    assert_same_rows(
        read_rows(tmp_path, "daily_rates"),
        run_sql(awkward_dir, get_job_sql(predictions.stream_daily_rates)),
    )


def test_streams_count_each_row_once_after_outcomes_are_merged_into_log(
    spark, awkward_dir, tmp_path
):
    jobs = [
        predictions.stream_segment_precision,
        predictions.stream_sliding_rates,
        predictions.stream_drift_alerts,
    ]
    append_prediction_log(spark, awkward_dir, tmp_path / "log")
    for job in jobs:
        job(spark, tmp_path / "log", tmp_path / "out")
    merge_outcomes_into_log(spark, awkward_dir, tmp_path / "log")
    merged_dir = write_table(
        tmp_path,
        "prediction_log",
        collect_rows(read_table(spark, tmp_path / "log", "prediction_log")),
    )
    for job in jobs:
        assert_same_rows(
            collect_rows(job(spark, tmp_path / "log", tmp_path / "out")),
            run_sql(merged_dir, get_job_sql(job)),
        )


def test_stream_fails_when_log_is_rewritten_concurrently(spark, tmp_path):
    source_dir = write_table(tmp_path, "prediction_log", [{"log_id": 1}], 0)
    follower = LogFollower(Output(spark), source_dir, Pace())
    handler = Mock()
    with revising(spark, follower.path), pytest.raises(
        LogRewrittenError, match="unfinished"
    ):
        predictions.stream_segment_precision(spark, source_dir)
    with pytest.raises(StreamingQueryException, match="was rewritten"):
        follower.run(follower.rows, handler, "any")
    handler.assert_not_called()


def test_outcome_upsert_appends_only_changed_rows_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("dealsieve.streaming.runner.BATCHES_PER_COMPACTION", 4)
    source_dir = tmp_path / "in"
    output_dir = tmp_path / "out"

    def ingest_batch(part, *reports):
        rows = [
            {"company_id": company_id, "report_id": report_id, "reported_at": MONDAY}
            for company_id, report_id in reports
        ]
        labels_df = outcomes.stream_outcome_upsert(
            spark, write_table(source_dir, "outcomes", rows, part), output_dir
        )
        files = set(output_dir.glob("company_labels.parquet/*/*.parquet"))
        return (
            dict(row[:2] for row in labels_df.collect()),
            len(read_rows(output_dir, "company_labels")),
            files,
        )

    initial_state = ingest_batch(0, (1, 10), (2, 20))
    assert ingest_batch(1, (1, 10), (2, 19)) == initial_state
    labels, n_stored, files = ingest_batch(2, (1, 11))
    assert (labels, n_stored) == ({1: 11, 2: 20}, 3) and files > initial_state[2]
    assert ingest_batch(3, (2, 21))[:2] == ({1: 11, 2: 21}, 2)


def test_single_row_batch_preserves_existing_files_and_can_restore_company_to_shortlist(
    spark, tmp_path
):
    source_dir = tmp_path / "in"
    output_dir = tmp_path / "out"

    def ingest_batch(part, scores):
        rows = [
            {
                "log_id": 1000 * part + key,
                "company_id": key,
                "ts": MONDAY,
                "probability": p,
            }
            for key, p in scores
        ]
        shortlist_df = predictions.stream_weekly_shortlist(
            spark, write_table(source_dir, "prediction_log", rows, part), output_dir
        )
        return [row.company_id for row in sorted(shortlist_df.collect())], set(
            output_dir.glob("weekly_standings.*/*/*.parquet")
        )

    _, files_before = ingest_batch(0, [(key, 0.5) for key in range(120)])
    assert ingest_batch(1, [(110, 0.9)])[0] == [110, *range(99)]
    shortlisted_ids, files_after = ingest_batch(2, [(0, 0.1)])
    assert shortlisted_ids == [110, *range(1, 100)] and files_after > files_before


@pytest.mark.parametrize(
    "job", [requests.stream_score_requests, requests.stream_validate_requests]
)
def test_request_batch_prunes_unrelated_week_partitions(
    spark, awkward_dir, tmp_path, job
):
    source_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_table(source_dir, "forest_trees", read_rows(awkward_dir, "forest_trees"))
    rows = [
        {
            "request_id": key,
            "received_at": MONDAY + timedelta(weeks=key // 2),
            "body": json.dumps(key % 2 or DEFAULTS),
        }
        for key in range(6)
    ]
    expected = collect_rows(
        job(spark, write_table(source_dir, "score_requests", rows, 0), output_dir)
    )

    # Corrupt the middle week's partition so that any attempt to read it fails.
    original_contents = {
        path: path.read_bytes()
        for path in output_dir.rglob(f"week={MONDAY.date() + timedelta(7)}/*.parquet")
    }
    for path in original_contents:
        path.write_bytes(b"damaged")
    job(
        spark,
        write_table(source_dir, "score_requests", rows[:2] + rows[4:], 1),
        output_dir,
    )
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert len(original_contents) >= 2
    assert_same_rows(collect_rows(job(spark, source_dir, output_dir)), expected)
