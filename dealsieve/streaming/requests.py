"""Streaming jobs that validate and score requests.

Duplicate requests can arrive arbitrarily late. To avoid unbounded streaming state, each batch is
deduplicated against the request ids in the matching week partitions of the output tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dealsieve.functions.dates import week_start, utc_date
from dealsieve.models.serving import as_log_rows, load_deployed, with_predictions
from dealsieve.operators.reshape import union_all
from dealsieve.session import cached, checkpoint
from dealsieve.sources.output import Output
from dealsieve.sources.requests import (
    accepted_requests,
    check_requests,
    rejected_requests,
)
from dealsieve.sources.tables import read_stream
from dealsieve.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_rows_for_batch_dates,
    run_foreach_batch,
)

ANSWERED_COLUMNS = (
    "ts",
    "sector",
    "location",
    "funding_stage",
    "team_size",
    "initial_funding",
    "prediction",
    "probability",
    "confidence",
    "flagged",
    "model_version",
)
VERDICT_COUNTS_SCHEMA = "received_date date, verdict string, n_requests bigint"


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score requests as they arrive, and append each prediction to the prediction log exactly once.

    The deployed model is loaded at startup. The log is written to the `requests` subdirectory, using request ids
    as log ids. Invalid requests are written to `unscored_requests` with their rejection reasons.
    """
    output = Output(spark, output_dir)
    model = load_deployed(spark, model_dir or data_dir)
    log_table = output.prediction_log(
        "requests", confidence="string", model_version="string"
    )

    def score_batch(batch_df: DataFrame, _: int) -> None:
        with cached(check_requests(batch_df)) as validated_df:
            output.append_requests("unscored_requests", rejected_requests(validated_df))
            accepted_df = accepted_requests(validated_df).withColumn(
                "ts", col("received_at")
            )
            new_requests_df = log_table.not_yet_stored(
                accepted_df, "request_id", in_own_partition=True
            )
            log_table.append(
                as_log_rows(
                    with_predictions(model, new_requests_df),
                    "request_id",
                    "received_at",
                )
            )

    requests_df = read_stream(spark, data_dir, "score_requests", pace.files_per_batch)
    run_foreach_batch(requests_df, score_batch, output, "request_log", pace)
    return log_table.read().selectExpr("log_id AS request_id", *ANSWERED_COLUMNS)


def stream_validate_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Validate requests as they arrive, and maintain daily counts per validation result in `daily_verdicts`.

    Requests are appended to `valid_requests` with typed features, or to `quarantined_requests` with body and verdict.
    Counts for each batch's new requests are written to `batch_verdicts` first, which makes batch retries idempotent.
    """
    output = Output(spark, output_dir)
    daily_table = output.stored_table(
        "daily_verdicts", VERDICT_COUNTS_SCHEMA, ["received_date", "verdict"]
    )
    day = utc_date("received_at").alias("received_date")
    week = week_start("received_date").alias("week")

    def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(check_requests(batch_df)) as validated_df:
            dfs_by_name = {
                "valid_requests": accepted_requests(validated_df),
                "quarantined_requests": rejected_requests(validated_df),
            }
            dfs_by_table = {
                output.request_table(name, df.schema): df
                for name, df in dfs_by_name.items()
            }
            new_dfs = {
                table: table.not_yet_stored(df, in_own_partition=True)
                for table, df in dfs_by_table.items()
            }
            verdicts_df = union_all(list(new_dfs.values())).fillna(
                {"verdict": "accepted"}
            )
            batch_id_col = lit(batch_id).cast("bigint").alias("batch_number")
            counts_df = checkpoint(
                verdicts_df.groupBy(batch_id_col, day, "verdict").count()
            )
            batch_table = output.append_new(
                "batch_verdicts", counts_df, ["batch_number", *daily_table.keys], week
            )
            for table, df in new_dfs.items():
                table.append(df)
        by_day = read_rows_for_batch_dates(
            batch_table, counts_df, col("received_date")
        ).groupBy(*daily_table.keys)
        daily_table.upsert(by_day.agg(F.sum("count").alias("n_requests")))

    requests_df = read_stream(spark, data_dir, "score_requests", pace.files_per_batch)
    run_foreach_batch(requests_df, validate_batch, output, "daily_verdicts", pace)
    return daily_table.read()
