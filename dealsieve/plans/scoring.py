"""Jobs that score with the deployed model and build weekly shortlists from the prediction log.

The model is loaded from `model_dir`, which may be a training job's output directory and defaults to `data_dir`.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from dealsieve.models.serving import (
    PREDICTION_COLUMNS,
    as_log_rows,
    load_deployed,
    with_predictions,
)
from dealsieve.operators.encoding import out_of_bounds, impute_with_defaults
from dealsieve.operators.fairness import live_precision
from dealsieve.operators.predictions import (
    backtest_shortlists,
    shortlists,
    weekly_standings,
)
from dealsieve.operators.reshape import union_all
from dealsieve.plans.inputs import load_unseen_startups
from dealsieve.session import cached
from dealsieve.sources.output import Output
from dealsieve.sources.requests import (
    accepted_requests,
    check_requests,
    rejected_requests,
)
from dealsieve.sources.tables import read_table

logger = logging.getLogger(__name__)


def score_request_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score a batch of raw requests, returning the prediction, probability, confidence band and review flag.

    Writes one row per request to `responses`. Invalid requests get the status `rejected` and no prediction,
    and are also appended to `rejected_requests` with their rejection reasons.
    """
    output = Output(spark, output_dir)
    model = load_deployed(spark, model_dir or data_dir)
    with cached(
        check_requests(read_table(spark, data_dir, "score_requests"))
    ) as checked_requests:
        rejected = rejected_requests(checked_requests)
        output.append_new("rejected_requests", rejected, ["request_id"])
        predictions = with_predictions(model, accepted_requests(checked_requests))
        responses = [
            predictions.selectExpr(
                "request_id", "'scored' AS status", *PREDICTION_COLUMNS
            ),
            rejected.selectExpr("request_id", "'rejected' AS status"),
        ]
        return output.table("responses", union_all(responses))


def score_and_log_applicants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score new applications, imputing missing values with defaults, and append the results to a prediction log.

    Returns the full log, which is stored in the `applications` subdirectory and uses application ids as log ids.
    Applications already in the log are not scored or logged again. Those still outside the request bounds after
    imputation are appended to `refused_applications`.
    """
    output = Output(spark, output_dir)
    model = load_deployed(spark, model_dir or data_dir)
    applications = _impute_and_check_bounds(read_table(spark, data_dir, "applicants"))
    rejected = applications.filter("NOT in_bounds").select(
        "application_id", "company_id", "out_of_bounds"
    )
    if (
        n_rejected := output.append_new(
            "refused_applications", rejected, ["application_id"]
        )
        .read()
        .count()
    ):
        logger.warning(
            "%d applications so far lie outside the request bounds and were not scored.",
            n_rejected,
        )

    prediction_log = output.prediction_log("applications")
    new_applications = prediction_log.not_yet_stored(
        applications.filter("in_bounds"), "application_id"
    )
    prediction_log.append(
        as_log_rows(
            with_predictions(model, new_applications), "application_id", "submitted_at"
        )
    )
    return prediction_log.read().withColumnRenamed("log_id", "application_id")


def replay_segment_precision(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Replay historical companies through the live scoring path and measure precision against their outcomes.

    Outcomes for live traffic take 18 months to arrive, so this estimates a new model's live precision per sector
    and location at deployment time. Companies the model was trained on are excluded.
    """
    model = load_deployed(spark, model_dir or data_dir)
    companies = _impute_and_check_bounds(load_unseen_startups(spark, data_dir, model))
    return live_precision(with_predictions(model, companies.filter("in_bounds")))


def weekly_shortlist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each week's top 100 companies to `shortlists` for analysts, ranked by their latest score that week."""
    columns = [
        "week_start",
        "shortlist_rank",
        "company_id",
        "log_id",
        "sector",
        "probability",
        "flagged",
    ]
    shortlisted = _build_shortlists(spark, data_dir, "sector", "flagged")
    return Output(spark, output_dir).table("shortlists", shortlisted.select(*columns))


def weekly_shortlist_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each week's shortlist against the outcomes reported 18 months later."""
    return backtest_shortlists(
        _build_shortlists(spark, data_dir), read_table(spark, data_dir, "outcomes")
    )


def _impute_and_check_bounds(companies: DataFrame) -> DataFrame:
    """Impute missing values with defaults, then add `out_of_bounds` (features that block scoring) and `in_bounds`."""
    imputed = impute_with_defaults(companies).withColumn(
        "out_of_bounds", out_of_bounds()
    )
    return imputed.withColumn("in_bounds", size("out_of_bounds") == 0)


def _build_shortlists(spark: SparkSession, data_dir: str, *shown: str) -> DataFrame:
    prediction_log = read_table(spark, data_dir, "prediction_log").select(
        "log_id", "company_id", "ts", "probability", *shown
    )
    return shortlists(weekly_standings(prediction_log))
