"""Streaming jobs over the prediction log: rates, drift alerts, live precision and shortlists."""

import time
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_diff, expr, lit, trunc

from dealsieve.functions.dates import week_start, utc_date
from dealsieve.functions.numeric import finite_or_default
from dealsieve.operators.daily_drift import (
    DAILY_DRIFT_SCHEMA,
    RANGES_SCHEMA,
    Reference,
    build_cdf_ranges,
    daily_drift,
    value_profile,
)
from dealsieve.operators.fairness import live_precision
from dealsieve.operators.ordering import get_latest_per_key
from dealsieve.operators.predictions import (
    MONITORED_NUMERIC_COLUMNS,
    TIME_ORDER_COLUMNS,
    answered,
    shortlists,
    weekly_standings,
    with_reference_flag,
)
from dealsieve.operators.reshape import union_all
from dealsieve.session import cached, checkpoint
from dealsieve.sources import storage
from dealsieve.sources.output import Output
from dealsieve.sources.tables import read_table, get_table_path
from dealsieve.streaming.log_follower import LogFollower
from dealsieve.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_newer_records,
    read_rows_for_batch_dates,
)

DAYS_OF_LATENESS = 1

STANDINGS_SCHEMA = "week_start date, company_id bigint, log_id bigint, ts timestamp, probability double"
SHORTLIST_SCHEMA = "week_start date, shortlist_rank int, company_id bigint, log_id bigint, probability double"


def stream_daily_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each day's final volume, positive rate and feature means to `daily_rates` exactly once.

    A day is finalized once a row at least 24 hours past its end has arrived and all available files have been
    processed, in any order. Later rows do not change a finalized day. `running_days` holds the running aggregates.
    With a trigger interval, the job processes available files, publishes and sleeps in a loop until interrupted.
    """
    output = Output(spark, output_dir)
    while True:
        log = LogFollower(output, data_dir, replace(pace, interval=None))
        rates_df = _compute_window_rates(
            _drop_null_timestamps(answered(log.rows)),
            F.window("ts", "1 day"),
            "log_date",
        )
        running_df = log.keep_current(
            rates_df,
            output.stored_table("running_days", rates_df.schema, ["log_date"]),
            "running_days",
        )
        latest_date = running_df.select(F.max("log_date")).scalar()
        finalized_df = running_df.filter(
            date_diff(latest_date, "log_date") > DAYS_OF_LATENESS
        )
        rates_table = output.append_new("daily_rates", finalized_df, ["log_date"])
        if not pace.interval:
            return rates_table.read()
        time.sleep(pace.seconds(spark))


def stream_sliding_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain seven-day positive rates and feature means per sector in `sliding_rates`, including all late data."""
    output = Output(spark, output_dir)
    log = LogFollower(output, data_dir, pace)
    predictions_df = _drop_null_timestamps(answered(log.rows)).filter(
        "sector IS NOT NULL"
    )
    rates_df = _compute_window_rates(
        predictions_df, F.window("ts", "7 days", "1 day"), "window_start", "sector"
    ).drop("n_positive")
    month = trunc("window_start", "month").alias("month")
    table = output.stored_table(
        "sliding_rates", rates_df.schema, ["window_start", "sector"], month
    )
    return log.keep_current(rates_df, table, "sliding_rates")


def stream_segment_precision(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain precision per sector and location in `segment_precision`, checked against the minimum threshold."""
    output = Output(spark, output_dir)
    log = LogFollower(output, data_dir, pace)
    precision_df = live_precision(answered(log.rows))
    table = output.stored_table(
        "segment_precision", precision_df.schema, ["dimension", "segment"]
    )
    return log.keep_current(precision_df, table, "segment_precision")


def stream_drift_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Compare each day's predictions with a fixed reference, and upsert drift metrics and alerts into `daily_drift`.

    The reference is the older half of the log at the time of the first run, saved as `reference_profile`.
    Each batch appends its daily value counts to `daily_profiles`, and drift is recomputed for the affected days.
    """
    output = Output(spark, output_dir)
    log = LogFollower(output, data_dir, pace)
    reference = Reference.of(_get_or_create_reference_profile(output, data_dir))
    drift_table = output.stored_table(
        "daily_drift", DAILY_DRIFT_SCHEMA, ["log_date", "measure"]
    )
    keys = ["batch_number", "log_date", "measure", "value"]
    week = week_start("log_date").alias("week")

    def update_daily_drift(batch_df: DataFrame, batch_id: int) -> None:
        profiles_df = value_profile(
            batch_df.withColumn("log_date", utc_date("ts")), ["log_date"]
        )
        with cached(
            profiles_df.withColumn("batch_number", lit(batch_id).cast("bigint"))
        ) as new_profiles_df:
            profiles_table = output.append_new(
                log.own("daily_profiles"), new_profiles_df, keys, week
            )
            with cached(
                daily_drift(
                    read_rows_for_batch_dates(
                        profiles_table, new_profiles_df, col("log_date")
                    ),
                    reference,
                )
            ) as drift_df:
                drift_table.upsert(drift_df)

    log.run(
        _drop_null_timestamps(answered(log.rows)), update_daily_drift, "daily_drift"
    )
    return drift_table.read()


def stream_weekly_shortlist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each week's top 100 companies in `live_shortlists`.

    Each batch is ranked together with the existing shortlists. Other companies can only qualify if a shortlisted
    company's score drops. In that case the week is re-ranked from `weekly_standings`, which holds all companies' scores.
    """
    output = Output(spark, output_dir)
    week = col("week_start").alias("week")
    scores_table = output.stored_table(
        "weekly_standings", STANDINGS_SCHEMA, ["week_start", "company_id"], week
    )
    shortlist_table = output.stored_table(
        "live_shortlists", SHORTLIST_SCHEMA, ["week_start", "shortlist_rank"], week
    )

    def update_shortlists(batch_df: DataFrame, batch_id: int) -> None:
        with cached(weekly_standings(batch_df)) as batch_scores_df:
            current_df = append_newer_records(
                scores_table, batch_scores_df, TIME_ORDER_COLUMNS, batch_id
            )
        new_scores_df = current_df.select(
            *scores_table.keys, col("probability").alias("now")
        )
        shortlisted_df = checkpoint(
            shortlist_table.read_partitions_of(current_df).join(
                new_scores_df, scores_table.keys, "left"
            )
        )
        rerank_df = scores_table.read_partitions_of(
            shortlisted_df.filter("now < probability")
        )
        # Shortlist rows have no timestamp, so any other row for the same week and company takes precedence.
        candidates_df = get_latest_per_key(
            union_all([shortlisted_df, current_df, rerank_df]),
            scores_table.keys,
            TIME_ORDER_COLUMNS,
        )
        shortlist_table.rewrite_partitions(shortlists(candidates_df))

    log = LogFollower(output, data_dir, pace)
    log.run(
        log.rows.select("log_id", "company_id", "ts", "probability"),
        update_shortlists,
        "live_shortlists",
    )
    return shortlist_table.read()


def _drop_null_timestamps(log_df: DataFrame) -> DataFrame:
    return log_df.filter("ts IS NOT NULL")


def _compute_window_rates(
    predictions_df: DataFrame, window: Column, date_col: str, *group_cols: str
) -> DataFrame:
    """Compute volume, positive rate and feature means per window and group, with the window start as `date_col`."""
    rates_df = predictions_df.groupBy(window, *group_cols).agg(
        count("*").alias("n_rows"),
        expr("count_if(prediction = 1) AS n_positive"),
        expr("count_if(prediction = 1) / count(*) AS positive_rate"),
        *(
            avg(finite_or_default(name)).alias(f"mean_{name}")
            for name in MONITORED_NUMERIC_COLUMNS
        ),
    )
    return rates_df.select(
        utc_date("window.start").alias(date_col), *rates_df.columns[1:]
    )


def _get_or_create_reference_profile(output: Output, data_dir: str) -> DataFrame:
    """Load the reference profile, creating it only on the first run so that restarts use the same baseline."""
    path = get_table_path(output.folder, "reference_profile")
    marker_path = storage.join(path, "_FIXED")
    if not storage.exists(output.spark, marker_path):
        log_df = _drop_null_timestamps(
            answered(read_table(output.spark, data_dir, "prediction_log"))
        )
        output.table(
            "reference_profile",
            build_cdf_ranges(
                value_profile(with_reference_flag(log_df).filter("in_reference"))
            ),
        )
        storage.write_text(output.spark, marker_path, "")
    return output.spark.read.schema(RANGES_SCHEMA).parquet(path)
