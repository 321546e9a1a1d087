"""Prediction log transformations: valid rows, reference/current windows, confidence bands and shortlists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    try_divide,
    unix_micros,
)

from dealsieve.features import LABEL
from dealsieve.functions.dates import utc_week_start
from dealsieve.functions.decisions import confidence_band
from dealsieve.functions.numeric import is_finite, label_or_null
from dealsieve.operators.ordering import (
    get_latest_per_key,
    with_row_number,
    get_top_k_per_group,
)
from dealsieve.operators.outcomes import company_labels
from dealsieve.operators.quantiles import compute_order_statistics
from dealsieve.operators.reshape import reindex_summary
from dealsieve.policy import CONFIDENCE_BANDS, SHORTLIST_SIZE
from dealsieve.session import checkpoint

# Chronological sort order for log rows. Rows with a null timestamp sort last.
TIME_ORDER_COLUMNS = ("ts", "log_id")
MAX_TIMESTAMP_SENTINEL = 2**63 - 1
SIX_HOURS_IN_MICROS = 6 * 3600 * 10**6

MONITORED_NUMERIC_COLUMNS = ("probability", "initial_funding", "team_size")
MONITORED_CATEGORICAL_COLUMNS = ("sector", "location", "funding_stage")
MONITORED_MEASURES = ("prediction", *MONITORED_NUMERIC_COLUMNS)


def answered(log_df: DataFrame) -> DataFrame:
    """Return the log rows with a non-null prediction and a finite score."""
    return log_df.filter(col("prediction").isNotNull() & is_finite("probability"))


def has_valid_probability() -> Column:
    """Return a predicate for scores in [0, 1], which excludes null, NaN and sentinel values such as -1."""
    return col("probability").between(0, 1)


def with_reference_flag(log_df: DataFrame) -> DataFrame:
    """Add `in_reference`, which is true for the older half of the rows and false for the newer half.

    If the row count is odd, the newer half gets the extra row. Only the boundary row is looked up, so the
    log is neither sorted nor shuffled.
    """
    ts_micros = coalesce(unix_micros("ts"), lit(MAX_TIMESTAMP_SENTINEL))
    sort_keys_df = log_df.select(
        lit(0).alias("all"), ts_micros.alias("moment"), "log_id"
    )
    _, boundaries = compute_order_statistics(
        sort_keys_df,
        "all",
        ["moment", "log_id"],
        lambda sizes: {name: [n // 2] for name, n in sizes.items() if n > 1},
        first_width=SIX_HOURS_IN_MICROS,
    )
    if not boundaries:
        return log_df.withColumn("in_reference", lit(False))
    cutoff_micros, cutoff_id = boundaries[0][0].low
    is_older = (ts_micros < cutoff_micros) | (
        (ts_micros == cutoff_micros) & (col("log_id") <= cutoff_id)
    )
    return log_df.withColumn("in_reference", is_older)


def rank_by_time(log_df: DataFrame) -> DataFrame:
    """Rank rows chronologically and assign each to the reference or current half."""
    ranked_df = with_row_number(
        log_df.select("log_id", "ts"), [], [asc_nulls_last("ts"), "log_id"], "time_rank"
    )
    half_expr = "if(time_rank <= group_size DIV 2, 'reference', 'current') AS half"
    return ranked_df.selectExpr("log_id", "ts", "time_rank", half_expr)


def summarize_confidence_bands(log_df: DataFrame) -> DataFrame:
    """Compute prediction counts and the observed success rate for each confidence band."""
    bands_df = (
        log_df.filter(has_valid_probability())
        .groupBy(confidence_band("probability").alias("confidence"))
        .agg(
            count("*").alias("n_rows"),
            count_if("flagged").alias("n_flagged"),
            count(label_or_null(LABEL)).alias("n_known"),
            avg(label_or_null(LABEL)).alias("success_rate"),
        )
    )
    all_bands_df = reindex_summary(
        bands_df,
        "confidence",
        list(CONFIDENCE_BANDS),
        ["n_rows", "n_flagged", "n_known"],
    )
    share_expr = "try_divide(n_rows, sum(n_rows) OVER ()) AS share"
    return all_bands_df.selectExpr(
        "confidence", "n_rows", share_expr, "n_flagged", "n_known", "success_rate"
    )


def weekly_standings(log_df: DataFrame) -> DataFrame:
    """Return the latest scored row per company and UTC week, adding `week_start`."""
    scored_df = log_df.filter(
        col("ts").isNotNull() & col("company_id").isNotNull() & has_valid_probability()
    )
    return get_latest_per_key(
        scored_df.withColumn("week_start", utc_week_start("ts")),
        ["week_start", "company_id"],
        TIME_ORDER_COLUMNS,
    )


def shortlists(standings_df: DataFrame, size: int = SHORTLIST_SIZE) -> DataFrame:
    """Return each week's top-scoring companies from the output of `weekly_standings`, adding `shortlist_rank`."""
    return get_top_k_per_group(
        standings_df,
        ["week_start"],
        [desc("probability"), "company_id"],
        size,
        "shortlist_rank",
    )


def backtest_shortlists(shortlist_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Compute weekly shortlist precision over the companies with a known outcome.

    Shortlists have a fixed size per week, so they are broadcast to filter the reports without a shuffle.
    """
    shortlist_df = checkpoint(shortlist_df.select("week_start", "company_id"))
    labels_df = company_labels(
        reports_df.join(broadcast(shortlist_df), "company_id", "left_semi")
    )
    return (
        shortlist_df.join(labels_df, "company_id", "left")
        .groupBy("week_start")
        .agg(
            count("*").alias("n_listed"),
            count(label_or_null(LABEL)).alias("n_known"),
            count_if(col(LABEL) == 1).alias("n_hits"),
        )
        .withColumn("shortlist_precision", try_divide("n_hits", "n_known"))
    )
