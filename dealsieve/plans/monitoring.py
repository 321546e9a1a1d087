"""Model monitoring jobs: prediction log drift, live precision, and training-serving skew."""

import logging
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dealsieve.features import CATEGORICAL_FEATURES, FEATURES, LABEL, NUMERIC_FEATURES
from dealsieve.functions.dates import utc_week_start
from dealsieve.operators import drift, predictions
from dealsieve.operators.drift import SAMPLE_COUNT_COLUMNS
from dealsieve.operators.fairness import live_precision
from dealsieve.operators.metrics import estimate_roc_auc
from dealsieve.operators.predictions import (
    MONITORED_CATEGORICAL_COLUMNS,
    MONITORED_MEASURES,
    MONITORED_NUMERIC_COLUMNS,
)
from dealsieve.operators.reshape import union_all
from dealsieve.operators.splits import filter_labelled
from dealsieve.plans.inputs import (
    load_labelled_startups,
    log_halves,
    load_logged_predictions,
)
from dealsieve.plans.labelling import merge_labels
from dealsieve.plans.scoring import score_and_log_applicants
from dealsieve.session import checkpoint, run_concurrently, create_local_dataframe
from dealsieve.sources.drift_page import (
    MAX_LISTED_SEGMENTS,
    render_drift_page,
    render_monitoring_page,
)
from dealsieve.sources.output import Output
from dealsieve.sources.tables import read_table

logger = logging.getLogger(__name__)

VERDICT_COLUMNS = ("drift_score", "drifted", "n_drifted", "dataset_drift")


def monitor_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the older half of the prediction log with the newer half, and write the monitoring report.

    The `monitoring` report contains window sizes, mean drift and the positive-rate alert. Also writes
    `live_precision.csv`, which checks each sector and location against the minimum precision threshold.
    """
    output = Output(spark, output_dir)
    log_df = log_halves(spark, data_dir)
    drift_df = drift.compute_mean_drift(log_df, MONITORED_MEASURES)
    report_rows = output.report("monitoring", drift_df)
    for row in report_rows:
        if row.alert:
            logger.warning(
                "The rate of positive decisions moved by %.1f points.", row.drift
            )

    precision_df = checkpoint(live_precision(log_df))
    output.csv("reports/live_precision", precision_df)
    if filter_labelled(log_df).isEmpty():
        logger.warning("No label is known yet, so precision can't be checked.")
    elif n_below_floor := precision_df.filter("below_floor").count():
        logger.warning("%d segments are below the precision floor.", n_below_floor)
    return create_local_dataframe(spark, report_rows, drift_df.schema)


def run_monitoring_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Monitor the deployed model end to end: score and log applicants, merge outcomes, and write an HTML report.

    The labelled log is written to the `applications` subdirectory, and reruns leave it unchanged.
    Returns the metrics shown in `monitoring_report.html`: drift in the positive rate and three means between the
    reference and current windows, and live precision per sector and location against the minimum threshold.
    """
    output = Output(spark, output_dir)
    score_and_log_applicants(spark, data_dir, output.folder, model_dir=model_dir)
    log_output = Output(spark, output.path("applications"))
    merge_labels(
        log_output.prediction_log(), read_table(spark, data_dir, "outcomes"), log_output
    )

    log_df = log_halves(spark, log_output.folder)
    drift_df, precision_df, has_labels = run_concurrently(
        spark,
        lambda: checkpoint(drift.compute_mean_drift(log_df, MONITORED_MEASURES)),
        lambda: checkpoint(live_precision(log_df)),
        lambda: not filter_labelled(log_df).isEmpty(),
    )
    worst_segments = precision_df.orderBy(
        "live_precision", "dimension", "segment"
    ).take(MAX_LISTED_SEGMENTS)
    html = render_monitoring_page(
        drift_df.collect(), worst_segments, precision_df.count(), has_labels
    )
    output.text("monitoring_report.html", html)

    drift_exprs = (
        "reference_rows + current_rows AS n_rows",
        "reference_mean",
        "current_mean",
        "drift",
    )
    section_dfs = [
        drift_df.selectExpr(
            "'drift' AS section",
            "measure AS item",
            *drift_exprs,
            "double(NULL) AS live_precision",
            "alert",
        ),
        precision_df.selectExpr(
            "dimension section",
            "segment item",
            "n_rows",
            "live_precision",
            "below_floor alert",
        ),
    ]
    return output.table("monitoring_lines", union_all(section_dfs))


def drift_report_page(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `drift_report.html`: the positive-rate alert, and distributions and tests of the six monitored columns.

    Returns the figures behind the page, one row per column, with the bars of its chart as `distribution`.
    """
    log_df = log_halves(spark, data_dir)
    cumulative_counts, category_shares, mean_drift_rows = run_concurrently(
        spark,
        lambda: drift.compute_cumulative_counts(log_df, MONITORED_NUMERIC_COLUMNS),
        lambda: drift.compute_category_shares(log_df, MONITORED_CATEGORICAL_COLUMNS),
        lambda: drift.compute_mean_drift(log_df, MONITORED_MEASURES).collect(),
    )
    numeric_drift_df = drift.compute_numeric_drift(
        cumulative_counts, MONITORED_NUMERIC_COLUMNS
    )
    bins_df = drift.build_quantile_bins(cumulative_counts, MONITORED_NUMERIC_COLUMNS)
    verdicts_df = drift.drift_verdicts(
        numeric_drift_df,
        drift.compute_categorical_drift(category_shares, MONITORED_CATEGORICAL_COLUMNS),
    ).selectExpr(
        "feature",
        "kind",
        *SAMPLE_COUNT_COLUMNS,
        "if(kind = 'number', 'Kolmogorov-Smirnov', 'Chi-square') AS test",
        "coalesce(ks_statistic, chi2_statistic) AS statistic",
        "p_value",
        *VERDICT_COLUMNS,
    )
    verdict_rows, bars = run_concurrently(
        spark,
        verdicts_df.collect,
        drift.build_histogram_bars(bins_df, category_shares).collect,
    )
    distributions = defaultdict(list)
    for bar in sorted(bars, key=lambda bar: bar.position):
        distributions[bar.feature].append(bar)
    Output(spark, output_dir).text(
        "drift_report.html",
        render_drift_page(mean_drift_rows, verdict_rows, distributions),
    )

    report_rows = [
        (*row, [bar.asDict() for bar in distributions[row.feature]])
        for row in verdict_rows
    ]
    distribution_ddl = "distribution array<struct<label: string, n_reference: bigint, n_current: bigint>>"
    return create_local_dataframe(
        spark, report_rows, f"{verdicts_df.schema.toDDL()}, {distribution_ddl}"
    )


def temporal_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank logged predictions by time and split them into an older reference half and a newer current half."""
    return predictions.rank_by_time(load_logged_predictions(spark, data_dir))


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test score, funding and team size for drift using the two-sample Kolmogorov-Smirnov test."""
    drift_df = _compute_numeric_drift(log_halves(spark, data_dir))
    return drift_df.select("feature", *SAMPLE_COUNT_COLUMNS, "ks_statistic", "p_value")


def approx_ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov statistics from sketches, without shuffling the logged values."""
    return drift.estimate_ks(log_halves(spark, data_dir), MONITORED_NUMERIC_COLUMNS)


def wasserstein_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Wasserstein distance for score, funding and team size, in original units and standard deviations."""
    drift_df = _compute_numeric_drift(log_halves(spark, data_dir))
    return drift_df.select(
        "feature", *SAMPLE_COUNT_COLUMNS, "distance", "normed_distance"
    )


def psi_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index for score, funding and team size, binned by reference deciles."""
    cumulative_counts = drift.compute_cumulative_counts(
        log_halves(spark, data_dir), MONITORED_NUMERIC_COLUMNS
    )
    return drift.compute_psi(
        drift.build_quantile_bins(cumulative_counts, MONITORED_NUMERIC_COLUMNS)
    )


def chi2_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test sector, location and stage for drift using the chi-square test."""
    drift_df = _compute_categorical_drift(log_halves(spark, data_dir))
    return drift_df.select(
        "feature", *SAMPLE_COUNT_COLUMNS, "n_levels", "chi2_statistic", "p_value"
    )


def js_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in sector, location and stage using the Jensen-Shannon distance."""
    return _compute_categorical_drift(log_halves(spark, data_dir)).select(
        "feature", *SAMPLE_COUNT_COLUMNS, "js_distance"
    )


def dataset_drift_verdict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag column-level and dataset-level drift in the prediction log, and write `drift_verdicts`."""
    log_df = log_halves(spark, data_dir)
    drift_dfs = run_concurrently(
        spark,
        lambda: _compute_numeric_drift(log_df),
        lambda: _compute_categorical_drift(log_df),
    )
    verdicts_df = drift.drift_verdicts(*drift_dfs).select(
        "feature", "kind", *VERDICT_COLUMNS
    )
    return Output(spark, output_dir).table("drift_verdicts", verdicts_df)


def segment_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sectors and locations whose positive prediction rate changed by more than ten percentage points."""
    return drift.compute_segment_rate_drift(log_halves(spark, data_dir))


def live_segment_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the precision of logged predictions per sector and location against the minimum threshold."""
    return live_precision(load_logged_predictions(spark, data_dir))


def confidence_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of logged scores and the observed success rate in each confidence band."""
    return predictions.summarize_confidence_bands(
        read_table(spark, data_dir, "prediction_log")
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deployed models' weekly ROC AUC in a single pass over the prediction log."""
    labelled_df = filter_labelled(read_table(spark, data_dir, "prediction_log")).filter(
        "ts IS NOT NULL"
    )
    weekly_df = labelled_df.filter(predictions.has_valid_probability()).withColumn(
        "week_start", utc_week_start("ts")
    )
    return estimate_roc_auc(
        weekly_df.withColumnRenamed(LABEL, "true_label"), ["week_start"]
    )


def training_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric feature's distribution between the training set and new applications."""
    return _compute_numeric_drift(
        _load_training_and_applications(spark, data_dir), NUMERIC_FEATURES
    ).selectExpr(
        "feature",
        "n_reference AS n_train",
        "n_current AS n_score",
        "ks_statistic",
        "mean_drift_pct",
    )


def train_score_skew_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare means, missing rates and category values between the training set and new applications."""
    return drift.audit_train_score_skew(
        _load_training_and_applications(spark, data_dir),
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
    )


def _compute_numeric_drift(
    rows: DataFrame, columns: Sequence[str] = MONITORED_NUMERIC_COLUMNS
) -> DataFrame:
    return drift.compute_numeric_drift(
        drift.compute_cumulative_counts(rows, columns), columns
    )


def _compute_categorical_drift(log_df: DataFrame) -> DataFrame:
    return drift.compute_categorical_drift(
        drift.compute_category_shares(log_df, MONITORED_CATEGORICAL_COLUMNS),
        MONITORED_CATEGORICAL_COLUMNS,
    )


def _load_training_and_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.union_reference_and_current(
        load_labelled_startups(spark, data_dir),
        read_table(spark, data_dir, "applicants"),
        FEATURES,
    )
