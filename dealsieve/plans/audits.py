"""Fairness audits of model precision by sector, location and location tier."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dealsieve.features import LABEL, NUMERIC_FEATURES, SEGMENT_DIMENSIONS
from dealsieve.models.package import Package
from dealsieve.models.serving import StandaloneForest, DeployedModel, load_deployed
from dealsieve.models.trees import PRODUCTION_FOREST
from dealsieve.operators import fairness
from dealsieve.operators.encoding import impute_with_medians
from dealsieve.operators.metrics import compute_precision_at_k
from dealsieve.operators.quantiles import compute_column_medians
from dealsieve.plans.inputs import (
    load_segmented_validation_scores,
    build_startup_holdout,
    load_unseen_startups,
)
from dealsieve.policy import MIN_AUDIT_ROWS
from dealsieve.session import cached, checkpoint, run_concurrently
from dealsieve.sources.output import Output
from dealsieve.sources.tables import read_table

logger = logging.getLogger(__name__)


def audit_deployed_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score labelled companies outside the deployed model's training set and write its fairness report.

    Writes `fairness_summary.csv` (also returned), `fairness_details.csv` with one row per sector and location,
    and `skipped_segments.csv` with the segments too small to evaluate. No model is trained.
    """
    return _write_report(
        Output(spark, output_dir),
        _compute_deployed_precisions(spark, data_dir, model_dir),
    )


def audit_trained_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the production forest and audit its fairness on the validation split, keeping the test set held out.

    The package is saved to `models/audited` and reloaded to produce `val_scores`. Writes the same report files as
    `audit_deployed_model`. Returns each group's size, top-scoring companies, precision at 100 and check results.
    """
    output = Output(spark, output_dir)
    holdout = build_startup_holdout(spark, data_dir)
    package_dir = output.path("models", "audited")
    Package.train(holdout.training, PRODUCTION_FOREST).save(spark, package_dir)
    scores = output.table(
        "val_scores",
        _score_for_audit(
            Package.load(spark, package_dir), holdout.rows.filter("split = 'val'")
        ),
    )
    precisions = checkpoint(fairness.compute_audit_precisions(scores))
    _write_report(output, precisions)
    return fairness.build_audit_evidence(scores, precisions, holdout.rows)


def deployed_segment_precision(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return the deployed model's audit details: precision at 100 for each sector and location."""
    return fairness.build_audit_details(
        _compute_deployed_precisions(spark, data_dir, model_dir)
    )


def segment_precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every exported model's precision at 100 in each sector and location against the precision floor."""
    return fairness.audit_segments(
        load_segmented_validation_scores(spark, data_dir), ["model_name"]
    )


def segment_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the dispersion of each exported model's precision across sectors and across locations."""
    return fairness.compute_dispersion(
        segment_precision_at_k(spark, data_dir), ["model_name", "dimension"]
    )


def tier_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each exported model's precision gap between tier-1 and other locations."""
    precisions = compute_precision_at_k(
        _load_tiered_scores(spark, data_dir), ["model_name", "tier1_location"]
    )
    return fairness.compare_tiers(precisions, ["model_name"])


def cross_segment_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit precision at 100 for each combination of sector and location tier."""
    group_cols = ["model_name", "sector", "tier1_location"]
    scores = _load_tiered_scores(spark, data_dir).filter("sector IS NOT NULL")
    return fairness.check_precision_floor(
        compute_precision_at_k(scores, group_cols), group_cols
    )


def review_flags_from_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag applications in segments where the forest is below the precision floor, and write `failing_segments`."""
    scores = load_segmented_validation_scores(spark, data_dir).filter(
        "model_name = 'random_forest'"
    )
    failing_segments = (
        fairness.audit_segments(scores, [])
        .filter("NOT passes_floor")
        .drop("passes_floor")
    )
    failing_segments = Output(spark, output_dir).table(
        "failing_segments", failing_segments
    )
    applications = read_table(spark, data_dir, "applicants").select(
        "application_id", *SEGMENT_DIMENSIONS
    )
    return fairness.with_review_flags(applications, failing_segments).drop(
        *SEGMENT_DIMENSIONS
    )


def _load_tiered_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_segmented_validation_scores(spark, data_dir).filter(
        "tier1_location IN (0, 1)"
    )


def _compute_deployed_precisions(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    model = load_deployed(spark, model_dir or data_dir)
    with cached(
        _score_for_audit(model, load_unseen_startups(spark, data_dir, model))
    ) as scores:
        return checkpoint(fairness.compute_audit_precisions(scores))


def _score_for_audit(model: DeployedModel, startups: DataFrame) -> DataFrame:
    """Return model scores with labels and segments, using the location tier from before imputation."""
    startups = startups.selectExpr("*", "tier1_location AS stated_tier")
    if isinstance(model, StandaloneForest):
        startups = impute_with_medians(
            startups, compute_column_medians(startups, NUMERIC_FEATURES)
        )
    return model.score(startups).selectExpr(
        "startup_id",
        *SEGMENT_DIMENSIONS,
        "stated_tier AS tier1_location",
        f"{LABEL} AS true_label",
        "probability",
    )


def _write_report(output: Output, precisions: DataFrame) -> DataFrame:
    """Write the summary, details and skipped segments of an audit, and return the summary."""
    summary = checkpoint(fairness.build_audit_summary(precisions))
    skipped = fairness.skipped_segments(precisions)
    exports = {
        "fairness_summary": summary,
        "fairness_details": fairness.build_audit_details(precisions),
        "skipped_segments": skipped,
    }
    run_concurrently(
        output.spark, *(partial(output.csv, name, df) for name, df in exports.items())
    )
    if n_skipped := skipped.count():
        logger.warning(
            "%d segments have fewer than %d rows and were not judged.",
            n_skipped,
            MIN_AUDIT_ROWS,
        )
    return summary
