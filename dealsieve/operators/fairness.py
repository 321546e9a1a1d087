"""Fairness audits that compare model precision across sectors, locations and location tiers.

Audits take scored rows as described in `metrics`, together with the columns that define the segments.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    least,
    lit,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
)

from dealsieve.features import LABEL, SEGMENT_DIMENSIONS
from dealsieve.functions.numeric import compare_rate_gap, is_valid_label
from dealsieve.operators.joins import Lookup
from dealsieve.operators.metrics import compute_precision_at_k
from dealsieve.operators.ordering import get_top_k_per_group
from dealsieve.operators.reshape import explode_segments, union_all, reindex_summary
from dealsieve.policy import (
    MATERIAL_TIER_GAP,
    MAX_TIER_GAP,
    MAX_VARIATION_PCT,
    MIN_AUDIT_ROWS,
    MIN_LIVE_ROWS,
    PRECISION_FLOOR,
    SHORTLIST_SIZE,
)
from dealsieve.session import create_local_dataframe

GROUP = ["dimension", "segment"]

# Row labels for the fairness summary, keyed by dimension column.
SUMMARY_LABELS = {
    "overall": "Overall",
    "sector": "By Sector",
    "location": "By Location",
    "tier1_location": "Tier-1 vs Non-Tier-1",
}


def check_precision_floor(
    precision_df: DataFrame,
    group_cols: Sequence[str],
    min_rows: int = MIN_AUDIT_ROWS,
    floor: float = PRECISION_FLOOR,
) -> DataFrame:
    """Check `compute_precision_at_k` output against `floor`, dropping groups with fewer than `min_rows` rows."""
    return precision_df.filter(col("n_rows") >= min_rows).select(
        *group_cols,
        col("n_rows").alias("sample_count"),
        "precision_at_100",
        (col("precision_at_100") >= floor).alias("passes_floor"),
    )


def audit_segments(
    scores_df: DataFrame, group_cols: Sequence[str], key: str = "startup_id"
) -> DataFrame:
    """Check precision at 100 against the precision floor for each sector and location."""
    segment_cols = [*group_cols, "dimension", "segment"]
    segmented_df = explode_segments(
        scores_df, [*group_cols, key, "true_label", "probability"]
    )
    return check_precision_floor(
        compute_precision_at_k(segmented_df, segment_cols, key), segment_cols
    )


def compute_dispersion(
    audit_df: DataFrame,
    group_cols: Sequence[str],
    max_cv_pct: float = MAX_VARIATION_PCT,
) -> DataFrame:
    """Compute the dispersion of segment precision per group and apply the fairness checks."""
    stats_df = audit_df.groupBy(*group_cols).agg(
        count("*").alias("n_segments"),
        avg("precision_at_100").alias("mean_precision"),
        stddev_pop("precision_at_100").alias("std_deviation"),
        F.min("precision_at_100").alias("min_precision"),
        F.max("precision_at_100").alias("max_precision"),
        F.expr("max(precision_at_100) - min(precision_at_100) AS precision_range"),
        F.expr(
            "try_divide(100 * stddev_pop(precision_at_100), avg(precision_at_100)) AS cv_pct"
        ),
        bool_and("passes_floor").alias("passes_floor"),
    )
    # Round so that summation order can't flip the result when the coefficient of variation is exactly at the limit.
    passes_variance = coalesce(F.round("cv_pct", 10) < max_cv_pct, lit(False))
    return stats_df.withColumns(
        {
            "passes_variance": passes_variance,
            "is_fair": passes_variance & col("passes_floor"),
        }
    )


def compare_tiers(precision_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the tier-1 vs. other precision gap from `compute_precision_at_k` grouped by `tier1_location`."""
    agg_exprs = []
    for tier, flag in (("tier1", 1), ("other", 0)):
        agg_exprs += [
            f"sum(if(tier1_location = {flag}, n_rows, 0)) AS n_{tier}",
            f"sum(if(tier1_location = {flag}, n_top, 0)) AS {tier}_top",
            f"sum(if(tier1_location = {flag}, n_hits, 0)) AS {tier}_hits",
        ]
    tier1_cols = ("tier1_hits", "tier1_top")
    other_cols = ("other_hits", "other_top")
    return (
        precision_df.groupBy(*group_cols)
        .agg(*(F.expr(expr) for expr in agg_exprs))
        .select(
            *group_cols,
            "n_tier1",
            "n_other",
            try_divide(*tier1_cols).alias("tier1_precision"),
            try_divide(*other_cols).alias("other_precision"),
            (try_divide(*tier1_cols) - try_divide(*other_cols)).alias("gap"),
            (compare_rate_gap(tier1_cols, other_cols, MATERIAL_TIER_GAP) < 0).alias(
                "no_material_bias"
            ),
            (compare_rate_gap(tier1_cols, other_cols, MAX_TIER_GAP) < 0).alias(
                "within_limit"
            ),
        )
    )


def compute_audit_precisions(
    scores_df: DataFrame, key: str = "startup_id"
) -> DataFrame:
    """Compute one model's precision at k overall and by sector, location and tier, as input to its audit report."""
    return compute_precision_at_k(
        _explode_audit_segments(scores_df, [key, "true_label", "probability"]),
        GROUP,
        key,
    )


def build_audit_evidence(
    scores_df: DataFrame,
    precision_df: DataFrame,
    population_df: DataFrame,
    key: str = "startup_id",
) -> DataFrame:
    """Return the sample count in `scores_df`, top-scoring IDs and check results per segment of `population_df`.

    `precision_df` is `compute_audit_precisions` of the scores. Segments too small to audit get only a sample count.
    """
    top_k_df = get_top_k_per_group(
        _explode_audit_segments(scores_df, [key, "probability"]),
        GROUP,
        [desc("probability"), key],
        SHORTLIST_SIZE,
    )
    top_ids_df = top_k_df.groupBy(*GROUP).agg(
        sort_array(collect_list(struct("rank", key)))[key].alias("top_ids")
    )
    dimension_by_label = {
        label: dimension for dimension, label in SUMMARY_LABELS.items()
    }
    variance_checks_df = (
        build_audit_summary(precision_df)
        .select("dimension", "passes_variance")
        .replace(dimension_by_label, subset="dimension")
    )
    is_auditable = ~col("dimension").isin(*SEGMENT_DIMENSIONS) | (
        col("n_rows") >= MIN_AUDIT_ROWS
    )
    floor_checks_df = check_precision_floor(
        precision_df.filter(is_auditable), GROUP, min_rows=1
    ).drop("sample_count")
    audited_df = top_ids_df.join(floor_checks_df, GROUP).join(
        broadcast(variance_checks_df), "dimension"
    )

    required_segments = [
        ("overall", "all"),
        ("tier1_location", "1"),
        ("tier1_location", "0"),
    ]
    segments_df = create_local_dataframe(
        scores_df.sparkSession, required_segments, "dimension string, segment string"
    )
    segments_df = segments_df.union(explode_segments(population_df, []).distinct())
    counts_df = segments_df.join(
        precision_df.select(*GROUP, col("n_rows").alias("sample_count")), GROUP, "left"
    )
    return counts_df.fillna(0, "sample_count").join(audited_df, GROUP, "left")


def build_audit_details(precision_df: DataFrame) -> DataFrame:
    """Return the sectors and locations in `compute_audit_precisions` output with enough rows to audit."""
    return _check_segment_precisions(precision_df).selectExpr(
        "initcap(dimension) AS category",
        "segment AS name",
        "precision_at_100",
        "sample_count",
    )


def skipped_segments(precision_df: DataFrame) -> DataFrame:
    """Return the sectors and locations in `compute_audit_precisions` output with too few rows to audit."""
    skipped_df = precision_df.filter(
        col("dimension").isin(*SEGMENT_DIMENSIONS) & (col("n_rows") < MIN_AUDIT_ROWS)
    )
    return skipped_df.selectExpr(
        "initcap(dimension) AS category", "segment AS name", "n_rows AS sample_count"
    )


def build_audit_summary(precision_df: DataFrame) -> DataFrame:
    """Summarize `compute_audit_precisions` output as four results: overall, by sector, by location and by tier."""
    overall_df = precision_df.filter("dimension = 'overall'").select(
        "dimension",
        col("precision_at_100").alias("mean_precision"),
        (col("precision_at_100") >= PRECISION_FLOOR).alias("passes_floor"),
    )
    tier_precision_df = precision_df.filter("dimension = 'tier1_location'").selectExpr(
        "*", "try_cast(segment AS double) AS tier1_location"
    )
    min_tier_precision = least("tier1_precision", "other_precision")
    tier_summary_df = (
        compare_tiers(tier_precision_df, ["dimension"])
        .filter("gap IS NOT NULL")
        .select(
            "dimension",
            min_tier_precision.alias("min_precision"),
            greatest("tier1_precision", "other_precision").alias("max_precision"),
            (min_tier_precision >= PRECISION_FLOOR).alias("passes_floor"),
            col("within_limit").alias("passes_variance"),
        )
    )
    summary_df = union_all(
        [
            overall_df,
            compute_dispersion(_check_segment_precisions(precision_df), ["dimension"]),
            tier_summary_df,
        ]
    )
    return (
        reindex_summary(summary_df, "dimension", list(SUMMARY_LABELS))
        .selectExpr(
            "dimension",
            "mean_precision",
            "std_deviation",
            "min_precision",
            "max_precision",
            "passes_floor",
            "dimension = 'overall' OR passes_variance AS passes_variance",
        )
        .replace(SUMMARY_LABELS, subset=["dimension"])
    )


def with_review_flags(df: DataFrame, failing_segments_df: DataFrame) -> DataFrame:
    """Add `sector_flagged`, `location_flagged` and `flagged_for_review` from failing (dimension, segment) pairs."""
    failing_lookup = Lookup.of(failing_segments_df.select("dimension", "segment"))
    flag_cols = [f"{dimension}_flagged" for dimension in SEGMENT_DIMENSIONS]
    for dimension, flag_col in zip(SEGMENT_DIMENSIONS, flag_cols, strict=True):
        segments_df = failing_lookup.table.filter(col("dimension") == dimension)
        df = failing_lookup.part(
            segments_df.selectExpr(f"segment AS {dimension}", f"true AS {flag_col}")
        ).attach(df, dimension)
    return df.fillna(False, flag_cols).withColumn(
        "flagged_for_review", F.expr(" OR ".join(flag_cols))
    )


def live_precision(
    predictions_df: DataFrame,
    min_rows: int = MIN_LIVE_ROWS,
    floor: float = PRECISION_FLOOR,
) -> DataFrame:
    """Compute the precision of labeled predictions per sector and location. Supports batch and streaming input."""
    return (
        explode_segments(
            predictions_df.filter(is_valid_label(LABEL)), ["prediction", LABEL]
        )
        .groupBy("dimension", "segment")
        .agg(
            count("*").alias("n_rows"),
            F.expr("count_if(prediction = 1) AS n_predicted"),
            F.expr(f"count_if(prediction = 1 AND {LABEL} = 1) AS n_hits"),
        )
        .filter((col("n_rows") >= min_rows) & (col("n_predicted") > 0))
        .withColumn("live_precision", try_divide("n_hits", "n_predicted"))
        .withColumn("below_floor", col("live_precision") < floor)
    )


def _explode_audit_segments(
    scores_df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    return explode_segments(
        scores_df.withColumn("overall", lit("all")), keep_cols, list(SUMMARY_LABELS)
    )


def _check_segment_precisions(precision_df: DataFrame) -> DataFrame:
    return check_precision_floor(
        precision_df.filter(col("dimension").isin(*SEGMENT_DIMENSIONS)),
        ["dimension", "segment"],
    )
