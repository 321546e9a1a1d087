"""Ground-truth labels from the reports that companies file 18 months after their pitch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from dealsieve.features import LABEL, UNKNOWN_LABEL
from dealsieve.functions.numeric import finite_or_default, is_valid_label
from dealsieve.operators.joins import Lookup
from dealsieve.operators.ordering import get_earliest_per_key, get_latest_per_key

# High traction requires all three thresholds: team growth factor, annual revenue and monthly recurring revenue.
MIN_TEAM_FACTOR = 1.25
MIN_REVENUE = 500_000
MIN_MRR = 25_000

# Sort order for reports; later reports supersede earlier ones.
REPORT_ORDER_COLUMNS = ("reported_at", "report_id")


def traction_label() -> Column:
    """Return a report's label: 1 if all three criteria hold, 0 if any fails, -1 if undetermined by missing data."""
    meets_team_growth = col("team_size_now") >= MIN_TEAM_FACTOR * _team_size_at_pitch()
    has_traction = (
        meets_team_growth
        & (finite_or_default("revenue") >= MIN_REVENUE)
        & (finite_or_default("mrr") >= MIN_MRR)
    )
    return coalesce(has_traction.cast("int"), lit(UNKNOWN_LABEL))


def company_labels(reports_df: DataFrame) -> DataFrame:
    """Return the ID, timestamp and label of each company's latest report."""
    labeled_df = reports_df.select(
        "company_id", "report_id", "reported_at", traction_label().alias(LABEL)
    )
    return get_latest_per_key(labeled_df, ["company_id"], REPORT_ORDER_COLUMNS)


def summarize_reports(reports_df: DataFrame) -> DataFrame:
    """Return each company's distinct report count, with the team growth and label from its latest report."""
    team_growth = (col("team_size_now") - _team_size_at_pitch()) / _team_size_at_pitch()
    report_struct = struct(
        "report_id", team_growth.alias("team_growth"), traction_label().alias(LABEL)
    )
    return (
        reports_df.dropDuplicates(["report_id"])
        .groupBy("company_id")
        .agg(
            count("*").alias("n_reports"),
            max_by(report_struct, struct(*REPORT_ORDER_COLUMNS)).alias("last"),
        )
        .select(
            "company_id",
            "last.report_id",
            "n_reports",
            "last.team_growth",
            f"last.{LABEL}",
        )
    )


def label_first_applications(
    applications_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    """Return each company's first application with its label, which is -1 if it has no report.

    Later applications are excluded to avoid target leakage: their features already reflect the outcome.
    """
    first_df = get_earliest_per_key(
        applications_df.filter("company_id IS NOT NULL"),
        ["company_id"],
        ["submitted_at", "application_id"],
    )
    labels_df = company_labels(reports_df).select("company_id", LABEL)
    return first_df.join(labels_df, "company_id", "left").fillna(UNKNOWN_LABEL, [LABEL])


def build_outcome_lookup(reports_df: DataFrame) -> Lookup:
    """Build a lookup of `outcome` and `report_id` for companies whose latest report has a valid label."""
    valid_df = company_labels(reports_df).filter(is_valid_label(LABEL))
    return Lookup.of(
        valid_df.select("company_id", "report_id", col(LABEL).alias("outcome"))
    )


def with_outcomes(log_df: DataFrame, outcome_lookup: Lookup) -> DataFrame:
    """Update the log's labels from `build_outcome_lookup` output, adding `report_id` and `label_change`.

    `label_change` is `corrected` if a valid label changed, `filled` if an unknown one was backfilled, else `kept`.
    """
    label = coalesce("outcome", LABEL)
    label_change = (
        when(label.eqNullSafe(col(LABEL)), "kept")
        .when(is_valid_label(LABEL), "corrected")
        .otherwise("filled")
    )
    return (
        outcome_lookup.attach(log_df, "company_id")
        .withColumns({"label_change": label_change, LABEL: label})
        .drop("outcome")
    )


def _team_size_at_pitch() -> Column:
    size = col("team_size_at_pitch")
    return when(size >= 1, size.cast("double"))
