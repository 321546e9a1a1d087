"""Profiling jobs for the training table: size, missing values and success rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dealsieve.features import FEATURES, LABEL
from dealsieve.functions.numeric import finite_or_default, label_or_null
from dealsieve.operators import profile
from dealsieve.sources.tables import read_table

# The analysts' heuristic selects startups at this stage with funding above this threshold, in dollars.
HEURISTIC_STAGE = "Series A"
HEURISTIC_FUNDING = 2_000_000


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, positive rate, class imbalance and missing-value count of the training table."""
    return profile.profile_table(
        read_table(spark, data_dir, "startups"), [*FEATURES, LABEL]
    )


def column_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the role and missing-value statistics of each column in the training table."""
    return profile.summarize_missing_values(
        read_table(spark, data_dir, "startups"), [*FEATURES, LABEL]
    )


def stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the success rate and median funding per funding stage, along with the overall success rate."""
    startups_df = read_table(spark, data_dir, "startups")
    return profile.summarize_stages(
        startups_df, read_table(spark, data_dir, "stage_ranges")
    )


def success_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the success rate of labelled startups overall, by sector and by location."""
    return profile.compute_success_rates(read_table(spark, data_dir, "startups"))


def tier1_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean funding and success rate between startups in tier-1 locations and all others."""
    measures = {
        "initial_funding_amount": col("initial_funding_amount"),
        LABEL: label_or_null(LABEL),
    }
    return profile.compare_tier_means(read_table(spark, data_dir, "startups"), measures)


def heuristic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline heuristic that models must beat: selecting well-funded, late-stage startups."""
    matches_heuristic = (col("funding_stage") == HEURISTIC_STAGE) & (
        finite_or_default("initial_funding_amount") > HEURISTIC_FUNDING
    )
    return profile.compute_rule_precision(
        read_table(spark, data_dir, "startups"), matches_heuristic
    )
