"""Jobs for raw pitches: feature engineering, data quality checks, profiling and rule-based scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from dealsieve.features import LABEL, SERVICE_VOCABULARY
from dealsieve.operators import pitch_features, profile
from dealsieve.operators.percentiles import with_estimated_percentile, with_percentile
from dealsieve.operators.pitch_features import FUNDING, TOP_PERCENTILE_THRESHOLD
from dealsieve.operators.quality import check_rules, build_pitch_rules
from dealsieve.session import run_concurrently
from dealsieve.sources.output import Output
from dealsieve.sources.tables import read_table

COUNTED_COLUMNS = ("sector", "location", "funding_stage", LABEL)
SUMMARIZED_COLUMNS = (
    FUNDING,
    "team_size",
    "months_since_founded",
    "capital_efficiency",
)
DERIVED_FLAGS = ("tier1_location", "hot_sector", "stage_funding_match")


def build_pitch_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature dataset from raw pitches and write it to `pitch_dataset.csv`.

    Also reports data quality results and class, category, numeric and missing-value statistics. A failed rule
    only raises a warning: no rows are dropped and the dataset is still written.
    """
    output = Output(spark, output_dir)
    features_df = _load_pitch_dataset(spark, data_dir)
    columns = features_df.columns[1:]
    run_concurrently(
        spark,
        lambda: output.csv("pitch_dataset", features_df),
        lambda: output.report("pitch_quality", dataset_quality_rules(spark, data_dir)),
        lambda: output.report(
            "pitch_classes", profile.profile_table(features_df, columns)
        ),
        lambda: output.report("pitch_numbers", numeric_summary(spark, data_dir)),
        lambda: output.report(
            "pitch_gaps", profile.summarize_missing_values(features_df, columns)
        ),
        lambda: output.csv("reports/pitch_categories", value_counts(spark, data_dir)),
    )
    return features_df


def dataset_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check pitches against the ten data quality rules, reporting observed values and warning on failures."""
    pitches_df = read_table(spark, data_dir, "pitches")
    return check_rules(pitches_df, build_pitch_rules(pitches_df))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pitches for each sector, location, stage and label value."""
    return profile.count_values(read_table(spark, data_dir, "pitches"), COUNTED_COLUMNS)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for funding, team size, age and capital efficiency (funding per team member)."""
    pitches_df = pitch_features.with_capital_efficiency(
        read_table(spark, data_dir, "pitches")
    )
    return profile.summarize_numeric_columns(pitches_df, SUMMARIZED_COLUMNS)


def pitch_success_by_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and success rate of labelled pitches by stage and by each derived flag.

    Use this to check whether the derived features have predictive signal before training a model on them.
    """
    return profile.compute_success_rates(
        _load_pitch_dataset(spark, data_dir), ["funding_stage", *DERIVED_FLAGS]
    )


def pitch_funding_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median funding by stage and mean funding by location tier, to check that funding rises with both."""
    pitches_df = read_table(spark, data_dir, "pitches")
    tiered_df = pitches_df.withColumn(
        "tier1_location", pitch_features.in_tier1_location().cast("int")
    )
    return profile.summarize_funding(tiered_df, SERVICE_VOCABULARY["funding_stage"])


def lift_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rule-based success score per pitch from its stage, location, sector, funding, efficiency and age."""
    return pitch_features.compute_lift_scores(
        *_load_pitches_and_ranges(spark, data_dir)
    )


def funding_range_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each pitch's funding to its stage's range, and flag pitches in the top 30% of that range."""
    return pitch_features.compute_funding_range_positions(
        *_load_pitches_and_ranges(spark, data_dir)
    )


def efficiency_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitch's exact capital efficiency percentile, and flag the top 30%."""
    ranked_df = with_percentile(
        _load_capital_efficiency(spark, data_dir),
        "capital_efficiency",
        "efficiency_percentile",
    )
    return ranked_df.withColumn(
        "top_30",
        coalesce(col("efficiency_percentile") > TOP_PERCENTILE_THRESHOLD, lit(False)),
    )


def approx_efficiency_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pitch's capital efficiency percentile without sorting or shuffling the rows."""
    return with_estimated_percentile(
        _load_capital_efficiency(spark, data_dir),
        "capital_efficiency",
        "percentile_estimate",
    )


def _load_pitches_and_ranges(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "pitches"), read_table(
        spark, data_dir, "stage_ranges"
    )


def _load_pitch_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return pitch_features.derive_features(*_load_pitches_and_ranges(spark, data_dir))


def _load_capital_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    pitches_df = read_table(spark, data_dir, "pitches")
    return pitch_features.with_capital_efficiency(pitches_df).select(
        "pitch_id", "capital_efficiency"
    )
