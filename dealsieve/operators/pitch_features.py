"""Features and a rule-based score derived from raw pitches. Funding amounts are in thousands of dollars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from dealsieve.features import LABEL
from dealsieve.functions.numeric import clip, finite_or_default
from dealsieve.operators.joins import Lookup
from dealsieve.operators.percentiles import exceeds_percentile

FUNDING = "initial_funding_amount"

# The locations and sectors that investors favour.
TIER1_LOCATIONS = ("Silicon Valley", "NYC", "Boston")
HOT_SECTORS = ("AI", "Fintech")

# Funding matches its stage if its relative deviation from the stage's range midpoint is below this tolerance.
FUNDING_TOLERANCE = 0.5

# Exclusive "top 30%" cutoff for both the position in a stage's funding range and the capital efficiency rank.
TOP_PERCENTILE_THRESHOLD = 0.70

# Lift score parameters: base score, increment per matching rule, and bounds.
BASE_LIFT = 0.03
LIFTS = {
    "seed": 0.04,
    "series_a": 0.12,
    "tier1_location": 0.08,
    "hot_sector": 0.06,
    "well_funded": 0.05,
    "efficient": 0.04,
    "established": 0.03,
}
LIFT_BOUNDS = (0.01, 0.50)
ESTABLISHED_AFTER_MONTHS = 18


def in_tier1_location() -> Column:
    """Return whether the pitch is from a tier-1 location; false for a null location."""
    return coalesce(col("location").isin(*TIER1_LOCATIONS), lit(False))


def in_hot_sector() -> Column:
    """Return whether the pitch's sector is in `HOT_SECTORS`; false for a null sector."""
    return coalesce(col("sector").isin(*HOT_SECTORS), lit(False))


def with_capital_efficiency(pitches_df: DataFrame) -> DataFrame:
    """Null out non-finite funding and add `capital_efficiency`, the funding per team member."""
    return pitches_df.withColumns(
        {
            FUNDING: finite_or_default(FUNDING),
            "capital_efficiency": try_divide(finite_or_default(FUNDING), "team_size"),
        }
    )


def derive_features(pitches_df: DataFrame, stage_ranges_df: DataFrame) -> DataFrame:
    """Add the five derived features to each pitch. Ratios are null if an operand is missing or the divisor is 0."""
    relative_deviation = try_divide(
        F.abs(col(FUNDING) - col("mid_funding")), "mid_funding"
    )
    matches_stage = when(
        col("mid_funding") != 0,
        coalesce(relative_deviation < FUNDING_TOLERANCE, lit(False)),
    )
    stages_per_year = try_divide(
        col("stage_index") + 1, col("months_since_founded") / 12
    )
    return _with_stage_range(pitches_df, stage_ranges_df).select(
        *(name for name in pitches_df.columns if name != LABEL),
        "capital_efficiency",
        in_tier1_location().cast("int").alias("tier1_location"),
        in_hot_sector().cast("int").alias("hot_sector"),
        matches_stage.cast("int").alias("stage_funding_match"),
        stages_per_year.alias("progression_speed"),
        LABEL,
    )


def compute_funding_range_positions(
    pitches_df: DataFrame, stage_ranges_df: DataFrame
) -> DataFrame:
    """Clip each pitch's funding to its stage's range and compute its min-max scaled position in that range."""
    funding = col(FUNDING)
    low = col("min_funding")
    high = col("max_funding")
    clipped = clip(funding, low, high)
    position = try_divide(clipped - low, high - low)
    return _with_stage_range(pitches_df, stage_ranges_df).select(
        "pitch_id",
        clipped.alias("clipped_funding"),
        (clipped != funding).alias("was_clipped"),
        position.alias("range_position"),
        (position > TOP_PERCENTILE_THRESHOLD).alias("top_funded"),
    )


def compute_lift_scores(pitches_df: DataFrame, stage_ranges_df: DataFrame) -> DataFrame:
    """Compute each pitch's rule-based success probability. Rules that evaluate to null contribute 0."""
    rules = {
        "seed": col("funding_stage") == "Seed",
        "series_a": col("funding_stage") == "Series A",
        "tier1_location": in_tier1_location(),
        "hot_sector": in_hot_sector(),
        "well_funded": col(FUNDING) > col("mid_funding"),
        "efficient": exceeds_percentile(
            with_capital_efficiency(pitches_df),
            "capital_efficiency",
            TOP_PERCENTILE_THRESHOLD,
        ),
        "established": col("months_since_founded") > ESTABLISHED_AFTER_MONTHS,
    }
    score = sum(
        (when(rules[name], lift).otherwise(0.0) for name, lift in LIFTS.items()),
        lit(BASE_LIFT),
    )
    clipped_score = clip(score, *(lit(bound) for bound in LIFT_BOUNDS))
    return _with_stage_range(pitches_df, stage_ranges_df).select(
        "pitch_id", clipped_score.alias("lift_score")
    )


def _with_stage_range(pitches_df: DataFrame, stage_ranges_df: DataFrame) -> DataFrame:
    ranges_df = stage_ranges_df.selectExpr(
        "*", "(min_funding + max_funding) / 2 AS mid_funding"
    )
    return Lookup.of(ranges_df).attach(
        with_capital_efficiency(pitches_df), "funding_stage"
    )
