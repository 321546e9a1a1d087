"""Data quality rules: named table-level metrics, each with a pass condition."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    try_divide,
    when,
)

from dealsieve.features import LABEL
from dealsieve.functions.numeric import finite_or_default
from dealsieve.operators.pitch_features import FUNDING, in_tier1_location
from dealsieve.operators.profile import compute_stage_funding_medians
from dealsieve.session import create_local_dataframe

logger = logging.getLogger(__name__)

# The expected percentage of pitches at each stage, and the columns that must not contain nulls.
STAGE_MIX_PCT = {"Pre-seed": 30, "Seed": 50, "Series A": 20}
CRITICAL_COLUMNS = ("funding_stage", "sector", "location", LABEL)


@dataclass(frozen=True)
class QualityRule:
    """A table-level aggregate and the predicate that its value must satisfy."""

    name: str
    observed: Column
    passes: Callable[[float], bool]


def check_rules(df: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Evaluate all rules in a single pass and log a warning for each failure. A null metric fails its rule."""
    observed_values = df.agg(*(rule.observed.cast("double") for rule in rules)).first()
    results = [
        (rule.name, observed, observed is not None and rule.passes(observed))
        for rule, observed in zip(rules, observed_values, strict=True)
    ]
    for name, observed, passed in results:
        if not passed:
            logger.warning("Quality rule %s failed: observed %s", name, observed)
    return create_local_dataframe(
        df.sparkSession, results, "rule_name string, observed double, passed boolean"
    )


def build_pitch_rules(pitches_df: DataFrame) -> list[QualityRule]:
    """Build the ten quality rules that a realistic pitch dataset must satisfy.

    Each ratio is a single division of integers, so floating-point error cannot fail a value that is exactly
    on its threshold.
    """
    funding = finite_or_default(FUNDING)
    sector_counts_df = pitches_df.filter("sector IS NOT NULL").groupBy("sector").count()
    max_sector_share = sector_counts_df.select(F.max("count") / F.sum("count")).scalar()
    n_with_stage = count("funding_stage")
    stage_errors = (
        try_divide(
            F.abs(100 * count_if(col("funding_stage") == stage) - pct * n_with_stage),
            100 * n_with_stage,
        )
        for stage, pct in STAGE_MIX_PCT.items()
    )
    series_a_median, seed_median = compute_stage_funding_medians(
        pitches_df, ["Series A", "Seed"]
    ).values()
    stage_premium = lit(series_a_median).cast("double") - lit(seed_median)
    tier1_premium = avg(when(in_tier1_location(), funding)) - avg(
        when(~in_tier1_location(), funding)
    )
    critical_null_count = sum(count_if(isnull(name)) for name in CRITICAL_COLUMNS)
    null_rates = (
        avg(isnull(column).cast("int"))
        for column in (funding, "team_size", "months_since_founded")
    )

    def expect_no_violations(name: str, condition: Column) -> QualityRule:
        return QualityRule(name, count_if(condition), lambda n_rows: n_rows == 0)

    return [
        QualityRule("class_balance", avg(LABEL), lambda rate: 0.13 <= rate <= 0.17),
        QualityRule("sector_constraint", max_sector_share, lambda share: share <= 0.25),
        QualityRule(
            "stage_distribution", greatest(*stage_errors), lambda error: error <= 0.05
        ),
        QualityRule(
            "funding_stage_correlation", stage_premium, lambda premium: premium > 0
        ),
        QualityRule(
            "tier1_funding_correlation", tier1_premium, lambda premium: premium > 0
        ),
        expect_no_violations(
            "funding_range", funding.isNull() | ~funding.between(100, 5000)
        ),
        expect_no_violations("team_size_range", ~col("team_size").between(2, 20)),
        expect_no_violations(
            "months_range", ~col("months_since_founded").between(3, 36)
        ),
        QualityRule(
            "no_missing_critical", critical_null_count, lambda n_nulls: n_nulls == 0
        ),
        QualityRule(
            "missing_values_controlled",
            greatest(*null_rates),
            lambda rate: rate <= 0.06,
        ),
    ]
