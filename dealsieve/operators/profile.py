"""Descriptive statistics: row counts, missing values, value counts, summaries and success rates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from dealsieve.features import LABEL, SEGMENT_DIMENSIONS
from dealsieve.functions.numeric import is_finite, label_or_null, percent_change
from dealsieve.operators.ordering import with_running_totals
from dealsieve.operators.quantiles import (
    Median,
    compute_column_medians,
    compute_series_medians,
    build_quantile_sketch,
)
from dealsieve.operators.reshape import (
    explode_segments,
    unpivot_finite_values,
    unpivot_string_values,
    reindex_summary,
)
from dealsieve.operators.splits import filter_labelled
from dealsieve.session import create_local_dataframe


def profile_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with the table's size, class balance and count of null or NaN values in `columns`."""
    missing_count_expr = " + ".join(
        f"count_if({predicate})"
        for predicate in _missing_value_predicates(df, columns).values()
    )
    counts_df = df.selectExpr(
        "count(*) AS n_rows",
        f"count_if({LABEL} = 1) AS n_positive",
        f"count_if({LABEL} = 0) AS n_negative",
        f"{missing_count_expr} AS missing_cells",
    )
    return counts_df.selectExpr(
        "n_rows",
        f"{len(columns)} AS n_columns",
        "n_positive",
        "n_negative",
        "try_divide(n_positive, n_positive + n_negative) AS positive_rate",
        "try_divide(n_negative, n_positive) AS imbalance_ratio",
        "missing_cells",
        f"try_divide(100 * missing_cells, {len(columns)} * n_rows) AS missing_pct",
    )


def summarize_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its ordinal, role (inferred from its data type) and null or NaN count."""
    roles = {
        name: "category" if dtype == "string" else "number" for name, dtype in df.dtypes
    } | {LABEL: "label"}
    predicates = _missing_value_predicates(df, columns)
    counts_df = df.selectExpr(
        "count(*) AS _rows",
        *(f"count_if({predicates[name]}) AS `{name}`" for name in columns),
    )
    stack_args = ", ".join(
        f"'{name}', {i}, '{roles[name]}', `{name}`" for i, name in enumerate(columns, 1)
    )
    unpivoted_df = counts_df.selectExpr(
        "_rows",
        f"stack({len(columns)}, {stack_args}) AS (column_name, ordinal, column_role, n_missing)",
    )
    return unpivoted_df.selectExpr(
        "column_name",
        "ordinal",
        "column_role",
        "_rows - n_missing AS n_present",
        "n_missing",
        "try_divide(n_missing, _rows) AS missing_share",
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, share and frequency rank of each non-null value per column, at any cardinality."""
    counts_df = (
        unpivot_string_values(df, columns)
        .groupBy("feature", "value")
        .agg(count("*").alias("n_rows"))
    )
    order_by = [desc("n_rows"), "value"]
    return with_running_totals(
        counts_df.withColumn("place", lit(1)),
        ["feature"],
        order_by,
        ["place", "n_rows"],
    ).selectExpr(
        "feature AS column_name",
        "value AS category",
        "n_rows",
        "n_rows / n_rows_total AS share",
        "place_upto AS frequency_rank",
    )


def summarize_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, exact median, sample standard deviation, min and max of each column's finite values."""
    medians = compute_column_medians(df, columns)
    median_expr = coalesce(
        *(
            when(col("feature") == name, median.value)
            for name, median in medians.items()
        )
    )
    summary_df = (
        unpivot_finite_values(df, columns)
        .groupBy("feature")
        .agg(
            count("*").alias("n_values"),
            avg("value").alias("mean_value"),
            median_expr.cast("double").alias("median_value"),
            stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return reindex_summary(summary_df, "feature", columns, ["n_values"])


def estimate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate each column's median in a single pass, with a rank error of at most 0.05%."""
    sketch_df = build_quantile_sketch(
        unpivot_finite_values(df, columns), ["feature"], "value", n_points=1
    )
    summary_df = sketch_df.selectExpr(
        "feature", "n_values", "points[0] AS median_estimate"
    )
    return reindex_summary(summary_df, "feature", columns, ["n_values"])


def compute_success_rates(
    df: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Compute the overall and per-segment success rates of labelled rows in a single pass."""
    labelled_df = filter_labelled(df).withColumn("overall", lit("all"))
    overall_placeholder_df = create_local_dataframe(
        df.sparkSession,
        [(None, "overall", "all")],
        f"{LABEL} int, dimension string, segment string",
    )
    return (
        explode_segments(labelled_df, [LABEL], ["overall", *dimensions])
        .unionByName(overall_placeholder_df)
        .groupBy("dimension", "segment")
        .agg(
            count(LABEL).alias("n_rows"), count_if(col(LABEL) == 1).alias("n_positive")
        )
        .withColumn("success_rate", try_divide("n_positive", "n_rows"))
    )


def compute_stage_funding_medians(
    df: DataFrame, stages: Sequence[str]
) -> dict[str, float | None]:
    """Compute the exact median funding per stage for a small number of stages."""
    funded_df = df.filter(
        col("funding_stage").isin(*stages) & is_finite("initial_funding_amount")
    )
    medians = compute_series_medians(
        funded_df, "funding_stage", "initial_funding_amount"
    )
    return {stage: medians.get(stage, Median()).value for stage in stages}


def summarize_stages(df: DataFrame, stage_ranges_df: DataFrame) -> DataFrame:
    """Compute row count, success rate and median funding for each stage in the static lookup, in stage order."""
    stages = dict(stage_ranges_df.select("funding_stage", "stage_index").collect())
    medians = compute_stage_funding_medians(df, list(stages))
    stages_df = create_local_dataframe(
        df.sparkSession,
        [(stage, index, medians[stage]) for stage, index in stages.items()],
        "funding_stage string, stage_index int, median_funding double",
    )
    outcome = label_or_null(LABEL)
    rates_df = (
        df.filter(col("funding_stage").isin(*stages))
        .groupBy("funding_stage")
        .agg(
            count("*").alias("n_rows"),
            count(outcome).alias("n_labelled"),
            avg(outcome).alias("success_rate"),
        )
    )
    return (
        stages_df.join(broadcast(rates_df), "funding_stage", "left")
        .fillna(0, ["n_rows", "n_labelled"])
        .select(
            "funding_stage",
            "stage_index",
            "n_rows",
            "n_labelled",
            "success_rate",
            "median_funding",
        )
        .withColumn("overall_rate", df.select(avg(outcome)).scalar())
        .coalesce(1)
        .sortWithinPartitions("stage_index")
    )


def compare_tier_means(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Compute each measure's mean in tier 1 and other locations, with the difference and percent difference."""
    measures_df = df.select(
        "tier1_location", *(value.alias(name) for name, value in measures.items())
    )
    tier1_value, other_value = (
        when(col("tier1_location") == flag, col("value")) for flag in (1, 0)
    )
    means_df = (
        unpivot_finite_values(measures_df, list(measures), ["tier1_location"])
        .groupBy(col("feature").alias("measure"))
        .agg(
            count(tier1_value).alias("n_tier1"),
            count(other_value).alias("n_other"),
            avg(tier1_value).alias("tier1_mean"),
            avg(other_value).alias("other_mean"),
        )
    )
    return reindex_summary(
        means_df, "measure", list(measures), ["n_tier1", "n_other"]
    ).selectExpr(
        "*",
        "tier1_mean - other_mean AS difference",
        "100 * (try_divide(tier1_mean, other_mean) - 1) AS difference_pct",
    )


def summarize_funding(df: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Compute the exact median funding per stage and the mean funding in tier 1 versus other locations."""
    funded_df = df.filter(
        col("funding_stage").isin(*stages) & is_finite("initial_funding_amount")
    )
    medians = dict.fromkeys(stages, Median()) | compute_series_medians(
        funded_df, "funding_stage", "initial_funding_amount"
    )
    tier_stats = compare_tier_means(
        df, {"funding": col("initial_funding_amount")}
    ).first()
    summary_rows = [
        *(
            (stage, "median", median.n_values, median.value, None, None)
            for stage, median in medians.items()
        ),
        (
            "tier1",
            "mean",
            tier_stats.n_tier1,
            tier_stats.tier1_mean,
            tier_stats.difference,
            tier_stats.difference_pct,
        ),
        ("other", "mean", tier_stats.n_other, tier_stats.other_mean, None, None),
    ]
    stats_schema = (
        "n_values bigint, funding double, difference double, difference_pct double"
    )
    return create_local_dataframe(
        df.sparkSession,
        summary_rows,
        f"segment string, statistic string, {stats_schema}",
    )


def compute_rule_precision(df: DataFrame, is_selected: Column) -> DataFrame:
    """Return a single row with a selection rule's precision on labelled rows and its lift over the base rate."""
    counts_df = filter_labelled(df).agg(
        count("*").alias("n_labelled"),
        count_if(is_selected).alias("n_picked"),
        count_if(is_selected & (col(LABEL) == 1)).alias("n_hits"),
        avg(when(is_selected, col(LABEL))).alias("pick_precision"),
        avg(LABEL).alias("base_rate"),
    )
    return counts_df.withColumn(
        "lift_pct", percent_change("pick_precision", "base_rate")
    )


def _missing_value_predicates(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Map each column to a SQL predicate that matches its null and NaN values."""
    float_columns = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    return {
        name: f"`{name}` IS NULL"
        + (f" OR isnan(`{name}`)" if name in float_columns else "")
        for name in columns
    }
