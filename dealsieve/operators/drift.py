"""Drift metrics between a reference sample and a current sample.

Operators take both samples as one DataFrame with a boolean `in_reference` column, so a single scan covers both.
They use only finite numbers and non-null strings, and aggregate to value counts before sorting.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, try_divide, when

from dealsieve.functions.numeric import (
    compare_rate_gap,
    finite_or_default,
    percent_drift,
)
from dealsieve.functions.significance import chi_square_p_value, kolmogorov_p_value
from dealsieve.operators.ordering import with_running_totals, get_top_k_per_group
from dealsieve.operators.quantiles import SKETCH_POINTS, build_quantile_sketch
from dealsieve.operators.reshape import (
    explode_segments,
    unpivot_finite_values,
    unpivot_columns,
    unpivot_string_values,
    union_all,
    reindex_summary,
)
from dealsieve.policy import DRIFT_THRESHOLD, RATE_ALERT_GAP
from dealsieve.session import checkpoint, create_local_dataframe

SAMPLE_COUNT_COLUMNS = ("n_reference", "n_current")

# Lower bound on the standard deviation, so a near-constant feature doesn't get an inflated drift score.
MIN_STDDEV = 0.001

# Added to every bin count so that an empty bin doesn't make the population stability index (PSI) infinite.
BIN_SMOOTHING = 0.5


def union_reference_and_current(
    reference_df: DataFrame, current_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union the two samples, adding the `in_reference` flag that this module's operators expect."""
    flagged_reference_df = reference_df.selectExpr(*columns, "true AS in_reference")
    return flagged_reference_df.unionByName(
        current_df.selectExpr(*columns, "false AS in_reference")
    )


def compute_cumulative_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each sample's count and running total per distinct value of the numeric `columns` in one scan."""
    counts_df = checkpoint(
        _count_by_sample(
            unpivot_finite_values(df, columns, ["in_reference"]), "feature", "value"
        )
    )
    return with_running_totals(counts_df, ["feature"], ["value"], SAMPLE_COUNT_COLUMNS)


def compute_numeric_drift(
    cumulative_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the exact KS statistic, Wasserstein distance and mean shift for each column.

    Takes the output of `compute_cumulative_counts`. The Wasserstein distance is the area between the two CDFs.
    With summation by parts it only needs the CDF difference at and just before each value, which avoids reading
    adjacent rows across partitions.
    """
    mean_sql = "try_divide(sum(n_reference * value), sum(n_reference))"
    cumulative_df = cumulative_df.join(
        broadcast(
            cumulative_df.groupBy("feature").agg(F.expr(f"{mean_sql} AS centre"))
        ),
        "feature",
    ).selectExpr(
        "*",
        "value - centre AS centred",
        "abs(try_divide(n_reference_upto, n_reference_total) - try_divide(n_current_upto, n_current_total)) AS gap",
        "abs(try_divide(n_reference_upto - n_reference, n_reference_total)"
        " - try_divide(n_current_upto - n_current, n_current_total)) AS gap_before",
    )
    variance_sql = "try_divide(sum(n_reference * centred * centred), sum(n_reference))"
    summary_df = cumulative_df.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in SAMPLE_COUNT_COLUMNS),
        F.max("gap").alias("ks_statistic"),
        F.expr("abs(sum(centred * (gap_before - gap))) AS distance"),
        F.expr(
            f"if(count_if(n_reference > 0) = 1, 0, sqrt({variance_sql})) AS reference_std"
        ),
        F.expr(f"{mean_sql} AS reference_mean"),
        F.expr("try_divide(sum(n_current * value), sum(n_current)) AS current_mean"),
    )
    return reindex_summary(
        summary_df, "feature", columns, SAMPLE_COUNT_COLUMNS
    ).withColumns(
        {
            "p_value": kolmogorov_p_value(
                col("ks_statistic"), col("n_reference"), col("n_current")
            ),
            "normed_distance": try_divide("distance", "reference_std"),
            "mean_drift_pct": percent_drift("current_mean", "reference_mean"),
        }
    )


def estimate_ks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's Kolmogorov-Smirnov statistic to within 0.003, using a quantile sketch per sample."""
    sketches_df = build_quantile_sketch(
        unpivot_finite_values(df, columns, ["in_reference"]),
        ["feature", "in_reference"],
        "value",
    )
    cdf_diffs_df = sketches_df.selectExpr(
        "feature", "in_reference", "n_values AS n_rows", "explode(points) AS point"
    ).selectExpr(
        "*",
        "sum(if(in_reference, 1, -1)) OVER (PARTITION BY feature ORDER BY point) AS lead",
    )
    summary_df = cdf_diffs_df.groupBy("feature").agg(
        F.expr(
            "max(if(in_reference, n_rows, 0)) + max(if(in_reference, 0, n_rows)) AS n_values"
        ),
        F.expr(
            f"if(min(in_reference) = max(in_reference), NULL, max(abs(lead)) / {SKETCH_POINTS}) AS ks_estimate"
        ),
    )
    return reindex_summary(summary_df, "feature", columns, ["n_values"])


def compute_category_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each sample's count and share for every value of the categorical `columns`."""
    return _with_shares(
        _count_by_sample(
            unpivot_string_values(df, columns, ["in_reference"]), "feature", "value"
        )
    )


def compute_categorical_drift(
    shares_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the chi-square test of homogeneity and the Jensen-Shannon distance for each column.

    Takes the output of `compute_category_shares`.
    """
    # With two samples, a category's two contingency table terms sum to this, so expected counts aren't needed.
    chi2_term = "pow(reference_share - current_share, 2) * reference_total * current_total / (n_reference + n_current)"
    js_term = " + ".join(
        f"if({share} = 0, 0, {share} * ln(2 * {share} / (reference_share + current_share)))"
        for share in ("reference_share", "current_share")
    )
    summary_df = shares_df.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in SAMPLE_COUNT_COLUMNS),
        F.count("*").alias("n_levels"),
        F.expr(f"sum({chi2_term}) AS chi2_statistic"),
        F.expr(f"sqrt(abs(sum({js_term})) / 2) AS js_distance"),
    )
    reindexed_df = reindex_summary(
        summary_df, "feature", columns, [*SAMPLE_COUNT_COLUMNS, "n_levels"]
    )
    return reindexed_df.withColumn(
        "p_value", chi_square_p_value(col("chi2_statistic"), col("n_levels") - 1)
    )


def build_quantile_bins(
    cumulative_df: DataFrame, columns: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Count each sample's values in (`low`, `high`] bins with edges at the exact reference quantiles.

    Takes the output of `compute_cumulative_counts`. Tied quantiles produce fewer bins. The outer bins are
    unbounded, and empty bins are included.
    """
    quantile_index, prev_quantile_index = (
        f"least(({count}) * {n_bins} DIV greatest(n_reference_total, 1), {n_bins - 1})"
        for count in ("n_reference_upto", "n_reference_upto - n_reference")
    )
    quantiles = (
        cumulative_df.filter(f"{quantile_index} > {prev_quantile_index}")
        .select("feature", "value")
        .collect()
    )
    edges = {
        name: sorted(value for feature, value in quantiles if feature == name)
        for name in columns
    }
    bins_df = create_local_dataframe(
        cumulative_df.sparkSession,
        [
            (name, low, high)
            for name in columns
            for low, high in pairwise([-math.inf, *edges[name], math.inf])
        ],
        "feature string, low double, high double",
    )
    binned_df = cumulative_df.join(broadcast(bins_df), "feature").filter(
        "value > low AND value <= high"
    )
    sum_exprs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in SAMPLE_COUNT_COLUMNS
    )
    return union_all([binned_df, bins_df]).groupBy(*bins_df.columns).agg(*sum_exprs)


def compute_psi(bins_df: DataFrame) -> DataFrame:
    """Compute each column's population stability index from the output of `build_quantile_bins`."""
    smoothed_df = bins_df.selectExpr(
        "*",
        *(
            f"(n_{sample} + {BIN_SMOOTHING}D) / sum(n_{sample} + {BIN_SMOOTHING}D) OVER (PARTITION BY feature) AS {sample}"
            for sample in ("reference", "current")
        ),
    )
    is_defined = "sum(n_reference) > 0 AND sum(n_current) > 0"
    return smoothed_df.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in SAMPLE_COUNT_COLUMNS),
        F.expr(f"if({is_defined}, int(count(*)), NULL) AS n_bins"),
        F.expr(
            f"if({is_defined}, sum((`current` - reference) * ln(`current` / reference)), NULL) AS psi"
        ),
    )


def build_histogram_bars(
    bins_df: DataFrame, shares_df: DataFrame, top_k: int = 20
) -> DataFrame:
    """Build each column's histogram bars, with a `position`, a `label` and per-sample counts.

    Takes the outputs of `build_quantile_bins` and `compute_category_shares`. Categories outside a feature's
    `top_k` most frequent are grouped into one bar, so all rows are still counted.
    """
    low, high = (f"format_number({edge}, '#,##0.####')" for edge in ("low", "high"))
    numeric_bars_df = bins_df.selectExpr(
        "feature",
        "row_number() OVER (PARTITION BY feature ORDER BY low) AS position",
        f"""CASE WHEN low > double('-inf') AND high < double('inf') THEN concat({low}, ' to ', {high})
                 WHEN low > double('-inf') THEN concat('above ', {low})
                 WHEN high < double('inf') THEN concat('up to ', {high})
                 ELSE 'all values' END AS label""",
        *SAMPLE_COUNT_COLUMNS,
    )
    frequency_order = [(col("n_reference") + col("n_current")).desc(), "value"]
    top_categories_df = get_top_k_per_group(
        shares_df, ["feature"], frequency_order, top_k, "position"
    )
    labels_df = top_categories_df.selectExpr(
        "feature", "value", "position", "value AS label"
    )
    categorical_bars_df = (
        shares_df.join(broadcast(labels_df), ["feature", "value"], "left")
        .fillna({"position": top_k + 1, "label": "(all other values)"})
        .groupBy("feature", "position", "label")
        .agg(*(F.sum(name).alias(name) for name in SAMPLE_COUNT_COLUMNS))
    )
    return numeric_bars_df.unionByName(categorical_bars_df)


def drift_verdicts(
    numeric_df: DataFrame, categorical_df: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Flag drifted columns, and flag dataset drift when at least half of the columns have drifted.

    Takes the outputs of `compute_numeric_drift` and `compute_categorical_drift`. Uses distances rather than
    p-values, because even negligible differences are statistically significant in a large log.
    """
    scores_df = union_all(
        [
            numeric_df.selectExpr(
                "*",
                "'number' AS kind",
                f"distance / greatest(reference_std, {MIN_STDDEV}D) AS drift_score",
            ),
            categorical_df.selectExpr(
                "*", "'category' AS kind", "js_distance AS drift_score"
            ),
        ]
    )
    flagged_df = scores_df.withColumn(
        "drifted", coalesce(col("drift_score") >= threshold, lit(False))
    )
    return flagged_df.selectExpr(
        "*",
        "int(count_if(drifted) OVER ()) AS n_drifted",
        "2 * count_if(drifted) OVER () >= count(*) OVER () AS dataset_drift",
    )


def mean_shift(mean_col: str, reference_mean_col: str) -> Column:
    """Return the mean drift of a `measure`: percentage points for the positive prediction rate, otherwise percent."""
    drift_pp = 100 * F.abs(col(mean_col) - col(reference_mean_col))
    return when(col("measure") == "prediction", drift_pp).otherwise(
        percent_drift(mean_col, reference_mean_col)
    )


def rate_alert(
    reference_cols: tuple[str, str], current_cols: tuple[str, str]
) -> Column:
    """Check whether two rates, each given as (positives, total) columns, differ by more than 10 percentage points."""
    return compare_rate_gap(reference_cols, current_cols, RATE_ALERT_GAP) > 0


def compute_mean_drift(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute both sample means and their drift for each measure, with an alert flag for `prediction`."""
    long_df = unpivot_columns(df, measures, "double", ["in_reference"]).withColumn(
        "value", finite_or_default("value")
    )
    agg_exprs = []
    for sample, predicate in (
        ("reference", "in_reference"),
        ("current", "NOT in_reference"),
    ):
        agg_exprs += [
            f"count_if({predicate}) AS {sample}_rows",
            f"count(value) FILTER (WHERE {predicate}) AS n_{sample}",
            f"sum(value) FILTER (WHERE {predicate} AND feature = 'prediction') AS {sample}_positives",
            f"avg(value) FILTER (WHERE {predicate}) AS {sample}_mean",
        ]
    means_df = long_df.groupBy(col("feature").alias("measure")).agg(
        *(F.expr(expr) for expr in agg_exprs)
    )
    return reindex_summary(
        means_df, "measure", measures, ["reference_rows", "current_rows"]
    ).select(
        "measure",
        "reference_rows",
        "current_rows",
        "reference_mean",
        "current_mean",
        mean_shift("current_mean", "reference_mean").alias("drift"),
        rate_alert(
            ("reference_positives", "n_reference"), ("current_positives", "n_current")
        ).alias("alert"),
    )


def compute_segment_rate_drift(df: DataFrame) -> DataFrame:
    """Compare the samples' positive prediction rates for each sector and location, flagging large differences."""
    counts_df = (
        explode_segments(df, ["in_reference", "prediction"])
        .groupBy("dimension", "segment")
        .agg(
            *_sample_count_exprs(),
            F.expr("count_if(in_reference AND prediction = 1) AS reference_positives"),
            F.expr(
                "count_if(NOT in_reference AND prediction = 1) AS current_positives"
            ),
        )
    )
    reference_cols = ("reference_positives", "n_reference")
    current_cols = ("current_positives", "n_current")
    return counts_df.select(
        "dimension",
        "segment",
        *SAMPLE_COUNT_COLUMNS,
        try_divide(*reference_cols).alias("reference_rate"),
        try_divide(*current_cols).alias("current_rate"),
        (100 * F.abs(try_divide(*current_cols) - try_divide(*reference_cols))).alias(
            "drift_pp"
        ),
        rate_alert(reference_cols, current_cols).alias("alert"),
    )


def audit_train_score_skew(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Compare missing rates, means and category shares between training (reference) and scoring (current) data."""
    predicates = ("in_reference", "NOT in_reference")
    missing_rates_sql = ", ".join(
        f"avg(int(value IS NULL)) FILTER (WHERE {predicate})"
        for predicate in predicates
    )
    means_sql = ", ".join(
        f"avg(value) FILTER (WHERE {predicate})" for predicate in predicates
    )
    numeric_summary_df = (
        unpivot_columns(df, numeric_cols, "double", ["in_reference"])
        .withColumn("value", finite_or_default("value"))
        .groupBy("feature")
        .agg(
            F.expr(f"array({missing_rates_sql}) AS missing"),
            F.expr(f"array({means_sql}) AS mean"),
        )
    )
    numeric_metrics_df = (
        reindex_summary(numeric_summary_df, "feature", numeric_cols)
        .unpivot("feature", ["missing", "mean"], "measure", "pair")
        .selectExpr(
            "feature",
            "measure",
            "'' AS category",
            "pair[0] AS train_value",
            "pair[1] AS score_value",
        )
    )

    shares_df = _with_shares(
        _count_by_sample(
            unpivot_columns(df, categorical_cols, "string", ["in_reference"]),
            "feature",
            "value",
        )
    )
    categorical_summary_df = shares_df.groupBy("feature").agg(
        F.expr("sum(reference_share * int(value IS NULL)) AS train_value"),
        F.expr("sum(current_share * int(value IS NULL)) AS score_value"),
    )
    reindexed_df = reindex_summary(categorical_summary_df, "feature", categorical_cols)
    missing_rates_df = reindexed_df.selectExpr(
        "*", "'missing' AS measure", "'' AS category"
    )
    category_metrics_df = shares_df.filter("value IS NOT NULL").selectExpr(
        "feature",
        "'level' AS measure",
        "value AS category",
        "reference_share AS train_value",
        "current_share AS score_value",
        "CASE WHEN n_current = 0 THEN 'train' WHEN n_reference = 0 THEN 'score' END AS only_in",
    )
    return union_all(
        [numeric_metrics_df, missing_rates_df, category_metrics_df]
    ).selectExpr(
        "* EXCEPT (only_in)", "score_value - train_value AS difference", "only_in"
    )


def _sample_count_exprs() -> list[Column]:
    return [
        F.expr("count_if(in_reference) AS n_reference"),
        F.expr("count_if(NOT in_reference) AS n_current"),
    ]


def _count_by_sample(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(*_sample_count_exprs())


def _with_shares(counts_df: DataFrame) -> DataFrame:
    """Add each sample's feature total and the row's share of it. Totals have one row per feature and are broadcast."""
    counts_df = checkpoint(counts_df)
    totals_df = counts_df.groupBy("feature").agg(
        F.sum("n_reference").alias("reference_total"),
        F.sum("n_current").alias("current_total"),
    )
    return counts_df.join(broadcast(totals_df), "feature").selectExpr(
        "*",
        "try_divide(n_reference, reference_total) AS reference_share",
        "try_divide(n_current, current_total) AS current_share",
    )
