"""Model evaluation metrics for scored rows.

Operators take rows with `true_label` (0 or 1) and `probability`, and return results grouped by `group_cols`,
such as model and split. Score ties are broken by the `key` column in ascending order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    row_number,
)

from dealsieve.functions.decisions import predict_label
from dealsieve.functions.numeric import percent_change, ratio_or_zero
from dealsieve.operators.ordering import with_running_totals, get_top_k_per_group
from dealsieve.operators.quantiles import SKETCH_POINTS, build_quantile_sketch
from dealsieve.operators.reshape import combine_summaries
from dealsieve.policy import DECISION_THRESHOLD, SHORTLIST_SIZE

CLASSIFICATION_METRICS = ("accuracy", "precision_score", "recall_score", "f1_score")
METRICS = (*CLASSIFICATION_METRICS, "auc", "precision_at_100")


def compute_confusion_matrix(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1."""
    counts_df = scores_df.selectExpr(
        "*", "true_label AS positives", "1 - true_label AS negatives"
    )
    return _with_classification_metrics(
        counts_df.groupBy(*group_cols).agg(*_confusion_matrix_exprs(threshold))
    )


def compute_precision_at_k(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    key: str = "startup_id",
    k: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Compute `precision_at_<k>`, the positive rate among the top `k` scores, and its lift over the base rate.

    Groups with fewer than `k` rows use `n_top` as the denominator; `strict_precision` always divides by `k`.
    """
    totals_df = scores_df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"), avg("true_label").alias("base_rate")
    )
    return _with_precision_at_k(totals_df, scores_df, group_cols, key, k)


def count_labels_by_score(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count `positives` and `negatives` per distinct probability, which is sufficient for ROC metrics."""
    return scores_df.groupBy(*group_cols, "probability").agg(
        expr("count_if(true_label = 1) AS positives"),
        expr("count_if(true_label = 0) AS negatives"),
    )


def compute_roc_auc(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC from `count_labels_by_score` output, giving tied pairs half weight."""
    return (
        with_running_totals(counts_df, group_cols, ["probability"], ["negatives"])
        .groupBy(*group_cols)
        .agg(*_auc_exprs())
    )


def estimate_roc_auc(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `auc_estimate`, within 0.003 of the exact AUC, in one pass using a quantile sketch per label.

    Quantiles adapt to the score density, so unlike with fixed bins the error bound holds for any distribution.
    """
    points_df = build_quantile_sketch(
        scores_df, [*group_cols, "true_label"], "probability"
    ).withColumn("probability", explode("points"))
    weighted_counts_df = points_df.groupBy(*group_cols, "probability").agg(
        expr("sum(true_label * n_values) AS positives"),
        expr("sum((1 - true_label) * n_values) AS negatives"),
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy("probability")
    grouped = weighted_counts_df.withColumn(
        "negatives_upto", F.sum("negatives").over(cumulative_window)
    ).groupBy(*group_cols)
    # Each sketch point is weighted by its label's full row count, so scale the class counts back down.
    count_exprs = (
        f"{name} DIV {SKETCH_POINTS} AS {name}" for name in ("n_positive", "n_negative")
    )
    return grouped.agg(*_auc_exprs()).selectExpr(
        *group_cols, *count_exprs, "auc AS auc_estimate"
    )


def compute_roc_curve(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC curve: the origin as point 0, then one point per distinct probability in descending order."""
    counts_df = count_labels_by_score(scores_df, group_cols).withColumn("place", lit(1))
    curve_df = with_running_totals(
        counts_df,
        group_cols,
        [desc("probability")],
        ["place", "positives", "negatives"],
    )
    with_origin_df = curve_df.selectExpr(
        "*",
        "explode(if(place_upto = 1, array(0, 1), array(place_upto))) AS point_number",
    )
    return with_origin_df.selectExpr(
        *group_cols,
        "point_number",
        "if(point_number = 0, NULL, probability) AS threshold",
        "if(point_number = 0, 0, positives_upto) AS tp",
        "if(point_number = 0, 0, negatives_upto) AS fp",
        "try_divide(tp, positives_total) AS tpr",
        "try_divide(fp, negatives_total) AS fpr",
    )


def sweep_thresholds(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    min_pct: int = 10,
    max_pct: int = 89,
) -> DataFrame:
    """Compute precision, recall and F1 per whole-percent threshold; `is_best` marks the lowest that maximizes F1.

    Rows are aggregated once, bucketed by the highest threshold they meet. Later steps use only those 101 buckets.
    """
    # Floating-point error can put the product on either side of an integer, so round and then verify by division.
    nearest_pct = floor(col("probability") * 100 + 0.5)
    bucket = nearest_pct - (col("probability") < nearest_pct / 100).cast("int")
    counts_df = scores_df.groupBy(*group_cols, bucket.alias("reached")).agg(
        count("*").alias("n_rows"), F.sum("true_label").alias("n_positive")
    )
    threshold_counts_df = (
        counts_df.selectExpr(
            "*", f"explode(sequence({min_pct}, {max_pct})) AS threshold_pct"
        )
        .groupBy(*group_cols, "threshold_pct")
        .agg(
            expr("sum(if(reached >= threshold_pct, n_rows, 0)) AS n_picked"),
            expr("sum(if(reached >= threshold_pct, n_positive, 0)) AS n_hits"),
            F.sum("n_positive").alias("n_positive"),
        )
    )
    metrics_df = threshold_counts_df.withColumns(
        {
            "precision_score": ratio_or_zero("n_hits", "n_picked"),
            "recall_score": ratio_or_zero("n_hits", "n_positive"),
            "f1_score": ratio_or_zero(
                expr("2 * n_hits"), expr("n_picked + n_positive")
            ),
        }
    )
    f1_window = Window.partitionBy(*group_cols).orderBy(
        desc("f1_score"), "threshold_pct"
    )
    return metrics_df.withColumn("is_best", row_number().over(f1_window) == 1).drop(
        "n_positive"
    )


def evaluate(
    scores_df: DataFrame, group_cols: Sequence[str], key: str = "startup_id"
) -> DataFrame:
    """Compute all six metrics with their counts and baselines. `scores_df` is read twice, so cache it if costly."""
    cumulative_df = with_running_totals(
        count_labels_by_score(scores_df, group_cols),
        group_cols,
        ["probability"],
        ["negatives"],
    )
    metrics_df = cumulative_df.groupBy(*group_cols).agg(
        *_confusion_matrix_exprs(DECISION_THRESHOLD), *_auc_exprs()
    )
    totals_df = metrics_df.selectExpr(
        "*",
        "n_positive + n_negative AS n_rows",
        "try_divide(n_positive, n_rows) AS base_rate",
    )
    return _with_classification_metrics(
        _with_precision_at_k(totals_df, scores_df, group_cols, key, SHORTLIST_SIZE)
    )


def _confusion_matrix_exprs(threshold: float) -> list[Column]:
    """Build aggregate expressions over `positives` and `negatives` for the four confusion matrix cells."""
    prediction = predict_label("probability", threshold)
    cells = {
        "tn": (1 - prediction) * col("negatives"),
        "fp": prediction * col("negatives"),
        "fn": (1 - prediction) * col("positives"),
        "tp": prediction * col("positives"),
    }
    return [F.sum(n_rows).alias(name) for name, n_rows in cells.items()]


def _with_classification_metrics(confusion_df: DataFrame) -> DataFrame:
    tn, fp, fn, tp = (col(name) for name in ("tn", "fp", "fn", "tp"))
    return confusion_df.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision_score": ratio_or_zero(tp, tp + fp),
            "recall_score": ratio_or_zero(tp, tp + fn),
            "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def _auc_exprs() -> list[Column]:
    """Build class count and AUC aggregates over per-score label counts with a running total of negatives."""
    u_statistic = "sum(positives * (negatives_upto - negatives / 2))"
    return [
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        expr(
            f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) AS auc"
        ),
    ]


def _with_precision_at_k(
    totals_df: DataFrame,
    scores_df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    k: int,
) -> DataFrame:
    """Add the `compute_precision_at_k` metrics to the per-group `totals_df`, which must contain `base_rate`."""
    precision_col = f"precision_at_{k}"
    top_k_df = get_top_k_per_group(scores_df, group_cols, [desc("probability"), key], k)
    hits_df = top_k_df.groupBy(*group_cols).agg(
        count("*").alias("n_top"), F.sum("true_label").alias("n_hits")
    )
    return (
        combine_summaries(group_cols, totals_df, hits_df)
        .selectExpr(
            "*",
            f"try_divide(n_hits, n_top) AS {precision_col}",
            f"n_hits / {k} AS strict_precision",
        )
        .withColumn("lift_pct", percent_change(precision_col, "base_rate"))
    )
