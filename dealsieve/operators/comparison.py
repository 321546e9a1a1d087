"""Model comparison and selection. Inputs named `metrics_df` have one row per `model_name`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    inline,
    lit,
    nullifzero,
    row_number,
    struct,
    when,
)

from dealsieve.functions.numeric import percent_change
from dealsieve.policy import (
    CLOSE_PRECISION,
    HEURISTIC_PRECISION,
    MINIMUM_PRECISION,
    TARGET_PRECISION,
)

LOGISTIC, TREE, FOREST = MODEL_NAMES = (
    "logistic_regression",
    "decision_tree",
    "random_forest",
)
PROBABILITY_COLUMNS = {
    LOGISTIC: "lr_probability",
    TREE: "dt_probability",
    FOREST: "rf_probability",
}

# Tie-break order for models with equal precision: deploy the one that generalises best.
DEPLOYMENT_PREFERENCE = (FOREST, LOGISTIC, TREE)

METRIC_TITLES = {
    "accuracy": "Accuracy",
    "precision_score": "Precision",
    "recall_score": "Recall",
    "f1_score": "F1-Score",
    "auc": "AUC-ROC",
    "precision_at_100": "Precision@100",
}


def metric_matrix(
    metrics_df: DataFrame, models: Sequence[str] = MODEL_NAMES
) -> DataFrame:
    """Pivot to one row per metric and one column per model, rounded to four decimals. Missing metrics are null."""
    metrics_struct = struct(*METRIC_TITLES)
    wide_df = metrics_df.agg(
        *(
            F.max(when(col("model_name") == name, metrics_struct)).alias(name)
            for name in models
        )
    )
    row_structs = (
        struct(
            lit(title).alias("metric"),
            *(expr(f"round(`{name}`.{metric}, 4) `{name}`") for name in models),
        )
        for metric, title in METRIC_TITLES.items()
    )
    return wide_df.select(inline(array(*row_structs)))


def rank_models(
    metrics_df: DataFrame, tie_break_order: Sequence[str] = MODEL_NAMES
) -> DataFrame:
    """Rank models by precision@100 and compare each with the baselines and the target.

    Ties follow `tie_break_order`, with unlisted models last, sorted by name in code point order.
    """
    precision = col("precision_at_100")
    tie_break_rank = nullifzero(
        array_position(lit(list(tie_break_order)), col("model_name"))
    )
    rank_window = Window.orderBy(
        precision.desc(), tie_break_rank.asc_nulls_last(), "model_name"
    )
    status = (
        when(precision >= TARGET_PRECISION, "target_met")
        .when(precision >= CLOSE_PRECISION, "close")
        .when(precision > HEURISTIC_PRECISION, "above_baseline")
        .otherwise("not_above_baseline")
    )
    return metrics_df.select(
        "model_name",
        precision,
        row_number().over(rank_window).alias("model_rank"),
        percent_change(precision, "base_rate").alias("vs_random_pct"),
        percent_change(precision, lit(HEURISTIC_PRECISION)).alias("vs_heuristic_pct"),
        (TARGET_PRECISION - precision).alias("gap_to_target"),
        status.alias("status"),
        (precision >= MINIMUM_PRECISION).alias("meets_minimum"),
    )


def select_best_model(metrics_df: DataFrame) -> str:
    """Return the model family in `MODEL_NAMES` with the highest precision@100."""
    candidates_df = metrics_df.filter(col("model_name").isin(*MODEL_NAMES))
    precision_by_model = dict(
        candidates_df.select("model_name", "precision_at_100").collect()
    )
    return max(DEPLOYMENT_PREFERENCE, key=lambda name: precision_by_model.get(name, -1))


def pivot_scores(
    scores_df: DataFrame, best_model: str, key_col: str = "startup_id"
) -> DataFrame:
    """Pivot to one row per key, with a probability column per model family plus `best_model_probability`."""
    probability_exprs = (
        F.max(when(col("model_name") == name, col("probability"))).alias(column)
        for name, column in PROBABILITY_COLUMNS.items()
    )
    wide_df = scores_df.groupBy(key_col).agg(
        F.max("true_label").alias("true_label"), *probability_exprs
    )
    return wide_df.withColumn(
        "best_model_probability", col(PROBABILITY_COLUMNS[best_model])
    )


def unpivot_scores(wide_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot each `pivot_scores` row into one row per model family, with `model_name` and `probability`."""
    renamed_df = wide_df.withColumnsRenamed(
        {column: name for name, column in PROBABILITY_COLUMNS.items()}
    )
    return renamed_df.unpivot(
        list(id_cols), list(MODEL_NAMES), "model_name", "probability"
    )
