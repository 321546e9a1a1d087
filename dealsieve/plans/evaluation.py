"""Jobs that evaluate and compare models from exported scores, on the validation split unless noted otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from dealsieve.operators import comparison, metrics
from dealsieve.operators.ordering import with_row_number
from dealsieve.plans.inputs import (
    load_exported_scores,
    load_labelled_scores,
    load_validation_scores,
)
from dealsieve.session import checkpoint
from dealsieve.sources.output import Output

BY_MODEL = ("model_name",)


def global_score_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies across all splits by descending score for each model, breaking ties by `startup_id`."""
    scores = load_exported_scores(spark, data_dir).select(
        "model_name", "startup_id", "probability"
    )
    return with_row_number(
        scores, BY_MODEL, [desc("probability"), "startup_id"], "score_rank"
    ).drop("group_size")


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the primary metric, precision at 100: the fraction of positives in each model's top 100."""
    return metrics.compute_precision_at_k(
        load_validation_scores(spark, data_dir), BY_MODEL
    ).select(
        "model_name",
        "n_rows",
        "n_hits",
        "precision_at_100",
        "strict_precision",
        "base_rate",
        "lift_pct",
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall and F1."""
    return metrics.compute_confusion_matrix(
        load_validation_scores(spark, data_dir), BY_MODEL
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return metrics.compute_roc_auc(
        metrics.count_labels_by_score(
            load_validation_scores(spark, data_dir), BY_MODEL
        ),
        BY_MODEL,
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every point of each model's ROC curve."""
    return metrics.compute_roc_curve(load_validation_scores(spark, data_dir), BY_MODEL)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate decision thresholds from 0.10 to 0.89 for each model, and flag the one with the best F1."""
    return metrics.sweep_thresholds(load_validation_scores(spark, data_dir), BY_MODEL)


def evaluate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all six evaluation metrics for every model and split to detect overfitting."""
    group_cols = ["model_name", "split"]
    return metrics.evaluate(load_labelled_scores(spark, data_dir), group_cols).select(
        *group_cols, "n_rows", *metrics.METRICS
    )


def comparison_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a table comparing the metrics of the three model families, and write it to `model_comparison.csv`."""
    matrix = checkpoint(
        comparison.metric_matrix(
            metrics.evaluate(_load_model_family_scores(spark, data_dir), BY_MODEL)
        )
    )
    Output(spark, output_dir).csv("model_comparison", matrix)
    return matrix


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by precision at 100, and compare each against the baselines and the target."""
    return comparison.rank_models(
        metrics.compute_precision_at_k(
            load_validation_scores(spark, data_dir), BY_MODEL
        )
    )


def wide_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot the scores of the three model families to one row per company, and write `val_predictions.csv`."""
    scores = _load_model_family_scores(spark, data_dir)
    best_model = comparison.select_best_model(
        metrics.compute_precision_at_k(scores, BY_MODEL)
    )
    pivoted_scores = checkpoint(comparison.pivot_scores(scores, best_model))
    Output(spark, output_dir).csv("val_predictions", pivoted_scores)
    return pivoted_scores


def _load_model_family_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_validation_scores(spark, data_dir).filter(
        col("model_name").isin(*comparison.MODEL_NAMES)
    )
