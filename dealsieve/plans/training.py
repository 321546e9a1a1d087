"""Model exploration jobs: the logistic baseline, decision tree training and tuning, and model comparison.

All use the same seeded split. Medians, feature encoding and models are fitted on the train split only.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dealsieve.features import FEATURES, LABEL
from dealsieve.functions.decisions import predict_label
from dealsieve.models.grid_search import tune_tree
from dealsieve.models.logistic import COEFFICIENTS_SCHEMA, LogisticSettings
from dealsieve.models.package import Package
from dealsieve.models.training_set import TrainingSet
from dealsieve.models.trees import PRODUCTION_FOREST, TreeSettings
from dealsieve.operators import comparison, profile
from dealsieve.operators.comparison import FOREST, LOGISTIC, PROBABILITY_COLUMNS, TREE
from dealsieve.operators.metrics import METRICS, evaluate, sweep_thresholds
from dealsieve.operators.splits import label_counts, summarize_splits
from dealsieve.plans.inputs import load_labelled_startups, build_startup_holdout
from dealsieve.session import checkpoint, run_concurrently, create_local_dataframe
from dealsieve.sources.output import Output

N_LISTED_COEFFICIENTS = 10
N_LISTED_IMPORTANCES = 15


def train_baseline_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the logistic baseline and return every labelled company's split, probability and prediction.

    Writes `baseline_val_predictions.csv` and the package `models/baseline`. Reports the split summary, the train
    split's class balance and success rate by stage, all validation metrics, and the ten largest coefficients.
    """
    output = Output(spark, output_dir)
    holdout = build_startup_holdout(spark, data_dir)
    train_df = holdout.training.rows
    baseline = Package.train(holdout.training, LogisticSettings())
    scores = holdout.scores(baseline).withColumn(
        "prediction", predict_label("probability")
    )
    coefficients = baseline.model.coefficients(spark, baseline.encoder)
    run_concurrently(
        spark,
        lambda: output.report("splits", summarize_splits(holdout.rows)),
        lambda: output.report(
            "train_profile", profile.profile_table(train_df, [*FEATURES, LABEL])
        ),
        lambda: output.csv(
            "reports/train_success_by_stage",
            profile.compute_success_rates(train_df, ["funding_stage"]),
        ),
        lambda: output.report("baseline_val_metrics", holdout.metrics(scores, "val")),
        lambda: output.report(
            "largest_coefficients",
            coefficients.filter(col("size_rank") <= N_LISTED_COEFFICIENTS),
        ),
        lambda: output.csv(
            "baseline_val_predictions", scores.filter("split = 'val'").drop("split")
        ),
        lambda: baseline.save(spark, output.path("models", "baseline")),
    )
    return scores


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline on all labelled companies and rank its features by coefficient.

    Returns an empty DataFrame unless both classes are present.
    """
    startups = load_labelled_startups(spark, data_dir)
    if len(label_counts(startups)) < 2:
        return create_local_dataframe(spark, [], COEFFICIENTS_SCHEMA)
    training_set = TrainingSet.prepare(startups, "startup_id")
    return (
        LogisticSettings().fit(training_set).coefficients(spark, training_set.encoder)
    )


def decision_tree_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a single balanced decision tree, save it as `models/single_tree`, and score all labelled companies."""
    holdout = build_startup_holdout(spark, data_dir)
    tree = Package.train(holdout.training, TreeSettings())
    tree.save(spark, Output(spark, output_dir).path("models", "single_tree"))
    return holdout.scored_by({"probability": tree})


def tree_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid search 72 decision tree configurations with five-fold cross-validation on the train split.

    Refits the best configuration on the full train split, saves it as `models/tuned_tree` and reports its
    validation metrics.
    """
    output = Output(spark, output_dir)
    holdout = build_startup_holdout(spark, data_dir)
    cv_results, tree = tune_tree(holdout.training)
    tree.save(spark, output.path("models", "tuned_tree"))
    output.report(
        "tuned_tree_val_metrics", holdout.metrics(holdout.scores(tree, "val"))
    )
    return cv_results


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production random forest's top 15 features by mean decrease in impurity."""
    return PRODUCTION_FOREST.fit(
        build_startup_holdout(spark, data_dir).training
    ).top_inputs(spark, N_LISTED_IMPORTANCES)


def holdout_test_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the production random forest on the train, val and held-out test splits; write `holdout_scores`."""
    holdout = build_startup_holdout(spark, data_dir)
    forest = Package.train(holdout.training, PRODUCTION_FOREST)
    scores = Output(spark, output_dir).table(
        "holdout_scores", holdout.scored_by({"probability": forest})
    )
    return holdout.metrics(scores).select("split", "n_rows", "n_positive", *METRICS)


def compare_and_select_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the baseline, the tuned tree and the random forest, and select the best by validation precision at 100.

    Saves each model under `models`, with a copy of the selected one at `models/best`. Writes `model_comparison.csv`,
    `val_predictions.csv`, `model_metadata.json` and, for the evaluation jobs, `model_scores`. Reports the model
    ranking against the baselines and the random forest's feature importances. Returns every labelled company's
    scores from all three models.
    """
    output = Output(spark, output_dir)
    holdout = build_startup_holdout(spark, data_dir)
    trainers = {
        LOGISTIC: lambda: Package.train(holdout.training, LogisticSettings()),
        TREE: lambda: tune_tree(holdout.training)[1],
        FOREST: lambda: Package.train(holdout.training, PRODUCTION_FOREST),
    }
    models = dict(
        zip(trainers, run_concurrently(spark, *trainers.values()), strict=True)
    )
    scores = checkpoint(
        holdout.scored_by(
            {PROBABILITY_COLUMNS[name]: model for name, model in models.items()}
        )
    )

    model_scores = output.table(
        "model_scores",
        comparison.unpivot_scores(scores, ["startup_id", "split", "true_label"]),
    )
    val_scores = model_scores.filter("split = 'val'")
    val_metrics = checkpoint(evaluate(val_scores, ["model_name"]))
    best_name = comparison.select_best_model(val_metrics)
    scores = scores.withColumns(
        {
            "best_model": lit(best_name),
            "best_model_probability": col(PROBABILITY_COLUMNS[best_name]),
        }
    )
    models_to_save = {**models, "best": models[best_name]}
    run_concurrently(
        spark,
        *(
            partial(model.save, spark, output.path("models", name))
            for name, model in models_to_save.items()
        ),
        lambda: output.csv("model_comparison", comparison.metric_matrix(val_metrics)),
        lambda: output.csv(
            "val_predictions",
            scores.filter("split = 'val'").drop("split", "best_model"),
        ),
        lambda: output.document(
            "model_metadata",
            _build_selection_metadata(
                best_name, models[best_name], val_scores, val_metrics
            ),
        ),
        lambda: output.report(
            "model_ranking",
            comparison.rank_models(val_metrics, comparison.DEPLOYMENT_PREFERENCE),
        ),
        lambda: output.report(
            "forest_importances",
            models[FOREST].model.top_inputs(spark, N_LISTED_IMPORTANCES),
        ),
    )
    return scores


def _build_selection_metadata(
    name: str, package: Package, val_scores: DataFrame, val_metrics: DataFrame
) -> dict:
    """Build the selected model's metadata, including the threshold that maximizes validation F1."""
    is_selected = col("model_name") == name
    metrics_row = val_metrics.filter(is_selected).first()
    best_threshold_row = (
        sweep_thresholds(val_scores.filter(is_selected), ["model_name"])
        .filter("is_best")
        .first()
    )
    return {
        "selected_model": name,
        "run_id": package.run_id,
        "precision_at_100": metrics_row.precision_at_100 if metrics_row else None,
        "threshold": (
            best_threshold_row.threshold_pct / 100 if best_threshold_row else None
        ),
        "training_date": package.started_at.isoformat(),
        "training_samples": package.encoder.n_rows,
        "validation_samples": metrics_row.n_rows if metrics_row else 0,
    }
