"""Production training jobs. Each run is tracked and its model is saved to the output directory's model store."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from dealsieve.features import LABEL
from dealsieve.models.holdout import Holdout
from dealsieve.models.logistic import LogisticSettings
from dealsieve.models.package import Package
from dealsieve.models.serving import (
    PREDICTION_COLUMNS,
    load_deployed,
    smoke_test,
    with_predictions,
)
from dealsieve.models.store import DEFAULT_EXPERIMENT, ModelStore, Run
from dealsieve.models.trees import PRODUCTION_FOREST, TreeSettings
from dealsieve.operators.outcomes import label_first_applications
from dealsieve.operators.runs import METRIC_KEYS
from dealsieve.operators.splits import summarize_splits, with_split
from dealsieve.plans.inputs import build_startup_holdout
from dealsieve.policy import SEED, TARGET_PRECISION
from dealsieve.session import cached, run_concurrently, create_local_dataframe
from dealsieve.sources.output import Output
from dealsieve.sources.requests import (
    accepted_requests,
    check_requests,
    rejected_requests,
)
from dealsieve.sources.tables import read_table

# Maps each metric column to the key logged by comparison runs. Keys are prefixed with the split name.
SPLIT_METRIC_KEYS = {
    "accuracy": "accuracy",
    "precision_score": "precision",
    "recall_score": "recall",
    "f1_score": "f1",
    "auc": "auc",
    "precision_at_100": "precision_at_100",
}

SHOWN_METRICS = (
    "train_auc",
    "val_auc",
    "val_accuracy",
    "val_f1",
    "val_precision_at_100",
)
EXPERIMENT_SCHEMA = (
    "model_name string, run_id string, n_train bigint, n_val bigint, n_test bigint, n_features int, "
    + "".join(f"{name} double, " for name in SHOWN_METRICS)
    + "is_best boolean, beats_target boolean"
)


def run_tracked_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Train the baseline, a decision tree and the random forest with fixed hyperparameters, tracking each as a run.

    Each model is saved under its run id and registered as the next version of its name. Previous runs are kept.
    `experiment_results.json` summarizes the dataset, the best model and all three runs. Returns one row per model.
    """
    store = ModelStore(Output(spark, output_dir))
    holdout = build_startup_holdout(spark, data_dir)
    splits = {row.split: row for row in summarize_splits(holdout.rows).collect()}
    model_settings = (LogisticSettings(), TreeSettings(), PRODUCTION_FOREST)
    runs = run_concurrently(
        spark,
        *(
            partial(_train_comparison_model, store, holdout, splits, settings)
            for settings in model_settings
        ),
    )
    store.register(store.record(experiment, runs))

    best_run = max(runs, key=_val_precision)
    store.output.document(
        "experiment_results",
        _build_experiment_document(experiment, splits, runs, best_run),
    )
    rows = [
        (
            run.package.model_type,
            run.package.run_id,
            *(splits[name].n_rows for name in ("train", "val", "test")),
            run.package.encoder.n_inputs,
            *(run.metrics.get(name) for name in SHOWN_METRICS),
            run is best_run,
            _val_precision(run) >= TARGET_PRECISION,
        )
        for run in runs
    ]
    return create_local_dataframe(spark, rows, EXPERIMENT_SCHEMA)


def train_and_package_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Train the production random forest and publish it as the package used for scoring.

    Reloads the published package through its pointer and returns its scores for all labelled companies.
    """
    store = ModelStore(Output(spark, output_dir))
    holdout = build_startup_holdout(spark, data_dir)
    store.publish(_train_and_save_forest(store, holdout, experiment))
    deployed_model = load_deployed(spark, store.output.folder)
    return holdout.scored_by({"probability": deployed_model}).withColumn(
        "model_version", lit(deployed_model.run_id)
    )


def release_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Train, package, smoke-test and publish a new random forest, then use it to score all pending requests.

    If the saved package fails the smoke test, the job raises and the previous model stays deployed. Predictions
    are written to `release_responses`, and invalid requests are appended to `rejected_requests`.
    """
    output = Output(spark, output_dir)
    store = ModelStore(output)
    requests = read_table(spark, data_dir, "score_requests")
    run_id = _train_and_save_forest(
        store, build_startup_holdout(spark, data_dir), experiment
    ).run_id
    package = store.load(run_id)
    smoke_test(spark, package)
    store.publish(package)
    with cached(check_requests(requests)) as checked_requests:
        output.append_new(
            "rejected_requests", rejected_requests(checked_requests), ["request_id"]
        )
        predictions = with_predictions(package, accepted_requests(checked_requests))
        return output.table(
            "release_responses", predictions.select("request_id", *PREDICTION_COLUMNS)
        )


def retrain_on_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Label first applications with their 18-month outcomes, retrain the random forest and rescore all companies.

    Writes the training set to `outcome_training_set`, partitioned by split. Companies without a known outcome
    go to the `unlabelled` split. The model is tracked and saved, but not published.
    """
    output = Output(spark, output_dir)
    applications = read_table(spark, data_dir, "applicants")
    outcomes = read_table(spark, data_dir, "outcomes")
    with cached(label_first_applications(applications, outcomes)) as first_applications:
        split_applications = with_split(first_applications, "company_id").fillna(
            {"split": "unlabelled"}
        )
        companies = output.table(
            "outcome_training_set", split_applications, partition_by="split"
        )
    forest = _train_and_save_forest(
        ModelStore(output), Holdout.prepare(companies, "company_id"), experiment
    )
    return forest.score(companies).select(
        "company_id", "application_id", LABEL, "split", "probability"
    )


def _train_and_save_forest(
    store: ModelStore, holdout: Holdout, experiment: str
) -> Package:
    """Train and save the production random forest. The run is logged last so every run has a saved model."""
    forest = Package.train(holdout.training, PRODUCTION_FOREST)
    _, val_metrics = run_concurrently(
        store.spark,
        lambda: store.save(forest),
        lambda: holdout.metrics(holdout.scores(forest, "val")).first(),
    )
    metrics = (
        {key: val_metrics[name] for name, (_, key) in METRIC_KEYS.items()}
        if val_metrics
        else {}
    )
    store.record(
        experiment, [Run(forest, metrics, tags={"primary_metric": "precision_at_100"})]
    )
    return forest


def _train_comparison_model(
    store: ModelStore,
    holdout: Holdout,
    splits: Mapping[str, Row],
    settings: LogisticSettings | TreeSettings,
) -> Run:
    """Train and save one model, then evaluate it on the train and validation splits."""
    package = Package.train(holdout.training, settings)
    store.save(package)
    metrics = {
        "training_time_seconds": package.training_seconds,
        "n_features": package.encoder.n_inputs,
        "n_train_samples": splits["train"].n_rows,
        "n_val_samples": splits["val"].n_rows,
    }
    for row in holdout.metrics(holdout.scores(package, "train", "val")).collect():
        metrics |= {
            f"{row.split}_{key}": row[name] for name, key in SPLIT_METRIC_KEYS.items()
        }
    tags = {
        "model_type": package.model_type,
        "primary_metric": "precision_at_100",
        "random_seed": SEED,
        "training_date": package.started_at.isoformat(),
    }
    return Run(package, metrics, tags)


def _val_precision(run: Run) -> float:
    return run.metrics.get("val_precision_at_100", 0.0)


def _build_experiment_document(
    experiment: str, splits: Mapping[str, Row], runs: Sequence[Run], best: Run
) -> dict:
    def summarize_run(run: Run) -> dict:
        metrics = {
            name: run.metrics.get(val_key) for val_key, name in METRIC_KEYS.values()
        }
        return {"name": run.package.model_type, "run_id": run.package.run_id, **metrics}

    n_rows = sum(row.n_rows for row in splits.values())
    return {
        "experiment_name": experiment,
        "training_date": best.package.started_at.isoformat(),
        "dataset_info": {
            "total_samples": n_rows,
            **{f"{split}_samples": row.n_rows for split, row in splits.items()},
            "n_features": best.package.encoder.n_inputs,
            "success_rate": sum(row.n_positive for row in splits.values()) / n_rows,
            "random_seed": SEED,
        },
        "best_model": {
            **summarize_run(best),
            "beats_target": _val_precision(best) >= TARGET_PRECISION,
        },
        "all_models": [summarize_run(run) for run in runs],
    }
