"""Queries over tracked training runs, whose params, tags and metrics are arrays of (key, value) entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    to_json,
    try_element_at,
    when,
)

from dealsieve.functions.text import slugify
from dealsieve.operators.joins import Lookup
from dealsieve.operators.ordering import get_latest_per_key, with_row_number
from dealsieve.policy import TARGET_PRECISION

REGISTRY_SCHEMA = (
    "registered_name string, version_number bigint, run_id string,"
    " precision_at_100 double, is_latest boolean, is_best boolean"
)

# The keys each validation metric is logged under, as (comparison run key, packaging run key).
METRIC_KEYS = {
    "precision_at_100": ("val_precision_at_100", "precision_at_100"),
    "auc": ("val_auc", "auc_roc"),
    "f1_score": ("val_f1", "f1_score"),
    "accuracy": ("val_accuracy", "accuracy"),
}

DOCUMENT_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def last_logged_value(entries_column: str, *keys: str) -> Column:
    """Return the last value logged for the first of `keys` that has an entry, even if that value is null."""

    def get_last_entry(key: str) -> Column:
        return try_element_at(
            F.filter(entries_column, lambda entry: entry["key"] == key), lit(-1)
        )

    return coalesce(*(get_last_entry(key) for key in keys))["value"]


def metric(*keys: str) -> Column:
    """Return a metric's `last_logged_value`, replacing NaN and infinities with null."""
    value = last_logged_value("metrics", *keys)
    return when(F.abs(value) < float("inf"), value)


def flatten_runs(runs_df: DataFrame) -> DataFrame:
    """Return one row per run, with its main parameters and validation metrics as columns."""
    flattened_df = runs_df.select(
        "run_id",
        "experiment_name",
        "status",
        last_logged_value("tags", "model_type").alias("model_type"),
        *(
            last_logged_value("params", name).alias(name)
            for name in ("max_depth", "n_estimators")
        ),
        *(metric(*keys).alias(name) for name, keys in METRIC_KEYS.items()),
        metric("train_auc").alias("train_auc"),
    )
    return flattened_df.selectExpr(
        "* EXCEPT (train_auc)", "train_auc - auc AS overfit_gap"
    )


def get_best_and_latest_runs(runs_df: DataFrame) -> DataFrame:
    """Return each experiment's best and latest runs among the finished runs scored by precision at 100."""
    scored_df = _filter_finished_runs(runs_df).withColumn(
        "score", metric(*METRIC_KEYS["precision_at_100"])
    )
    best_and_latest_df = (
        scored_df.filter("score IS NOT NULL")
        .groupBy("experiment_name")
        .agg(
            count("*").alias("n_candidates"),
            expr("min(struct(-score, started_at, run_id, score)) AS best"),
            expr("max(struct(started_at, run_id, score)) AS last"),
        )
    )
    return best_and_latest_df.selectExpr(
        "experiment_name",
        "n_candidates",
        "best.run_id AS best_run_id",
        "best.score AS best_score",
        f"best.score >= {TARGET_PRECISION}D AS beats_target",
        "last.run_id AS latest_run_id",
        "last.score AS latest_score",
    )


def assign_model_versions(runs_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Return the registry with each new finished run of a known model type added as that model's next version.

    Registered runs keep their version number, so a late-arriving run never changes what a version refers to.
    """
    candidates_df = _finished_runs_with_model_type(runs_df).select(
        slugify("model_type").alias("registered_name"),
        "started_at",
        "run_id",
        metric("val_precision_at_100").alias("precision_at_100"),
    )
    registered_df = registry_df.selectExpr(
        "registered_name", "version_number AS known", "run_id", "precision_at_100"
    )
    combined_df = candidates_df.join(registered_df, "run_id", "left_anti").unionByName(
        registered_df, allowMissingColumns=True
    )
    order_by = [asc_nulls_last("known"), "started_at", "run_id"]
    versions_df = with_row_number(
        combined_df, ["registered_name"], order_by, "version_number"
    )
    best_versions_df = (
        versions_df.filter("precision_at_100 IS NOT NULL")
        .groupBy("registered_name")
        .agg(
            expr(
                "min_by(version_number, struct(-precision_at_100, version_number)) AS best_version"
            )
        )
    )
    joined_df = Lookup.of(best_versions_df).attach(versions_df, "registered_name")
    return joined_df.selectExpr(
        "registered_name",
        "version_number",
        "run_id",
        "precision_at_100",
        "version_number = group_size AS is_latest",
        "version_number <=> best_version AS is_best",
    )


def build_result_documents(runs_df: DataFrame) -> DataFrame:
    """Build a JSON `document` per experiment describing the latest model of each type and the best among them.

    Runs are first deduplicated by model type, so document size does not depend on the number of runs.
    """
    candidates_df = _finished_runs_with_model_type(runs_df).select(
        "experiment_name",
        col("model_type").alias("name"),
        "started_at",
        "run_id",
        metric("val_precision_at_100").alias("precision_at_100"),
        metric("val_auc").alias("auc_roc"),
        metric("val_f1").alias("f1_score"),
        metric("val_accuracy").alias("accuracy"),
        struct(
            metric("n_train_samples").alias("train_samples"),
            metric("n_val_samples").alias("val_samples"),
            metric("n_features").alias("n_features"),
        ).alias("dataset_info"),
    )
    scored_df = candidates_df.filter("precision_at_100 IS NOT NULL")
    latest_models_df = get_latest_per_key(
        scored_df, ["experiment_name", "name"], ["started_at", "run_id"]
    )
    model_fields = "name, run_id, precision_at_100, auc_roc, f1_score"
    best_model_expr = f"struct({model_fields}, precision_at_100 >= {TARGET_PRECISION}D AS beats_target) AS best_model"
    experiments_df = latest_models_df.groupBy("experiment_name").agg(
        count("*").alias("n_models"),
        expr(
            f"min_by(struct(started_at AS training_date, dataset_info, {best_model_expr}),"
            " struct(-precision_at_100, started_at, run_id)) AS best"
        ),
        expr(
            f"sort_array(collect_list(struct({model_fields}, accuracy))) AS all_models"
        ),
    )
    payload = struct(
        "experiment_name",
        "best.training_date",
        "best.dataset_info",
        "best.best_model",
        "all_models",
    )
    return experiments_df.withColumn(
        "document", to_json(payload, DOCUMENT_JSON_OPTIONS)
    ).selectExpr(
        "experiment_name",
        "n_models",
        "best.best_model.name AS best_model",
        "best.best_model.run_id AS best_run_id",
        "best.best_model.precision_at_100 AS best_precision",
        "best.best_model.beats_target",
        "document",
    )


def _filter_finished_runs(runs_df: DataFrame) -> DataFrame:
    return runs_df.filter("status = 'FINISHED'")


def _finished_runs_with_model_type(runs_df: DataFrame) -> DataFrame:
    return (
        _filter_finished_runs(runs_df)
        .withColumn("model_type", last_logged_value("tags", "model_type"))
        .filter("model_type IS NOT NULL")
    )
