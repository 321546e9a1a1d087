"""Experiment tracking jobs that read the runs table, which the training jobs append to."""

from pyspark.sql import DataFrame, SparkSession

from dealsieve.models.store import ModelStore
from dealsieve.operators import runs
from dealsieve.session import checkpoint
from dealsieve.sources.output import Output
from dealsieve.sources.tables import read_table


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each experiment's best and latest finished run, to decide which model to deploy."""
    return runs.get_best_and_latest_runs(read_table(spark, data_dir, "experiment_runs"))


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all tracked runs into one table of hyperparameters and metrics for comparison."""
    return runs.flatten_runs(read_table(spark, data_dir, "experiment_runs"))


def register_model_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add finished runs to `model_registry` as numbered versions, flagging the latest and best per model name."""
    return ModelStore(Output(spark, output_dir)).register(
        read_table(spark, data_dir, "experiment_runs")
    )


def experiment_result_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON document per experiment to `experiment_documents.json`: its latest models and the best."""
    documents = checkpoint(
        runs.build_result_documents(read_table(spark, data_dir, "experiment_runs"))
    )
    Output(spark, output_dir).json_lines(
        "experiment_documents", documents.select("document")
    )
    return documents
