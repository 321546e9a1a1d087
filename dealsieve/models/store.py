"""File-based store for model packages, run history, the model registry and the live model pointer.

models/<run id>/          one immutable package per run
deployed/                 a copy of the live package
run_id.txt                the live package's run id
experiment_runs.parquet   every recorded run
model_registry.parquet    numbered versions per model name
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dealsieve.models.package import Package
from dealsieve.operators.runs import REGISTRY_SCHEMA, assign_model_versions
from dealsieve.session import create_local_dataframe
from dealsieve.sources import storage
from dealsieve.sources.output import Output
from dealsieve.sources.tables import get_table_schema

RUN_ID_FILE = "run_id.txt"
DEFAULT_EXPERIMENT = "startup-screening"


@dataclass(frozen=True)
class Run:
    """A finished training run."""

    package: Package
    metrics: Mapping[str, float | None]
    tags: Mapping[str, object]


class ModelStore:
    """A model store backed by a single output directory."""

    def __init__(self, output: Output):
        self.output, self.spark = output, output.spark

    def save(self, package: Package) -> None:
        """Save a package under its run id."""
        package.save(self.spark, self.output.path("models", package.run_id))

    def load(self, run_id: str) -> Package:
        """Load the package for `run_id`."""
        return Package.load(self.spark, self.output.path("models", run_id))

    def publish(self, package: Package) -> None:
        """Deploy a saved package. The pointer is updated last, so an interruption leaves the previous model live."""
        package.save(self.spark, self.output.path("deployed"))
        self.output.text(RUN_ID_FILE, package.run_id)

    def live_run_id(self) -> str | None:
        """Return the live model's run id, or None if nothing has been published."""
        pointer_path = self.output.path(RUN_ID_FILE)
        return (
            storage.read_text(self.spark, pointer_path).strip()
            if storage.exists(self.spark, pointer_path)
            else None
        )

    def record(self, experiment: str, runs: Sequence[Run]) -> DataFrame:
        """Append new runs to `experiment_runs` and return the full table."""
        rows = [
            (
                run.package.run_id,
                experiment,
                run.package.started_at,
                "FINISHED",
                [(key, str(value)) for key, value in run.package.params.items()],
                [(key, str(value)) for key, value in run.tags.items()],
                list(run.metrics.items()),
            )
            for run in runs
        ]
        new_runs_df = create_local_dataframe(
            self.spark, rows, get_table_schema("experiment_runs")
        ).coalesce(1)
        return self.output.append_new("experiment_runs", new_runs_df, ["run_id"]).read()

    def register(self, runs_df: DataFrame) -> DataFrame:
        """Assign each unregistered run the next version for its model name, and return the registry."""
        registry = self.output.stored_table(
            "model_registry", REGISTRY_SCHEMA, ["run_id"]
        )
        registry.rewrite_partitions(assign_model_versions(runs_df, registry.read()))
        return registry.read()
