"""Package a model with everything needed for scoring: its encoder, hyperparameters and run ID."""

import json
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dealsieve.features import DEFAULTS
from dealsieve.models.forest import Forest
from dealsieve.models.logistic import Logistic, LogisticSettings
from dealsieve.models.training_set import TrainingSet
from dealsieve.models.trees import TreeSettings
from dealsieve.operators.encoding import LAYOUT_SCHEMA, MEDIANS_SCHEMA, Encoder
from dealsieve.session import run_concurrently
from dealsieve.sources import storage
from dealsieve.sources.output import Output
from dealsieve.sources.tables import get_table_path

MANIFEST = "manifest.json"


@dataclass(frozen=True)
class Package:
    """A fitted model that scores rows of raw features."""

    model: Forest | Logistic
    encoder: Encoder
    model_type: str
    params: Mapping[str, object]
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    training_seconds: float | None = None

    @classmethod
    def train(
        cls, training: TrainingSet, settings: LogisticSettings | TreeSettings
    ) -> "Package":
        """Fit a model and assign it a new run ID."""
        started_at = datetime.now(UTC)
        timer_start = time.monotonic()
        model = settings.fit(training)
        timing = {
            "started_at": started_at,
            "training_seconds": time.monotonic() - timer_start,
        }
        return cls(
            model, training.encoder, settings.model_type, settings.params(), **timing
        )

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Impute missing numeric values with the training medians and add the probability of label 1 as `output_col`."""
        return self.model.score(df, self.encoder, output_col)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, its medians and layout, and an input example, then write the manifest last."""
        output = Output(spark, folder)
        # Clear the manifest first so that an interrupted save cannot leave a loadable mix of old and new files.
        output.text(MANIFEST, "{}")
        table_writers = (
            partial(output.table, name, df.coalesce(1))
            for name, df in self.encoder.tables().items()
        )
        run_concurrently(
            spark, partial(self.model.save, output, self.run_id), *table_writers
        )
        output.document("input_example", DEFAULTS)
        manifest = {
            "run_id": self.run_id,
            "model_type": self.model_type,
            "params": self.params,
            "started_at": self.started_at.isoformat(),
            "training_seconds": self.training_seconds,
        }
        output.text(MANIFEST, json.dumps(manifest, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Package":
        """Load a package saved in `folder`. Raise FileNotFoundError if it is missing or incomplete."""
        path = storage.join(folder, MANIFEST)
        manifest = (
            json.loads(storage.read_text(spark, path))
            if storage.exists(spark, path)
            else {}
        )
        if not manifest:
            raise FileNotFoundError(f"There is no complete model package in {folder}.")
        manifest["started_at"] = datetime.fromisoformat(manifest["started_at"])
        model_cls = (
            Logistic
            if manifest["model_type"] == LogisticSettings.model_type
            else Forest
        )
        medians_df = spark.read.schema(MEDIANS_SCHEMA).parquet(
            get_table_path(folder, "medians")
        )
        layout_df = spark.read.schema(LAYOUT_SCHEMA).parquet(
            get_table_path(folder, "layout")
        )
        components = run_concurrently(
            spark,
            partial(model_cls.load, spark, folder),
            partial(Encoder.from_tables, medians_df, layout_df),
        )
        return cls(*components, **manifest)
