"""Score with the deployed model to produce a prediction, probability, confidence band and review flag."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dealsieve.features import DEFAULTS, LABEL, UNKNOWN_LABEL
from dealsieve.functions.decisions import confidence_band, predict_label, needs_review
from dealsieve.functions.numeric import truncate_to_int
from dealsieve.models.forest import Forest
from dealsieve.models.package import MANIFEST, Package
from dealsieve.models.store import ModelStore
from dealsieve.policy import CONFIDENCE_BANDS
from dealsieve.session import create_local_dataframe
from dealsieve.sources import storage
from dealsieve.sources.output import Output
from dealsieve.sources.requests import accepted_requests, check_requests
from dealsieve.sources.tables import get_table_path, get_table_schema

PREDICTION_COLUMNS = (
    "prediction",
    "probability",
    "confidence",
    "flagged_for_review",
    "model_version",
)


class SmokeTestError(RuntimeError):
    """Raised when a model package fails the smoke test and must not be published."""


@dataclass(frozen=True)
class StandaloneForest:
    """A deployed forest with no imputation medians, so it can only score rows without missing values."""

    forest: Forest
    run_id: str

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the positive-class probability as `output_col`."""
        return self.forest.with_probability(df, output_col)


DeployedModel = Package | StandaloneForest


def load_deployed(spark: SparkSession, model_dir: str) -> DeployedModel:
    """Load the model in `model_dir`: a model store's live package, a single package, or a `forest_trees` table."""
    store = ModelStore(Output(spark, model_dir))
    if run_id := store.live_run_id():
        return store.load(run_id)
    if storage.exists(spark, storage.join(model_dir, MANIFEST)):
        return Package.load(spark, model_dir)
    if storage.exists(spark, get_table_path(model_dir, "forest_trees")):
        return StandaloneForest(*Forest.load_with_run_id(spark, model_dir))
    raise FileNotFoundError(
        f"No model is deployed in {model_dir}: it has no run id pointer, package or forest_trees."
    )


def with_predictions(model: DeployedModel, df: DataFrame) -> DataFrame:
    """Add `PREDICTION_COLUMNS`. The prediction and confidence band use the unrounded probability."""
    return model.score(df).withColumns(
        {
            "prediction": predict_label("probability"),
            "probability": F.round("probability", 4),
            "confidence": confidence_band("probability"),
            "flagged_for_review": needs_review(),
            "model_version": lit(model.run_id),
        }
    )


def as_log_rows(
    predictions_df: DataFrame, key_col: str, timestamp_col: str
) -> DataFrame:
    """Add the prediction log columns to scored rows, with `key_col` as the log id and the label set to unknown."""
    return predictions_df.withColumns(
        {
            "log_id": col(key_col),
            "ts": col(timestamp_col),
            "team_size": truncate_to_int("team_size"),
            "initial_funding": col("initial_funding_amount"),
            "flagged": col("flagged_for_review"),
            LABEL: lit(UNKNOWN_LABEL),
        }
    )


def smoke_test(spark: SparkSession, model: DeployedModel) -> None:
    """Score a sample request, raising `SmokeTestError` if the run id or the prediction is malformed."""
    if len(model.run_id) <= 5:
        raise SmokeTestError(f"The run id {model.run_id!r} is too short to be real.")
    request_df = create_local_dataframe(
        spark, [(0, None, json.dumps(DEFAULTS))], get_table_schema("score_requests")
    )
    result = (
        with_predictions(model, accepted_requests(check_requests(request_df)))
        .select(*PREDICTION_COLUMNS)
        .first()
    )
    is_well_formed = (
        result is not None
        and None not in list(result)
        and result.prediction in (0, 1)
        and 0 <= result.probability <= 1
        and result.confidence in CONFIDENCE_BANDS
    )
    if not is_well_formed:
        raise SmokeTestError(
            f"The model {model.run_id} answered the sample request with {result}."
        )
