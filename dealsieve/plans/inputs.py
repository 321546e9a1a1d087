"""Views of the input tables shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from dealsieve.features import SEGMENT_DIMENSIONS
from dealsieve.functions.numeric import is_valid_label
from dealsieve.models.holdout import Holdout
from dealsieve.models.serving import StandaloneForest, DeployedModel
from dealsieve.operators.predictions import (
    answered,
    has_valid_probability,
    with_reference_flag,
)
from dealsieve.operators.splits import filter_labelled, with_split
from dealsieve.session import checkpoint
from dealsieve.sources.tables import read_table


def load_labelled_startups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical startups with a known outcome."""
    return filter_labelled(read_table(spark, data_dir, "startups"))


def load_startup_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled startups with the `split` assignment shared by all jobs."""
    return with_split(load_labelled_startups(spark, data_dir), "startup_id")


def build_startup_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """Build a holdout from the startup splits, with the training rows encoded for fitting."""
    return Holdout.prepare(load_startup_splits(spark, data_dir), "startup_id")


def load_unseen_startups(
    spark: SparkSession, data_dir: str, model: DeployedModel
) -> DataFrame:
    """Load the labelled startups that the model was not trained on.

    A model package was fitted on the train split, so those rows would inflate its metrics. A standalone forest
    was trained externally, so all labelled startups are included.
    """
    if isinstance(model, StandaloneForest):
        return load_labelled_startups(spark, data_dir)
    return load_startup_splits(spark, data_dir).filter("split <> 'train'")


def load_exported_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported scores with a valid probability, deduplicating repeated exports."""
    return (
        read_table(spark, data_dir, "model_scores")
        .filter(has_valid_probability())
        .distinct()
    )


def load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported scores of companies with a known outcome."""
    return load_exported_scores(spark, data_dir).filter(is_valid_label("true_label"))


def load_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled scores of the validation split, used for model comparison."""
    return load_labelled_scores(spark, data_dir).filter("split = 'val'")


def load_segmented_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join validation scores to each company's sector, location and tier, dropping unmatched scores.

    The result is checkpointed so the join runs once, as audits read it for both totals and top-k rows.
    """
    segments = read_table(spark, data_dir, "startups").select(
        "startup_id", *SEGMENT_DIMENSIONS, "tier1_location"
    )
    return checkpoint(
        load_validation_scores(spark, data_dir)
        .drop("split")
        .join(segments, "startup_id")
    )


def load_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prediction log rows that have both a prediction and a score."""
    return answered(read_table(spark, data_dir, "prediction_log"))


def log_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged predictions with an `in_reference` flag marking the older half."""
    return with_reference_flag(load_logged_predictions(spark, data_dir))
