"""Evaluate models on held-out data."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dealsieve.features import LABEL
from dealsieve.models.package import Package
from dealsieve.models.training_set import TrainingSet
from dealsieve.operators.metrics import evaluate
from dealsieve.session import checkpoint


@dataclass(frozen=True)
class Holdout:
    """A dataset with a `split` column, and the training set built from its train split."""

    rows: DataFrame
    training: TrainingSet

    @classmethod
    def prepare(cls, df: DataFrame, key_col: str) -> "Holdout":
        """Encode the train split. Other splits are excluded from all fitting to prevent data leakage."""
        return cls(df, TrainingSet.prepare(df.filter("split = 'train'"), key_col))

    def scored_by(self, models: Mapping[str, Package], *splits: str) -> DataFrame:
        """Return the key, `split`, `true_label` and one named score column per model for `splits` (default: all)."""
        df = _filter_splits(self.rows, splits)
        for output_col, model in models.items():
            df = model.score(df, output_col)
        return df.select(
            self.training.key, "split", col(LABEL).alias("true_label"), *models
        )

    def scores(self, model: Package, *splits: str) -> DataFrame:
        """Compute one model's `probability` for `splits` (default: all) and checkpoint the result for reuse."""
        return checkpoint(self.scored_by({"probability": model}, *splits))

    def metrics(self, scores_df: DataFrame, *splits: str) -> DataFrame:
        """Compute all metrics from `scores_df` for each of `splits` (default: every non-empty split)."""
        return evaluate(_filter_splits(scores_df, splits), ["split"], self.training.key)


def _filter_splits(df: DataFrame, splits: tuple[str, ...]) -> DataFrame:
    return df.filter(col("split").isin(*splits)) if splits else df
