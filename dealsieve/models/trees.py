"""Decision trees and random forests: their settings, and cutting grown trees back.

A tree grows greedily from the top, so turning its deep or small nodes into leaves afterwards gives the very tree
that stricter limits would have given. That lets one fit serve many settings of a grid search.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from dealsieve.models.forest import Forest
from dealsieve.models.growing import NO_FOLD, GrowingTree, TreePlan, grow_trees
from dealsieve.models.training_set import FeatureBins, TrainingSet
from dealsieve.operators.encoding import Encoder
from dealsieve.operators.ordering import get_top_k_per_group
from dealsieve.policy import SEED
from dealsieve.session import create_local_dataframe

# Round so that leaves with the same class distribution tie, regardless of floating-point summation order.
PROBABILITY_DIGITS = 12


@dataclass(frozen=True)
class FittedForest(Forest):
    """A newly trained forest with its encoder and impurity-based feature importances."""

    encoder: Encoder
    importances: Mapping[int, float]

    def top_inputs(self, spark: SparkSession, n: int) -> DataFrame:
        """Return the `n` most important encoded features, breaking ties by name."""
        importances_df = create_local_dataframe(
            spark, self.importances.items(), "input_index int, importance double"
        )
        features_df = self.encoder.layout.table.join(
            broadcast(importances_df), "input_index", "left"
        ).fillna(0.0, "importance")
        top_df = get_top_k_per_group(
            features_df, [], [desc("importance"), "input_name"], n, "importance_rank"
        )
        return top_df.select("importance_rank", "input_name", "importance")


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a decision tree or random forest.

    A single tree uses all rows and features. A forest uses bootstrap samples and sqrt(n_features) per split.
    """

    criterion: str = "gini"
    max_depth: int = 10
    min_leaf_rows: int = 20
    min_split_rows: int = 50
    n_trees: int = 1
    seed: int = SEED

    @property
    def model_type(self) -> str:
        """The model type name used for run tracking."""
        return "Random Forest" if self.n_trees > 1 else "Decision Tree"

    @property
    def inputs_per_split(self) -> str:
        """The feature subset strategy used at each split."""
        return "sqrt" if self.n_trees > 1 else "all"

    def params(self) -> dict[str, object]:
        """Return the hyperparameters to log with a run."""
        return {
            "n_estimators": self.n_trees,
            "criterion": self.criterion,
            "max_depth": self.max_depth,
            "min_samples_leaf": self.min_leaf_rows,
            "min_samples_split": self.min_split_rows,
            "max_features": self.inputs_per_split,
            "class_weight": "balanced",
            "random_state": self.seed,
        }

    def plans(
        self, label_counts: Mapping[int, int], held_out_fold: int = NO_FOLD
    ) -> list[TreePlan]:
        """Build one training plan per tree. Row limits apply to the distinct rows in each tree's sample."""
        tree_params = (
            self.criterion,
            self.max_depth,
            self.min_leaf_rows,
            self.min_split_rows,
        )
        seeds = (
            [(self.seed, tree_index) for tree_index in range(self.n_trees)]
            if self.n_trees > 1
            else [None]
        )
        return [
            TreePlan(*tree_params, label_counts, seed, held_out_fold) for seed in seeds
        ]

    def fit(self, training_set: TrainingSet) -> FittedForest:
        """Train the trees on the cluster."""
        return GrownTrees.grow(training_set, self).to_forest(training_set.encoder)


PRODUCTION_FOREST = TreeSettings(n_trees=100)


@dataclass(frozen=True)
class GrownTrees:
    """A node table for trained trees, each stored root first. Its size is bounded by tree depth, not data volume.

    Columns are `tree`, `left` and `right` (child row indices, -1 for a leaf), `input`, `threshold`, `n_rows`,
    `weight`, `probability` and `gain`.
    """

    nodes: pd.DataFrame

    @classmethod
    def grow(cls, training_set: TrainingSet, settings: TreeSettings) -> "GrownTrees":
        """Fit trees on the full training set."""
        return cls.of(
            grow_trees(training_set, settings.plans(training_set.label_counts)),
            training_set.cells,
        )

    @classmethod
    def of(cls, trees: Sequence[GrowingTree], bins: FeatureBins) -> "GrownTrees":
        """Build the node table from trained trees, mapping each split's bin to a feature index and threshold."""
        node_tables, root_offset = [], 0
        for tree_index, tree in enumerate(trees):
            weighted_counts = tree.plan.weights(tree.counts)
            node_weights = weighted_counts.sum(axis=0)
            # A tree with an empty sample falls back to the balanced class prior of 0.5.
            probability = np.divide(
                weighted_counts[1],
                node_weights,
                out=np.full(len(node_weights), 0.5),
                where=node_weights > 0,
            )
            columns = {
                "tree": tree_index,
                "left": np.where(tree.left < 0, -1, root_offset + tree.left),
                "right": np.where(tree.left < 0, -1, root_offset + tree.left + 1),
                "input": bins.input[tree.cell],
                "threshold": bins.threshold[tree.cell],
                "n_rows": tree.counts[:2].sum(axis=0),
                "weight": node_weights,
                "probability": probability.round(PROBABILITY_DIGITS),
                "gain": tree.gain,
            }
            node_tables.append(pd.DataFrame(columns))
            root_offset += len(node_weights)
        return cls(pd.concat(node_tables, ignore_index=True))

    def cut(self, settings: TreeSettings) -> "GrownTrees":
        """Return the trees pruned to the maximum depth and minimum split size in `settings`."""
        is_retained, is_split = self._surviving(settings)
        new_indices = np.cumsum(is_retained) - 1
        children = {
            side: np.where(is_split, new_indices[self.nodes[side]], -1)
            for side in ("left", "right")
        }
        return GrownTrees(
            self.nodes.assign(**children)[is_retained].reset_index(drop=True)
        )

    def probabilities_after_cut(self, settings: TreeSettings) -> np.ndarray:
        """Return each node's probability after pruning. Pruned nodes inherit from their nearest retained ancestor."""
        _, is_split = self._surviving(settings)
        children = self.nodes[["left", "right"]].to_numpy()
        probabilities = self.nodes.probability.to_numpy(copy=True)
        frontier = self._roots()
        while len(parents := frontier[children[frontier, 0] >= 0]):
            collapsed_parents = parents[~is_split[parents]]
            probabilities[children[collapsed_parents]] = probabilities[
                collapsed_parents, None
            ]
            frontier = children[parents].ravel()
        return probabilities

    def to_forest(self, encoder: Encoder) -> FittedForest:
        """Convert the trees to the scoring format, resolving feature names with the `encoder` used in training."""
        nodes = self.nodes
        is_leaf = (nodes.left < 0).to_numpy()
        roots = self._roots()
        feature_indices = np.unique(nodes.input[~is_leaf])
        split_features = encoder.describe(feature_indices.tolist()).take(
            pa.array(np.searchsorted(feature_indices, nodes.input), mask=is_leaf)
        )
        fields = {
            "feature": split_features["feature"].combine_chunks(),
            "category": split_features["category"].combine_chunks(),
            "threshold": pa.array(
                nodes.threshold.to_numpy(), pa.float64(), mask=is_leaf
            ),
            "left_child": pa.array(
                nodes.left.to_numpy() - roots[nodes.tree], pa.int32(), mask=is_leaf
            ),
            "right_child": pa.array(
                nodes.right.to_numpy() - roots[nodes.tree], pa.int32(), mask=is_leaf
            ),
            "probability": pa.array(nodes.probability.to_numpy(), mask=~is_leaf),
        }
        trees = pa.ListArray.from_arrays(
            [*roots, len(nodes)], pa.record_batch(fields).to_struct_array()
        )
        return FittedForest(trees, encoder, self._importances().to_dict())

    def _roots(self) -> np.ndarray:
        return np.flatnonzero(~self.nodes.tree.duplicated())

    def _surviving(self, settings: TreeSettings) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the nodes retained after pruning and for those that remain split nodes."""
        children = self.nodes[["left", "right"]].to_numpy()
        can_split = (
            (self.nodes.left >= 0) & (self.nodes.n_rows >= settings.min_split_rows)
        ).to_numpy()
        is_retained, is_split = np.zeros((2, len(children)), dtype=bool)
        frontier = self._roots()
        is_retained[frontier] = True
        for _ in range(settings.max_depth):
            parents = frontier[can_split[frontier]]
            frontier = children[parents].ravel()
            is_split[parents], is_retained[frontier] = True, True
        return is_retained, is_split

    def _importances(self) -> pd.Series:
        """Return each encoded feature's normalised impurity decrease, averaged over the trees."""
        split_nodes = self.nodes[self.nodes.left >= 0]
        impurity_decrease = split_nodes.gain * split_nodes.weight
        importances = (
            (
                impurity_decrease
                / impurity_decrease.groupby(split_nodes.tree).transform("sum")
            )
            .groupby(split_nodes.input)
            .sum()
        )
        return importances / importances.sum()
