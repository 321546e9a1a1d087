"""Tune a decision tree with grid search and stratified cross-validation.

Only the criterion and minimum leaf size affect which splits are chosen. One deep tree is therefore grown per
criterion, leaf size and fold, then pruned to each maximum depth and minimum split size: 30 trees instead of 360.
The trees are trained together with one pass over the data per level, and evaluated in one additional pass.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, posexplode_outer

from dealsieve.features import LABEL
from dealsieve.models.growing import NO_FOLD, GrowingTree, grow_trees
from dealsieve.models.package import Package
from dealsieve.models.training_set import FeatureBins, TrainingSet
from dealsieve.models.trees import GrownTrees, TreeSettings
from dealsieve.operators.metrics import compute_roc_auc
from dealsieve.operators.splits import N_FOLDS, fold_number
from dealsieve.session import run_concurrently, create_local_dataframe

# Hyperparameter grid. Ties are broken by taking the first combination in this order.
TREE_GRID = {
    "criterion": ("gini", "entropy"),
    "max_depth": (5, 7, 10, 15),
    "min_leaf_rows": (10, 20, 30),
    "min_split_rows": (20, 50, 100),
}
RESULTS_SCHEMA = (
    "criterion string, max_depth int, min_leaf_rows int, min_split_rows int,"
    " mean_cv_auc double, mean_train_auc double, is_best boolean"
)

# AUC of a random classifier, used as a fallback when no fold contains both labels.
CHANCE_AUC = 0.5


@dataclass(frozen=True)
class _FoldFit:
    """An unpruned tree trained with one fold held out, and the candidates it can be pruned to, keyed by index."""

    held_out_fold: int
    tree: GrowingTree
    candidates: Mapping[int, TreeSettings]


def tune_tree(
    training: TrainingSet,
    grid: Mapping[str, Sequence] = TREE_GRID,
    n_folds: int = N_FOLDS,
) -> tuple[DataFrame, Package]:
    """Return mean AUCs for each combination in `grid`, and the model with the best CV AUC refitted on all rows."""
    spark = training.rows.sparkSession
    candidates = [
        TreeSettings(**dict(zip(grid, values, strict=True)))
        for values in product(*grid.values())
    ]
    max_depth = max(candidate.max_depth for candidate in candidates)

    def to_unpruned(candidate: TreeSettings) -> TreeSettings:
        return replace(candidate, max_depth=max_depth, min_split_rows=0)

    fold, _ = run_concurrently(
        spark,
        lambda: fold_number(training.matrix, training.key, n_folds),
        lambda: training.cells,
    )
    fold_sizes = training.matrix.groupBy(fold, LABEL).count().collect()

    def count_train_labels(held_out_fold: int) -> Counter:
        counts = Counter(training.label_counts)
        counts.subtract(
            {
                label: n_rows
                for fold_id, label, n_rows in fold_sizes
                if fold_id == held_out_fold
            }
        )
        return counts

    # Train on the full dataset at the same time, so refitting the best candidate needs no extra pass.
    base_settings = list(dict.fromkeys(map(to_unpruned, candidates)))
    tree_keys = list(product([*range(n_folds), NO_FOLD], base_settings))
    plans = [
        plan
        for held_out, base in tree_keys
        for plan in base.plans(count_train_labels(held_out), held_out)
    ]
    trees = dict(zip(tree_keys, grow_trees(training, plans, fold), strict=True))
    variants = {
        base: {i: c for i, c in enumerate(candidates) if to_unpruned(c) == base}
        for base in base_settings
    }
    fits = [
        _FoldFit(k, trees[k, base], variants[base])
        for k, base in product(range(n_folds), base_settings)
    ]

    fold_aucs = defaultdict(list)
    for row in (
        _compute_fold_aucs(training, fold, fits).filter("auc IS NOT NULL").collect()
    ):
        fold_aucs[row.candidate, row.is_held_out].append(row.auc)
    cv_aucs, train_aucs = (
        [
            fmean(fold_aucs[i, is_held_out] or [CHANCE_AUC])
            for i in range(len(candidates))
        ]
        for is_held_out in (True, False)
    )
    best = candidates[cv_aucs.index(max(cv_aucs))]
    results = [
        (
            c.criterion,
            c.max_depth,
            c.min_leaf_rows,
            c.min_split_rows,
            cv_auc,
            train_auc,
            c is best,
        )
        for c, cv_auc, train_auc in zip(candidates, cv_aucs, train_aucs, strict=True)
    ]
    tree = (
        GrownTrees.of([trees[NO_FOLD, to_unpruned(best)]], training.cells)
        .cut(best)
        .to_forest(training.encoder)
    )
    return create_local_dataframe(spark, results, RESULTS_SCHEMA), Package(
        tree, training.encoder, best.model_type, best.params()
    )


def _compute_fold_aucs(
    training: TrainingSet, fold: Column, fits: Sequence[_FoldFit]
) -> DataFrame:
    """Compute the held-out and training AUC for each candidate and fold.

    Counts per unpruned leaf are sufficient, because rows in the same leaf get the same score after any pruning.
    """
    leaves_df = training.rows.sparkSession.createDataFrame(
        _leaf_probabilities(fits, training.cells)
    )
    group_cols = ["candidate", "held_out_fold", "is_held_out"]
    counts_df = (
        _leaf_counts(training, fold, fits)
        .join(leaves_df, "leaf")
        .selectExpr("*", "explode(probabilities) AS (candidate, probability)")
        .groupBy(*group_cols, "probability")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
    return compute_roc_auc(counts_df, group_cols)


def _leaf_counts(
    training: TrainingSet, fold: Column, fits: Sequence[_FoldFit]
) -> DataFrame:
    """Count positives and negatives per unpruned `leaf`, separately for its tree's held-out and training rows."""
    unpruned_forest = GrownTrees.of(
        [fit.tree for fit in fits], training.cells
    ).to_forest(training.encoder)
    held_out_fold = get(lit([fit.held_out_fold for fit in fits]), "tree")
    return (
        unpruned_forest.with_leaves(training.encoder.impute(training.rows))
        .select(fold.alias("fold"), LABEL, "leaves")
        .select("fold", LABEL, posexplode_outer("leaves").alias("tree", "leaf"))
        .groupBy("leaf", (col("fold") == held_out_fold).alias("is_held_out"))
        .agg(
            expr(f"count_if({LABEL} = 1) AS positives"),
            expr(f"count_if({LABEL} = 0) AS negatives"),
        )
    )


def _leaf_probabilities(fits: Sequence[_FoldFit], bins: FeatureBins) -> pa.Table:
    """Build a map from candidate index to predicted probability for each unpruned leaf."""
    tables, node_offset = [], 0
    for fit in fits:
        tree = GrownTrees.of([fit.tree], bins)
        leaves = np.flatnonzero(tree.nodes.left < 0)
        probs = np.column_stack(
            [tree.probabilities_after_cut(c)[leaves] for c in fit.candidates.values()]
        )
        offsets = np.arange(0, probs.size + 1, len(fit.candidates))
        columns = {
            "leaf": node_offset + leaves,
            "held_out_fold": np.full(len(leaves), fit.held_out_fold),
            "probabilities": pa.MapArray.from_arrays(
                offsets, np.tile(list(fit.candidates), len(leaves)), probs.ravel()
            ),
        }
        tables.append(pa.table(columns))
        node_offset += len(tree.nodes)
    return pa.concat_tables(tables)
