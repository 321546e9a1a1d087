"""Tests that models respect their hyperparameters, avoid data leakage and generalise to held-out data."""

import math
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import product
from statistics import fmean
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import expr, lit, unwrap_udt

from dealsieve.features import DEFAULTS, NUMERIC_FEATURES
from dealsieve.models.forest import Forest
from dealsieve.models.grid_search import TREE_GRID, tune_tree
from dealsieve.models.logistic import LogisticSettings
from dealsieve.models.package import Package
from dealsieve.models.training_set import TrainingSet
from dealsieve.models.trees import PRODUCTION_FOREST, GrownTrees, TreeSettings
from dealsieve.operators.splits import fold_number
from dealsieve.plans import audits, training
from dealsieve.plans.inputs import (
    load_labelled_startups,
    load_startup_splits,
    build_startup_holdout,
)
from tests import brute_force
from tests.brute_force import FeatureEncoder
from tests.helpers import (
    assert_same_rows,
    read_csv,
    read_json,
    read_rows,
    collect_rows,
    write_table,
)

SMALL_FOREST = TreeSettings(n_trees=5, min_leaf_rows=5, min_split_rows=15)


@pytest.fixture(scope="module")
def holdout(spark, small_dir):
    return build_startup_holdout(spark, small_dir)


def filter_by_split(rows, split):
    return [row for row in rows if row["split"] == split]


def fit_reference_tree(train_rows, fit_rows, settings):
    """Fit a tree recursively over all one-hot features and 31 quantiles per numeric feature; return its predictor."""
    encoder = FeatureEncoder(train_rows)
    label_counts = Counter(row["high_traction"] for row in fit_rows)
    columns = np.sort([encoder.inputs(row) for row in train_rows], axis=0).T
    ranks = [math.ceil(step * len(train_rows) / 32) - 1 for step in range(1, 32)]
    thresholds = [
        sorted(set(column[ranks])) if i < len(NUMERIC_FEATURES) else [0.5]
        for i, column in enumerate(columns)
    ]

    def compute_impurity(labels):
        weights = [(labels == label).sum() / label_counts[label] for label in (0, 1)]
        proportions = [weight / sum(weights) for weight in weights if weight]
        return sum(weights) * sum(
            p * (1 - p if settings.criterion == "gini" else -math.log2(p))
            for p in proportions
        )

    def build_subtree(inputs, labels, depth):
        best_split = None
        min_impurity = compute_impurity(labels)
        if depth < settings.max_depth and len(labels) >= settings.min_split_rows:
            for index, threshold in (
                (i, value) for i, values in enumerate(thresholds) for value in values
            ):
                is_left = inputs[:, index] <= threshold
                if min(is_left.sum(), (~is_left).sum()) >= settings.min_leaf_rows:
                    if (
                        impurity := compute_impurity(labels[is_left])
                        + compute_impurity(labels[~is_left])
                    ) < min_impurity - 1e-13:
                        best_split = (index, threshold, is_left)
                        min_impurity = impurity
        if not best_split:
            probability = round(
                fmean(labels, [1 / label_counts[label] for label in labels]), 12
            )
            return lambda values: probability
        index, threshold, is_left = best_split
        left, right = (
            build_subtree(inputs[mask], labels[mask], depth + 1)
            for mask in (is_left, ~is_left)
        )
        return lambda values: (
            left(values) if values[index] <= threshold else right(values)
        )

    inputs, labels = map(
        np.array,
        zip(*((encoder.inputs(row), row["high_traction"]) for row in fit_rows)),
    )
    root = build_subtree(inputs, labels, 0)
    return lambda row: root(encoder.inputs(row))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_logistic_loss_matches_newton_method_optimum(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = [
        row for row in read_rows(data_dir, "startups") if row["high_traction"] in (0, 1)
    ]
    encoder = FeatureEncoder(rows)
    inputs = np.array([[*encoder.inputs(row), 1.0] for row in rows])
    labels = np.array([row["high_traction"] for row in rows])
    weights = (len(rows) / (2 * np.bincount(labels)))[labels]
    l2_mask = np.array([1.0] * len(encoder.names) + [0.0])

    def objective(coefficients):
        margins = inputs @ coefficients
        return (
            weights @ (np.logaddexp(0, margins) - labels * margins)
            + l2_mask @ coefficients**2 / 2
        )

    optimum = np.zeros(inputs.shape[1])
    for _ in range(30):
        probabilities = (1 + np.tanh(inputs @ optimum / 2)) / 2
        hessian = (
            inputs.T * weights * probabilities * (1 - probabilities)
        ) @ inputs + np.diag(l2_mask)
        optimum -= np.linalg.solve(
            hessian, inputs.T @ (weights * (probabilities - labels)) + l2_mask * optimum
        )

    fitted = {
        row.input_name: row
        for row in training.logistic_coefficients(spark, data_dir).collect()
    }
    coefficients = np.array(
        [fitted[name].coefficient for name in [*encoder.names, "intercept"]]
    )
    assert objective(coefficients) == pytest.approx(objective(optimum), rel=1e-5)
    names_by_magnitude = sorted(
        encoder.names, key=lambda name: (-abs(fitted[name].coefficient), name)
    )
    assert [fitted[name].size_rank for name in [*names_by_magnitude, "intercept"]] == [
        *range(1, len(fitted)),
        None,
    ]


def test_baseline_beats_chance_and_reported_metrics_match_scores(
    spark, sample_dir, tmp_path
):
    scores = collect_rows(training.train_baseline_model(spark, sample_dir, tmp_path))
    val_rows = filter_by_split(scores, "val")
    expected = brute_force.metrics(val_rows)
    (reported,) = read_json(tmp_path, "reports/baseline_val_metrics")

    assert expected["auc"] >= 0.60
    assert {name: reported[name] for name in expected} == pytest.approx(expected)
    assert all(row["prediction"] == (row["probability"] >= 0.5) for row in scores)
    assert len(read_csv(tmp_path, "baseline_val_predictions")) == len(val_rows)
    assert len(read_json(tmp_path, "reports/largest_coefficients")) == 10


def test_tree_respects_size_limits_and_predicts_class_weighted_probabilities(
    spark, sample_dir, tmp_path
):
    scores = collect_rows(training.decision_tree_scores(spark, sample_dir, tmp_path))
    startups = {row["startup_id"]: row for row in read_rows(sample_dir, "startups")}
    train_rows = [
        startups[row["startup_id"]] | row for row in filter_by_split(scores, "train")
    ]
    encoder = FeatureEncoder(train_rows)
    label_counts = Counter(row["true_label"] for row in train_rows)
    (nodes,) = (
        tree["nodes"]
        for tree in read_rows(tmp_path / "models" / "single_tree", "forest_trees")
    )
    rows_by_leaf = defaultdict(list)
    for row in train_rows:
        rows_by_leaf[brute_force.find_leaf_index(nodes, encoder.filled(row))].append(
            row
        )

    def check_subtree(node_index, depth):
        node = nodes[node_index]
        if node["feature"] is not None:
            n_rows = check_subtree(node["left_child"], depth + 1) + check_subtree(
                node["right_child"], depth + 1
            )
            assert n_rows >= 50
            return n_rows
        rows = rows_by_leaf[node_index]
        probability = fmean(
            (row["true_label"] for row in rows),
            [1 / label_counts[row["true_label"]] for row in rows],
        )
        assert len(rows) >= 20 and depth <= 10
        assert [row["probability"] for row in rows] == pytest.approx(
            [probability] * len(rows), abs=1e-9
        )
        return len(rows)

    assert check_subtree(0, 0) == len(train_rows)
    assert brute_force.auc(filter_by_split(scores, "val")) >= 0.52


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_tree_matches_recursive_reference_implementation(holdout, criterion):
    settings = TreeSettings(criterion, max_depth=7, min_leaf_rows=10, min_split_rows=25)
    rows = collect_rows(
        Package.train(holdout.training, settings).score(holdout.training.rows)
    )
    predict = fit_reference_tree(rows, rows, settings)
    assert [row["probability"] for row in rows] == pytest.approx(
        [predict(row) for row in rows]
    )


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_sibling_leaves_with_same_class_keep_distinct_probabilities(
    spark, tmp_path, criterion
):
    positives = {0.1: 1, 0.2: 4, 0.9: 10}
    rows = [
        {"pmf_score": score, "high_traction": int(i < n)}
        for score, n in positives.items()
        for i in range(10)
    ]
    write_table(
        tmp_path,
        "startups",
        (row | {"startup_id": startup_id} for startup_id, row in enumerate(rows)),
    )
    training_set = TrainingSet.prepare(
        load_labelled_startups(spark, tmp_path), "startup_id"
    )
    scores_df = Package.train(training_set, TreeSettings(criterion, 2, 1, 2)).score(
        training_set.rows
    )
    assert dict(scores_df.select("pmf_score", "probability").collect()) == {
        0.1: 0.1,
        0.2: 0.4,
        0.9: 1.0,
    }


def test_production_forest_trees_respect_size_limits(spark, sample_dir, tmp_path):
    training_set = build_startup_holdout(spark, sample_dir).training
    Package.train(training_set, PRODUCTION_FOREST).save(spark, tmp_path)
    table = training_set.encoder.impute(training_set.rows).toArrow()
    columns = {name: table[name].to_numpy() for name in table.column_names}

    def check_subtree(nodes, node_index, row_indices, depth):
        node = nodes[node_index]
        assert (
            len(row_indices) >= (20 if node["feature"] is None else 50) and depth <= 10
        )
        if node["feature"] is not None:
            values = columns[node["feature"]][row_indices]
            is_left = (
                values if node["category"] is None else values == node["category"]
            ) <= node["threshold"]
            check_subtree(nodes, node["left_child"], row_indices[is_left], depth + 1)
            check_subtree(nodes, node["right_child"], row_indices[~is_left], depth + 1)

    trees = read_rows(tmp_path, "forest_trees")
    assert len(trees) == 100 and sum(len(tree["nodes"]) for tree in trees) > 5000
    for tree in trees:
        check_subtree(tree["nodes"], 0, np.arange(len(table)), 0)


def test_models_fit_with_over_100k_features(spark):
    columns = {name: lit(value) for name, value in DEFAULTS.items()}
    columns |= {
        "sector": expr("string(id)"),
        "pmf_score": expr("id % 2"),
        "high_traction": expr("int(id % 2)"),
    }
    training_set = TrainingSet.prepare(spark.range(100_001).withColumns(columns), "id")
    vector = (
        training_set.encoder.with_vector(training_set.matrix)
        .select(unwrap_udt("features"))
        .first()[0]
    )
    assert vector["size"] == 17 + 100_001 + 4 and len(vector["values"]) <= 22
    for settings in (LogisticSettings(max_iter=5), TreeSettings()):
        scores_df = Package.train(training_set, settings).score(training_set.rows)
        assert scores_df.filter("int(probability >= 0.5) <> high_traction").isEmpty()


def test_pruned_deep_tree_matches_shallow_tree(holdout):
    shallow_settings = TreeSettings(max_depth=3, min_leaf_rows=10, min_split_rows=0)
    pruned = GrownTrees.grow(
        holdout.training, replace(shallow_settings, max_depth=9)
    ).cut(shallow_settings)
    expected = shallow_settings.fit(holdout.training)
    assert (
        pruned.to_forest(holdout.training.encoder).trees.to_pylist()
        == expected.trees.to_pylist()
    )


def test_grid_search_matches_brute_force_cross_validation(holdout):
    grid = TREE_GRID | {
        "max_depth": (2, 4),
        "min_leaf_rows": (10,),
        "min_split_rows": (5, 20, 90),
    }
    results, best_tree = tune_tree(holdout.training, grid, n_folds=2)
    results = results.collect()
    fold_col = fold_number(holdout.training.rows, "startup_id", 2)
    rows = collect_rows(
        holdout.training.encoder.impute(holdout.training.rows).withColumn(
            "fold", fold_col
        )
    )

    aucs = defaultdict(list)
    for result, held_out in product(results, range(2)):
        predict = fit_reference_tree(
            rows,
            [row for row in rows if row["fold"] != held_out],
            TreeSettings(*result[:4]),
        )
        scored_rows = [row | {"probability": predict(row)} for row in rows]
        for is_held_out in (True, False):
            subset = [
                row for row in scored_rows if (row["fold"] == held_out) == is_held_out
            ]
            aucs[result, is_held_out].append(
                brute_force.auc(subset, label="high_traction")
            )

    for result in results:
        assert result[4:6] == pytest.approx(
            (fmean(aucs[result, True]), fmean(aucs[result, False]))
        )
    best = max(results, key=lambda result: result.mean_cv_auc)
    assert [result for result in results if result.is_best] == [best]
    assert best_tree.params == TreeSettings(*best[:4]).params()


def test_full_grid_search_meets_min_auc_and_saves_best_tree_with_params(
    spark, sample_dir, tmp_path
):
    results = training.tree_grid_search(spark, sample_dir, tmp_path).collect()
    (best,) = (result for result in results if result.is_best)
    assert len({result[:4] for result in results}) == len(results) == 72
    assert best.mean_cv_auc >= 0.57
    assert (
        read_json(tmp_path, "models/tuned_tree/manifest")["params"]
        == TreeSettings(*best[:4]).params()
    )
    assert read_json(tmp_path, "reports/tuned_tree_val_metrics")[0]["auc"] >= 0.55


@pytest.mark.parametrize(
    "settings", [LogisticSettings(), SMALL_FOREST], ids=["logistic", "forest"]
)
def test_model_is_independent_of_held_out_rows_and_row_order(
    spark, holdout, tmp_path, settings
):
    startups = collect_rows(holdout.rows)
    overrides = {"sector": "never seen", "pmf_score": 99.0, "team_size": None}
    modified_rows = [
        row if row["split"] == "train" else row | overrides
        for row in reversed(startups)
    ]
    for part in range(3):
        write_table(tmp_path, "startups", modified_rows[part::3], part)

    original = Package.train(holdout.training, settings)
    Package.train(build_startup_holdout(spark, tmp_path).training, settings).save(
        spark, tmp_path / "package"
    )
    reloaded = Package.load(spark, tmp_path / "package")
    scores = holdout.scored_by({"original": original, "reloaded": reloaded}).collect()
    assert [row.reloaded for row in scores] == pytest.approx(
        [row.original for row in scores], abs=1e-12
    )


def test_multi_partition_forest_is_deterministic_and_has_distinct_trees(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("dealsieve.models.training_set.MAX_PARTITION_ROWS", 150)
    write_table(tmp_path, "startups", reversed(read_rows(small_dir, "startups")))
    original, reordered = (
        build_startup_holdout(spark, data_dir).training
        for data_dir in (small_dir, tmp_path)
    )
    trees = SMALL_FOREST.fit(original).trees.to_pylist()

    assert original.matrix.rdd.getNumPartitions() == 3
    assert SMALL_FOREST.fit(reordered).trees.to_pylist() == trees
    assert len({str(nodes) for nodes in trees}) == SMALL_FOREST.n_trees


def test_forest_is_independent_of_core_and_partition_count(
    spark, holdout, small_dir, monkeypatch
):
    trees = SMALL_FOREST.fit(holdout.training).trees.to_pylist()
    monkeypatch.setattr("dealsieve.models.training_set.MAX_PARTITION_ROWS", 150)
    for n_cores in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        assert (
            SMALL_FOREST.fit(
                build_startup_holdout(spark, small_dir).training
            ).trees.to_pylist()
            == trees
        )


def test_package_load_fails_after_interrupted_overwrite(
    spark, holdout, tmp_path, monkeypatch
):
    package = Package.train(holdout.training, TreeSettings(max_depth=1))
    package.save(spark, tmp_path)
    monkeypatch.setattr(Forest, "save", Mock(side_effect=OSError))
    with pytest.raises(OSError):
        package.save(spark, tmp_path)
    with pytest.raises(FileNotFoundError, match="no complete model package"):
        Package.load(spark, tmp_path)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_gives_constant_scores_and_no_coefficients(
    spark, small_dir, tmp_path, label
):
    write_table(
        tmp_path,
        "startups",
        (row | {"high_traction": label} for row in read_rows(small_dir, "startups")),
    )
    single_class_holdout = build_startup_holdout(spark, tmp_path)
    for settings in (LogisticSettings(), SMALL_FOREST, TreeSettings("entropy")):
        scores_df = single_class_holdout.scores(
            Package.train(single_class_holdout.training, settings)
        )
        assert {row.probability for row in scores_df.collect()} == {label}
    assert training.logistic_coefficients(spark, tmp_path).isEmpty()


def test_forest_trained_on_two_rows_returns_valid_probabilities(spark, tmp_path):
    write_table(
        tmp_path,
        "startups",
        [{"startup_id": label, "high_traction": label} for label in (0, 1)],
    )
    tiny_holdout = build_startup_holdout(spark, tmp_path)
    scores = tiny_holdout.scores(
        Package.train(tiny_holdout.training, TreeSettings(n_trees=50))
    ).collect()
    assert [0.3 < row.probability < 0.7 for row in scores] == [True, True]


def test_training_raises_without_labelled_rows(spark, empty_dir):
    with pytest.raises(ValueError, match="no labelled rows"):
        training.decision_tree_scores(spark, empty_dir)


def test_forest_ranks_product_market_fit_among_top_features(spark, sample_dir):
    top_features = training.forest_feature_importance(spark, sample_dir).collect()
    importances = [row.importance for row in top_features]
    assert [row.importance_rank for row in top_features] == list(range(1, 16))
    assert (
        importances == sorted(importances, reverse=True) and 0.5 < sum(importances) <= 1
    )
    assert "pmf_score" in [row.input_name for row in top_features[:3]]


def test_holdout_metrics_match_saved_scores(spark, sample_dir, tmp_path):
    actual = collect_rows(training.holdout_test_evaluation(spark, sample_dir, tmp_path))
    splits = {
        split: filter_by_split(read_rows(tmp_path, "holdout_scores"), split)
        for split in ("train", "val", "test")
    }
    expected = [
        {
            "split": split,
            "n_rows": len(rows),
            "n_positive": sum(row["true_label"] for row in rows),
        }
        | brute_force.metrics(rows)
        for split, rows in splits.items()
    ]
    assert_same_rows(actual, expected)
    assert all(0.60 <= metrics["auc"] <= 0.85 for metrics in expected[1:])


def test_selects_and_saves_model_with_highest_precision(spark, sample_dir, tmp_path):
    scores = collect_rows(
        training.compare_and_select_models(spark, sample_dir, tmp_path)
    )
    val_rows = filter_by_split(scores, "val")
    prefixes = {
        "random_forest": "rf",
        "logistic_regression": "lr",
        "decision_tree": "dt",
    }
    metrics = {
        name: brute_force.metrics(val_rows, f"{prefix}_probability")
        for name, prefix in prefixes.items()
    }
    best = max(prefixes, key=lambda name: metrics[name]["precision_at_100"])

    assert all(
        metrics[name]["auc"] >= (0.55 if name == "decision_tree" else 0.60)
        for name in prefixes
    )
    assert {row["best_model"] for row in scores} == {best}
    assert all(
        row["best_model_probability"] == row[f"{prefixes[best]}_probability"]
        for row in scores
    )
    metadata = read_json(tmp_path, "model_metadata")
    assert (metadata["selected_model"], metadata["validation_samples"]) == (
        best,
        len(val_rows),
    )
    run_ids = {
        name: read_json(tmp_path, f"models/{name}/manifest")["run_id"]
        for name in [*prefixes, "best"]
    }
    assert run_ids["best"] == run_ids[best] and len(set(run_ids.values())) == 3
    assert (
        len(read_csv(tmp_path, "model_comparison")),
        len(read_csv(tmp_path, "val_predictions")),
    ) == (6, len(val_rows))


def test_forest_audit_uses_only_validation_rows(spark, sample_dir, tmp_path):
    results = {
        result[:2]: result
        for result in audits.audit_trained_model(spark, sample_dir, tmp_path).collect()
    }
    startups = collect_rows(load_startup_splits(spark, sample_dir))
    scores = {
        row["startup_id"]: row["probability"]
        for row in read_rows(tmp_path, "val_scores")
    }
    val_rows = sorted(
        filter_by_split(startups, "val"),
        key=lambda row: (-scores[row["startup_id"]], row["startup_id"]),
    )
    segments = {
        (name, row[name])
        for row in startups
        for name in ("sector", "location")
        if row[name] is not None
    }
    assert len(scores) == len(val_rows)
    assert set(results) == segments | {
        ("overall", "all"),
        ("tier1_location", "0"),
        ("tier1_location", "1"),
    }

    passes_variance = [
        row["passes_variance"] == "true"
        for row in read_csv(tmp_path, "fairness_summary")
    ]
    passes_variance = dict(
        zip(
            ["overall", "sector", "location", "tier1_location"],
            passes_variance,
            strict=True,
        )
    )
    for (dimension, segment), result in results.items():
        segment_rows = [
            row for row in val_rows if str(row.get(dimension, "all")) == segment
        ]
        expected = (None,) * 4
        if len(segment_rows) >= (10 if (dimension, segment) in segments else 1):
            precision = fmean(row["high_traction"] for row in segment_rows[:100])
            expected = (
                [row["startup_id"] for row in segment_rows[:100]],
                precision,
                precision >= 0.3,
                passes_variance[dimension],
            )
        assert result[2:] == (len(segment_rows), *expected)
    assert results["overall", "all"].precision_at_100 >= 0.35
