"""Tests for shuffle size, memory usage and aggregation cost during training and scoring. All data is synthetic."""

import tracemalloc
from collections import Counter
from contextlib import redirect_stdout
from copy import copy
from io import StringIO

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from dealsieve.features import CATEGORICAL_FEATURES, FEATURES, LABEL, NUMERIC_FEATURES
from dealsieve.models import growing
from dealsieve.models.grid_search import _FoldFit, _leaf_counts
from dealsieve.models.growing import GrowingTree, TreePlan
from dealsieve.models.histograms import (
    DENSE_KEYS,
    pack_histogram,
    summed,
    unpack_histogram,
)
from dealsieve.models.logistic import LogisticSettings
from dealsieve.models.training_set import FeatureBins, TrainingSet
from dealsieve.operators.encoding import CATEGORY_INDEX_COLUMNS

BLOCK_SIZES = [12, 12, 5, 4, 3]
CELLS = FeatureBins(dict.fromkeys(NUMERIC_FEATURES, np.arange(1, 32) / 32), BLOCK_SIZES)
LABEL_COUNTS = {0: 1, 1: 1}


def random_rows(n_rows):
    """Generate i.i.d. rows with category values and indices, and a label correlated with the first numeric features."""
    rng = np.random.default_rng(1)
    columns = {name: rng.random(n_rows) for name in NUMERIC_FEATURES}
    for name, index_col, size in zip(
        CATEGORICAL_FEATURES, CATEGORY_INDEX_COLUMNS, BLOCK_SIZES, strict=True
    ):
        columns[index_col] = pa.array(
            rng.integers(size, size=n_rows), mask=rng.random(n_rows) < 0.05
        )
        columns[name] = columns[index_col].cast(pa.string())
    labels = (
        rng.random(n_rows)
        < sum(columns[name] for name in NUMERIC_FEATURES[:8]) / 4 - 0.5
    )
    extras = {
        "id": np.arange(n_rows),
        "fold": np.arange(n_rows) % 5,
        "draw": rng.integers(2**63, size=n_rows),
    }
    return pa.table(columns | extras | {LABEL: labels.astype(np.int32)})


def partition(n_rows):
    return list(growing._encode_blocks(CELLS, random_rows(n_rows).to_batches(10_000)))


def grow(plan, batches):
    """Grow a tree on one partition without Spark and return the number of bytes that would be shuffled."""
    tree, shuffle_bytes = GrowingTree(plan), 0
    while len(tree.open_nodes):
        histograms = list(
            growing._partition_histograms({0: tree}, CELLS, iter(batches))
        )
        shuffle_bytes += sum(batch.nbytes for batch in histograms)
        tree.split(
            pa.Table.from_batches(
                growing._choose_splits([plan], CELLS, iter(histograms))
            )
        )
    assert tree.depth == plan.max_depth
    return shuffle_bytes


def test_deep_tree_shuffle_bytes_per_row_are_bounded():
    assert (
        grow(TreePlan("gini", 15, 10, 0, LABEL_COUNTS), partition(30_000)) < 30 * 30_000
    )


@given(st.dictionaries(st.integers(0, 2**40), st.integers(1, 2**62)))
def test_histogram_packing_round_trips(counts):
    keys, values = np.array(sorted(counts.items()), int).reshape(-1, 2).T
    assert (
        dict(zip(*unpack_histogram(*pack_histogram(keys, values)), strict=True))
        == counts
    )


@pytest.mark.parametrize("n_keys", [10, DENSE_KEYS + 1])
def test_sums_partial_counts_for_dense_and_sparse_keys(n_keys):
    keys, sums = summed(
        [(np.array([9, 2, 9]), 1), (np.array([2, 0]), np.array([2**60, 4]))], n_keys
    )
    assert (keys.tolist(), sums.tolist()) == ([0, 2, 9], [4, 2**60 + 1, 2])


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.prepare(
        spark.createDataFrame(random_rows(600).select(["id", LABEL, *FEATURES])), "id"
    )


def test_cross_validation_emits_two_rows_per_leaf_regardless_of_fold_count(training):
    fold_col, held_out_folds = col("id") % 6, (4, 1)
    plans = [
        TreePlan("gini", 2, 30, 0, LABEL_COUNTS, held_out_fold=fold)
        for fold in held_out_folds
    ]
    fits = [
        _FoldFit(tree.plan.held_out_fold, tree, {})
        for tree in growing.grow_trees(training, plans, fold_col)
    ]
    counts = _leaf_counts(training, fold_col, fits).collect()
    assert len(counts) == 2 * len({row.leaf for row in counts})
    assert (
        sum(row.positives + row.negatives for row in counts if row.is_held_out)
        == 2 * 100
    )
    assert sum(row.positives + row.negatives for row in counts) == 2 * 600


def measure_peak_bytes_per_extra_row(plan):
    peaks = []
    for batches in (partition(50_000), partition(150_000)):
        tracemalloc.start()
        try:
            grow(plan, batches)
            peaks.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
    return (peaks[1] - peaks[0]) / 100_000


def test_task_memory_per_row_is_bounded_for_single_tree():
    assert (
        measure_peak_bytes_per_extra_row(TreePlan("gini", 4, 20, 50, LABEL_COUNTS))
        < 200
    )


def test_task_memory_per_row_is_bounded_for_forest_tree():
    assert (
        measure_peak_bytes_per_extra_row(
            TreePlan("gini", 4, 20, 50, LABEL_COUNTS, seed=(1, 0))
        )
        < 200
    )


def test_forest_tree_aggregates_only_candidate_columns(monkeypatch):
    recorded_counts = []

    def summed_spy(partial_counts, n_keys):
        recorded_counts.extend(partial_counts := list(partial_counts))
        return summed(partial_counts, n_keys)

    monkeypatch.setattr(growing, "summed", summed_spy)
    tree = GrowingTree(TreePlan("gini", 4, 20, 50, LABEL_COUNTS, seed=(1, 0)))
    list(growing._partition_histograms({0: tree}, CELLS, iter(partition(20_000))))
    # Bootstrapping samples under 2/3 of the rows. Each contributes to the total and at most 7 of the 53 features.
    assert 0 < sum(len(keys) for keys, _ in recorded_counts) < 20_000 * 2 / 3 * 8


def compute_reference_counts(tree, bins, table):
    """Return a bootstrapped tree's expected counts by (group, key) and the number of entries read to compute them."""
    candidates = dict(
        zip(
            tree.open_nodes,
            enumerate(map(set, growing._candidate_inputs(tree, bins))),
            strict=True,
        )
    )
    column_by_input = dict(zip(bins.input, bins.column, strict=True))
    counts = Counter()
    n_entries = 0
    bootstrap_counts = growing._bootstrap_counts(
        table["draw"].to_numpy(), tree.plan.seed
    ).tolist()
    for row_bins, label, weight in zip(
        bins.of(table).tolist(), table[LABEL].to_pylist(), bootstrap_counts, strict=True
    ):
        node = 0
        while tree.left[node] >= 0:
            split_bin = tree.cell[node]
            bin_id = row_bins[bins.column[split_bin]]
            node = tree.left[node] + (
                bin_id > split_bin if bins.is_range[split_bin] else bin_id == split_bin
            )
        if weight and node in candidates:
            open_index, inputs = candidates[node]
            group, offset = divmod(open_index, growing.NODES_PER_GROUP)
            n_entries += len({column_by_input[input_index] for input_index in inputs})
            for bin_id in (
                bin_id
                for bin_id in row_bins
                if bin_id == bins.TOTAL or bins.input[bin_id] in inputs
            ):
                key = growing.N_COUNTS * (offset * bins.size + bin_id) + label
                counts.update({(group, key): 1, (group, key + 2): weight})
    return counts, n_entries


@pytest.mark.parametrize("dense_keys", [DENSE_KEYS, 1000])
def test_forest_reads_each_row_once_per_candidate_column_of_its_node(
    monkeypatch, dense_keys
):
    read_counts = []

    def summed_spy(partial_counts, n_keys):
        partial_counts = list(partial_counts)
        read_counts.extend(
            len(keys) for keys, _ in partial_counts if n_keys >= 2 * CELLS.size
        )
        return summed(partial_counts, n_keys)

    monkeypatch.setattr(growing, "summed", summed_spy)
    monkeypatch.setattr(growing, "NODES_PER_GROUP", 8)
    monkeypatch.setattr(growing, "DENSE_KEYS", dense_keys, raising=False)
    monkeypatch.setattr("dealsieve.models.histograms.DENSE_KEYS", dense_keys)
    tree = GrowingTree(TreePlan("gini", 12, 1, 0, LABEL_COUNTS, seed=(1, 0)))
    while len(tree.open_nodes):
        for n_rows in (0, 1, 1501):
            table = random_rows(1501)[:n_rows]
            read_counts.clear()
            histograms = list(
                growing._partition_histograms(
                    {0: tree},
                    CELLS,
                    growing._encode_blocks(CELLS, table.to_batches(400)),
                )
            )
            counts = {
                (histogram["group"], key): count
                for histogram in pa.Table.from_batches(
                    histograms, growing.HISTOGRAMS
                ).to_pylist()
                for key, count in zip(
                    *unpack_histogram(histogram["keys"], histogram["counts"]),
                    strict=True,
                )
            }
            assert (counts, sum(read_counts)) == compute_reference_counts(
                tree, CELLS, table
            )
        tree.split(
            pa.Table.from_batches(
                growing._choose_splits([tree.plan], CELLS, iter(histograms))
            )
        )
    assert tree.depth == 12


def test_rows_are_binned_once_across_all_levels_and_trees(spark, training, monkeypatch):
    n_rows = spark.sparkContext.accumulator(0)
    bin_rows = copy(training.cells).of

    def bin_rows_spy(rows):
        n_rows.add(len(rows))
        return bin_rows(rows)

    monkeypatch.setattr(training.cells, "of", bin_rows_spy)
    growing.grow_trees(
        training,
        [TreePlan("gini", 3, 5, 0, LABEL_COUNTS, (1, tree_id)) for tree_id in range(3)],
    )
    assert n_rows.value == 600


def test_logistic_scores_match_mllib_without_building_vectors(training):
    fitted = LogisticSettings(max_iter=10).fit(training)
    encoder = training.encoder
    edge_cases = {
        "sector": expr("if(id % 7 = 0, 'unseen', sector)"),
        "team_size": expr("if(id % 9 = 0, NULL, team_size)"),
    }
    df = training.rows.repartition(2).withColumns(edge_cases)
    scores_df = fitted.score(df, encoder, "probability")
    mllib_df = fitted.model.transform(encoder.with_vector(encoder.with_places(df)))
    expected = {
        row_id: probs[1]
        for row_id, probs in mllib_df.select(
            "id", fitted.model.getProbabilityCol()
        ).collect()
    }
    assert dict(scores_df.select("id", "probability").collect()) == pytest.approx(
        expected, abs=1e-14
    )
    assert scores_df.columns == [*df.columns, "probability"]
    with redirect_stdout(StringIO()) as plan:
        scores_df.explain()
    assert "UDF" not in plan.getvalue()
