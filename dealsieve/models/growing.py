"""Train multiple decision trees level by level, with one pass over the data per level.

Features are first discretized into bins (`cells`), each a numeric range or a single category value. In every pass,
each task routes its rows through the current trees and builds histograms by open node and bin. The histograms are
packed, shuffled by node and merged, and only each node's best split is collected. Counts are integers and sampling
depends only on seeds and keys, so the trees are identical for any partitioning and any number of cores.

MLlib's trees are unsuitable here: MLlib merges sibling leaves of the same class, which loses their probabilities,
and its minimum node sizes count bootstrap draws rather than distinct rows.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from dealsieve.features import LABEL
from dealsieve.models.histograms import (
    DENSE_KEYS,
    pack_histogram,
    summed,
    unpack_histogram,
)
from dealsieve.models.training_set import FeatureBins, TrainingSet
from dealsieve.session import add_library_to_pythonpath

# Each node or bin has four counts: rows with label 0 and 1, then bootstrap draws with label 0 and 1.
N_COUNTS = 4
NODES_PER_GROUP = 128
NO_FOLD = -1

# Rows per chunk within a task, chosen so that the working arrays fit in the CPU cache.
ROWS_AT_ONCE = 8192

# Forests traverse this many levels with bitmaps, at one bit per row and node; lookups are cheaper at deeper levels.
# The trees share an LRU cache of split bitmaps.
BITMAP_LEVELS = 8
KEPT_BITMAPS = 512

# Within a partition, one integer holds the row count in this many low bits and the draw count in the high bits.
ROW_BITS = 32

# Round gains to this many digits so that equivalent splits tie and the first input is selected.
GAIN_DIGITS = 12

# Poisson bootstrap: the number of times each row is sampled follows a Poisson distribution with mean 1.
POISSON_STEPS = np.cumsum([math.exp(-1) / math.factorial(draws) for draws in range(12)])
DRAWS_BY_HASH = np.searchsorted(POISSON_STEPS, np.arange(2**16) / 2**16).astype(
    np.uint8
)

LONGS = pa.list_(pa.int64())
BLOCKS = pa.schema({"entries": pa.binary(), "folds": pa.binary(), "draws": pa.binary()})
HISTOGRAMS = pa.schema(
    {
        "tree": pa.int64(),
        "group": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
SPLITS = pa.schema(
    {
        "tree": pa.int64(),
        "node": pa.int64(),
        "cell": pa.int64(),
        "gain": pa.float64(),
        "whole": LONGS,
        "left": LONGS,
    }
)

IMPURITIES = {
    "gini": lambda proportions: 1 - (proportions**2).sum(axis=0),
    "entropy": lambda proportions: -(
        proportions * np.log2(np.maximum(proportions, 1e-300))
    ).sum(axis=0),
}


@dataclass(frozen=True)
class TreePlan:
    """Training configuration for one tree. Balanced class weights come from its training rows' `label_counts`.

    If `seed` is set, the tree uses a bootstrap sample and considers sqrt(n_inputs) inputs at each split.
    """

    criterion: str
    max_depth: int
    min_leaf_rows: int
    min_split_rows: int
    label_counts: Mapping[int, int]
    seed: tuple[int, int] | None = None
    held_out_fold: int = NO_FOLD

    @property
    def n_counts(self) -> int:
        """Number of counts to shuffle per bin. Without bootstrapping, draw counts equal row counts."""
        return N_COUNTS if self.seed else 2

    def weights(self, counts: np.ndarray) -> np.ndarray:
        """Return the class-balanced weights of both labels for `counts` of shape (4, n)."""
        return counts[2:] / [[self.label_counts.get(label) or 1] for label in (0, 1)]


class GrowingTree:
    """A partially built tree stored in level order. Children are at `left` and `left + 1`; `left` is -1 for leaves."""

    def __init__(self, plan: TreePlan):
        self.plan, self.depth = plan, 0
        self.left = np.full(1, -1)
        self.cell = np.zeros(1, int)
        self.gain = np.zeros(1)
        self.counts = np.zeros((N_COUNTS, 1), int)
        self.open_nodes = np.zeros(1, int)

    def split(self, best: pa.Table) -> None:
        """Add a level using the best split of each non-empty open node."""
        nodes = self.open_nodes[best["node"].to_numpy()]
        gains = best["gain"].to_numpy()
        totals, left = (
            _to_count_matrix(best[name].combine_chunks()) for name in ("whole", "left")
        )
        self.counts[:, nodes] = totals
        can_split = (gains > 0) & self._may_split(totals)
        first_child = len(self.left)
        parents = nodes[can_split]
        self.left[parents] = first_child + 2 * np.arange(len(parents))
        self.cell[parents], self.gain[parents] = (
            best["cell"].to_numpy()[can_split],
            gains[can_split],
        )

        child_counts = np.stack(
            [left[:, can_split], (totals - left)[:, can_split]], axis=2
        ).reshape(N_COUNTS, -1)
        self.counts, self.depth = np.hstack([self.counts, child_counts]), self.depth + 1
        self.left = np.pad(self.left, (0, 2 * len(parents)), constant_values=-1)
        self.cell, self.gain = (
            np.pad(values, (0, 2 * len(parents))) for values in (self.cell, self.gain)
        )
        self.open_nodes = first_child + np.flatnonzero(self._may_split(child_counts))

    def _may_split(self, counts: np.ndarray) -> np.ndarray:
        has_min_rows = counts[:2].sum(axis=0) >= max(
            self.plan.min_split_rows, 2 * self.plan.min_leaf_rows
        )
        return (
            has_min_rows & counts[:2].all(axis=0) & (self.depth < self.plan.max_depth)
        )


def grow_trees(
    training: TrainingSet, plans: Sequence[TreePlan], fold: Column | None = None
) -> list[GrowingTree]:
    """Train one tree per plan. `fold` assigns rows to folds for plans that have a held-out fold."""
    spark = training.matrix.sparkSession
    cells = training.cells
    add_library_to_pythonpath(spark)
    fold = lit(0) if fold is None else fold
    df = training.matrix.withColumns({"draw": xxhash64(training.key), "fold": fold})
    blocks_df = df.mapInArrow(
        partial(_encode_blocks, cells), from_arrow_schema(BLOCKS)
    ).checkpoint()
    # With fewer partitions than cores, shard the trees across several tasks per partition to avoid idle cores.
    n_shards = math.ceil(spark.sparkContext.defaultParallelism / training.n_partitions)

    trees = [GrowingTree(plan) for plan in plans]
    while active_trees := [
        (tree_id, tree) for tree_id, tree in enumerate(trees) if len(tree.open_nodes)
    ]:
        shards = [
            dict(active_trees[i::n_shards])
            for i in range(min(n_shards, len(active_trees)))
        ]
        hist_dfs = [
            blocks_df.mapInArrow(
                partial(_partition_histograms, shard, cells),
                from_arrow_schema(HISTOGRAMS),
            )
            for shard in shards
        ]
        hist_df = reduce(DataFrame.union, hist_dfs).repartition(
            len(shards) * training.n_partitions, "tree", "group"
        )
        split_fn = partial(_choose_splits, plans, cells)
        best = (
            hist_df.sortWithinPartitions("tree", "group")
            .mapInArrow(split_fn, from_arrow_schema(SPLITS))
            .toArrow()
        )
        best = best.sort_by([("tree", "ascending"), ("node", "ascending")])
        offsets = np.searchsorted(best["tree"].to_numpy(), np.arange(len(trees) + 1))
        for tree_id, tree in active_trees:
            tree.split(best[offsets[tree_id] : offsets[tree_id + 1]])
    return trees


def _encode_blocks(
    cells: FeatureBins, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize each batch to one row with only what training needs: binned entries, folds and sampling hashes."""
    for batch in batches:
        entries = 2 * cells.of(pa.table(batch)) + batch[LABEL].to_numpy()[:, None]
        arrays = (
            entries.astype(_entry_dtype(cells)),
            batch["fold"].to_numpy().astype(np.int32),
            batch["draw"].to_numpy(),
        )
        yield pa.record_batch([[values.tobytes()] for values in arrays], schema=BLOCKS)


def _decode_blocks(
    cells: FeatureBins, batches: Iterator[pa.RecordBatch], by_column: bool
) -> tuple[np.ndarray, ...]:
    """Deserialize blocks into entries, folds and sampling hashes. `by_column` stores entries in column-major order."""
    blocks = pa.Table.from_batches((batch.cast(BLOCKS) for batch in batches), BLOCKS)
    folds, hashes = (
        b"".join(block.as_buffer() for block in blocks[name])
        for name in ("folds", "draws")
    )
    folds = np.frombuffer(folds, np.int32)
    hashes = np.frombuffer(hashes, np.int64)
    entries = np.empty(
        (len(hashes), 1 + len(cells.starts)),
        _entry_dtype(cells),
        "F" if by_column else "C",
    )
    offset = 0
    for block in blocks["entries"]:
        block_entries = np.frombuffer(block.as_buffer(), entries.dtype).reshape(
            -1, entries.shape[1]
        )
        entries[offset : offset + len(block_entries)] = block_entries
        offset += len(block_entries)
    return entries, folds, hashes


def _partition_histograms(
    trees: Mapping[int, GrowingTree],
    cells: FeatureBins,
    batches: Iterator[pa.RecordBatch],
) -> Iterator:
    """Yield a packed histogram per group of open nodes. Loads the whole partition, whose size is bounded."""
    is_forest = any(tree.plan.seed for tree in trees.values())
    entries, folds, hashes = _decode_blocks(cells, batches, by_column=is_forest)
    get_right_bitmap = lru_cache(KEPT_BITMAPS)(
        partial(_right_split_bitmap, cells, entries)
    )
    for tree_id, tree in trees.items():
        draw_counts = (folds != tree.plan.held_out_fold) * (
            _bootstrap_counts(hashes, tree.plan.seed) if tree.plan.seed else True
        )
        sampled_rows = np.flatnonzero(draw_counts != 0)
        depth = min(tree.depth, BITMAP_LEVELS) if is_forest else 0
        nodes = _nodes_by_bitmaps(
            tree, depth, get_right_bitmap, len(entries), sampled_rows
        )
        _descend_tree(tree, depth, cells, entries, sampled_rows, nodes)
        if tree.plan.seed:
            histograms = _iter_bootstrap_histograms(
                tree, cells, entries, sampled_rows, nodes, draw_counts
            )
        else:
            histograms = _iter_histograms(tree, cells, entries, sampled_rows, nodes)
        records = [
            (tree_id, group, *pack_histogram(keys, counts))
            for group, keys, counts in histograms
        ]
        if records:
            yield pa.record_batch(list(zip(*records, strict=True)), schema=HISTOGRAMS)


def _entry_dtype(cells: FeatureBins) -> np.dtype:
    """Return the smallest dtype that fits an entry. Each row has one entry per column, encoded as 2 * bin + label."""
    return np.min_scalar_type(2 * cells.size + 1)


def _bootstrap_counts(draws: np.ndarray, seed: tuple) -> np.ndarray:
    multiplier = np.random.default_rng(seed).integers(2**64, dtype=np.uint64) | 1
    hashes = draws.view(np.uint64)
    draw_counts = np.empty(len(draws), np.uint8)
    for chunk in _iter_slices(len(draws)):
        draw_counts[chunk] = DRAWS_BY_HASH.take(
            (hashes[chunk] * multiplier >> 48).view(np.int64)
        )
    return draw_counts


def _right_split_bitmap(
    cells: FeatureBins, entries: np.ndarray, cell: int
) -> np.ndarray:
    """Return a bitmap of the rows routed to the right child by a split at bin `cell`."""
    column = entries[:, cells.column[cell]]
    return np.packbits(
        column > 2 * cell + 1 if cells.is_range[cell] else column >> 1 == cell
    )


def _nodes_by_bitmaps(
    tree: GrowingTree,
    depth: int,
    get_right_bitmap: Callable,
    n_rows: int,
    sampled_rows: np.ndarray,
) -> np.ndarray:
    """Return each sampled row's node after `depth` levels. Paths use one bit per level, with 1 for the right child."""
    n_bytes = math.ceil(n_rows / 8)
    level_bitmaps = np.zeros((depth, n_bytes), np.uint8)
    node_by_path = np.zeros(2**depth, np.min_scalar_type(len(tree.left)))
    stack = [(0, 0, 0, np.full(n_bytes, 255, np.uint8))]
    while stack:
        node, level, path, row_bitmap = stack.pop()
        left = tree.left.item(node)
        if level == depth or left < 0:
            node_by_path[path << (depth - level)] = node
            continue
        right_bitmap = row_bitmap & get_right_bitmap(tree.cell.item(node))
        level_bitmaps[level] |= right_bitmap
        row_bitmap ^= right_bitmap
        stack += [
            (left, level + 1, 2 * path, row_bitmap),
            (left + 1, level + 1, 2 * path + 1, right_bitmap),
        ]
    paths = np.zeros(n_rows, np.min_scalar_type(len(node_by_path) - 1))
    for bitmap in level_bitmaps:
        paths += paths
        paths += np.unpackbits(bitmap, count=n_rows)
    return node_by_path.take(paths.take(sampled_rows))


def _descend_tree(
    tree: GrowingTree,
    depth: int,
    cells: FeatureBins,
    entries: np.ndarray,
    rows: np.ndarray,
    nodes: np.ndarray,
) -> None:
    """Route `rows` from `depth` through the remaining levels, updating `nodes` in place."""
    if depth == tree.depth:
        return
    is_leaf = tree.left < 0
    min_right_bin = np.where(is_leaf, cells.size, tree.cell + cells.is_range[tree.cell])
    max_right_bin = np.where(is_leaf | cells.is_range[tree.cell], cells.size, tree.cell)
    flat, (row_stride, col_stride) = entries.ravel("K"), (
        stride // entries.itemsize for stride in entries.strides
    )
    left = np.where(is_leaf, np.arange(len(is_leaf)), tree.left)
    col_offsets = cells.column[tree.cell] * col_stride
    # Entries are unsigned, so values below `lower_bound` wrap around on subtraction and also exceed `span`.
    lower_bound = (2 * min_right_bin).astype(entries.dtype)
    span = (2 * (max_right_bin - min_right_bin) + 1).astype(entries.dtype)
    for chunk in _iter_slices(len(rows)):
        row_offsets = rows[chunk] * row_stride
        node_ids = nodes[chunk].astype(int)
        for _ in range(depth, tree.depth):
            delta = _take_unchecked(
                flat, row_offsets + _take_unchecked(col_offsets, node_ids)
            ) - _take_unchecked(lower_bound, node_ids)
            node_ids = _take_unchecked(left, node_ids) + (
                delta <= _take_unchecked(span, node_ids)
            )
        nodes[chunk] = node_ids


def _iter_slices(n_rows: int, size: int = ROWS_AT_ONCE) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, n_rows, size))


def _take_unchecked(
    values: np.ndarray, indices: np.ndarray | int, axis: int | None = None
) -> np.ndarray:
    """Take values at indices known to be in bounds. "wrap" is used only because it is faster than bounds checking."""
    return values.take(indices, axis, mode="wrap")


def _candidate_inputs(tree: GrowingTree, cells: FeatureBins) -> np.ndarray:
    """Sample the inputs that each open node may split on. Requires a tree with a seed."""
    rng = np.random.default_rng([*tree.plan.seed, 1 + tree.depth])
    n_inputs = cells.input.max() + 1
    n_candidates = math.isqrt(n_inputs)
    return np.array(
        [
            rng.choice(n_inputs, n_candidates, replace=False, shuffle=False)
            for _ in tree.open_nodes
        ]
    )


def _iter_node_groups(nodes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty node group and the indices of its rows in `nodes`."""
    groups = nodes // NODES_PER_GROUP
    n_groups = int(groups.max(initial=0)) + 1
    order = np.argsort(groups.astype(np.min_scalar_type(n_groups)), kind="stable")
    indices_by_group = np.split(
        order, np.searchsorted(groups, np.arange(1, n_groups), sorter=order)
    )
    return (
        (group, indices)
        for group, indices in enumerate(indices_by_group)
        if len(indices)
    )


def _iter_histograms(
    tree: GrowingTree,
    cells: FeatureBins,
    entries: np.ndarray,
    rows: np.ndarray,
    nodes: np.ndarray,
) -> Iterator:
    """Yield (group, keys, counts) for each group of open nodes that contains any of `rows`."""
    open_node_indices = np.full(len(tree.left), -1)
    open_node_indices[tree.open_nodes] = np.arange(len(tree.open_nodes))
    nodes = open_node_indices.take(nodes)
    rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
    for group, indices in _iter_node_groups(nodes):
        yield group, *_build_histogram(
            cells, entries, rows[indices], nodes[indices] - group * NODES_PER_GROUP
        )


def _build_histogram(
    cells: FeatureBins, entries: np.ndarray, rows: np.ndarray, nodes: np.ndarray
) -> tuple:
    """Build the histogram of `rows` for one group of `nodes`. Keys are ordered by node, then bin, then label."""
    key_chunks = (
        _take_unchecked(entries, rows[chunk], 0) + 2 * cells.size * nodes[chunk, None]
        for chunk in _iter_slices(len(rows))
    )
    return summed(
        ((keys.ravel(), 1) for keys in key_chunks), 2 * cells.size * (nodes.max() + 1)
    )


def _iter_bootstrap_histograms(
    tree: GrowingTree,
    cells: FeatureBins,
    entries: np.ndarray,
    rows: np.ndarray,
    nodes: np.ndarray,
    draw_counts: np.ndarray,
) -> Iterator:
    """Yield (group, keys, counts) for a bootstrap sample. Groups that fit in one dense array share a column scan."""
    samples = _group_by_open_node(tree, rows, nodes, draw_counts)
    candidate_inputs = _candidate_inputs(tree, cells)
    keys_per_group = N_COUNTS * NODES_PER_GROUP * cells.size
    nodes_per_scan = NODES_PER_GROUP * max(
        1, DENSE_KEYS // (2 * NODES_PER_GROUP * cells.size)
    )
    for chunk in _iter_slices(len(candidate_inputs), nodes_per_scan):
        keys, counts = _build_bootstrap_histogram(
            cells, entries, samples[chunk], candidate_inputs[chunk]
        )
        starts = np.flatnonzero(np.diff(keys // keys_per_group, prepend=-1))
        for start, stop in pairwise([*starts, len(keys)]):
            group = int(keys[start] // keys_per_group)
            yield chunk.start // NODES_PER_GROUP + group, keys[
                start:stop
            ] - group * keys_per_group, counts[start:stop]


def _group_by_open_node(
    tree: GrowingTree, rows: np.ndarray, nodes: np.ndarray, draw_counts: np.ndarray
) -> list[tuple]:
    """Return each open node's row indices and counter increments. Node and row are packed into a single sort key."""
    index_bits = len(draw_counts).bit_length()
    keys = nodes.astype(np.min_scalar_type(len(tree.left) << index_bits))
    keys <<= index_bits
    keys |= rows.astype(keys.dtype)
    keys.sort()
    bounds = np.searchsorted(
        keys, ((tree.open_nodes[:, None] + [0, 1]) << index_bits).astype(keys.dtype)
    )
    keys &= 2**index_bits - 1
    rows = keys.astype(int)
    increments = np.left_shift(draw_counts.take(rows), ROW_BITS, dtype=int)
    increments += 1
    return [
        (rows[start:stop], increments[start:stop]) for start, stop in bounds.tolist()
    ]


def _build_bootstrap_histogram(
    cells: FeatureBins,
    entries: np.ndarray,
    samples: Sequence[tuple],
    candidate_inputs: np.ndarray,
) -> tuple:
    """Compute all four counts for each node's total and each bin of `candidate_inputs`. No other columns are read."""
    scan_mask = np.zeros((entries.shape[1], len(candidate_inputs)), bool)
    scan_mask[
        cells.column[np.searchsorted(cells.input, candidate_inputs.T)],
        np.arange(len(candidate_inputs)),
    ] = True
    key_offsets = list(2 * cells.size * np.arange(len(candidate_inputs))[:, None])

    def iter_chunks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # Scan one column at a time so that it stays in the CPU cache.
        for column, node_mask in zip(entries.T, scan_mask, strict=True):
            for node in np.flatnonzero(node_mask).tolist():
                rows, increments = samples[node]
                yield column.take(rows) + key_offsets[node], increments

    keys, sums = summed(iter_chunks(), 2 * cells.size * len(candidate_inputs))
    node_ids = keys // (2 * cells.size)
    bin_ids = (keys >> 1) - node_ids * cells.size
    # A node's rows were counted once per scanned column, so divide by the number of those columns.
    node_label_keys, totals = summed(
        [(2 * node_ids + (keys & 1), sums)], 2 * len(candidate_inputs)
    )
    totals //= scan_mask.sum(axis=0)[node_label_keys >> 1]
    total_keys = 2 * (cells.size * (node_label_keys >> 1) + cells.TOTAL) + (
        node_label_keys & 1
    )
    is_candidate = np.isin(
        node_ids * cells.size + cells.input[bin_ids],
        candidate_inputs + cells.size * np.arange(len(candidate_inputs))[:, None],
    )
    keys = np.concatenate([total_keys, keys[is_candidate]])
    sums = np.concatenate([totals, sums[is_candidate]])
    keys = N_COUNTS * (keys >> 1) + (keys & 1)
    keys = np.concatenate([keys, keys + 2])
    counts = np.concatenate([sums & 2**ROW_BITS - 1, sums >> ROW_BITS])
    order = np.argsort(keys, kind="stable")
    return keys[order], counts[order]


def _choose_splits(
    plans: Sequence[TreePlan], cells: FeatureBins, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge a stream of histograms sorted by tree and node group, and yield each group's best splits."""
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for (tree_id, group), group_rows in groupby(
        rows, lambda row: (row["tree"], row["group"])
    ):
        plan = plans[tree_id]
        n_bins = NODES_PER_GROUP * cells.size
        keys, sums = summed(
            (unpack_histogram(row["keys"], row["counts"]) for row in group_rows),
            n_bins * plan.n_counts,
        )
        bin_keys = keys // plan.n_counts
        is_bin_start = np.diff(bin_keys, prepend=-1) > 0
        counts = np.zeros((plan.n_counts, is_bin_start.sum()), int)
        counts[keys - bin_keys * plan.n_counts, np.cumsum(is_bin_start) - 1] = sums
        counts = np.tile(counts, (N_COUNTS // plan.n_counts, 1))
        yield _best_splits(
            tree_id, plan, cells, group * n_bins + bin_keys[is_bin_start], counts
        )


def _best_splits(
    tree: int, plan: TreePlan, cells: FeatureBins, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Find the bin with the largest impurity decrease for each node. A gain of 0 means there is no valid split."""
    nodes, bin_ids = np.divmod(keys, cells.size)
    node_starts = np.flatnonzero(bin_ids == cells.TOTAL)
    node_sizes = np.diff(node_starts, append=len(keys))
    totals = np.repeat(counts[:, node_starts], node_sizes, axis=1)
    input_starts = np.flatnonzero(np.diff(cells.input[bin_ids], prepend=0))
    cumulative = np.cumsum(counts, axis=1)
    cumulative -= np.repeat(
        (cumulative - counts)[:, input_starts],
        np.diff(input_starts, append=len(keys)),
        axis=1,
    )
    left = np.where(cells.is_range[bin_ids], cumulative, totals - counts)

    def compute_weighted_impurity(node_counts: np.ndarray) -> np.ndarray:
        weights = plan.weights(node_counts)
        total_weight = weights.sum(axis=0)
        return total_weight * IMPURITIES[plan.criterion](
            weights / np.maximum(total_weight, 1e-300)
        )

    impurity_decrease = np.repeat(
        compute_weighted_impurity(counts[:, node_starts]), node_sizes
    )
    impurity_decrease -= compute_weighted_impurity(left) + compute_weighted_impurity(
        totals - left
    )
    is_valid = np.minimum(
        left[0] + left[1], totals[0] + totals[1] - left[0] - left[1]
    ) >= max(plan.min_leaf_rows, 1)
    is_valid &= bin_ids != cells.NO_VALUE
    gains = np.where(
        is_valid, impurity_decrease / plan.weights(totals).sum(axis=0), 0
    ).round(GAIN_DIGITS)
    max_gain_indices = np.flatnonzero(
        gains == np.repeat(np.maximum.reduceat(gains, node_starts), node_sizes)
    )
    best = max_gain_indices[np.searchsorted(max_gain_indices, node_starts)]
    offsets = np.arange(len(best) + 1) * N_COUNTS
    count_arrays = [
        pa.ListArray.from_arrays(offsets, matrix[:, best].T.ravel())
        for matrix in (totals, left)
    ]
    return pa.record_batch(
        [
            np.full(len(best), tree),
            nodes[best],
            bin_ids[best],
            gains[best],
            *count_arrays,
        ],
        schema=SPLITS,
    )


def _to_count_matrix(count_lists: pa.ListArray) -> np.ndarray:
    return count_lists.flatten().to_numpy().reshape(-1, N_COUNTS).T.copy()
