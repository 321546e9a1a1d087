"""Encoded training data shared by all models in a job."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealsieve.features import LABEL, NUMERIC_FEATURES
from dealsieve.operators.encoding import CATEGORY_INDEX_COLUMNS, Encoder
from dealsieve.operators.quantiles import compute_column_order_statistics
from dealsieve.operators.splits import label_counts
from dealsieve.session import run_concurrently, get_shared_dir

# Each partition sends a full set of statistics on every training pass, so it needs enough rows to amortize that cost
# while still fitting in one task's memory. Partitions only grow past the minimum size once there are MANY_PARTITIONS.
MIN_PARTITION_ROWS = 25_000
MAX_PARTITION_ROWS = 500_000
MANY_PARTITIONS = 16

# Number of equal-frequency bins per numeric feature. The bin edges are the candidate split thresholds.
N_RANGES = 32


class FeatureBins:
    """Consecutively indexed histogram bins for tree training: one per numeric range and one per category value.

    Every row falls in one bin per `column`, and in `TOTAL`. `input` and `threshold` define the split for each bin.
    """

    TOTAL, NO_VALUE = 0, 1

    def __init__(
        self, thresholds: Mapping[str, Sequence[float]], block_sizes: Sequence[int]
    ):
        self.thresholds = thresholds
        upper_edges = [[*edges, math.inf] for edges in thresholds.values()]
        sizes = [2, *map(len, upper_edges), *block_sizes]
        self.starts = np.cumsum(sizes)[:-1]
        self.size = sum(sizes)
        self.column = np.repeat(np.arange(len(sizes)), sizes)
        self.is_range = (self.column > 0) & (self.column <= len(upper_edges))
        self.input = np.append(
            self.column[self.column <= len(upper_edges)] - 1,
            len(upper_edges) + np.arange(sum(block_sizes)),
        )
        self.threshold = np.concatenate(
            [[0, 0], *upper_edges, np.full(sum(block_sizes), 0.5)]
        )

    def of(self, batch: pa.Table) -> np.ndarray:
        """Return the bin indices for a batch of the training matrix, with shape (n_rows, n_columns)."""
        numeric_bins = [
            np.searchsorted(edges, batch[name].to_numpy())
            for name, edges in self.thresholds.items()
        ]
        local_indices = np.column_stack(
            [
                *numeric_bins,
                *(
                    batch[name].fill_null(-1).to_numpy()
                    for name in CATEGORY_INDEX_COLUMNS
                ),
            ]
        )
        global_indices = np.where(
            local_indices < 0, self.NO_VALUE, local_indices + self.starts
        )
        return np.column_stack([np.full(len(batch), self.TOTAL), global_indices])


@dataclass(frozen=True)
class TrainingSet:
    """Labelled `rows`, the encoder fitted on them, and the encoded `matrix`.

    The matrix holds the key, label, imputed numeric features and `CATEGORY_INDEX_COLUMNS`, so its row size does
    not depend on category cardinality.
    """

    rows: DataFrame
    key: str
    encoder: Encoder
    label_counts: Mapping[int, int]
    matrix: DataFrame
    n_partitions: int

    @classmethod
    def prepare(cls, df: DataFrame, key_col: str) -> "TrainingSet":
        """Fit the encoder on `df`, which must contain only the training split, and encode it once.

        Partitioning and sorting by key makes sums independent of the storage layout, the held-out rows and the
        cluster size.
        """
        counts, encoder = run_concurrently(
            df.sparkSession, lambda: label_counts(df), lambda: Encoder.fit(df)
        )
        if not counts:
            raise ValueError("There are no labelled rows to train on.")
        n_rows = encoder.n_rows
        n_partitions = max(
            min(MANY_PARTITIONS, n_rows // MIN_PARTITION_ROWS),
            math.ceil(n_rows / MAX_PARTITION_ROWS),
        )
        matrix_df = (
            encoder.with_places(df)
            .select(key_col, LABEL, *NUMERIC_FEATURES, *CATEGORY_INDEX_COLUMNS)
            .repartition(n_partitions, key_col)
        )
        # Unlike `session.checkpoint`, don't mark the result as single-partition, which would run unions as one task.
        get_shared_dir(df.sparkSession)
        return cls(
            df,
            key_col,
            encoder,
            counts,
            matrix_df.sortWithinPartitions(key_col).checkpoint(),
            n_partitions,
        )

    @cached_property
    def cells(self) -> FeatureBins:
        """The feature bins, with numeric bin edges at the exact quantiles of the training data."""
        ranks = [-(-i * self.encoder.n_rows // N_RANGES) for i in range(1, N_RANGES)]
        _, quantiles = compute_column_order_statistics(
            self.matrix, NUMERIC_FEATURES, lambda sizes: dict.fromkeys(sizes, ranks)
        )
        thresholds = {
            name: sorted({quantile.value for quantile in quantiles[name]})
            for name in NUMERIC_FEATURES
        }
        return FeatureBins(thresholds, list(self.encoder.block_sizes.values()))
