"""Seeded splits, folds, samples and class weights.

Rows are ordered pseudo-randomly by a hash of their key, so assignments depend only on keys, labels and seed.
Splits and folds look up the few hash values that mark the boundaries between subsets. Rows are then assigned
by comparison with those boundaries, which gives exact sizes without sorting or shuffling the table.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    when,
    xxhash64,
)

from dealsieve.features import LABEL
from dealsieve.functions.numeric import is_valid_label
from dealsieve.operators.ordering import get_top_k_per_group
from dealsieve.operators.quantiles import compute_order_statistics
from dealsieve.operators.reshape import reindex_summary
from dealsieve.policy import SEED

SPLITS = ("train", "val", "test")
N_FOLDS = 5


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a valid label."""
    return df.filter(is_valid_label(LABEL))


def with_split(
    df: DataFrame, key: str, val_pct: int = 15, test_pct: int = 15, seed: int = SEED
) -> DataFrame:
    """Add a `split` column, stratified by label.

    Within each label, `val` and `test` get their percentage, rounded half up, and `train` gets the remainder.
    Rows without a valid label get null.
    """
    if min(val_pct, test_pct) < 0 or val_pct + test_pct >= 100:
        raise ValueError(
            "The val and test percentages must not be negative and must leave rows to train on."
        )

    def compute_split_sizes(label_sizes: Mapping[int, int]) -> dict[int, list[int]]:
        holdout_sizes = {
            label: [(n * pct + 50) // 100 for pct in (val_pct, test_pct)]
            for label, n in label_sizes.items()
        }
        return {
            label: [label_sizes[label] - sum(sizes), *sizes]
            for label, sizes in holdout_sizes.items()
        }

    split_index = _assign_stratified_parts(
        df, _random_sort_key(key, "split", seed), compute_split_sizes
    )
    return df.withColumn("split", get(lit(list(SPLITS)), split_index))


def fold_number(
    df: DataFrame, key: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> Column:
    """Return each labelled row's 0-based fold index. Fold sizes differ by at most one, per label and overall."""

    def compute_fold_sizes(label_sizes: Mapping[int, int]) -> dict[int, list[int]]:
        # Allocate round-robin: each label starts at the fold after the one where the previous label ended.
        sizes, n_assigned = {}, 0
        for label, n in sorted(label_sizes.items()):
            sizes[label] = [
                len(range((fold - n_assigned) % n_folds, n, n_folds))
                for fold in range(n_folds)
            ]
            n_assigned += n
        return sizes

    return _assign_stratified_parts(
        df, _random_sort_key(key, "fold", seed), compute_fold_sizes
    )


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample `n` rows without replacement, or all if there are fewer, numbered from 1 in `draw_number`.

    The cutoff is computed from the key column alone, so only the sampled rows are sorted with all their columns.
    """
    sort_key = _random_sort_key(key, "sample", seed)
    cutoff = (
        get_top_k_per_group(df.select(key), [], [sort_key, key], n)
        .select(F.max(sort_key))
        .scalar()
    )
    sampled_df = get_top_k_per_group(
        df.filter(sort_key <= cutoff), [], [sort_key, key], n, "draw_number"
    )
    return sampled_df.selectExpr("draw_number", *df.columns)


def label_counts(df: DataFrame) -> dict[int, int]:
    """Return the row count for each valid label present in the data."""
    return dict(filter_labelled(df).groupBy(LABEL).count().collect())


def balanced_class_weight(counts: Mapping[int, int]) -> Column:
    """Return row weights that give each label in `counts` equal total weight and sum to the row count."""
    total = sum(counts.values())
    weights = (
        when(col(LABEL) == label, total / (len(counts) * n))
        for label, n in counts.items()
    )
    return coalesce(*weights, lit(None).cast("double"))


def summarize_splits(df: DataFrame) -> DataFrame:
    """Compute the row count, share and positive rate of each of the three splits."""
    counts_df = df.groupBy("split").agg(
        count("*").alias("n_rows"), count_if(col(LABEL) == 1).alias("n_positive")
    )
    return reindex_summary(
        counts_df, "split", SPLITS, ["n_rows", "n_positive"]
    ).selectExpr(
        "*",
        "try_divide(n_rows, sum(n_rows) OVER ()) AS share",
        "try_divide(n_positive, n_rows) AS positive_rate",
    )


def _random_sort_key(key: str, salt: str, seed: int) -> Column:
    """Hash `key` into a pseudo-random sort key, independent for each salt. Distinct 64-bit keys never collide."""
    return xxhash64(lit(f"{salt}:{seed}"), key)


def _assign_stratified_parts(
    df: DataFrame,
    sort_key: Column,
    compute_subset_sizes: Callable[[Mapping[int, int]], Mapping[int, Sequence[int]]],
) -> Column:
    """Return each row's subset index, splitting each label into subsets of the given sizes in `sort_key` order."""

    def compute_boundary_ranks(label_sizes: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            label: list(accumulate(filter(None, sizes)))
            for label, sizes in compute_subset_sizes(label_sizes).items()
        }

    sort_keys_df = filter_labelled(df).select(LABEL, sort_key.alias("draw"))
    label_sizes, boundaries = compute_order_statistics(
        sort_keys_df, LABEL, ["draw"], compute_boundary_ranks
    )
    cases = []
    for label, sizes in compute_subset_sizes(label_sizes).items():
        non_empty_subsets = [subset for subset, size in enumerate(sizes) if size]
        for subset, boundary in zip(non_empty_subsets, boundaries[label], strict=True):
            cases.append(
                when((col(LABEL) == label) & (sort_key <= boundary.value), subset)
            )
    return coalesce(*cases, lit(None).cast("int"))
