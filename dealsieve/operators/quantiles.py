"""Exact medians and other order statistics, computed by iterative histogram refinement instead of sorting.

Spark's exact `percentile` holds all distinct values of a column in one task. Here a histogram locates the
bucket containing the target rank, and that bucket is subdivided until a single value remains. Only bucket
counts are shuffled, and their number does not grow with the table. A trillion rows take about four passes,
the last two of which scan only the few remaining candidate rows.
"""

from bisect import bisect_left
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr

from dealsieve.functions.numeric import is_finite
from dealsieve.session import checkpoint, create_local_dataframe

# Approximate relative bucket width in the first pass, and the number of sub-buckets per bucket in later passes.
FIRST_CELL_GROWTH = 0.01
FAN_OUT = 2048

# Checkpoint the candidate rows once they fall below this fraction of the rows being scanned.
SET_ASIDE_SHARE = 0.05

# A sketch has `SKETCH_POINTS` evenly spaced quantiles, each with a rank error of at most 1 / SKETCH_ACCURACY.
# The CDF of the sketch is then within 0.0015 of the empirical CDF of the rows at any value.
SKETCH_POINTS = 500
SKETCH_ACCURACY = 2000

# A group's partial sketches are merged in a single task, so cap the number of tasks that produce them.
MAX_SKETCHING_TASKS = 20_000


@dataclass(frozen=True)
class Bucket:
    """A range of `n_rows` consecutive rows in a series, after `n_below` rows, with each sort key's min and max."""

    series: Hashable
    low: tuple
    high: tuple
    n_below: int
    n_rows: int

    @property
    def value(self):
        """The first sort key of a bucket that contains a single distinct value."""
        return self.low[0]


@dataclass(frozen=True)
class Median:
    """The exact median of `n_values` values; None if there are none."""

    n_values: int = 0
    value: float | None = None


RankSelector = Callable[[Mapping[Hashable, int]], Mapping[Hashable, Iterable[int]]]


def compute_order_statistics(
    rows: DataFrame,
    series: str,
    keys: Sequence[str],
    rank_selector: RankSelector,
    first_width: int | None = None,
) -> tuple[dict[Hashable, int], dict[Hashable, list[Bucket]]]:
    """Find the values at selected ranks in a small number of series, such as the features or the two labels.

    `keys` are finite, non-null numeric columns that define the ascending sort order. `rank_selector` takes the
    row count of each series and returns its 1-based target ranks. Returns the row counts and, per series, one
    bucket for each target rank, containing only the rows tied at that rank.

    Initial buckets are log-scaled on the first key. For values clustered far from zero, such as timestamps,
    a fixed `first_width` saves a pass.
    """
    rows = rows.selectExpr(
        f"`{series}` AS series", *(f"`{key}` AS key{i}" for i, key in enumerate(keys))
    )
    scaled_key = (
        f"key0 / {first_width}"
        if first_width
        else f"ln(abs(double(key0))) / {FIRST_CELL_GROWTH}D"
    )
    counts = _collect_bucket_counts(
        rows, "series", ["key0 < 0", f"floor({scaled_key})"], len(keys)
    )
    initial_buckets = {
        name: _build_buckets(name, 0, series_counts)
        for name, series_counts in counts.items()
    }
    sizes = {
        name: sum(bucket.n_rows for bucket in buckets)
        for name, buckets in initial_buckets.items()
    }
    target_ranks = {name: list(ranks) for name, ranks in rank_selector(sizes).items()}
    rank_buckets = {
        (name, rank): _find_bucket_for_rank(initial_buckets[name], rank)
        for name, ranks in target_ranks.items()
        for rank in ranks
    }

    n_scanned = sum(sizes.values())
    while unresolved := list(
        {bucket for bucket in rank_buckets.values() if bucket.low != bucket.high}
    ):
        candidates_df = _filter_to_buckets(rows, unresolved)
        n_candidates = sum(bucket.n_rows for bucket in unresolved)
        if n_candidates < SET_ASIDE_SHARE * n_scanned and any(
            bucket.n_rows > FAN_OUT for bucket in unresolved
        ):
            rows = checkpoint(candidates_df.select(*rows.columns))
            n_scanned = n_candidates
            candidates_df = _filter_to_buckets(rows, unresolved)
        sub_buckets = _refine_buckets(candidates_df, unresolved, len(keys))
        rank_buckets.update(
            {
                target: _find_bucket_for_rank(sub_buckets[bucket], target[1])
                for target, bucket in rank_buckets.items()
                if bucket in sub_buckets
            }
        )
    return sizes, {
        name: [rank_buckets[name, rank] for rank in ranks]
        for name, ranks in target_ranks.items()
    }


def compute_column_order_statistics(
    rows: DataFrame, columns: Sequence[str], rank_selector: RankSelector
) -> tuple[dict[str, int], dict[str, list[Bucket]]]:
    """Run `compute_order_statistics` on each column's finite values, omitting columns that have none."""
    values_df = rows.selectExpr(
        f"posexplode(array({', '.join(f'double(`{name}`)' for name in columns)}))"
    )
    sizes, rank_buckets = compute_order_statistics(
        values_df.filter(is_finite("col")), "pos", ["col"], rank_selector
    )
    return {columns[i]: size for i, size in sizes.items()}, {
        columns[i]: buckets for i, buckets in rank_buckets.items()
    }


def compute_series_medians(
    rows: DataFrame, series: str, value: str
) -> dict[Hashable, Median]:
    """Compute the exact median of `value`, which must be finite, for each of a small number of series."""
    return _medians_from_buckets(
        *compute_order_statistics(rows, series, [value], _median_ranks)
    )


def compute_column_medians(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, Median]:
    """Compute the exact median of each column's finite values."""
    return dict.fromkeys(columns, Median()) | _medians_from_buckets(
        *compute_column_order_statistics(rows, columns, _median_ranks)
    )


def build_quantile_sketch(
    rows: DataFrame,
    group_columns: Sequence[str],
    value: str,
    n_points: int = SKETCH_POINTS,
) -> DataFrame:
    """Summarize each group's distribution as a count (`n_values`) and evenly spaced approximate quantiles (`points`)."""
    probabilities = ", ".join(
        f"{(index + 0.5) / n_points}D" for index in range(n_points)
    )
    points = expr(
        f"percentile_approx(`{value}`, array({probabilities}), {SKETCH_ACCURACY}) AS points"
    )
    return (
        rows.coalesce(MAX_SKETCHING_TASKS)
        .groupBy(*group_columns)
        .agg(count(value).alias("n_values"), points)
    )


def _median_ranks(sizes: Mapping[Hashable, int]) -> dict[Hashable, list[int]]:
    return {name: [(n + 1) // 2, n // 2 + 1] for name, n in sizes.items()}


def _medians_from_buckets(
    sizes: Mapping[Hashable, int], median_buckets: Mapping[Hashable, Sequence[Bucket]]
) -> dict[Hashable, Median]:
    return {
        name: Median(sizes[name], low.value / 2 + high.value / 2)
        for name, (low, high) in median_buckets.items()
    }


def _collect_bucket_counts(
    rows: DataFrame, group_column: str, cell: Sequence[str], n_keys: int
) -> dict[Hashable, list[tuple]]:
    """Collect (low, high, count) for each non-empty bucket per `group_column`, bucketing by the `cell` expressions."""
    bound_exprs = [
        expr(f"{agg_func}(key{i})")
        for agg_func in ("min", "max")
        for i in range(n_keys)
    ]
    counts = {}
    for row in (
        rows.groupBy(group_column, *map(expr, cell))
        .agg(*bound_exprs, count("*"))
        .collect()
    ):
        stats = row[1 + len(cell) :]
        counts.setdefault(row[0], []).append(
            (stats[:n_keys], stats[n_keys:-1], stats[-1])
        )
    return counts


def _build_buckets(
    series: Hashable, n_below: int, counts: Iterable[tuple]
) -> list[Bucket]:
    buckets = []
    for low, high, n_rows in sorted(counts):
        buckets.append(Bucket(series, low, high, n_below, n_rows))
        n_below += n_rows
    return buckets


def _find_bucket_for_rank(buckets: Sequence[Bucket], rank: int) -> Bucket:
    return buckets[
        bisect_left(buckets, rank, key=lambda cell: cell.n_below + cell.n_rows)
    ]


def _filter_to_buckets(rows: DataFrame, buckets: Sequence[Bucket]) -> DataFrame:
    """Return the rows that fall within `buckets`, each with its bucket's index, row count and bounds."""
    (_, series_type), *keys = rows.dtypes
    bounds_schema = ", ".join(
        f"{bound}{i} {dtype}"
        for bound in ("low", "high")
        for i, (_, dtype) in enumerate(keys)
    )
    bounds_df = create_local_dataframe(
        rows.sparkSession,
        [
            (position, bucket.series, bucket.n_rows, *bucket.low, *bucket.high)
            for position, bucket in enumerate(buckets)
        ],
        f"position int, series {series_type}, n_rows bigint, {bounds_schema}",
    )
    within_bounds = " AND ".join(
        f"key{i} >= low{i} AND key{i} <= high{i}" for i in range(len(keys))
    )
    return rows.join(broadcast(bounds_df), "series").filter(within_bounds)


def _refine_buckets(
    candidates_df: DataFrame, buckets: Sequence[Bucket], n_keys: int
) -> dict[Bucket, list[Bucket]]:
    """Split each bucket into equal-width ranges of its first non-constant key, or into distinct values if small."""
    when_clauses = " ".join(
        f"WHEN low{i} < high{i} THEN floor(try_subtract(key{i}, low{i})"
        f" / coalesce(try_subtract(high{i}, low{i}), double(high{i}) - low{i}) * {FAN_OUT})"
        for i in range(n_keys)
    )
    bucket_exprs = [
        f"CASE {when_clauses} END",
        *(f"if(n_rows <= {FAN_OUT}, key{i}, NULL)" for i in range(n_keys)),
    ]
    counts = _collect_bucket_counts(candidates_df, "position", bucket_exprs, n_keys)
    return {
        bucket: _build_buckets(bucket.series, bucket.n_below, counts[position])
        for position, bucket in enumerate(buckets)
    }
