"""Percentile ranks that assign tied values their average rank."""

import math
from collections import Counter
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit

from dealsieve.functions.numeric import finite_or_default, is_finite
from dealsieve.operators.joins import Lookup
from dealsieve.operators.ordering import with_running_totals
from dealsieve.operators.quantiles import (
    compute_order_statistics,
    build_quantile_sketch,
)


def with_percentile(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add `output_col`: the average rank of `value_col` among finite values, divided by their count.

    Non-finite values get null. Only distinct values are sorted, so frequent ties reduce the cost.
    """
    value_counts_df = (
        df.filter(is_finite(value_col)).groupBy(value_col).agg(count("*").alias("n"))
    )
    percentiles_df = with_running_totals(
        value_counts_df, [], [value_col], ["n"]
    ).select(value_col, expr("(n_upto - (n - 1) / 2) / n_total").alias(output_col))
    return (
        Lookup.of(percentiles_df).attach(df, value_col).select(*df.columns, output_col)
    )


def with_estimated_percentile(
    df: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Approximate `with_percentile` to within 0.002 using one quantile sketch, without shuffling the rows.

    Each sketch point gets its own bucket, so a heavily tied value is assigned the midpoint of its rank range.
    """
    n_values, points = build_quantile_sketch(
        df.select(finite_or_default(value_col).alias(value_col)), [], value_col
    ).first()
    if not n_values:
        return df.withColumn(output_col, lit(None).cast("double"))

    percentile_by_split, n_below = {-math.inf: 0.0}, 0
    for point, n_tied in sorted(Counter(points).items()):
        percentile_by_split[point + 0.0] = (n_below + n_tied / 2) / len(points)
        n_below += n_tied
        percentile_by_split[math.nextafter(point, math.inf)] = n_below / len(points)
    estimates_sql = ", ".join(
        f"{min(1.0, percentile + 0.5 / n_values)!r}D"
        for percentile in percentile_by_split.values()
    )

    bucketizer = Bucketizer(
        splits=[*percentile_by_split, math.inf], inputCol="_value", outputCol="_bucket"
    )
    # Adding zero normalizes -0.0 to 0.0, which Bucketizer would otherwise treat as distinct values.
    bucketed_df = bucketizer.transform(
        df.withColumn("_value", finite_or_default(value_col) + 0.0)
    )
    return bucketed_df.select(
        *df.columns,
        expr(f"get(array({estimates_sql}), int(_bucket))").alias(output_col),
    )


def exceeds_percentile(df: DataFrame, value_col: str, threshold: float) -> Column:
    """Return whether the exact percentile rank of `value_col` in `df` exceeds `threshold`; null if not finite.

    The cutoff is the value at the first rank above the threshold. Larger values pass and smaller values fail,
    so a single order statistic is enough to evaluate every row.
    """

    def get_cutoff_ranks(counts: dict[int, int]) -> dict[int, list[int]]:
        return {
            series: [min(n, math.floor(Fraction(str(threshold)) * n) + 1)]
            for series, n in counts.items()
        }

    finite_df = df.filter(is_finite(value_col)).select(lit(0).alias("all"), value_col)
    counts, order_stats = compute_order_statistics(
        finite_df, "all", [value_col], get_cutoff_ranks
    )
    if not counts:
        return lit(None).cast("boolean")
    (cutoff,) = order_stats[0]
    include_cutoff = (cutoff.n_below + (cutoff.n_rows + 1) / 2) / counts[0] > threshold
    return (
        finite_or_default(value_col) >= cutoff.value
        if include_cutoff
        else finite_or_default(value_col) > cutoff.value
    )
