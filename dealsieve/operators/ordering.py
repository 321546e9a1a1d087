"""Row numbers, running totals and top-k rows for groups of any size.

A window function processes each group in a single task, which fails for low-cardinality keys such as model,
label or week. These operators range-partition rows by the sort order instead. Each partition is processed by
its own task, and only one subtotal per partition and group is shuffled to compute the partition offsets.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from dealsieve.functions.numeric import ColumnOrName
from dealsieve.operators.joins import Lookup
from dealsieve.session import checkpoint


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    rank_col: str,
) -> DataFrame:
    """Add `rank_col`, the 1-based row number within each group, and `group_size`. `order_by` must have no ties."""
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    indexed_df = _with_span_id(
        sorted_df.withColumn("_place", monotonically_increasing_id()), group_cols
    )
    spans_df = indexed_df.groupBy("_span").agg(
        count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    preceding_window, group_window = _span_windows(group_cols)
    offsets_df = spans_df.select(
        "_span",
        (
            coalesce(F.sum("_rows").over(preceding_window), lit(0)) - col("_first") + 1
        ).alias("_shift"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    joined_df = Lookup.of(offsets_df).attach(indexed_df, "_span")
    return joined_df.withColumn(rank_col, col("_place") + col("_shift")).drop(
        "_span", "_place", "_shift"
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_cols: Sequence[str],
) -> DataFrame:
    """For each value column `x`, add the inclusive running total `x_upto` and the group total `x_total`.

    `order_by` must have no ties within a group, and the values must be integers. Each partition is summed while
    it is still sorted, so the rows are shuffled only once.
    """
    sum_cols = [f"_{name}_sum" for name in value_cols]
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )

    def add_cumulative_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_sums = dict.fromkeys(sum_cols, 0)
        for batch in batches:
            for value_col, sum_col in zip(value_cols, sum_cols, strict=True):
                sums = pc.cumulative_sum_checked(
                    batch[value_col].cast(pa.int64()).fill_null(0),
                    start=last_sums[sum_col],
                )
                batch, last_sums[sum_col] = batch.append_column(sum_col, sums), sums[-1]
            yield batch

    schema = StructType(
        [*df.schema, *(StructField(name, LongType()) for name in sum_cols)]
    )
    cumulative_df = sorted_df.mapInArrow(add_cumulative_sums, schema).withColumn(
        "_place", monotonically_increasing_id()
    )
    indexed_df = _with_span_id(cumulative_df, group_cols)
    spans_df = indexed_df.groupBy("_span").agg(
        *(
            expr(f"min_by(_{name}_sum - coalesce({name}, 0), _place) AS _{name}_start")
            for name in value_cols
        ),
        *(F.sum(name).alias(name) for name in value_cols),
    )
    preceding_window, group_window = _span_windows(group_cols)
    preceding_totals = {
        name: coalesce(F.sum(name).over(preceding_window), lit(0))
        for name in value_cols
    }
    offsets_df = spans_df.select(
        "_span",
        *(
            (preceding_totals[name] - col(f"_{name}_start")).alias(f"{name}_upto")
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols),
    )
    running_totals = {
        f"{name}_upto": expr(f"{name}_upto + _{name}_sum") for name in value_cols
    }
    return (
        Lookup.of(offsets_df)
        .attach(indexed_df, "_span")
        .withColumns(running_totals)
        .drop("_span", "_place", *sum_cols)
    )


def get_top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group by `order_by`, numbered from 1 in `rank_col`.

    Up to Spark's window group limit, each task keeps only its local top `k` rows per group before the
    shuffle, so large groups don't cause skew. A larger `k` falls back to ranking all rows.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    else:
        ranked_df = with_row_number(df, group_cols, order_by, rank_col).drop(
            "group_size"
        )
    return ranked_df.filter(col(rank_col) <= k).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`. Partial aggregation reduces hot keys before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(value_struct, struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def _with_span_id(partitioned_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add `_span`, which identifies a group's rows within one partition. As a struct, it is a null-safe join key.

    Spark resamples range boundaries on every action, so the checkpoint is needed to keep partitions stable.
    """
    checkpointed_df = checkpoint(
        partitioned_df.withColumn("_range", spark_partition_id())
    )
    return checkpointed_df.withColumn("_span", struct(*group_cols, "_range")).drop(
        "_range"
    )


def _span_windows(group_cols: Sequence[str]) -> tuple:
    """Return two windows over a group's spans (at most one per partition): preceding spans and all spans."""
    window = Window.partitionBy(*(col("_span")[name] for name in group_cols)).orderBy(
        "_span._range"
    )
    return (
        window.rowsBetween(Window.unboundedPreceding, -1),
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )
