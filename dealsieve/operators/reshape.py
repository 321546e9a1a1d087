"""Reshaping helpers that let a single aggregation cover many columns."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, expr

from dealsieve.features import SEGMENT_DIMENSIONS
from dealsieve.functions.numeric import is_finite
from dealsieve.session import create_local_dataframe


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], dtype: str, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to long format: `id_columns`, `feature` (the column name) and `value`, cast to `dtype`."""
    cast_df = df.selectExpr(
        *id_columns, *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name in columns)
    )
    return cast_df.unpivot(list(id_columns), None, "feature", "value")


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric `columns` to `id_columns`, `feature` and `value`, keeping only finite values."""
    return unpivot_columns(df, columns, "double", id_columns).filter(is_finite("value"))


def unpivot_string_values(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to `id_columns`, `feature` and a string `value`, dropping null values."""
    return unpivot_columns(df, columns, "string", id_columns).filter(
        "value IS NOT NULL"
    )


def explode_segments(
    df: DataFrame,
    id_columns: Sequence[str],
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
) -> DataFrame:
    """Explode each row into one row per segment it belongs to, with `id_columns`, `dimension` and `segment`."""
    return unpivot_string_values(df, dimensions, id_columns).withColumnsRenamed(
        {"feature": "dimension", "value": "segment"}
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(
    group_columns: Sequence[str], *summary_dfs: DataFrame
) -> DataFrame:
    """Combine summaries that have one row per group. Unlike a join, this handles null keys and an empty key list."""
    union_df = union_all(summary_dfs)
    return union_df.groupBy(*group_columns).agg(
        *(
            expr(f"max(`{name}`) AS `{name}`")
            for name in union_df.columns
            if name not in group_columns
        )
    )


def reindex_summary(
    summary_df: DataFrame,
    column: str,
    values: Sequence[str],
    count_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one summary row per entry of `values`, in order. Added rows get 0 in `count_columns` and null elsewhere."""
    index_df = create_local_dataframe(
        summary_df.sparkSession, enumerate(values), f"_position int, {column} string"
    )
    matched_df = broadcast(summary_df.filter(col(column).isin(*values)))
    reindexed_df = index_df.join(matched_df, column, "left").fillna(
        0, list(count_columns)
    )
    return reindexed_df.coalesce(1).sortWithinPartitions("_position").drop("_position")


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column and block predicate pushdown for downstream filters on it.

    Spark pushes a filter below a projection by inlining the projected expressions, which would repeat an
    expensive parse many times per row. Filters on the output of a generator are not pushed down.
    """
    return df.withColumn(name, explode(array(value)))
