"""Encode the 22 features as model inputs: impute missing values, then one-hot encode categorical features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    when,
)

from dealsieve.features import (
    CATEGORICAL_FEATURES,
    DEFAULTS,
    INTEGER_FEATURES,
    NUMERIC_FEATURES,
    REQUEST_BOUNDS,
)
from dealsieve.functions.numeric import finite_or_default, truncate_to_int
from dealsieve.operators.joins import Lookup
from dealsieve.operators.ordering import with_running_totals
from dealsieve.operators.quantiles import Median, compute_column_medians
from dealsieve.operators.reshape import unpivot_string_values
from dealsieve.session import run_concurrently, create_local_dataframe

MEDIANS_SCHEMA = (
    "feature string, n_values bigint, n_missing bigint, median_value double"
)
LAYOUT_SCHEMA = (
    "input_index int, input_name string, feature string, category string, n_rows bigint"
)
CATEGORY_INDEX_COLUMNS = tuple(f"_{name}_place" for name in CATEGORICAL_FEATURES)


def impute_with_defaults(
    df: DataFrame, defaults: Mapping[str, object] = DEFAULTS
) -> DataFrame:
    """Impute absent, null and non-finite features with fixed defaults, and truncate integer features toward zero."""
    existing_cols = set(df.columns)

    def impute_column(name: str) -> Column:
        default = defaults[name]
        if name not in existing_cols:
            return lit(default)
        if name in CATEGORICAL_FEATURES:
            return coalesce(name, lit(default))
        return (
            truncate_to_int(name, default)
            if name in INTEGER_FEATURES
            else finite_or_default(name, default)
        )

    return df.withColumns({name: impute_column(name) for name in defaults})


def out_of_bounds() -> Column:
    """Return an array column with the names of features outside their allowed range for scoring."""
    violation_exprs = (
        f"if({name} < double('{low}') OR {name} > double('{high}'), '{name}', NULL)"
        for name, (low, high) in REQUEST_BOUNDS.items()
    )
    return expr(f"array_compact(array({', '.join(violation_exprs)}))")


def impute_with_medians(df: DataFrame, medians: Mapping[str, Median]) -> DataFrame:
    """Impute null and non-finite values with the column median, or 0 if the column has no median."""
    return df.withColumns(
        {
            name: finite_or_default(name, median.value or 0.0)
            for name, median in medians.items()
        }
    )


def count_missing(columns: Sequence[str] = NUMERIC_FEATURES) -> Column:
    """Count the null or non-finite values across `columns` in each row."""
    return expr(
        " + ".join(f"if(abs(double({name})) < double('inf'), 0, 1)" for name in columns)
    )


def build_medians_table(
    spark: SparkSession, medians: Mapping[str, Median], n_rows: int
) -> DataFrame:
    """Build a DataFrame from medians fitted on `n_rows` rows."""
    records = [
        (name, median.n_values, n_rows - median.n_values, median.value)
        for name, median in medians.items()
    ]
    return create_local_dataframe(spark, records, MEDIANS_SCHEMA)


def fit_layout(train_df: DataFrame) -> DataFrame:
    """Build the feature vector layout: numeric features, then each feature's categories in code point order."""
    finite_counts = ", ".join(
        f"'{name}', count_if(abs(double({name})) < double('inf'))"
        for name in NUMERIC_FEATURES
    )
    numeric_df = train_df.selectExpr(f"map({finite_counts}) AS counts").selectExpr(
        "explode(counts) AS (feature, n_rows)"
    )
    categories_df = (
        unpivot_string_values(train_df, CATEGORICAL_FEATURES)
        .groupBy("feature", "value")
        .agg(count("*").alias("n_rows"))
    )
    feature_position = array_position(
        lit([*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]), col("feature")
    )
    inputs_df = categories_df.unionByName(
        numeric_df, allowMissingColumns=True
    ).withColumns({"block": feature_position, "place": lit(1)})
    return with_running_totals(inputs_df, [], ["block", "value"], ["place"]).selectExpr(
        "int(place_upto - 1) AS input_index",
        "concat_ws('_', feature, value) AS input_name",
        "feature",
        "value AS category",
        "n_rows",
    )


def encode_with_vocabulary(
    df: DataFrame, vocabulary: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add `inputs`, encoded with a small fixed vocabulary, and `n_unknown`, the out-of-vocabulary value count."""
    one_hot_blocks = [
        (array_position(lit(list(values)), col(name)).cast("int") - 1, len(values))
        for name, values in vocabulary.items()
    ]
    n_unknown = sum(when(index >= 0, 0).otherwise(1) for index, _ in one_hot_blocks)
    return df.withColumns(
        {"inputs": _build_feature_vector(one_hot_blocks), "n_unknown": n_unknown}
    )


@dataclass(frozen=True)
class Encoder:
    """Feature encoder fitted on `n_rows` rows, shared by training and scoring to prevent training/serving skew.

    The layout stays a DataFrame and is applied by join, since free-text features have unbounded cardinality.
    """

    n_rows: int
    medians: Mapping[str, Median]
    layout: Lookup

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Encoder":
        """Fit the medians and layout on `train_df` only."""
        fitted_state = run_concurrently(
            train_df.sparkSession,
            train_df.count,
            lambda: compute_column_medians(train_df, NUMERIC_FEATURES),
            lambda: Lookup.of(fit_layout(train_df)),
        )
        return cls(*fitted_state)

    @classmethod
    def from_tables(cls, medians_df: DataFrame, layout_df: DataFrame) -> "Encoder":
        """Rebuild an encoder from the result of `tables`."""
        rows = medians_df.collect()
        medians = {row.feature: Median(row.n_values, row.median_value) for row in rows}
        return cls(rows[0].n_values + rows[0].n_missing, medians, Lookup.of(layout_df))

    def tables(self) -> dict[str, DataFrame]:
        """Return the fitted state as the `medians` and `layout` tables."""
        layout_df = self.layout.table
        return {
            "medians": build_medians_table(
                layout_df.sparkSession, self.medians, self.n_rows
            ),
            "layout": layout_df,
        }

    @cached_property
    def block_sizes(self) -> dict[str, int]:
        """The one-hot vector size of each categorical feature."""
        sizes = dict(self.layout.table.groupBy("feature").count().collect())
        return {name: sizes.get(name, 0) for name in CATEGORICAL_FEATURES}

    @property
    def n_inputs(self) -> int:
        """The length of the input vector."""
        return len(NUMERIC_FEATURES) + sum(self.block_sizes.values())

    def describe(self, indices: Sequence[int]) -> pa.Table:
        """Return the name, feature and category for a small list of distinct, ascending input indices."""
        indices_df = create_local_dataframe(
            self.layout.table.sparkSession, zip(indices), "input_index int"
        )
        return (
            self.layout.table.join(broadcast(indices_df), "input_index")
            .toArrow()
            .sort_by("input_index")
        )

    def impute(self, df: DataFrame) -> DataFrame:
        """Impute missing numeric values with the training medians."""
        return impute_with_medians(df, self.medians)

    def with_places(self, df: DataFrame) -> DataFrame:
        """Impute, then add `CATEGORY_INDEX_COLUMNS`: each value's training vocabulary index, or null if absent."""
        df = self.impute(df)
        offset = len(NUMERIC_FEATURES)
        for (name, size), index_col in zip(
            self.block_sizes.items(), CATEGORY_INDEX_COLUMNS, strict=True
        ):
            vocabulary_df = self.layout.table.filter(f"feature = '{name}'")
            indices_df = vocabulary_df.selectExpr(
                f"category AS {name}", f"input_index - {offset} AS {index_col}"
            )
            df = self.layout.part(indices_df).attach(df, name)
            offset += size
        return df

    def encode(self, df: DataFrame) -> DataFrame:
        """Impute, then add `inputs` and `n_unseen`, the number of categorical values not seen in training.

        A null or unseen value is one-hot encoded as all zeros.
        """
        inputs = _build_feature_vector(
            list(
                zip(
                    map(col, CATEGORY_INDEX_COLUMNS),
                    self.block_sizes.values(),
                    strict=True,
                )
            )
        )
        unseen_exprs = map(
            "int({} IS NOT NULL AND {} IS NULL)".format,
            CATEGORICAL_FEATURES,
            CATEGORY_INDEX_COLUMNS,
        )
        output_cols = {"inputs": inputs, "n_unseen": expr(" + ".join(unseen_exprs))}
        return (
            self.with_places(df).withColumns(output_cols).drop(*CATEGORY_INDEX_COLUMNS)
        )

    def with_vector(self, indexed_df: DataFrame) -> DataFrame:
        """Add `features`, the model inputs as a sparse vector, to the output of `with_places`."""
        cardinalities = {
            index_col: size
            for index_col, size in zip(
                CATEGORY_INDEX_COLUMNS, self.block_sizes.values(), strict=True
            )
            if size
        }
        one_hot_cols = [f"{index_col}_indicators" for index_col in cardinalities]
        # Nulls map to an extra last index, which OneHotEncoder drops. The size metadata avoids a scan during fit.
        nominal_cols = [
            coalesce(index_col, lit(size)).alias(
                index_col,
                metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}},
            )
            for index_col, size in cardinalities.items()
        ]
        df = indexed_df.select(
            *(
                f"`{name}`"
                for name in indexed_df.columns
                if name not in CATEGORY_INDEX_COLUMNS
            ),
            *nominal_cols,
        )
        if cardinalities:
            df = (
                OneHotEncoder(inputCols=list(cardinalities), outputCols=one_hot_cols)
                .fit(df)
                .transform(df)
            )
        assembler = VectorAssembler(
            inputCols=[*NUMERIC_FEATURES, *one_hot_cols], outputCol="features"
        )
        return assembler.transform(df).drop(*cardinalities, *one_hot_cols)


def _build_feature_vector(one_hot_blocks: Sequence[tuple[Column, int]]) -> Column:
    """Concatenate the numeric features and a one-hot array per (index, size), all zeros if the index is missing."""
    zero, one = lit(0.0), array(lit(1.0))

    def one_hot_encode(index: Column, size: int) -> Column:
        one_hot = concat(
            array_repeat(zero, index), one, array_repeat(zero, size - 1 - index)
        )
        return when(index >= 0, one_hot).otherwise(array_repeat(zero, size))

    numeric_array = expr(f"CAST(array({', '.join(NUMERIC_FEATURES)}) AS array<double>)")
    return concat(
        numeric_array, *(one_hot_encode(index, size) for index, size in one_hot_blocks)
    )
