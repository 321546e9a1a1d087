"""Score rows with decision trees stored in the `forest_trees` table schema.

Each node stores the feature name and category value it tests, so scoring does not depend on an input layout.
Deployed and newly trained trees use the same representation.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from dealsieve.features import FEATURES, NUMERIC_FEATURES
from dealsieve.operators.encoding import Encoder
from dealsieve.sources.output import Output
from dealsieve.sources.tables import read_table, get_table_schema

# The forest is sent to every executor. This many nodes take about 200 MB; 100 trees of depth 10 have 204,700 nodes.
MAX_NODES = 5_000_000


@dataclass(frozen=True)
class Forest:
    """A tree ensemble that predicts the mean leaf probability. Each tree is a list of nodes, root first."""

    trees: pa.ListArray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forest":
        """Load a forest saved in `folder`."""
        return cls.load_with_run_id(spark, folder)[0]

    @classmethod
    def load_with_run_id(cls, spark: SparkSession, folder: str) -> tuple["Forest", str]:
        """Load the forest and its run ID, validating that `forest_trees` holds one run within the size limit."""
        trees_df = read_table(spark, folder, "forest_trees")
        n_nodes, run_id, max_run_id = trees_df.selectExpr(
            "sum(size(nodes))", "min(run_id)", "max(run_id)"
        ).first()
        if not n_nodes:
            raise FileNotFoundError(
                f"No model is deployed: the table forest_trees in {folder} is empty."
            )
        if run_id != max_run_id:
            raise ValueError(
                f"The table forest_trees in {folder} mixes the runs {run_id} and {max_run_id}."
            )
        if n_nodes > MAX_NODES:
            raise ValueError(
                f"A forest of {n_nodes} nodes is too large to send to every executor."
            )
        return (
            cls(trees_df.toArrow().sort_by("tree_id")["nodes"].combine_chunks()),
            run_id,
        )

    def save(self, output: Output, run_id: str) -> None:
        """Write the `forest_trees` table."""
        columns = {
            "tree_id": np.arange(len(self.trees)),
            "run_id": [run_id] * len(self.trees),
            "nodes": self.trees,
        }
        trees_df = output.spark.createDataFrame(
            pa.table(columns), get_table_schema("forest_trees")
        )
        output.table("forest_trees", trees_df.coalesce(1))

    def score(self, df: DataFrame, encoder: Encoder, output_col: str) -> DataFrame:
        """Impute missing numeric values as in training and add the probability of label 1 as `output_col`."""
        return self.with_probability(encoder.impute(df), output_col)

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of label 1 as `output_col`. Requires all 22 features and no missing numeric values."""
        find_leaves = self._leaf_finder()
        n_trees = len(self.trees)
        node_probabilities = (
            self.trees.flatten().field("probability").fill_null(0.0).to_numpy()
        )

        @arrow_udf("double")
        def forest_probability(features: pa.Array) -> pa.Array:
            return pa.array(
                sum(node_probabilities[leaves] for leaves in find_leaves(features))
                / n_trees
            )

        return df.withColumn(output_col, forest_probability(_features()))

    def with_leaves(self, df: DataFrame) -> DataFrame:
        """Add `leaves`, the forest-wide node index of each row's leaf in each tree. Requires imputed features."""
        find_leaves = self._leaf_finder()
        n_trees = len(self.trees)

        @arrow_udf("array<bigint>")
        def forest_leaves(features: pa.Array) -> pa.Array:
            leaves = np.column_stack(list(find_leaves(features))).ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(leaves) + 1, n_trees), leaves
            )

        return df.withColumn("leaves", forest_leaves(_features()))

    def _leaf_finder(self) -> Callable[[pa.StructArray], Iterator[np.ndarray]]:
        """Build a function that yields the leaf index of every row in a batch, one tree at a time.

        Traversal advances all rows one level at a time, with leaves pointing to themselves. The closure captures
        only plain data, so executors can run it without this package installed.
        """
        nodes = self.trees.flatten()
        tree_sizes = self.trees.value_lengths().to_numpy()
        roots = np.cumsum(tree_sizes, dtype=np.intp) - tree_sizes
        is_leaf = nodes.field("feature").is_null().to_numpy(zero_copy_only=False)
        thresholds = nodes.field("threshold").fill_null(0.0).to_numpy()
        children = np.column_stack(
            [nodes.field(side).fill_null(0) for side in ("left_child", "right_child")]
        )
        children = children + np.repeat(roots, tree_sizes)[:, None]
        children[is_leaf] = np.flatnonzero(is_leaf)[:, None]

        # Compute only the inputs used in splits. Leaves read input 0 as a placeholder, which has no effect.
        split_keys = zip(
            nodes.field("feature").to_pylist(),
            nodes.field("category").to_pylist(),
            strict=True,
        )
        inputs = {(NUMERIC_FEATURES[0], None): 0}
        input_indices = np.array(
            [inputs.setdefault(key, len(inputs)) if key[0] else 0 for key in split_keys]
        )
        depth = _depth(roots, children, is_leaf)

        def find_leaves(features: pa.StructArray) -> Iterator[np.ndarray]:
            values = np.empty((len(inputs), len(features)))
            for (feature, category), index in inputs.items():
                column = features.field(feature)
                if category is not None:
                    column = pc.equal(column, category).fill_null(False)
                values[index] = column.to_numpy(zero_copy_only=False)
            input_offsets = input_indices * len(features)
            row_indices = np.arange(len(features))
            # Indices are always in bounds; "wrap" is used only because it is twice as fast as bounds checking.
            take = partial(np.take, mode="wrap")
            for root in roots:
                node_ids = np.full(len(features), root)
                for _ in range(depth):
                    goes_right = take(
                        values, take(input_offsets, node_ids) + row_indices
                    ) > take(thresholds, node_ids)
                    node_ids = take(children, 2 * node_ids + goes_right)
                yield node_ids

        return find_leaves


def _depth(roots: np.ndarray, children: np.ndarray, is_leaf: np.ndarray) -> int:
    """Return the maximum tree depth. Traversing a valid forest visits each node at most once."""
    depth, frontier, n_visited = 0, roots, len(roots)
    while (frontier := children[frontier[~is_leaf[frontier]]].ravel()).size:
        depth = depth + 1
        n_visited = n_visited + frontier.size
        if n_visited > len(children) or frontier.max() >= len(children):
            raise ValueError("The nodes of this forest do not form trees.")
    return depth


def _features() -> Column:
    return expr(f"struct({', '.join(FEATURES)})")
