"""Clique detection in large near-duplicate clusters, without pairwise comparison.

For any set C chosen as the cluster's core, two sets A and B share at least |A & C| + |B & C| - |C| shingles, where
& is set intersection. Their Jaccard similarity therefore meets a threshold t if their margins sum to 0 or more,
where the margin of A is

    (1 + t) (|A & C| - |C| / 2) - t |A|.

Sets linked by this bound form a clique (the `circle` column) and need no comparison with each other. All other sets
are unassigned. The bound never rules out a link, so a poor core affects run time but not results.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from dealsieve.llm.groups import salted_join, with_group_aggregates
from dealsieve.llm.lsh_forest import unpack_shingle_sets
from dealsieve.session import checkpoint

# Margins this close to the bound may have the wrong sign due to rounding, so they fall back to exact comparison.
ROUNDING_TOLERANCE = 1e-6


def find_cliques(members: DataFrame, threshold: float, all_linked: bool) -> DataFrame:
    """Return `set_id` and clique id (`circle`) for the `members` in a clique, given their `home` and `shingles`.

    The core of each `home` group is the shingles found in a majority of its `in_first_block` sets. Groups with equal
    cores share a clique. With `all_linked`, every pair of sets in a clique is linked. Otherwise each set is linked to
    the one with the largest margin, which covers far more sets and still puts them in one connected component.
    """

    @arrow_udf("double")
    def margin_udf(sets: pa.Array, cores: pa.Array) -> pa.Array:
        pairs = zip(unpack_shingle_sets(sets), unpack_shingle_sets(cores), strict=True)
        return pa.array(
            [core_margin(shingles, core, threshold) for shingles, core in pairs],
            pa.float64(),
        )

    first_block_sets = members.filter("in_first_block").select("home", "shingles")
    cores = first_block_sets.groupBy("home").applyInArrow(
        _majority_core, "home binary, core binary"
    )
    with_core = salted_join(
        members.select("set_id", "home", "shingles"), cores, "home", "set_id"
    )
    clique_cols = xxhash64("core").alias("circle"), margin_udf(
        "shingles", "core"
    ).alias("margin")
    margins = checkpoint(with_core.select("set_id", *clique_cols))
    if all_linked:
        return margins.filter(col("margin") > ROUNDING_TOLERANCE).select(
            "set_id", "circle"
        )
    with_max_margin = with_group_aggregates(
        margins, "circle", "set_id", best=F.max("margin")
    )
    return with_max_margin.filter(
        col("margin") + col("best") > ROUNDING_TOLERANCE
    ).select("set_id", "circle")


def core_margin(shingles: np.ndarray, core: np.ndarray, threshold: float) -> float:
    """Return a set's margin against the core, in shingles. If negative, the other set in a link must offset it."""
    n_shared = len(np.intersect1d(shingles, core, assume_unique=True))
    return (1 + threshold) * (n_shared - len(core) / 2) - threshold * len(shingles)


def intra_clique_links(clique_members: DataFrame) -> DataFrame:
    """For each set, return its clique's smallest set id as `root` and the other sets' total `copies` as `n_docs`."""
    totals = with_group_aggregates(
        clique_members, "circle", "set_id", root=F.min("set_id"), n_docs=F.sum("copies")
    )
    return totals.selectExpr("set_id", "root", "n_docs - copies as n_docs")


def cross_clique_partners(node_assignments: DataFrame) -> DataFrame:
    """Pair each `set_id` with every block (`partner`) that shares a node with it and belongs to another clique."""
    keyed = node_assignments.withColumn("side", xxhash64("node", "circle"))
    blocks = (
        keyed.filter("circle is not null")
        .selectExpr("node", "side as host_side", "block as partner")
        .distinct()
    )
    pairs = salted_join(
        blocks, keyed.select("node", "side").distinct(), "node", "partner"
    ).filter("side != host_side")
    return salted_join(
        keyed.select("side", "set_id"),
        pairs.select("side", "partner"),
        "side",
        "set_id",
    ).drop("side")


def _majority_core(sets: pa.Table) -> pa.Table:
    shingles, counts = np.unique(
        np.concatenate(unpack_shingle_sets(sets["shingles"])), return_counts=True
    )
    return pa.table(
        {"home": sets["home"][:1], "core": [shingles[2 * counts > len(sets)].tobytes()]}
    )
