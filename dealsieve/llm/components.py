"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from dealsieve.llm.groups import with_group_aggregates
from dealsieve.session import checkpoint
from dealsieve.sources import storage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component. Roots have no row.

    The number of iterations grows logarithmically with component size, and no iteration adds edges. Neighbours
    are only ever aggregated, so there is no limit on node degree.
    """
    spark = edges.sparkSession
    edge_cols = edges.columns
    edges = edges.select(
        greatest(*edge_cols).alias("node"), least(*edge_cols).alias("root")
    ).filter("node != root")
    with storage.scratch_folder(spark) as scratch_dir:
        for iteration in count():
            # Unlike a checkpoint, a table also resets the optimizer's size estimate, which each join would square.
            path = storage.join(scratch_dir, f"edges-{iteration}")
            edges.distinct().write.parquet(path)
            edges = spark.read.schema(edges.schema).parquet(path)
            if _is_star_forest(edges):
                return checkpoint(edges)
            edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) as (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.filter("least < node and degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    with_min = with_group_aggregates(
        _symmetrize_edges(edges), "node", "neighbour", least=F.min("neighbour")
    )
    return checkpoint(
        with_min.filter("neighbour > node").selectExpr(
            "neighbour as node", "least(node, least) as root"
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_aggregates(edges, "node", "root", least=F.min("root"))
    return with_min.selectExpr("if(root = least, node, root) as node", "least as root")
