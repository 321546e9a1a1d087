"""Jaccard similarity self-join of documents on their word shingles, using a MinHash LSH forest.

1. Deduplicate documents by shingle set, so exact duplicates add no further work.
2. Sort the forest's nodes to find the sets that collide with another set at the search depth.
3. Partition those sets into blocks of bounded size, co-locating neighbours. Where neighbours span several blocks,
   those close to their common core form a clique, whose links are verified in bulk.
4. Shorten the signature prefix until a pair exactly at the threshold collides with the target recall. Sets that
   share a node at that depth are candidate pairs, and are verified by exact Jaccard similarity.
5. Cluster linked sets into connected components.

Each task compares two blocks that share a node, and returns one row per set rather than per pair. Blocks of the same
clique are never compared, so the cost of a clique scales with its sets, not its pairs, though every pair is counted.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dealsieve.llm.batches import with_text_columns
from dealsieve.llm.circles import (
    find_cliques,
    intra_clique_links,
    cross_clique_partners,
)
from dealsieve.llm.components import connected_components
from dealsieve.llm.corpus import doc_key, deduplicate_groups
from dealsieve.llm.groups import Sieve, salted_join, with_group_aggregates
from dealsieve.llm.lsh_forest import (
    Forest,
    SortedTries,
    shingle_sets,
    unpack_shingle_sets,
)
from dealsieve.session import checkpoint

COLUMNS_PER_BATCH = 2048

# Task output per set: the smallest set id in its local component, and the number of documents linked to it.
LINKS_SCHEMA = pa.schema(
    {"set_id": pa.binary(), "root": pa.binary(), "n_docs": pa.int64()}
)


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and LSH search parameters. Block sizes do not affect the result."""

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.99999
    forest: Forest = Forest()
    block_sets: int = 512
    block_shingles: int = 2**19

    @property
    def depth(self) -> int:
        """The longest prefix that meets the target recall at the threshold, regardless of the similarity distribution."""
        return self.forest.depth_for({self.threshold: 1}, self.target_recall)


def find_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings(), count_links: bool = True
) -> DataFrame:
    """Link documents whose Jaccard similarity meets the threshold, and cluster them into connected components.

    Returns one row per input row: `doc_id`; `class_id`, the smallest id in its cluster; `class_size`; `n_links`, the
    number of other rows linked to it, including exact duplicates; `kept`, true for the cluster's representative; and
    `doc_key`. Other columns are ignored. If `count_links` is false, `n_links` is omitted and the same clusters are
    found with fewer comparisons.

    Words are split on whitespace and lowercased. A text shorter than one shingle is linked only to texts with the
    same words, so null, empty and blank texts form one cluster. A null id represents a cluster only if the cluster
    has no other id. Rows with the same id and text are linked and get the same result.
    """

    def compute_signatures(texts: pa.Array) -> list:
        sets = list(shingle_sets(texts, settings.shingle_words))
        return [
            list(map(xxhash.xxh3_128_digest, sets)),
            list(map(len, sets)),
            settings.forest.labels(sets),
        ]

    keyed_docs = docs.select(doc_key(), "text")
    signatures = checkpoint(
        with_text_columns(
            keyed_docs,
            "set_id binary, n_shingles bigint, labels binary",
            compute_signatures,
        ).drop("text")
    )
    min_aggs = [F.min(name).alias(name) for name in ("doc_key", "n_shingles", "labels")]
    sets = checkpoint(
        signatures.groupBy("set_id").agg(count("*").alias("copies"), *min_aggs)
    )
    links = _find_links(
        _assign_blocks(_with_homes(sets, settings), settings),
        keyed_docs,
        settings,
        count_links,
    )

    roots = connected_components(links.select("set_id", "root")).withColumnRenamed(
        "node", "set_id"
    )
    link_counts = (
        links.groupBy("set_id")
        .agg(F.sum("n_docs").alias("n_docs"))
        .join(roots, "set_id", "left")
    )
    assignments = sets.join(link_counts, "set_id", "left").selectExpr(
        "set_id",
        "doc_key",
        "copies",
        "coalesce(root, set_id) as root",
        "coalesce(n_docs, 0) + copies - 1 as n_links",
    )
    clusters = with_group_aggregates(
        checkpoint(assignments),
        "root",
        "set_id",
        head=F.min("doc_key"),
        class_size=F.sum("copies"),
    )
    result = salted_join(
        signatures.select("doc_key", "set_id"),
        clusters.drop("doc_key"),
        "set_id",
        "doc_key",
    ).selectExpr(
        "doc_key.doc_id",
        "head.doc_id as class_id",
        "class_size",
        "n_links",
        "doc_key = head as kept",
        "doc_key",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate cluster, with all columns unchanged."""
    return deduplicate_groups(
        docs,
        find_near_duplicates(docs, settings, count_links=False).where("class_size > 1"),
    )


def _find_links(
    blocked_sets: DataFrame,
    keyed_docs: DataFrame,
    settings: JoinSettings,
    count_links: bool,
) -> DataFrame:
    """Combine clique and LSH search links into rows of `set_id`, a `root` in its cluster and a partial `n_docs`."""
    members = _with_shingles(blocked_sets, keyed_docs, settings)
    is_large = col("n_blocks") > 1
    if blocked_sets.where(is_large).isEmpty():
        return _search_links(members, settings)

    cliques = checkpoint(
        find_cliques(
            members.where(is_large), settings.threshold, all_linked=count_links
        )
    )
    large_groups = (
        blocked_sets.where(is_large)
        .join(cliques, "set_id", "left")
        .withColumn("home", xxhash64("home", "circle"))
    )
    reblocked_sets = _assign_blocks(
        large_groups.select("set_id", "copies", "n_shingles", "home", "circle"),
        settings,
    )
    reblocked_members = checkpoint(
        members.where(is_large)
        .drop("block")
        .join(reblocked_sets["set_id", "circle", "block"], "set_id")
    )
    lsh_links = _search_links(
        members.where(~is_large).unionByName(
            reblocked_members, allowMissingColumns=True
        ),
        settings,
    )
    return lsh_links.unionByName(
        intra_clique_links(reblocked_sets.where("circle is not null"))
    )


def _with_homes(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Keep sets with an LSH collision and add the blocking key `home`, the smallest `set_id` in any of their nodes."""
    set_nodes = sets.select(
        explode(settings.forest.nodes("labels", settings.depth)).alias("node"), "set_id"
    )
    sorted_nodes = set_nodes.repartitionByRange("node", "set_id").sortWithinPartitions(
        "node"
    )
    candidate_nodes = checkpoint(
        sorted_nodes.mapInArrow(
            lambda batches: map(_drop_singleton_nodes, batches), set_nodes.schema
        )
    )
    blocking_keys = with_group_aggregates(
        candidate_nodes, "node", "set_id", home=F.min("set_id"), size=count("*")
    ).where("size > 1")
    return sets.drop("labels").join(
        blocking_keys.groupBy("set_id").agg(F.min("home").alias("home")), "set_id"
    )


def _assign_blocks(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Hash-partition the sets of each `home` into `n_blocks` blocks, and add each set's `block` id."""
    weight = greatest("n_shingles", lit(settings.block_shingles // settings.block_sets))
    n_blocks = ceil(F.sum(weight) / settings.block_shingles)
    block_index = pmod(F.hash("set_id"), "n_blocks")
    with_block_counts = with_group_aggregates(
        checkpoint(sets), "home", "set_id", n_blocks=n_blocks
    )
    return checkpoint(
        with_block_counts.withColumns(
            {"block": xxhash64("home", block_index), "in_first_block": block_index == 0}
        )
    )


def _drop_singleton_nodes(places: pa.RecordBatch) -> pa.RecordBatch:
    """Drop rows with a unique node from a sorted batch, except the first and last, which may match adjacent batches."""
    nodes = places["node"].to_numpy()
    mask = np.ones(len(nodes), bool)
    mask[1:-1] = (nodes[1:-1] == nodes[:-2]) | (nodes[1:-1] == nodes[2:])
    return places.filter(mask)


def _with_shingles(
    members: DataFrame, keyed_docs: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Recompute the members' shingles from their texts, as shingles are too large to persist for the whole corpus."""

    def compute_shingles_and_signatures(texts: pa.Array) -> list:
        sets = list(shingle_sets(texts, settings.shingle_words))
        return [[shingles.tobytes() for shingles in sets], settings.forest.labels(sets)]

    texts = Sieve.of(members, "doc_key").filter(keyed_docs).dropDuplicates(["doc_key"])
    shingled = with_text_columns(
        members.join(texts, "doc_key"),
        "shingles binary, labels binary",
        compute_shingles_and_signatures,
    )
    return checkpoint(shingled.drop("doc_key", "text"))


def _search_links(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Find the links outside cliques. One pass at the shortest prefix is enough, as it covers all longer matches."""
    return checkpoint(_links_at_depth(members, settings.depth, settings))


def _links_at_depth(
    members: DataFrame, depth: int, settings: JoinSettings
) -> DataFrame:
    """Find links between sets that share a prefix of `depth` digits and are not in the same clique."""
    set_nodes = members.withColumn(
        "node", explode(settings.forest.nodes("labels", depth))
    ).drop("shingles", "labels")
    replicated = members.select("set_id", "copies", "block", "shingles", "labels").join(
        _find_partner_blocks(set_nodes), "set_id"
    )
    block_pairs = replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    return block_pairs.groupBy("low", "high").applyInArrow(
        lambda sets: _verify_candidates(sets.sort_by("set_id"), depth, settings),
        from_arrow_schema(LINKS_SCHEMA),
    )


def _find_partner_blocks(places: DataFrame) -> DataFrame:
    """Return distinct (`set_id`, `partner`) pairs, where `partner` is a block containing a candidate for the set."""
    if "circle" in places.columns:
        candidates = _candidate_blocks_outside_cliques(places)
    else:
        candidates = with_group_aggregates(
            places, "node", "set_id", size=count("*"), blocks=collect_set("block")
        )
        candidates = candidates.where("size > 1").select("set_id", "blocks")
    return (
        candidates.repartition("set_id")
        .select("set_id", explode("blocks").alias("partner"))
        .distinct()
    )


def _candidate_blocks_outside_cliques(places: DataFrame) -> DataFrame:
    """Return rows of `set_id` and candidate `blocks`. The first aggregation prunes nodes exclusive to one clique."""
    non_clique_block = when(isnull("circle"), col("block"))
    node_aggs = {
        "n_loose": count(non_clique_block),
        "blocks": collect_set(non_clique_block),
        "n_circles": size(collect_set("circle")),
    }
    collisions = with_group_aggregates(
        places["set_id", "circle", "block", "node"], "node", "set_id", **node_aggs
    )
    collisions = checkpoint(collisions.where("n_loose + n_circles > 1"))
    non_clique_candidates = collisions.where("n_loose > int(circle is null)").select(
        "set_id", "blocks"
    )
    return non_clique_candidates.union(
        cross_clique_partners(collisions.where("n_circles > 0")).select(
            "set_id", array("partner")
        )
    )


def _verify_candidates(sets: pa.Table, depth: int, settings: JoinSettings) -> pa.Table:
    """Verify the candidate pairs within one block or between two blocks."""
    blocks = sets["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == sets[side][0].as_py()) for side in ("low", "high")
    )
    tries = SortedTries(settings.forest, sets["labels"].to_pylist())
    candidates = tries.meet(left, right, depth) & (left[:, None] != right)
    if not candidates.any():
        return LINKS_SCHEMA.empty_table()

    similarity = _jaccard(unpack_shingle_sets(sets["shingles"]), left, right)
    adjacency = np.zeros((len(sets), len(sets)), bool)
    adjacency[np.ix_(left, right)] = candidates & (similarity >= settings.threshold)
    adjacency = adjacency | adjacency.T
    roots = sets["set_id"].take(_local_component_roots(adjacency))
    columns = [sets["set_id"], roots, adjacency @ sets["copies"].to_numpy()]
    return pa.table(columns, schema=LINKS_SCHEMA).filter(adjacency.any(axis=1))


def _jaccard(
    shingles: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact Jaccard similarity between distinct sets by multiplying incidence matrices of shared shingles."""
    sizes = np.array([len(shingle_set) for shingle_set in shingles])
    values = np.concatenate(shingles)
    order = np.argsort(values)
    values = values[order]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_first = np.append(True, values[1:] != values[:-1])
    is_shared = ~is_first | np.append(~is_first[1:], False)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersection = np.zeros((len(left), len(right)))
    for first_column in range(0, columns.max(initial=-1) + 1, COLUMNS_PER_BATCH):
        start, stop = np.searchsorted(
            columns, [first_column, first_column + COLUMNS_PER_BATCH]
        )
        incidence = np.zeros(
            (len(sizes), columns[stop - 1] - first_column + 1), np.float32
        )
        incidence[set_indices[start:stop], columns[start:stop] - first_column] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (sizes[left, None] + sizes[right] - intersection)


def _local_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component, using breadth-first search."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
