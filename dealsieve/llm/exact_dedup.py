"""Exact deduplication by progressive refinement: compare lengths, then prefix hashes, then full digests.

Each stage considers only the documents that the previous stage left in groups of two or more. Full texts are
hashed only in the last stage, and no text is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from dealsieve.llm.corpus import doc_key, deduplicate_groups, text_or_empty
from dealsieve.llm.groups import Sieve, with_group_aggregates
from dealsieve.session import checkpoint


def find_exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = (), prefix_bytes: int = 256
) -> DataFrame:
    """Group documents with byte-identical text and mark the largest `doc_id` in each group as kept.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, and the passthrough columns in `carry`.
    Other columns are ignored. Null text is treated as empty. A null id is kept only if its group has no other id.
    Rows with the same id and text each count toward `group_size` and get the same `kept` value.
    """
    content = text_or_empty().cast("binary")
    rows = docs.select(
        "doc_id",
        struct(*carry).alias("carried"),
        content.alias("content"),
        length(content).alias("n_bytes"),
        xxhash64(substring(content, 1, prefix_bytes)).alias("prefix_hash"),
    )
    blocking_keys = checkpoint(rows.select("n_bytes", "prefix_hash"))
    same_length = _duplicate_key_filter(blocking_keys, "n_bytes").filter(blocking_keys)
    flagged = _duplicate_key_filter(same_length, "n_bytes", "prefix_hash").mark(
        rows, "survives"
    )
    digest = when(col("survives"), unhex(sha2("content", 256)))
    hashed = checkpoint(flagged.select("doc_id", "carried", digest.alias("digest")))

    unique_docs = hashed.filter("digest is null").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    groups = with_group_aggregates(
        hashed.filter("digest is not null"),
        "digest",
        "doc_id",
        keep_id=F.max("doc_id"),
        group_size=count("*"),
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return groups.unionByName(unique_docs).select(
        "doc_id", "keep_id", "group_size", is_kept, "carried.*"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest `doc_id` and leaving all columns unchanged."""
    groups = find_exact_duplicates(
        docs.select("doc_id", "text", doc_key()), carry=["doc_key"]
    )
    return deduplicate_groups(docs, groups.filter("group_size > 1"))


def _duplicate_key_filter(rows: DataFrame, *keys: str) -> Sieve:
    """Build a Bloom filter of the keys that occur in more than one row."""
    return Sieve.of(rows.groupBy(*keys).count().filter("count > 1"), *keys)
