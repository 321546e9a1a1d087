"""Corpus table schemas, document keys and key-based filters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from dealsieve.llm.groups import Sieve
from dealsieve.session import checkpoint
from dealsieve.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(input_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def valid_utf8_text(column: str = "text") -> Column:
    """Apply `text_or_empty` and replace invalid UTF-8 with U+FFFD, so that Python can decode the text."""
    return make_valid_utf8(text_or_empty(column)).alias(column)


def doc_key() -> Column:
    """Build a composite key from the id and text hash, which identifies a document even with null or duplicate ids.

    Keys sort by id, with null ids last.
    """
    id_is_null = col("doc_id").isNull().alias("anonymous")
    return struct(
        id_is_null, "doc_id", xxhash64(text_or_empty()).alias("text_hash")
    ).alias("doc_key")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null for a null id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_key` is not in `excluded_keys`, preserving all columns."""
    excluded_keys = checkpoint(excluded_keys.select("doc_key").distinct())
    candidates, unmatched = _split_by_membership(docs, excluded_keys)
    return unmatched.union(candidates.join(excluded_keys, "doc_key", "anti")).select(
        "doc.*"
    )


def deduplicate_groups(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_key` is not in `members`, plus one row per member flagged `kept`."""
    members = checkpoint(members.select("doc_key", "kept").distinct())
    candidates, unmatched = _split_by_membership(docs, members)
    deduplicated = candidates.dropDuplicates(["doc_key"]).join(
        members.filter("not kept"), "doc_key", "anti"
    )
    return unmatched.union(deduplicated).select("doc.*")


def _split_by_membership(
    docs: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into possible matches for `keys` and definite non-matches. Only the former need a shuffle."""
    flagged = Sieve.of(keys, "doc_key").mark(
        docs.select(doc_key(), struct("*").alias("doc")), "suspect"
    )
    return flagged.filter("suspect").select("doc_key", "doc"), flagged.filter(
        "not suspect"
    ).select("doc_key", "doc")
