"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the input table directory. The four filter
stages return rows unchanged, regardless of schema. Any value may be null, and any stage may receive empty input.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from dealsieve.llm.corpus import read_corpus_table
from dealsieve.llm.decontamination import drop_leaks
from dealsieve.llm.exact_dedup import drop_exact_duplicates
from dealsieve.llm.jaccard_join import drop_near_duplicates
from dealsieve.llm.language import fit_language_model, filter_by_language
from dealsieve.llm.packing import pack_documents, with_checksums
from dealsieve.llm.queries import END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
from dealsieve.session import get_shared_dir
from dealsieve.sources import storage
from dealsieve.sources.tables import get_table_path

# The score approximates the language's share of the text, so this threshold keeps documents with long foreign quotes.
MIN_LANGUAGE_SCORE = 0.4


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the document labels, and drop documents that clearly match none of its languages.

    Texts that are null or contain no letters are dropped. A document's own `lang` is not used when scoring it and
    may be null.
    """
    return filter_by_language(docs, fit_language_model(docs), MIN_LANGUAGE_SCORE)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id. Null is treated as an empty string."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, returning one row per chunk with its token ids and checksum."""
    return with_checksums(pack_documents(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID))


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the packed chunks.

    Each stage's output is written to a table named after the stage and read back as the next stage's input. Tables
    go to `output_dir`, where they must not already exist, or by default to a new directory under the cluster's
    shared directory.
    """
    base_dir = output_dir or storage.join(
        get_shared_dir(spark), f"corpus-{uuid.uuid4().hex}"
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(get_table_path(base_dir, name))
        docs = spark.read.schema(result.schema).parquet(get_table_path(base_dir, name))
    return docs
