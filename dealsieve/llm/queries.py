"""Queries that run each corpus operator with production settings on the full tables in an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2

from dealsieve.llm.corpus import in_fold, read_corpus_table, text_or_empty
from dealsieve.llm.decontamination import find_leaks
from dealsieve.llm.exact_dedup import find_exact_duplicates
from dealsieve.llm.html_extraction import extract_main_text
from dealsieve.llm.jaccard_join import find_near_duplicates
from dealsieve.llm.language import fit_language_model, identify_languages
from dealsieve.llm.licenses import scan_licenses
from dealsieve.llm.packing import pack_documents, with_checksums
from dealsieve.llm.quality import fit_quality_model, score_quality
from dealsieve.llm.token_counts import count_tokens
from dealsieve.llm.toxicity import fit_severity_model, score_severity

TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 0
MIN_QUALITY = 0.3

# The (fold, n_folds) held out from each classifier's training data.
QUALITY_HOLDOUT = (0, 5)
LANGUAGE_HOLDOUT = (2, 4)


def token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds 512 tokens, and where to truncate it."""
    counts_df = count_tokens(
        read_corpus_table(spark, input_dir, "documents").select("doc_id", "text"),
        TOKEN_LIMIT,
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "fit_chars", "fit_tokens"
    )


def toxicity_severity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's expected severity and grade, on the same scale as `labels.toxic`."""
    docs = read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    model = fit_severity_model(
        docs, read_corpus_table(spark, input_dir, "labels"), "toxic"
    )
    return score_severity(docs, model).select(
        "doc_id", "toxic", "grade", "expected_severity"
    )


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each segment's position and token ID checksum."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return with_checksums(
        pack_documents(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    ).drop("ids")


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find benchmark contamination: one row per document and matched item, with position and similarity."""
    docs, benchmark = (
        read_corpus_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).drop("doc_key")


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, input_dir, "pages"))


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a fifth of the labels for evaluation."""
    docs = read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    train_labels = read_corpus_table(spark, input_dir, "labels").filter(
        ~in_fold(*QUALITY_HOLDOUT)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    scored_df = score_quality(docs, fit_quality_model(docs, train_labels))
    return scored_df.select(
        "doc_id", _is_held_out(*QUALITY_HOLDOUT), "score", predicted
    )


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the licences declared in each document, with the matching sentences as evidence."""
    return scan_licenses(read_corpus_table(spark, input_dir, "documents"))


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the document to keep, and the text's SHA-256 for verification."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return find_exact_duplicates(
        docs.withColumn("text_sha256", sha2(text_or_empty(), 256)),
        carry=["text_sha256"],
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    docs = read_corpus_table(spark, input_dir, "documents")
    model = fit_language_model(docs.filter(~in_fold(*LANGUAGE_HOLDOUT)))
    predictions_df = identify_languages(docs.select("doc_id", "text"), model)
    return predictions_df.select(
        "doc_id", _is_held_out(*LANGUAGE_HOLDOUT), "lang_pred", "score"
    )


def near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard threshold 0.8, five-word shingles)."""
    return find_near_duplicates(read_corpus_table(spark, input_dir, "documents")).drop(
        "doc_key"
    )


def _is_held_out(fold: int, n_folds: int) -> Column:
    return coalesce(in_fold(fold, n_folds), lit(False)).alias("held_out")
