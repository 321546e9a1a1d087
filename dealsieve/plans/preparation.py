"""Preprocessing jobs that split, impute, encode and weight rows without leaking held-out data into training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from dealsieve.features import FEATURES, LABEL, NUMERIC_FEATURES, SERVICE_VOCABULARY
from dealsieve.operators import encoding, splits
from dealsieve.operators.encoding import Encoder
from dealsieve.operators.profile import estimate_medians
from dealsieve.operators.quantiles import compute_column_medians
from dealsieve.plans.inputs import load_labelled_startups, load_startup_splits
from dealsieve.sources.output import Output
from dealsieve.sources.requests import accepted_requests, check_requests
from dealsieve.sources.tables import read_table


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled startups 70/15/15 into train, val and test sets, stratified by label."""
    return load_startup_splits(spark, data_dir).select("startup_id", LABEL, "split")


def split_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `startup_splits` partitioned by split, and report each split's size and positive rate."""
    splits_df = Output(spark, output_dir).table(
        "startup_splits", load_startup_splits(spark, data_dir), partition_by="split"
    )
    return splits.summarize_splits(splits_df)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled startups to five shuffled cross-validation folds, stratified by label."""
    startups_df = load_labelled_startups(spark, data_dir)
    return startups_df.select(
        "startup_id", LABEL, splits.fold_number(startups_df, "startup_id").alias("fold")
    )


def seeded_sample(
    spark: SparkSession, data_dir: str, *, size: int = 100, seed: int = 99
) -> DataFrame:
    """Draw a reproducible random sample of startups, labelled or not, for spot checks."""
    return splits.sample_rows(
        read_table(spark, data_dir, "startups"), "startup_id", size, seed
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled startup so that both classes have the same total weight."""
    startups_df = load_labelled_startups(spark, data_dir)
    weight = splits.balanced_class_weight(splits.label_counts(startups_df))
    return startups_df.select("startup_id", LABEL, weight.alias("class_weight"))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare applications for scoring by replacing missing or invalid values with fixed defaults."""
    return encoding.impute_with_defaults(
        read_table(spark, data_dir, "applicants")
    ).selectExpr("application_id", *FEATURES)


def fit_medians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the exact median of each numeric feature over the labelled startups, and write `medians`."""
    startups_df = load_labelled_startups(spark, data_dir)
    medians_df = encoding.build_medians_table(
        spark,
        compute_column_medians(startups_df, NUMERIC_FEATURES),
        startups_df.count(),
    )
    return Output(spark, output_dir).table("medians", medians_df.coalesce(1))


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all imputation medians in a single pass over the labelled startups."""
    return estimate_medians(load_labelled_startups(spark, data_dir), NUMERIC_FEATURES)


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in new applications with medians computed only from the labelled startups."""
    medians = compute_column_medians(
        load_labelled_startups(spark, data_dir), NUMERIC_FEATURES
    )
    applications_df = read_table(spark, data_dir, "applicants").withColumn(
        "n_filled", encoding.count_missing()
    )
    return encoding.impute_with_medians(applications_df, medians).selectExpr(
        "application_id", *NUMERIC_FEATURES, "n_filled"
    )


def fit_feature_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the feature vector layout on the labelled startups, and write `layout`."""
    return Output(spark, output_dir).table(
        "layout", encoding.fit_layout(load_labelled_startups(spark, data_dir))
    )


def encode_with_fitted_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new applications as feature vectors using the layout fitted on the labelled startups."""
    encoder = Encoder.fit(load_labelled_startups(spark, data_dir))
    return encoder.encode(read_table(spark, data_dir, "applicants")).select(
        "application_id", "inputs", "n_unseen"
    )


def encode_with_fixed_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode valid scoring requests as 46-element feature vectors using the service's fixed vocabulary."""
    requests_df = accepted_requests(
        check_requests(read_table(spark, data_dir, "score_requests"))
    )
    return encoding.encode_with_vocabulary(requests_df, SERVICE_VOCABULARY).select(
        "request_id", "inputs", "n_unknown"
    )


def prepare_training_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split, impute, encode and weight the labelled startups, fitting only on the train split.

    Writes `training_matrix` partitioned by split, along with the fitted `medians` and `layout` tables.
    """
    output = Output(spark, output_dir)
    startups_df = load_startup_splits(spark, data_dir)
    is_train = col("split") == "train"
    encoder = Encoder.fit(startups_df.filter(is_train))
    weight = when(
        is_train,
        splits.balanced_class_weight(splits.label_counts(startups_df.filter(is_train))),
    )
    for name, table_df in encoder.tables().items():
        output.table(name, table_df)
    matrix_df = encoder.encode(startups_df).select(
        "startup_id", LABEL, "split", "inputs", weight.alias("class_weight")
    )
    return output.table("training_matrix", matrix_df, partition_by="split")
