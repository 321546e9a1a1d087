"""Input table schemas and readers. Table `name` is stored as the file or directory `name.parquet`."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dealsieve.features import CATEGORICAL_FEATURES, FEATURES, INTEGER_FEATURES, LABEL
from dealsieve.sources import storage

COMPANY_COLUMN_TYPES = {
    **dict.fromkeys(FEATURES, "double"),
    **dict.fromkeys(CATEGORICAL_FEATURES, "string"),
    **dict.fromkeys((*INTEGER_FEATURES, LABEL), "int"),
}
LOG_COLUMN_TYPES = {
    "ts": "timestamp",
    "sector": "string",
    "location": "string",
    "funding_stage": "string",
    "team_size": "int",
    "initial_funding": "double",
    "prediction": "int",
    "probability": "double",
    "flagged": "boolean",
    LABEL: "int",
}
TREE_NODE_TYPE = (
    "struct<feature: string, category: string, threshold: double,"
    " left_child: int, right_child: int, probability: double>"
)

TABLE_SCHEMAS = {
    "startups": {"startup_id": "bigint", **COMPANY_COLUMN_TYPES},
    "startup_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "pitches": {
        "pitch_id": "bigint",
        "funding_stage": "string",
        "sector": "string",
        "location": "string",
        "initial_funding_amount": "double",
        "team_size": "int",
        "months_since_founded": "int",
        LABEL: "int",
    },
    "stage_ranges": {
        "funding_stage": "string",
        "stage_index": "int",
        "min_funding": "double",
        "max_funding": "double",
    },
    "applicants": {
        "application_id": "bigint",
        "company_id": "bigint",
        "submitted_at": "timestamp",
        **{
            name: "string" if name in CATEGORICAL_FEATURES else "double"
            for name in FEATURES
        },
    },
    "score_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "body": "string",
    },
    "forest_trees": {
        "tree_id": "bigint",
        "run_id": "string",
        "nodes": f"array<{TREE_NODE_TYPE}>",
    },
    "model_scores": {
        "startup_id": "bigint",
        "model_name": "string",
        "split": "string",
        "true_label": "int",
        "probability": "double",
    },
    "prediction_log": {"log_id": "bigint", "company_id": "bigint", **LOG_COLUMN_TYPES},
    "log_lines": {"log_id": "bigint", "line_text": "string"},
    "outcomes": {
        "report_id": "bigint",
        "company_id": "bigint",
        "reported_at": "timestamp",
        "team_size_at_pitch": "int",
        "team_size_now": "int",
        "revenue": "double",
        "mrr": "double",
    },
    "experiment_runs": {
        "run_id": "string",
        "experiment_name": "string",
        "started_at": "timestamp",
        "status": "string",
        "params": "array<struct<key: string, value: string>>",
        "tags": "array<struct<key: string, value: string>>",
        "metrics": "array<struct<key: string, value: double>>",
    },
}


def columns_to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in column_types.items())


def get_table_schema(name: str) -> str:
    """Return the declared schema of an input table as DDL."""
    return columns_to_ddl(TABLE_SCHEMAS[name])


def get_table_path(base_dir: str, name: str) -> str:
    """Return the path of table `name`. Outputs use the same layout, so one job's output can be another's input."""
    return storage.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, dropping any partition-only columns."""
    path = _require_table_path(spark, data_dir, name)
    return (
        spark.read.schema(get_table_schema(name))
        .parquet(path)
        .selectExpr(*TABLE_SCHEMAS[name])
    )


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema, oldest files first."""
    path = _require_table_path(spark, data_dir, name)
    if not storage.is_directory(spark, path):
        # The file source requires a directory or glob, so use a glob that matches only this file.
        path = storage.join(data_dir, f"{{{name}.parquet}}")
    reader = spark.readStream.schema(get_table_schema(name)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = get_table_path(data_dir, name)
    if not storage.exists(spark, path):
        raise FileNotFoundError(
            f"The table {name} is missing: there is nothing at {path}."
        )
    return path
