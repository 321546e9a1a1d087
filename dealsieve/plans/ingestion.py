"""Jobs that ingest raw deliveries, requests, predictions and outcomes into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from dealsieve.operators.outcomes import summarize_reports
from dealsieve.operators.profile import profile_table
from dealsieve.plans.labelling import merge_labels
from dealsieve.session import cached, checkpoint
from dealsieve.sources import storage
from dealsieve.sources.csv_lines import (
    parse_deliveries,
    parse_files,
    parse_log_lines,
    parse_multiline_records,
)
from dealsieve.sources.output import Output
from dealsieve.sources.requests import (
    accepted_requests,
    check_requests,
    rejected_requests,
)
from dealsieve.sources.stored import KeyedTable
from dealsieve.sources.tables import COMPANY_COLUMN_TYPES, TABLE_SCHEMAS, read_table


def import_csv_files(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    *,
    table: str = "startups",
) -> DataFrame:
    """Import a CSV file, or a directory of files with the same header, as the input table `table` for other jobs.

    Columns are matched by name, and missing columns are null. Without an id column, the line number is used as
    the id. Malformed lines are written to `rejected_<table>` with a reason. For files with line breaks in quoted
    fields, use `load_company_files`.
    """
    output = Output(spark, output_dir)
    with cached(parse_files(spark, csv_path, TABLE_SCHEMAS[table])) as lines:
        rejected = lines.filter("reason IS NOT NULL").select(
            "file_name", "line_text", "reason"
        )
        output.table(f"rejected_{table}", rejected)
        return output.table(
            table, lines.filter("reason IS NULL").selectExpr(*TABLE_SCHEMAS[table])
        )


def load_company_files(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files into the `startups` table, allowing line breaks, commas and quotes in quoted fields.

    Each file has a header, then the id, the 22 features and the label of each company. Malformed records are
    written to `rejected_startups` with a reason. Reports the row count, positive rate and missing values.
    """
    output = Output(spark, output_dir)
    with cached(
        parse_multiline_records(spark, csv_path, TABLE_SCHEMAS["startups"])
    ) as records:
        rejected = records.filter("reason IS NOT NULL").select(
            "file_name", "line_text", "reason"
        )
        output.table("rejected_startups", rejected)
        companies = output.table(
            "startups",
            records.filter("reason IS NULL").selectExpr(*TABLE_SCHEMAS["startups"]),
        )
    output.report("load_profile", profile_table(companies, list(COMPANY_COLUMN_TYPES)))
    return companies


def ingest_startup_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV deliveries of labelled companies into a typed table, and quarantine malformed lines.

    Appends idempotently to `delivered_startups` and `rejected_startup_lines`, keyed by `line_id`,
    then profiles and returns the full `delivered_startups` table.
    """
    output = Output(spark, output_dir)
    with cached(
        parse_deliveries(read_table(spark, data_dir, "startup_lines"))
    ) as lines:
        accepted = lines.filter("reason IS NULL").selectExpr(
            "line_id", *COMPANY_COLUMN_TYPES
        )
        rejected = lines.filter("reason IS NOT NULL").select(
            "line_id", "file_name", "line_text", "reason"
        )
        companies = output.append_new(
            "delivered_startups", accepted, ["line_id"]
        ).read()
        output.append_new("rejected_startup_lines", rejected, ["line_id"])
    output.report(
        "delivery_profile", profile_table(companies, list(COMPANY_COLUMN_TYPES))
    )
    return companies


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw scoring requests against the request schema, and return all validation errors per request.

    Writes the typed `accepted_requests`, and appends invalid requests to `rejected_requests` with body and reasons.
    """
    output = Output(spark, output_dir)
    with cached(
        check_requests(read_table(spark, data_dir, "score_requests"))
    ) as validation_results:
        accepted = output.table(
            "accepted_requests", accepted_requests(validation_results)
        )
        output.append_new(
            "rejected_requests", rejected_requests(validation_results), ["request_id"]
        )
        rejected = checkpoint(
            rejected_requests(validation_results).select("request_id", "reasons")
        )
    valid = accepted.selectExpr(
        "request_id", "true AS is_valid", "CAST(array() AS array<string>) AS reasons"
    )
    return valid.unionByName(
        rejected.selectExpr("request_id", "false AS is_valid", "reasons")
    )


def append_prediction_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a CSV batch of predictions to the stored `prediction_log`, and return the full log.

    Existing log ids are skipped, so an interrupted append is safe to retry. Malformed lines are
    written to `rejected_log_lines` with a reason.
    """
    output = Output(spark, output_dir)
    log_table = _init_output_log(output, data_dir)
    with cached(parse_log_lines(read_table(spark, data_dir, "log_lines"))) as lines:
        log_table.append_new(lines.filter("reason IS NULL"))
        rejected = lines.filter("reason IS NOT NULL").select(
            "log_id", "line_text", "reason"
        )
        output.append_new("rejected_log_lines", rejected, ["log_id"])
    return log_table.read()


def outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each company's high-traction label from the latest of its 18-month reports."""
    return summarize_reports(read_table(spark, data_dir, "outcomes"))


def merge_outcomes_into_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the labels in the stored `prediction_log` with the outcomes that companies reported.

    Only changed weekly partitions are rewritten, and `label_changes` keeps the full change history. Writes and
    returns `merged_labels`: every log row with its label, and whether this run `kept`, `filled` or `corrected` it.
    Streaming queries that read the log recompute their counts on their next start.
    """
    output = Output(spark, output_dir)
    reports = read_table(spark, data_dir, "outcomes")
    return merge_labels(_init_output_log(output, data_dir), reports, output)


def _init_output_log(output: Output, data_dir: str) -> KeyedTable:
    """Return the output prediction log, copying the input log on first use or resuming an interrupted copy."""
    log_table = output.prediction_log()
    marker_path = storage.join(log_table.path, "_COPIED")
    if not storage.exists(output.spark, marker_path):
        if storage.is_same_path(output.spark, output.folder, data_dir):
            raise ValueError(
                "The log is changed in a copy, so the output folder must differ from the input folder."
            )
        log_table.append_new(read_table(output.spark, data_dir, "prediction_log"))
        storage.write_text(output.spark, marker_path, "")
    return log_table
