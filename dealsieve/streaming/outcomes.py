"""Streaming job that derives company labels from 18-month outcome reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dealsieve.features import LABEL
from dealsieve.operators.ordering import get_latest_per_key
from dealsieve.operators.outcomes import REPORT_ORDER_COLUMNS, company_labels
from dealsieve.session import cached
from dealsieve.sources.output import Output
from dealsieve.sources.tables import read_stream
from dealsieve.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_newer_records,
    run_foreach_batch,
)

LABELS_SCHEMA = (
    f"company_id bigint, report_id bigint, reported_at timestamp, {LABEL} int"
)

# The label table is partitioned by blocks of consecutive company ids. With sequential ids, companies that report
# together fall into few blocks, so only those partitions are scanned. Hashing caps the number of partitions.
IDS_PER_BLOCK = 1_000_000
N_PARTITIONS = 256


def stream_outcome_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each company's label from its latest report, regardless of arrival order.

    Newer reports are appended to `company_labels`, where the latest row per company is the current label.
    """
    output = Output(spark, output_dir)
    partition_expr = expr(
        f"pmod(hash(company_id DIV {IDS_PER_BLOCK}), {N_PARTITIONS}) AS part"
    )
    labels_table = output.stored_table(
        "company_labels", LABELS_SCHEMA, ["company_id"], partition_expr
    )

    def update_labels(reports_df: DataFrame, batch_id: int) -> None:
        with cached(company_labels(reports_df)) as batch_labels_df:
            append_newer_records(
                labels_table, batch_labels_df, REPORT_ORDER_COLUMNS, batch_id
            )

    run_foreach_batch(
        read_stream(spark, data_dir, "outcomes", pace.files_per_batch),
        update_labels,
        output,
        "company_labels",
        pace,
    )
    return get_latest_per_key(
        labels_table.read(), labels_table.keys, REPORT_ORDER_COLUMNS
    )
