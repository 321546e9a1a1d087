"""Output directory for a job's tables, exports and reports."""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from dealsieve.functions.dates import utc_week_start
from dealsieve.session import get_shared_dir
from dealsieve.sources import storage
from dealsieve.sources.stored import KeyedTable
from dealsieve.sources.tables import TABLE_SCHEMAS, columns_to_ddl, get_table_path

logger = logging.getLogger(__name__)

# Standard CSV: write a header, escape quotes by doubling them, and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


class Output:
    """Manages named outputs in one directory. Overwriting an output never affects the rest of the directory.

    If no directory is given, a new one under the cluster's shared directory is used.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        if output_dir is None:
            output_dir = storage.join(
                get_shared_dir(spark), f"dealsieve-{uuid.uuid4().hex}"
            )
            logger.info("No output folder was given; writing to %s", output_dir)
        self.folder = str(output_dir)

    def path(self, *parts: str) -> str:
        """Return a path under the output directory."""
        return storage.join(self.folder, *parts)

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        path = get_table_path(self.folder, name)
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(path, mode="overwrite", partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(path).selectExpr(*df.columns)

    def stored_table(
        self,
        name: str,
        schema: str | StructType,
        keys: Sequence[str],
        partition_expr: Column | None = None,
    ) -> KeyedTable:
        """Open a keyed table that persists across runs."""
        return KeyedTable(
            self.spark, get_table_path(self.folder, name), schema, keys, partition_expr
        )

    def prediction_log(self, *subdirs: str, **extra_columns: str) -> KeyedTable:
        """Open a prediction log, partitioned by week. Any monitoring job can use its directory as input."""
        schema = columns_to_ddl(TABLE_SCHEMAS["prediction_log"] | extra_columns)
        path = get_table_path(self.path(*subdirs), "prediction_log")
        return KeyedTable(
            self.spark, path, schema, ["log_id"], utc_week_start("ts").alias("week")
        )

    def append_new(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_expr: Column | None = None,
    ) -> KeyedTable:
        """Append rows with new keys to a keyed table, creating the table if it does not exist."""
        table = self.stored_table(name, df.schema, keys, partition_expr)
        table.append_new(df)
        return table

    def append_requests(self, name: str, requests_df: DataFrame) -> KeyedTable:
        """Append new requests. Duplicates share `received_at`, so only the matching week partitions are scanned."""
        table = self.request_table(name, requests_df.schema)
        table.append_new(requests_df, in_own_partition=True)
        return table

    def request_table(self, name: str, schema: StructType) -> KeyedTable:
        """Open a request table, partitioned by the week of `received_at`."""
        return self.stored_table(
            name, schema, ["request_id"], utc_week_start("received_at").alias("week")
        )

    def csv(self, name: str, df: DataFrame) -> None:
        """Write a directory of CSV files, each with a header."""
        df.write.options(**CSV_OPTIONS).csv(self.path(f"{name}.csv"), mode="overwrite")

    def json_lines(self, name: str, json_df: DataFrame) -> None:
        """Write a single column of JSON documents, one per line."""
        json_df.write.mode("overwrite").text(self.path(f"{name}.json"))

    def text(self, file_name: str, content: str) -> None:
        """Write a single small text file."""
        storage.write_text(self.spark, self.path(file_name), content)

    def document(self, name: str, content: Mapping | Sequence) -> None:
        """Write a single small JSON file."""
        self.text(
            f"{name}.json",
            json.dumps(content, indent=2, ensure_ascii=False, default=str) + "\n",
        )

    def report(self, name: str, summary_df: DataFrame) -> list[Row]:
        """Collect a small, fixed-size summary, log it, save it under `reports`, and return its rows."""
        rows = summary_df.collect()
        records = [row.asDict(recursive=True) for row in rows]
        for record in records:
            logger.info("%s: %s", name, record)
        self.document(f"reports/{name}", records)
        return rows
