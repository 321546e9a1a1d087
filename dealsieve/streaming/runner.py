"""Helpers for running checkpointed Structured Streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, timestamp_seconds

from dealsieve.operators.ordering import get_latest_per_key
from dealsieve.session import checkpoint
from dealsieve.sources.output import Output
from dealsieve.sources.stored import KeyedTable

BATCHES_PER_COMPACTION = 100

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a file stream.

    With an `interval` such as "5 minutes", the query runs until stopped; otherwise it stops once it has caught up.
    `files_per_batch` limits the micro-batch size; by default one batch reads all pending files.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def seconds(self, spark: SparkSession) -> float:
        """Return the trigger interval in seconds."""
        epoch_plus_interval = timestamp_seconds(lit(0)) + lit(self.interval).cast(
            "interval"
        )
        return spark.range(1).select(epoch_plus_interval.cast("double")).first()[0]


AVAILABLE_NOW = Pace()


def run_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    output: Output,
    name: str,
    pace: Pace,
    mode: str = "append",
) -> None:
    """Call `handler` with each micro-batch and its ID. It must be idempotent, as interrupted batches are replayed.

    The checkpoint is stored under `name` in the output directory so that the next run can resume from it.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(mode).foreachBatch(handler)
    query = (
        writer.option("checkpointLocation", output.path("progress", name))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_newer_records(
    table: KeyedTable, batch_df: DataFrame, order_cols: Sequence[str], batch_id: int
) -> DataFrame:
    """Append records newer by `order_cols` than all stored for their key; return the latest record per batch key.

    The table can therefore hold several versions of a key, so readers must deduplicate with `get_latest_per_key`.
    Every `BATCHES_PER_COMPACTION` batches, the partitions the batch touches are compacted to drop stale versions.
    """
    stored_df = table.read_keys_of(batch_df).withColumn("_stored", lit(True))
    incoming_df = batch_df.withColumn("_stored", lit(False))
    latest_df = checkpoint(
        get_latest_per_key(
            incoming_df.unionByName(stored_df), table.keys, [*order_cols, "_stored"]
        )
    )
    table.append(latest_df.filter("NOT _stored"))
    if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
        table.rewrite_partitions(
            get_latest_per_key(
                table.read_partitions_of(batch_df), table.keys, order_cols
            )
        )
    return latest_df.drop("_stored")


def read_rows_for_batch_dates(
    table: KeyedTable, batch_df: DataFrame, date_col: Column
) -> DataFrame:
    """Read the stored rows for the dates in a batch. Dates have low cardinality, so they are safe to broadcast."""
    dates_df = broadcast(batch_df.select(date_col.alias("_day")).distinct())
    return table.read_partitions_of(batch_df).join(
        dates_df, date_col == col("_day"), "left_semi"
    )
