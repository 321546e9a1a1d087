"""Parquet tables that support incremental appends and upserts, and recover from interrupted writes."""

import posixpath
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit
from pyspark.sql.types import StructType

from dealsieve.operators.ordering import get_latest_per_key
from dealsieve.session import create_local_dataframe
from dealsieve.sources import storage

# Largest batch whose keys are broadcast. This many keys take tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


class KeyedTable:
    """A single-writer table with one row per key. An interrupted job can safely be rerun.

    `partition_expr` is an aliased, low-cardinality expression over the table's columns, such as the week of a
    timestamp. It only affects the directory layout and is hidden from readers. A key must not change partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        partition_expr: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._partition = [] if partition_expr is None else [partition_expr]
        self._empty = create_local_dataframe(spark, [], schema).select(
            "*", *self._partition
        )
        self._partition_names = self._empty.columns[-1:] if self._partition else []
        self._staging = f"{path}.staging"
        self._pending = storage.join(self._staging, "pending.txt")

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        return self._load().drop(*self._partition_names)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of `df` belong to."""
        if not self._partition:
            return self.read()
        partition_values = [
            value for (value,) in df.select(*self._partition).distinct().collect()
        ]
        partition_col = col(*self._partition_names)
        predicate = partition_col.isin(partition_values) | (
            partition_col.isNull() & lit(None in partition_values)
        )
        return self._load().filter(predicate).drop(*self._partition_names)

    def not_yet_stored(
        self, df: DataFrame, *keys: str, in_own_partition: bool = False
    ) -> DataFrame:
        """Return the rows of `df` whose key is not in the table. Pass `keys` if `df` uses other key column names.

        If duplicate keys always share a partition, set `in_own_partition` to scan only the matching partitions.
        """
        if not self._exists():
            return df
        keys = list(keys or self.keys)
        existing_df = self.read_partitions_of(df) if in_own_partition else self.read()
        return df.join(
            _filter_by_keys(existing_df.select(*self.keys).toDF(*keys), df, keys),
            keys,
            "left_anti",
        )

    def read_keys_of(self, df: DataFrame) -> DataFrame:
        """Read the rows whose partition and key appear in `df`."""
        return _filter_by_keys(self.read_partitions_of(df), df, self.keys)

    def append(self, df: DataFrame) -> None:
        """Append rows that have already been filtered by `not_yet_stored`."""
        # With the default attempt id, this commit would also publish files left by a failed write.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
        }
        self._writer(self._laid_out(df), "append").options(**attempt_options).parquet(
            self.path
        )

    def append_new(self, df: DataFrame, in_own_partition: bool = False) -> None:
        """Append the rows whose key is not in the table yet. Keys must be unique within `df`."""
        self.append(self.not_yet_stored(df, in_own_partition=in_own_partition))

    def upsert(self, df: DataFrame, newest_by: Sequence[str] = ()) -> None:
        """Insert new keys and update existing ones, rewriting only the affected partitions.

        Keys must be unique within `df`. With `newest_by`, an existing row is replaced only by one with greater
        values in those columns, so the result does not depend on arrival order.
        """
        if not self._exists():
            self.overwrite_partitions(df)
            return
        existing_df = self.read_partitions_of(df)
        unchanged_df = existing_df.join(df, self.keys, "left_anti")
        if newest_by:
            df = get_latest_per_key(
                df.unionByName(existing_df.join(df, self.keys, "left_semi")),
                self.keys,
                newest_by,
            )
        self.rewrite_partitions(unchanged_df.unionByName(df))

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df` without staging. A rerun must be able to recompute `df`."""
        self._publish(self._laid_out(df))

    def rewrite_partitions(self, df: DataFrame, regroup: bool = True) -> None:
        """Overwrite the partitions present in `df`, where `df` is derived from this table.

        The partition swap is not atomic, so an interruption could lose the only copy of the data. The new data
        is therefore staged first, and the next access to the table completes any pending swap.
        Set `regroup=False` to skip the rebalance shuffle for rows read directly from the table's files.
        """
        with storage.scratch_folder(self.spark, self._staging) as staging_dir:
            self._writer(self._laid_out(df, regroup), "append").parquet(staging_dir)
            storage.write_text(
                self.spark, self._pending, posixpath.basename(staging_dir)
            )
            self._finish_pending_swap()

    def _exists(self) -> bool:
        self._finish_pending_swap()
        return storage.exists(self.spark, self.path)

    def _load(self) -> DataFrame:
        return self._scan(self.path) if self._exists() else self._empty

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(self._empty.schema).parquet(path)

    def _finish_pending_swap(self) -> None:
        if storage.exists(self.spark, self._pending) and (
            staging_name := storage.read_text(self.spark, self._pending)
        ):
            self._publish(self._scan(storage.join(self._staging, staging_name)))
            storage.write_text(self.spark, self._pending, "")

    def _laid_out(self, df: DataFrame, regroup: bool = True) -> DataFrame:
        """Cast `df` to the table schema, null-fill missing columns, and optionally rebalance to even out file sizes."""
        df = df.select("*", *self._partition)
        quoted = {name: f"`{name}`" for name in df.columns}
        df = df.selectExpr(
            *(
                f"{quoted.get(name, 'NULL')}::{dtype} AS `{name}`"
                for name, dtype in self._empty.dtypes
            )
        )
        return (
            df.hint("rebalance", *self._partition_names)
            if self._partition and regroup
            else df
        )

    def _publish(self, df: DataFrame) -> None:
        self._writer(df, "overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        writer = df.write.mode(mode)
        return writer.partitionBy(*self._partition_names) if self._partition else writer


def _filter_by_keys(
    existing_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `existing_df` whose key appears in `batch_df`.

    Filtering on the batch's key range lets Parquet predicate pushdown skip most of a table whose ids increase
    over time. The keys of a small batch are broadcast to avoid shuffling the existing rows.
    """
    min_key, max_key, n_rows = batch_df.agg(
        F.min(keys[0]), F.max(keys[0]), count("*")
    ).first()
    keys_df = (
        broadcast(batch_df.select(*keys))
        if n_rows <= MAX_BROADCAST_KEYS
        else batch_df.select(*keys)
    )
    return existing_df.filter(col(keys[0]).between(min_key, max_key)).join(
        keys_df, keys, "left_semi"
    )
