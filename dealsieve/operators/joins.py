"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from dealsieve.session import checkpoint

BROADCAST_LIMIT_SETTING = "spark.dealsieve.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20

# The fraction of rows at which a key counts as hot, and the number of salt buckets per hot key.
HOT_KEY_SHARE = 0.001
N_SALT_BUCKETS = 512

FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp"}


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per join key, and a flag for whether it is small enough to broadcast."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, lookup_df: DataFrame) -> "Lookup":
        """Checkpoint `lookup_df` and compare its estimated size with the broadcast limit."""
        lookup_df = checkpoint(lookup_df)
        size_exprs = [
            (
                "8"
                if dtype in FIXED_WIDTH_TYPES
                else f"16 + coalesce(octet_length(string(`{name}`)), 0)"
            )
            for name, dtype in lookup_df.dtypes
        ]
        (n_bytes,) = lookup_df.selectExpr(
            f"coalesce(sum(8L + {' + '.join(size_exprs)}), 0)"
        ).first()
        broadcast_limit = lookup_df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        return cls(lookup_df, n_bytes <= int(broadcast_limit))

    def part(self, subset_df: DataFrame) -> "Lookup":
        """Create a lookup from a subset of this table's rows and columns, reusing the broadcast decision."""
        return Lookup(subset_df, self.is_small)

    def attach(self, df: DataFrame, join_key: str) -> DataFrame:
        """Left join `df` to the lookup table, using a broadcast join if it is small and a salted join otherwise."""
        if self.is_small:
            return df.join(broadcast(self.table), join_key, "left")
        return _salted_left_join(df, self.table, join_key)


def _salted_left_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left join with hot keys (including null) salted across tasks, replicating lookup rows only for those keys.

    The salt is a hash of the whole row, so partitioning is deterministic across task retries.
    """
    key_hash = xxhash64(join_key)
    (hot_key_hashes,) = (
        df.select(key_hash.alias("hash")).freqItems(["hash"], HOT_KEY_SHARE).first()
    )
    is_hot_key = key_hash.isin(hot_key_hashes)
    salt = when(is_hot_key, pmod(F.hash(*df.columns), lit(N_SALT_BUCKETS))).otherwise(0)
    exploded_salts = explode(
        sequence(lit(0), when(is_hot_key, N_SALT_BUCKETS - 1).otherwise(0))
    )
    replicated_df = lookup_df.withColumn("_salt", exploded_salts).hint("merge")
    return (
        df.withColumn("_salt", salt)
        .join(replicated_df, [join_key, "_salt"], "left")
        .drop("_salt")
    )
