"""Skew-resistant group aggregates, joins and membership tests."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    collect_set,
    explode,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from dealsieve.operators.joins import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT

BYTES_PER_FILTER_WORD = 32


def broadcast_limit(spark: SparkSession) -> int:
    """Return the library's size limit for a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without sending a whole group to one task.

    Groups are partially aggregated before the shuffle. The results are joined back with a salt derived from
    `salt_by`, replicating each group's row only for the salts present in that group. `key` must not be null.
    """
    salted = _with_salt(rows, salt_by)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups = salted.groupBy(key).agg(collect_set("_salt").alias("_salt"), *agg_exprs)
    return _join_on_salts(salted, groups, key)


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Inner join to a lookup table with few rows per key, using the same salting as `with_group_aggregates`."""
    salted = _with_salt(rows, salt_by)
    salts = salted.groupBy(key).agg(collect_set("_salt").alias("_salt"))
    return _join_on_salts(salted, lookup.join(salts, key), key)


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(n_salts)))


def _join_on_salts(salted: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    return salted.join(
        groups.withColumn("_salt", explode("_salt")), [key, "_salt"]
    ).drop("_salt")


@dataclass(frozen=True)
class Sieve:
    """A single-hash Bloom filter that rules out non-matching rows without shuffling them.

    Its size is set by the broadcast limit, regardless of the number of keys. More keys only raise the false
    positive rate, so the filter must be followed by an exact check.
    """

    words: DataFrame
    word: Column
    bit: Column

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> "Sieve":
        """Build a filter from the values in the `keys` columns of `rows`."""
        n_words = max(1, broadcast_limit(rows.sparkSession) // BYTES_PER_FILTER_WORD)
        key_hash = xxhash64(*keys)
        word_index = shiftrightunsigned(key_hash, 6) % n_words
        bit_mask = call_function(
            "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
        )
        return cls(
            rows.groupBy(word_index.alias("_word")).agg(
                bit_or(bit_mask).alias("_bits")
            ),
            word_index,
            bit_mask,
        )

    def mark(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add the boolean column `flag_col`, true for all rows with a matching key and for any false positives."""
        joined = rows.withColumn("_word", self.word).join(
            broadcast(self.words), "_word", "left"
        )
        might_match = coalesce("_bits", lit(0)).bitwiseAND(self.bit) != 0
        return joined.withColumn(flag_col, might_match).drop("_word", "_bits")

    def filter(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return self.mark(rows, "_passes").filter("_passes").drop("_passes")
