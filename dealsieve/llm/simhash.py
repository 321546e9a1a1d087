"""64-bit SimHash over sliding word windows (Charikar 2002), implemented as Spark expressions.

A fingerprint bit is set if it is set in the majority of the word hashes. The 64 per-bit counts are stored as bit
planes: plane p is a long holding bit p of every count. This allows all 64 counts to be added in parallel with a few
bitwise operations, and a word's hash is already the single-plane representation of its counts.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise, zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    when,
    zip_with,
)

BitCounts = Sequence[Column]


def window_fingerprints(df: DataFrame, shapes: Sequence[tuple[int, int]]) -> DataFrame:
    """Explode each array of word `hashes` into one row per window, with its `width`, `position` and `fingerprint`.

    Each shape is a (stride, width) pair, where the stride is a power of two and the width a small multiple of it.
    The `shapes` column selects the shapes for each row. Bit counts are computed once by pairwise tree aggregation, so
    each window only sums a few partial counts. Generated code passes the arrays by reference, without copying.
    """
    strides = sorted({stride for stride, _ in shapes})
    counts_df = df.withColumn("by_1", col("hashes"))
    for span in (2**power for power in range(strides[-1].bit_length() - 1)):
        counts_df = counts_df.withColumn(
            f"by_{2 * span}", _merge_adjacent_counts(f"by_{span}", span, strides[-1])
        )
    counts_df = counts_df.withColumn(
        "by_1", transform("hashes", lambda value: _pack_counts([value], strides[-1]))
    )

    bit_counts = coalesce(
        *(when(col("stride") == stride, col(f"by_{stride}")) for stride in strides)
    )
    shape_cols = {"tallies": bit_counts, "n_parts": expr("int(width div stride)")}
    shapes_df = counts_df.select(
        "*", inline("shapes").alias("stride", "width")
    ).withColumns(shape_cols)
    last = size("tallies") - col("n_parts")
    parts = {
        f"part{i}": when(col("n_parts") > i, get("tallies", col("first") + i))
        for i in range(max(width // stride for stride, width in shapes))
    }
    windows = shapes_df.withColumn(
        "first", explode(when(last >= 0, sequence(lit(0), last)))
    ).withColumns(parts)
    partial_counts = [_unpack_counts(col(part), strides[-1]) for part in parts]
    windows = _with_fingerprint(
        windows, partial_counts, col("width"), max(width for _, width in shapes)
    )
    passthrough_cols = [name for name in df.columns if name not in ("hashes", "shapes")]
    return windows.selectExpr(
        *passthrough_cols, "width", "first * stride as position", "fingerprint"
    )


def block_masks(radius: int) -> Column:
    """Return masks that split 64 bits into `radius` + 1 blocks.

    Fingerprints within Hamming distance `radius` match in at least one block.
    """
    boundaries = [64 * block // (radius + 1) for block in range(radius + 2)]
    return array(
        *(
            _signed_long_literal((1 << stop) - (1 << start))
            for start, stop in pairwise(boundaries)
        )
    )


def _pack_counts(counts: BitCounts, n_words: int) -> Column:
    """Pack bit counts into a struct, zero-padded to hold `n_words` words so that all strides share one schema."""
    planes = [
        *counts,
        *[_signed_long_literal(0)] * (n_words.bit_length() - len(counts)),
    ]
    return (
        struct(*(plane.alias(f"plane{bit}") for bit, plane in enumerate(planes)))
        if n_words > 1
        else counts[0]
    )


def _unpack_counts(packed: Column, n_words: int) -> BitCounts:
    return (
        [packed[f"plane{bit}"] for bit in range(n_words.bit_length())]
        if n_words > 1
        else [packed]
    )


def _merge_adjacent_counts(counts_col: str, n_words: int, max_words: int) -> Column:
    """Sum non-overlapping pairs of adjacent bit counts of `n_words` words each, dropping an unpaired last element."""

    def merge(left: Column, right: Column) -> Column:
        return _pack_counts(
            _add_counts(_unpack_counts(left, n_words), _unpack_counts(right, n_words)),
            max_words,
        )

    paired = F.slice(counts_col, 1, size(counts_col).bitwiseAND(-2))
    left_counts = F.filter(paired, lambda _, i: i.bitwiseAND(1) == 0)
    return zip_with(
        left_counts, F.filter(counts_col, lambda _, i: i.bitwiseAND(1) == 1), merge
    )


def _add_counts(left: BitCounts, right: BitCounts) -> BitCounts:
    """Add two sets of bit counts of 2 ** p words each. The top bit is set only where both counts equal 2 ** p."""
    planes, carry = [], None
    for left_plane, right_plane in zip(left, right, strict=True):
        half_sum = left_plane.bitwiseXOR(right_plane)
        half_carry = left_plane.bitwiseAND(right_plane)
        planes.append(half_sum if carry is None else half_sum.bitwiseXOR(carry))
        carry = (
            half_carry
            if carry is None
            else _bitwise_majority(left_plane, right_plane, carry)
        )
    return [*planes, half_carry]


def _with_fingerprint(
    df: DataFrame, partial_counts: Sequence[BitCounts], n_words: Column, max_words: int
) -> DataFrame:
    """Add the `fingerprint` of a window of `n_words` words from its partial bit counts, treating null as 0.

    Each count is biased so that a majority overflows the most significant bit. Only the carries are computed at
    each bit position, and each gets its own column to avoid recomputation.
    """
    n_bits = max_words.bit_length()
    bias = 2**n_bits - 1 - shiftright(n_words, 1).cast("bigint")
    df = df.withColumn("_head_start", bias)
    carries = {}
    for bit in range(n_bits):
        addends = [
            coalesce(counts[bit], _signed_long_literal(0))
            for counts in partial_counts
            if bit < len(counts)
        ]
        addends.append(shiftright(shiftleft("_head_start", 63 - bit), 63))
        planes = {f"_plane_{bit}_{i}": plane for i, plane in enumerate(addends)}
        total, *remaining = map(col, [*planes, *carries])
        carries = {}
        for left, right in zip_longest(
            remaining[::2], remaining[1::2], fillvalue=_signed_long_literal(0)
        ):
            carries[f"_carry_{bit}_{len(carries)}"] = _bitwise_majority(
                left, right, total
            )
            total = total.bitwiseXOR(left).bitwiseXOR(right)
        df = df.withColumns(planes).withColumns(carries)
    return df.withColumn(
        "fingerprint",
        reduce(lambda acc, carry: acc.bitwiseOR(carry), map(col, carries)),
    )


def _bitwise_majority(first: Column, second: Column, third: Column) -> Column:
    return first.bitwiseAND(second).bitwiseOR(third.bitwiseAND(first.bitwiseOR(second)))


def _signed_long_literal(bits: int) -> Column:
    return lit(bits - (bits >> 63 << 64)).cast("bigint")
