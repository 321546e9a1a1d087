"""Detect benchmark contamination with SimHash candidates and weighted shingle verification. Runs entirely in the JVM.

Documents are scanned with sliding windows that are narrower than the items, to allow a stride of several words.
Each item is indexed at every offset, so one document window aligns with an indexed window wherever a copy starts.
Fingerprints are split into more blocks than the Hamming radius, so joining on each block finds every fingerprint
within the radius. The index is broadcast, and only documents that match it are shuffled.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    lower,
    min_by,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from dealsieve.llm import simhash
from dealsieve.llm.corpus import doc_key, text_or_empty, exclude_documents
from dealsieve.llm.groups import (
    Sieve,
    broadcast_limit,
    salted_join,
    with_group_aggregates,
)
from dealsieve.operators.reshape import with_pushdown_barrier
from dealsieve.session import checkpoint
from dealsieve.sources import storage

# Whitespace and punctuation from ASCII, Latin-1, and the Unicode general and CJK punctuation blocks.
SEPARATOR_CHARS = string.whitespace + string.punctuation + "\x85\xa0¡«·»¿"
WORD_SEPARATOR_PATTERN = (
    "["
    + "".join(f"\\x{ord(char):02x}" for char in SEPARATOR_CHARS)
    + r"\u2000-\u206f\u3000-\u303f]+"
)

# A window is at most six strides wide. Items longer than the widest window are covered by multiple windows.
STRIDES = (1, 2, 4, 8, 16)
MAX_STRIDES_PER_WINDOW = 6

BYTES_PER_INDEX_ROW = 56
MIN_SHARD_BYTES = 2**17

# Larger than the rounding error of a similarity score, so matches exactly at the threshold are not missed.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LeakSettings:
    """Match criteria and candidate search settings for leak detection.

    `radius` is the maximum Hamming distance between two window fingerprints. A few edits can exceed that distance,
    so items are also indexed with narrower windows, sized to the run of unchanged words that any passage meeting
    the threshold must share with the item. Setting `min_run` overrides that run length; copies with fewer
    consecutive unchanged words may then be missed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 3
    min_run: int | None = None


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per document-item match: `doc_id`, `item_id`, `start_word`, `similarity` and `doc_key`.

    `similarity` is the fraction of the item's shingle weight contained in an item-sized passage. A shingle's weight
    is its count in the item times ln(1 + total items / items containing it), which downweights common wording. The
    highest-scoring passage is reported, with ties going to the earliest. Case, punctuation and whitespace are ignored.

    Items shorter than a shingle must match in full. Null texts and texts without words never match. Null ids are
    preserved, duplicate rows are reported once, and other columns are ignored.
    """
    tokenized = (
        benchmark.select("item_id", _split_words())
        .filter(size("words") > 0)
        .withColumn("item", xxhash64("words"))
    )
    items = checkpoint(tokenized.select("item", "words").dropDuplicates(["item"]))
    weights = _weighted_shingles(items, settings.shingle_words)
    items = checkpoint(
        items.join(weights, "item").withColumn("run", _narrow_run_length(settings))
    )
    candidates = _find_candidates(docs, items, settings)

    shingles = _shingles("passage", col("item_words"), settings.shingle_words).alias(
        "shingles"
    )
    shingled = checkpoint(
        _extract_passages(docs, candidates).select("doc_key", "item", "first", shingles)
    )
    weighted = salted_join(
        shingled, items.select("item", "by_weight"), "item", "doc_key"
    )
    matched_weight = _total_weight(
        lambda shingles: array_intersect(shingles, "shingles")
    )
    similarity = F.round(matched_weight / _total_weight(lambda shingles: shingles), 12)
    first_match = get(array_intersect("shingles", flatten("by_weight.shingles")), 0)
    start_word = col("first") + array_position("shingles", first_match) - 1
    scored = weighted.withColumns({"similarity": similarity, "start_word": start_word})
    best_matches = scored.groupBy("doc_key", "item").agg(
        F.max("similarity").alias("similarity"),
        min_by("start_word", struct(-col("similarity"), "start_word")).alias(
            "start_word"
        ),
    )
    leaks = checkpoint(best_matches.filter(col("similarity") >= settings.threshold))
    with_ids = salted_join(
        leaks, tokenized.select("item", "item_id").distinct(), "item", "doc_key"
    )
    return with_ids.select(
        "doc_key.doc_id", "item_id", "start_word", "similarity", "doc_key"
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving all columns unchanged."""
    return exclude_documents(docs, find_leaks(docs, benchmark, settings))


def _split_words() -> Column:
    return array_remove(
        split(lower(text_or_empty()), WORD_SEPARATOR_PATTERN), ""
    ).alias("words")


def _window_shape(n_words: Column) -> Column:
    """Return the stride and width of the widest window guaranteed to fall within any run of `n_words` words."""
    stride = greatest(
        lit(1), *(when(n_words + 1 >= 4 * step, step) for step in STRIDES)
    )
    n_strides = least(
        floor((n_words + 1) / stride).cast("int") - 1, lit(MAX_STRIDES_PER_WINDOW)
    )
    return struct(stride.alias("stride"), (stride * n_strides).alias("width"))


def _narrow_run_length(settings: LeakSettings) -> Column:
    """Return the run length for an item's narrow windows, rounded down to a few sizes since each shape adds cost."""
    if settings.min_run is not None:
        return lit(settings.min_run)
    lengths = array(*(lit(4 * stride - 1) for stride in STRIDES))
    valid_lengths = F.filter(
        lengths, lambda length: length <= _guaranteed_run_length(settings)
    )
    return greatest(array_max(valid_lengths), lit(settings.shingle_words))


def _guaranteed_run_length(settings: LeakSettings) -> Column:
    """Return a lower bound on the consecutive words an item shares with any passage that meets the threshold.

    Assumes the item is at least one shingle long. Matching shingles lie in unchanged runs. Two runs can overlap only
    on words repeated in the item, so a `gap` of non-matching shingles separates them. The passage length limits the
    number of gaps, and the longest run is at least as long as the average.
    """
    n_words = size("words")
    width = settings.shingle_words
    ngram_arrays = [_shingles("words", n_words, length) for length in range(1, width)]
    gap = sum(
        (
            (size(array_distinct(ngrams)) == size(ngrams)).cast("int")
            for ngrams in ngram_arrays
        ),
        lit(0),
    )
    min_matches = _min_matching_shingles(settings.threshold)
    max_unmatched = greatest(
        n_words + 2 * _passage_margin(n_words) - (width - 1) - min_matches, lit(0)
    )
    return when(
        gap > 0, F.ceil(min_matches / (1 + floor(max_unmatched / gap)))
    ).otherwise(1) + (width - 1)


def _min_matching_shingles(threshold: float) -> Column:
    """Return the fewest distinct shingles that can meet the threshold, dropping the lowest weights first."""

    def drop_shingles(acc: Column, group: Column) -> Column:
        n_dropped = least(
            size(group.shingles), floor(acc.spare / group.weight).cast("int")
        )
        n_kept = acc.n_kept + size(group.shingles) - n_dropped
        return struct(
            greatest(acc.spare - n_dropped * group.weight, lit(0)).alias("spare"),
            n_kept.alias("n_kept"),
        )

    weight_budget = (1 - threshold + ROUNDING_TOLERANCE) * _total_weight(
        lambda shingles: shingles
    )
    return aggregate(
        "by_weight",
        struct(weight_budget.alias("spare"), lit(0).alias("n_kept")),
        drop_shingles,
    ).n_kept


def _passage_margin(item_words: Column) -> Column:
    return shiftright(item_words, 3)


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word)).alias("hashes")


def _item_windows(items: DataFrame, shapes: Sequence[tuple[int, int]]) -> DataFrame:
    """Compute the fingerprint (`wanted`) at every `offset` of each item by shifting its windows one word at a time."""
    shifts = explode(sequence(lit(0), array_max("shapes.stride") - 1))
    shifted_cols = {
        "hashes": F.slice("hashes", col("shift") + 1, col("item_words")),
        "shapes": F.filter("shapes", lambda shape: shape.stride > col("shift")),
    }
    windows = simhash.window_fingerprints(
        items.withColumn("shift", shifts).withColumns(shifted_cols), shapes
    )
    return windows.selectExpr(
        "item",
        "item_words",
        "width",
        "shift + position as offset",
        "fingerprint as wanted",
    )


def _find_candidates(
    docs: DataFrame, items: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Find candidate `start` positions of items in documents from window pairs within the Hamming radius.

    An index that exceeds the broadcast limit is split into shards that fit. The corpus is still fingerprinted only
    once: the fingerprints are written to Parquet and read back for each shard.

    Windows sized to a guaranteed run require an exact fingerprint match. Every leak contains one such window
    unchanged, and windows this short often fall within the radius by chance.
    """
    spark = docs.sparkSession
    n_words = size("words")
    radius = settings.radius
    item_shapes = array_distinct(
        array(_window_shape(n_words), _window_shape(least(n_words, "run")))
    )
    items = items.withColumns({"item_words": n_words, "shapes": item_shapes})
    items = items.select(
        "item", "item_words", "run", _hash_words(col("words")), "shapes"
    )
    by_shape = items.select("item_words", "run", inline("shapes")).groupBy(
        "stride", "width"
    )
    is_guaranteed = (
        col("width") == _window_shape(least("item_words", "run")).width
    ) & lit(settings.min_run is None)
    shape_stats = by_shape.agg(
        expr("sum(item_words - width + 1) as n_windows"),
        F.max(is_guaranteed).alias("is_sure"),
    ).collect()
    shapes = sorted((row.stride, row.width) for row in shape_stats) or [(1, 1)]
    needs_exact_match = col("width").isin(
        [row.width for row in shape_stats if row.is_sure]
    )
    index_bytes = (
        sum(row.n_windows * (1 if row.is_sure else radius + 1) for row in shape_stats)
        * BYTES_PER_INDEX_ROW
    )
    n_shards = max(1, ceil(index_bytes / max(broadcast_limit(spark), MIN_SHARD_BYTES)))

    def explode_blocks(windows: DataFrame, fingerprint_col: str) -> DataFrame:
        masks = when(needs_exact_match, simhash.block_masks(0)).otherwise(
            simhash.block_masks(radius)
        )
        masked = windows.withColumn("mask", explode(masks))
        block = xxhash64(col(fingerprint_col).bitwiseAND(col("mask")), "width")
        return masked.withColumn("block", block).drop("mask", "width")

    all_shapes = array(*(struct(*map(lit, shape)) for shape in shapes)).alias("shapes")
    windows = simhash.window_fingerprints(
        docs.select(doc_key(), _hash_words(_split_words()), all_shapes), shapes
    )
    index = checkpoint(_item_windows(items, shapes))
    is_within_radius = bit_count(col("fingerprint").bitwiseXOR(col("wanted"))) <= radius

    def probe_shard(doc_windows: DataFrame, shard_id: int) -> DataFrame:
        shard = explode_blocks(
            index.filter(pmod(xxhash64("item", "offset"), lit(n_shards)) == shard_id),
            "wanted",
        )
        matches = (
            explode_blocks(doc_windows, "fingerprint")
            .join(broadcast(shard), "block")
            .filter(is_within_radius)
        )
        return checkpoint(
            matches.selectExpr(
                "doc_key", "item", "item_words", "position - offset as start"
            ).distinct()
        )

    if n_shards == 1:
        return probe_shard(windows, 0)
    with storage.scratch_folder(spark) as folder:
        path = storage.join(folder, "fingerprints")
        windows.write.parquet(path)
        stored_windows = spark.read.schema(windows.schema).parquet(path)
        return reduce(
            DataFrame.union,
            [probe_shard(stored_windows, shard_id) for shard_id in range(n_shards)],
        )


def _extract_passages(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract each candidate's passage, starting at `first`: the item's length plus a margin for insertions."""
    texts = (
        Sieve.of(candidates, "doc_key")
        .filter(docs.select(doc_key(), "text"))
        .dropDuplicates(["doc_key"])
    )
    margin = _passage_margin(col("item_words"))
    first = greatest(col("start") - margin, lit(0))
    stop = col("start") + col("item_words") + margin
    joined = candidates.join(
        texts.select("doc_key", _split_words()), "doc_key"
    ).withColumn("first", first)
    return with_pushdown_barrier(
        joined, "passage", F.slice("words", first + 1, stop - first)
    )


def _shingles(words_col: str, item_words: Column, shingle_words: int) -> Column:
    """Build all shingles of `shingle_words` words, or of the item's length if that is shorter."""

    def build_shingle(start: Column) -> Column:
        return concat_ws(
            " ",
            *(
                when(item_words > n, get(words_col, start + n))
                for n in range(shingle_words)
            ),
        )

    last_start = size(words_col) - least(item_words, lit(shingle_words))
    return transform(sequence(lit(0), greatest(last_start, lit(0))), build_shingle)


def _weighted_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's distinct shingles, grouped by TF-IDF weight, in the `by_weight` column."""
    shingles = items.select(
        "item",
        explode(_shingles("words", size("words"), shingle_words)).alias("shingle"),
    )
    frequencies = with_group_aggregates(
        shingles.groupBy("item", "shingle").count(),
        "shingle",
        "item",
        n_items=count("*"),
    )
    weight = col("count") * log1p(items.count() / col("n_items"))
    groups = frequencies.groupBy("item", weight.alias("weight")).agg(
        collect_list("shingle").alias("shingles")
    )
    return groups.groupBy("item").agg(
        sort_array(collect_list(struct("weight", "shingles"))).alias("by_weight")
    )


def _total_weight(selector) -> Column:
    """Sum the weights of the shingles that `selector` returns from each of an item's weight groups."""
    return aggregate(
        "by_weight",
        lit(0.0),
        lambda acc, group: acc + group.weight * size(selector(group.shingles)),
    )
