"""Size-bounded Arrow batches of complete texts, for operators that run NumPy code inside tasks."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealsieve.llm.corpus import valid_utf8_text
from dealsieve.session import add_library_to_pythonpath

# Texts are processed in slices of about this size to bound the memory used by intermediate arrays.
SLICE_BYTES = 2**21
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_text_columns(
    docs: DataFrame, schema: str, compute: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add the columns of `schema`, replacing any of the same name. `compute` maps texts to one array per column."""
    prepare_workers(docs.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @arrow_udf(result_type)
    def compute_udf(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(list(compute(chunk)), schema=arrow_schema)
            for chunk in iter_slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into downstream filters and evaluate it twice.
    result_col = f"result_{uuid.uuid4().hex}"
    result_df = docs.withColumn(
        result_col, compute_udf.asNondeterministic()(valid_utf8_text())
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on workers and cap Arrow batches at a few slices, unless a size is already set.

    Several copies of each batch are held outside the JVM heap, and by default a batch can reach 64 MB.
    """
    add_library_to_pythonpath(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 3 * SLICE_BYTES)


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of at most `SLICE_BYTES` without splitting any text. An oversized text gets its own slice."""
    texts = texts.cast(pa.large_string())
    _, offsets = to_byte_buffer(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1,
        )
        yield texts[start:stop]
        start = stop
    # Workers are reused by later stages and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte buffer and offsets such that value i is `data[offsets[i]:offsets[i + 1]]`."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a large string or large binary array from bytes and offsets. Inverse of `to_byte_buffer`."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


@dataclass(frozen=True)
class Words:
    """Texts split on whitespace. The words of text i are `vocabulary[codes[bounds[i]:bounds[i + 1]]]`.

    Dictionary encoding lets context-independent word features be computed once per distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on whitespace and dictionary-encode the words."""
        word_lists = pc.utf8_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[non_empty],
            lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
