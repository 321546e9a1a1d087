"""Sparse histograms (sorted keys and their counts), aggregated incrementally and serialized for the shuffle."""

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# Use a dense counter array for up to this many possible keys, and sparse aggregation above that.
DENSE_KEYS = 2**20

# Header of a serialized array: element count and bytes per element.
HEADER = struct.Struct("<QB")


def summed(
    chunks: Iterable[tuple[np.ndarray, np.ndarray | int]], n_keys: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum (keys, counts) chunks by key. Keys must be below `n_keys` and counts must be positive."""
    if n_keys <= DENSE_KEYS:
        sums = np.zeros(n_keys, int)
        for chunk_keys, counts in chunks:
            np.add.at(sums, chunk_keys, counts)
        keys = np.flatnonzero(sums != 0)
        return keys, sums[keys]

    # Buffer chunks until their keys outnumber the merged keys, to avoid re-sorting those for every small chunk.
    buffer, n_buffered = [np.zeros((2, 0), int)], 0
    for chunk_keys, counts in chunks:
        buffer.append((chunk_keys, np.broadcast_to(counts, chunk_keys.shape)))
        n_buffered += len(chunk_keys)
        if n_buffered > len(buffer[0][0]):
            buffer = [_merge_histograms(buffer)]
            n_buffered = 0
    return _merge_histograms(buffer)


def _merge_histograms(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    all_keys, counts = map(np.concatenate, zip(*chunks, strict=True))
    keys, inverse_indices = np.unique(all_keys, return_inverse=True)
    sums = np.zeros(len(keys), int)
    np.add.at(sums, inverse_indices, counts)
    return keys, sums


def pack_histogram(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Compress the delta-encoded keys and their counts. Both are usually small, so each pair takes about one byte."""
    return _to_bytes(np.diff(keys, prepend=0)), _to_bytes(counts)


def unpack_histogram(key_deltas: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode the keys and counts serialized by `pack_histogram`."""
    return np.cumsum(_from_bytes(key_deltas)), _from_bytes(counts)


def _to_bytes(values: np.ndarray) -> bytes:
    """Serialize integers as byte planes, least significant first, so zero high bytes compress in long runs."""
    byte_width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = b"".join(
        (values >> 8 * byte_index).astype(np.uint8).tobytes()
        for byte_index in range(byte_width)
    )
    return HEADER.pack(len(values), byte_width) + pa.compress(
        planes, "zstd", asbytes=True
    )


def _from_bytes(data: bytes) -> np.ndarray:
    size, byte_width = HEADER.unpack_from(data)
    planes = np.frombuffer(
        pa.decompress(data[HEADER.size :], size * byte_width, "zstd"), np.uint8
    ).reshape(byte_width, size)
    values = planes[-1].astype(int)
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values
