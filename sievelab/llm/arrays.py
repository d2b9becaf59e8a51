"""Executor-side helpers for ragged arrays, stored as a flat array of values plus an array of row offsets (`bounds`)."""

from collections.abc import Iterable, Iterator, Sequence, Sized
from itertools import pairwise

import numpy as np
import pyarrow as pa

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
HASH_BASE_INVERSE = np.uint64(pow(int(HASH_BASE), -1, 2**64))


def get_row_sizes(rows: Sequence[Sized]) -> np.ndarray:
    return np.fromiter(map(len, rows), np.int64, len(rows))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    ends = sizes.cumsum()
    shifts = (starts - ends + sizes).repeat(sizes)
    return shifts + np.arange(len(shifts))


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of consecutive elements over which every key is constant."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pairs from two arrays of 31-bit integers in ascending order, with their counts."""
    keys = np.sort(major << 32 | minor)
    bounds = find_run_bounds(keys)
    keys = keys[bounds[:-1]]
    return keys >> 32, keys & 0xFFFFFFFF, np.diff(bounds)


def iter_batch_slices(sizes: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices that batch consecutive rows. Excluding its first row, a batch has at most `max_values` values."""
    return (
        slice(*bounds)
        for bounds in pairwise(find_run_bounds(np.cumsum(sizes) // max_values).tolist())
    )


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    keys = keys ^ (keys >> 30)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> 27
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> 31
    return keys


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialise each row as one binary value, which Spark transfers much faster than an array."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def from_binary(
    blobs: Iterable[bytes] | pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise binary rows into flat values and row bounds; the inverse of `to_binary`."""
    itemsize = np.dtype(dtype).itemsize
    if isinstance(blobs, pa.Array | pa.ChunkedArray) and len(blobs):
        blobs = (blobs if isinstance(blobs, pa.Array) else blobs.combine_chunks()).cast(
            pa.large_binary()
        )
        _, offsets, data = blobs.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(blobs) + 1, 8 * blobs.offset)
        return (
            np.frombuffer(data[int(offsets[0]) : int(offsets[-1])], dtype),
            (offsets - offsets[0]) // itemsize,
        )
    blobs = list(blobs)
    return np.frombuffer(b"".join(blobs), dtype), sizes_to_bounds(
        get_row_sizes(blobs) // itemsize
    )


def to_list(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
