"""Helpers for ragged NumPy and Arrow arrays, stored as flat values plus segment offsets."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(counts_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct ``values`` in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of non-negative 32-bit integers."""
    packed = distinct(left.astype(np.int64, copy=False) << 32 | right)
    return packed >> 32, packed & (2**32 - 1)


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value."""
    return np.unique(values, return_inverse=True)[1]


def encode_composite_key(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Encode non-negative ``columns`` as one collision-free integer key per row."""
    columns = iter(columns)
    keys = next(columns).astype(np.int64)
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = dense_ranks(keys)
        keys = keys * radix + column
    return keys


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_bytes(values: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each byte string, stable across processes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def as_bytes(texts: pa.Array) -> pa.Array:
    """Cast ``texts`` to UTF-8 bytes, replacing nulls with empty byte strings."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(values: pa.LargeBinaryArray) -> tuple[pa.Buffer, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their offsets."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: bytes | pa.Buffer | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array by splitting ``data`` at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten ``lists`` into values and offsets, treating null lists as empty."""
    return lists.flatten(), counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_lists(
    values: pa.Array | np.ndarray, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Group ``values`` into ``num_groups`` lists. ``group_ids`` must be in ascending order."""
    return list_array(
        values, counts_to_offsets(np.bincount(group_ids, minlength=num_groups))
    )
