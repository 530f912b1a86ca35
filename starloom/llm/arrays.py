"""NumPy helpers for ragged arrays: variable-length sequences concatenated into one flat array.

`offsets` always means the n + 1 positions at which n such sequences begin and end.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: an odd multiplier with well-distributed bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices `start .. start + length - 1` of every range."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty one."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def locate(keys: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_values`, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(keys.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == keys, indices, -1)


class SortedHashIndex:
    """Sorted 64-bit hashes indexed by their leading bits, for frequent lookups.

    If the hashes are evenly distributed, a lookup takes one probe instead of a binary search.
    """

    def __init__(self, hashes: np.ndarray) -> None:
        prefix_bits = len(hashes).bit_length() + 3
        self._shift = 64 - prefix_bits
        prefixes = np.arange(1 << prefix_bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(hashes, prefixes).astype(np.int32)
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))

    def locate(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key in the sorted hashes, or -1 if it is missing."""
        flat_keys = keys.ravel()
        indices = self._directory.take(
            (flat_keys >> self._shift).view(np.int64)
        ).astype(np.int64)
        candidates = self._hashes.take(indices)
        pending = np.flatnonzero(candidates < flat_keys)
        while len(pending):
            indices[pending] += 1
            candidates[pending] = self._hashes[indices[pending]]
            pending = pending[candidates[pending] < flat_keys[pending]]
        is_found = (candidates == flat_keys) & (indices < len(self._hashes) - 1)
        return np.where(is_found, indices, -1).reshape(keys.shape)


def rolling_extreme(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute a rolling `np.minimum` or `np.maximum` in log(window_size) passes."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = ufunc(values[:-step], values[step:])
        covered += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    return mixed


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices that may exceed `limit` by less than their last item."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array in which each value holds the raw bytes of one sequence."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def from_binary_array(
    column: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values (zero-copy) and offsets of an Arrow string or binary array."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_list(column: pa.Array | pa.ChunkedArray) -> list:
    """Convert an Arrow column without nulls to a list, ten times as fast as `to_pylist`."""
    return column.to_numpy(zero_copy_only=False).tolist()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()
