"""NumPy helpers for ragged arrays and hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each full sliding window of ``window_size`` values."""
    num_windows = max(0, len(hashes) - window_size + 1)
    combined = np.full(num_windows, window_size, np.uint64)
    for shift in range(window_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of these sizes, followed by their total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    start_mask = np.zeros(len(columns[0]), bool)
    start_mask[:1] = True
    for column in columns:
        start_mask[1:] |= column[1:] != column[:-1]
    return start_mask


def run_start_indices(start_mask: np.ndarray) -> np.ndarray:
    """Return the start index of each row's run."""
    return np.flatnonzero(start_mask)[np.cumsum(start_mask) - 1]


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Check whether each value occurs in a sorted array."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from consecutive groups of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )
