"""NumPy helpers for code that runs on executors."""

from collections.abc import Iterator, Sequence, Sized
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Elements per chunk, small enough to stay in the CPU cache across several operations.
_CACHE_CHUNK_SIZE = 1 << 14


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 output function, which is bijective."""
    mixed = values.astype(np.uint64, order="C")
    for start in range(0, mixed.size, _CACHE_CHUNK_SIZE):
        chunk = mixed.reshape(-1)[start : start + _CACHE_CHUNK_SIZE]
        chunk += 0x9E3779B97F4A7C15
        chunk ^= chunk >> 30
        chunk *= 0xBF58476D1CE4E5B9
        chunk ^= chunk >> 27
        chunk *= 0x94D049BB133111EB
        chunk ^= chunk >> 31
    return mixed


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices of a non-negative integer array.

    Packing each index into the value's spare bits and sorting is much faster than an argsort.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(values, return_inverse=True)
    packed = np.sort(values << index_bits | np.arange(len(values)))
    run_starts = find_run_starts(packed >> index_bits)
    inverse = np.empty(len(values), np.int32)
    counts = np.diff(run_starts, append=len(values))
    inverse[packed & (1 << index_bits) - 1] = np.repeat(
        np.arange(len(run_starts), dtype=np.int32), counts
    )
    return packed[run_starts] >> index_bits, inverse


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the ``size`` positions covered by any half-open range. Ranges may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def lookup_indices(keys: np.ndarray, unique_values: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``unique_values``, or -1 if it is missing."""
    return (
        pc.index_in(keys, pa.array(unique_values))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def lookup_sorted_indices(keys: np.ndarray, unique_values: np.ndarray) -> np.ndarray:
    """Like ``lookup_indices``, but faster when both inputs consist of long sorted runs."""
    order = np.append(np.argsort(unique_values, kind="stable"), -1)
    sorted_values = unique_values[order[:-1]]
    positions = np.searchsorted(sorted_values, keys)
    return np.where(
        np.append(sorted_values, 0)[positions] == keys, order[positions], -1
    )


def sums(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Return the exact integer sum of ``values`` for each of ``num_groups`` groups."""
    totals = np.zeros(num_groups, np.int64)
    np.add.at(totals, group_ids, values)
    return totals


def slices_by_size(items: Sequence[Sized], target_size: int) -> Iterator[slice]:
    """Split items into slices whose total size, excluding the last item, is under ``target_size``."""
    batch_ids = lengths_to_offsets([len(item) for item in items])[:-1] // target_size
    return (
        slice(*bounds)
        for bounds in pairwise([*find_run_starts(batch_ids).tolist(), len(items)])
    )
