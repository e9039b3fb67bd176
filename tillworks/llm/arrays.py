"""Ragged arrays as flat NumPy arrays, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of ``(range index, value)``."""
    offsets = sizes_to_offsets(ends - starts)
    range_indices = parent_indices(offsets)
    return (
        range_indices,
        np.arange(offsets[-1]) + (starts - offsets[:-1])[range_indices],
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_matching_pairs(
    probes: np.ndarray, sorted_keys: np.ndarray, batch_size: int = 1 << 18
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all ``(probe index, key index)`` pairs of equal values, about ``batch_size`` at a time."""
    starts = np.searchsorted(sorted_keys, probes, "left")
    ends = np.searchsorted(sorted_keys, probes, "right")
    for batch in slice_by_size(ends - starts, batch_size):
        probe_indices, key_indices = expand_ranges(starts[batch], ends[batch])
        yield probe_indices + batch.start, key_indices


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of consecutive true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def group_into_lists(
    values: pa.Array | np.ndarray, list_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists. ``list_indices`` must be in ascending order."""
    offsets = np.searchsorted(list_indices, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return each list's runs of true values as ``SPANS_SCHEMA``, relative to the list's start."""
    # Insert a false separator before each list so that runs cannot cross list boundaries.
    starts, ends = find_true_runs(np.insert(mask, offsets[:-1], False))
    list_starts = offsets[:-1] + np.arange(1, len(offsets))
    list_indices = np.searchsorted(list_starts, starts, "right") - 1
    spans = [starts - list_starts[list_indices], ends - list_starts[list_indices]]
    return group_into_lists(
        pa.StructArray.from_arrays(spans, ["start", "end"]),
        list_indices,
        len(list_starts),
    )


def chain_hash(*arrays: np.ndarray) -> np.ndarray:
    """Compute an element-wise, order-sensitive 64-bit hash across ``arrays``."""
    state = np.full(arrays[0].shape, len(arrays), np.uint64)
    for array in arrays:
        state ^= array.astype(np.uint64, copy=False)
        state *= np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(32)
    return state


def ngram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash every complete n-gram ``values[i:i + n]``."""
    num_ngrams = max(len(values) - n + 1, 0)
    return chain_hash(*(values[offset : offset + num_ngrams] for offset in range(n)))
