"""Vectorised hashing, lookup and ragged indexing for NumPy arrays."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with SplitMix64. Distinct inputs never collide."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run along the first axis, returning 0 for empty runs. The runs must cover ``values``."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]),
        values.dtype if values.dtype.kind in "fu" else np.int64,
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a non-empty array and their counts. Sorts the array in place."""
    values.sort()
    run_starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return values[run_starts], np.diff(run_starts, append=len(values))


def chunk_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split the items into consecutive slices, each costing at most ``budget`` plus the cost of its last item."""
    chunk_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(costs)[:-1] // budget, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(costs)])
    )


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice of a byte array, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_slices = np.flatnonzero(lengths > 8)
    n_extra_words = (lengths[long_slices] - 1) // 8
    slice_ids = np.repeat(long_slices, n_extra_words)
    byte_offsets = 8 * concat_ranges(1, n_extra_words)
    words = (
        u64_view[starts[slice_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[slice_ids] - byte_offsets, 8)]
    )
    hashes[long_slices] += run_sums(
        mix64(words ^ mix64(byte_offsets)), lengths_to_offsets(n_extra_words)
    )
    return hashes


class HashTable:
    """A compact map from distinct 64-bit hashes to numbers, with linear probing. The hash 0 marks a free slot."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int = 0):
        size = 1 << (3 * len(keys) // 2).bit_length()
        self._keys = np.zeros(size, np.uint64)
        self._values = np.full(size, missing, values.dtype)
        self._last = size - 1
        slots = keys.view(np.int64) & self._last
        while len(keys):
            is_free = self._keys[slots] == 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) & self._last

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or the table's ``missing`` value if the key is absent."""
        slots = keys.view(np.int64) & self._last
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys != 0))
        while len(pending):
            slots[pending] = next_slots = (slots[pending] + 1) & self._last
            stored_keys = self._keys[next_slots]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys != 0)]
        return self._values[slots]
