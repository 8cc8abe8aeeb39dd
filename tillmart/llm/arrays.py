"""Vectorized NumPy utilities for ragged arrays. List ``i`` is ``values[bounds[i]:bounds[i + 1]]``, as in Arrow."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix_hash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64. Each seed gives a different pseudo-random permutation."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * GOLDEN % 2**64
    )
    mixed ^= mixed >> 30
    mixed *= np.uint64(_FIRST_MULTIPLIER)
    mixed ^= mixed >> 27
    mixed *= np.uint64(_SECOND_MULTIPLIER)
    mixed ^= mixed >> 31
    return mixed


def hash_bucket(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Assign each hash to one of ``num_buckets`` equal-width buckets, preserving sort order."""
    return ((hashes >> 32).view(np.int64) * num_buckets) >> 32


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert list sizes to Arrow-style offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def count_by_key(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts, or their summed ``weights`` if given."""
    if weights is None:
        keys = np.sort(keys)
        offsets = run_offsets(keys)
        return keys[offsets[:-1]], np.diff(offsets)
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    return keys[order[offsets[:-1]]], RaggedArray(weights[order], offsets).sums()


class RaggedArray(NamedTuple):
    """Variable-length numeric lists, stored as flat ``values`` with their offsets in ``bounds``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_bytes(
        cls, array: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> RaggedArray:
        """Build a ragged array from an Arrow string or binary array, which must not contain nulls."""
        array = (
            array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        ).cast(pa.large_binary())
        if not len(array):
            return cls(np.empty(0, dtype), sizes_to_offsets([]))
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, array.offset * 8
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def sums(self) -> np.ndarray:
        """Sum each list. Hashes wrap around on overflow, and empty lists sum to 0."""
        non_empty = self.sizes > 0
        non_empty_sums = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        sums = np.zeros(
            (len(non_empty), *non_empty_sums.shape[1:]), non_empty_sums.dtype
        )
        sums[non_empty] = non_empty_sums
        return sums

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the lists at the given indices."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return RaggedArray(
            self.values[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each list to the values where ``mask`` is true."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def distinct(self) -> RaggedArray:
        """Sort and deduplicate each list."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first = is_run_start(values)
        is_first[self.bounds[:-1][self.sizes > 0]] = True
        return RaggedArray(values, self.bounds).where(is_first)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def to_bytes(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array with one element per list, without copying the values."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(),
            len(self.bounds) - 1,
            [None, offsets, pa.py_buffer(self.values)],
        )
