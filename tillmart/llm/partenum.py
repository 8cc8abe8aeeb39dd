"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets always share a signature.

Sets are compared within size bands, where the Jaccard threshold bounds the Hamming distance between two sets.
The element domain is partitioned into groups of three cells, and a set has one signature per pair of cells in a
group: the hash of its elements in those cells. A single differing element leaves one signature of its group
unchanged, and the number of groups exceeds half the maximum distance between similar sets.

The extra groups allow prefix filtering of the most frequent signatures. Given a global signature order, a set needs
only the shortest prefix that its allowed differences cannot fully change: the first shared signature is in both prefixes.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from tillmart.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    hash_bucket,
    mix_hash,
    concat_ranges,
)

_CELLS_PER_GROUP = 3
_BAND_RATIO = Fraction(3, 2)
_MAX_LOG_FREQUENCY = 64


def band_limits(threshold: Fraction) -> np.ndarray:
    """Return the maximum set size of each band. Similar sets fall in the same band or in adjacent ones."""
    limits = [8]
    while limits[-1] < 2**32:
        limits.append(math.ceil(limits[-1] * max(_BAND_RATIO, 1 / threshold)))
    return np.array(limits)


class Signatures:
    """All signatures for a batch of sorted hash sets. ``filled`` marks those that cover at least one element.

    Pairs are compared in the smaller set's band, so a set is also indexed in the band below if it could match there.
    """

    def __init__(self, sets: RaggedArray, threshold: Fraction):
        numerator, denominator = threshold.as_integer_ratio()
        limits, sizes = band_limits(threshold), sets.sizes
        max_band = np.searchsorted(limits, sizes)
        min_band = np.searchsorted(limits, -(-sizes * numerator // denominator))
        entry_counts = np.where(sizes > 0, max_band - min_band + 1, 0)
        self._entries_of_set = sizes_to_offsets(entry_counts)
        entries = sets.take(np.repeat(np.arange(len(sizes)), entry_counts))
        band = concat_ranges(min_band, entry_counts)
        size, limit = entries.sizes, limits[band]
        max_match_size = np.where(size > limit, limit, size * denominator // numerator)
        self._differences = (
            (size + max_match_size)
            * (denominator - numerator)
            // (denominator + numerator)
        )

        max_distance = limit * (denominator - numerator) // numerator
        num_cells = _CELLS_PER_GROUP * (max_distance * 2 // 3 + 2)
        self._bounds = sizes_to_offsets(num_cells)
        cell_ids = np.repeat(self._bounds[:-1], size) + hash_bucket(
            entries.values, np.repeat(num_cells, size)
        )
        cell_sizes = np.bincount(cell_ids, minlength=self._bounds[-1])
        running_hash = np.append(np.uint64(0), np.cumsum(entries.values))
        cell_hashes = np.diff(running_hash[sizes_to_offsets(cell_sizes)])
        self.filled = _sum_other_cells(cell_sizes) > 0
        self.values = mix_hash(
            _sum_other_cells(cell_hashes)
            + mix_hash(concat_ranges(band << 40, num_cells))
        )

    def needed(self, log_frequencies: np.ndarray) -> RaggedArray:
        """Return each set's prefix signatures, excluding those that no other set can share.

        ``log_frequencies`` holds a small integer per non-empty signature. It must be the same for every occurrence
        of that signature, and 0 only if the signature occurs once.
        """
        levels = np.full(len(self.values), _MAX_LOG_FREQUENCY)
        levels[self.filled] = log_frequencies
        unique_per_group = sum(
            (levels[cell::_CELLS_PER_GROUP] == 0).astype(np.int64)
            for cell in range(_CELLS_PER_GROUP)
        )
        min_distance = RaggedArray(
            (unique_per_group + 1) // 2, self._bounds // _CELLS_PER_GROUP
        ).sums()
        candidate_entries = np.flatnonzero(min_distance <= self._differences)

        positions = RaggedArray(np.arange(len(levels)), self._bounds).take(
            candidate_entries
        )
        entry = positions.owners()
        rank = (
            levels[positions.values] * _CELLS_PER_GROUP
            + positions.values % _CELLS_PER_GROUP
        )
        # Changing a group's first signature takes one differing element, the second no more, and the third one more.
        group_ranks = rank.reshape(-1, _CELLS_PER_GROUP)
        cost = (group_ranks != np.sort(group_ranks, axis=1)[:, [1]]).ravel()
        order = np.argsort(
            entry * (_MAX_LOG_FREQUENCY + 1) * _CELLS_PER_GROUP + rank, kind="stable"
        )
        running_cost = sizes_to_offsets(cost[order])
        in_prefix = (
            running_cost[:-1] - running_cost[positions.bounds[entry]]
            <= self._differences[candidate_entries[entry]]
        )
        keep_mask = np.zeros(len(levels), bool)
        keep_mask[positions.values[order[in_prefix]]] = True
        return RaggedArray(self.values, self._bounds[self._entries_of_set]).where(
            keep_mask & (levels > 0)
        )

    def mean_commonness(self, log_frequencies: np.ndarray) -> np.ndarray:
        """Return the mean log frequency of each set's non-empty signatures."""
        per_set = RaggedArray(
            log_frequencies,
            sizes_to_offsets(
                RaggedArray(self.filled, self._bounds[self._entries_of_set]).sums()
            ),
        )
        return per_set.sums() / np.maximum(per_set.sizes, 1)


def _sum_other_cells(cell_values: np.ndarray) -> np.ndarray:
    """For each cell, sum the values of the other cells in its group."""
    return (
        np.repeat(
            sum(
                cell_values[cell::_CELLS_PER_GROUP] for cell in range(_CELLS_PER_GROUP)
            ),
            _CELLS_PER_GROUP,
        )
        - cell_values
    )
