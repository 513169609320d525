"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, 2006).

Similar sets have similar sizes and differ in at most k elements, where k depends on the sizes.
Sizes are bucketed into bands, and each pair is matched in the band of its smaller set. A band
partitions the domain into groups of three cells. Each pair of cells in a group yields a signature:
a hash of the set's elements in those cells. It takes one difference to change any signature of a
group and two to change them all. There are more than k / 2 groups, so similar sets share a signature.

Prefix filtering avoids joining on every signature. Given any global order, a set's *probes* are the
shortest prefix of its signatures that k differences cannot change entirely. The first signature
shared by two similar sets is then a probe of both. Ordering by ascending frequency means that
boilerplate is rarely probed.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from cabledger.llm.tokens import (
    sizes_to_bounds,
    bounds_to_run_ids,
    concat_ranges,
    mix64,
)

CELLS = 3

# Without a few extra groups, small sets would often have to probe their empty cells.
SPARE_GROUPS = 8


@dataclass(frozen=True)
class Signatures:
    """Signatures for a batch of sets. An *entry* is a (set, band) pair with a range of groups."""

    values: np.ndarray
    is_empty: np.ndarray
    group_bounds: np.ndarray
    entry_set: np.ndarray
    differences: np.ndarray

    def sets(self) -> np.ndarray:
        """Return each signature's set index, shaped like ``values`` with one row per group."""
        set_indices = self.entry_set[bounds_to_run_ids(self.group_bounds)]
        return np.broadcast_to(set_indices[:, None], self.values.shape)

    def least_shared(self, n_sets: int) -> np.ndarray:
        """Return the minimum number of non-empty signatures each set shares with a similar set."""
        n_groups = np.diff(self.group_bounds)
        max_changed = self.differences + (CELLS - 2) * np.minimum(
            self.differences, n_groups
        )
        n_empty = np.diff(
            sizes_to_bounds(self.is_empty.ravel())[CELLS * self.group_bounds]
        )
        min_shared = np.full(n_sets, np.iinfo(np.int64).max)
        np.minimum.at(
            min_shared, self.entry_set, CELLS * n_groups - max_changed - n_empty
        )
        return min_shared

    def probes(self, frequencies: np.ndarray) -> np.ndarray:
        """Return a mask of the probes, ordering signatures by frequency with empty ones last."""
        entry_ids = bounds_to_run_ids(CELLS * self.group_bounds)
        sort_keys = (
            self.values.ravel(),
            frequencies.ravel(),
            self.is_empty.ravel(),
            entry_ids,
        )
        rank = np.empty(self.values.shape, np.int64)
        rank.ravel()[np.lexsort(sort_keys)] = np.arange(rank.size)
        cost = np.zeros(rank.size, np.int64)
        cost[rank.min(axis=1)] = cost[rank.max(axis=1)] = 1
        cumulative_cost = sizes_to_bounds(cost)
        budget = cumulative_cost[CELLS * self.group_bounds[:-1]] + self.differences
        return (cumulative_cost[:-1] <= budget[entry_ids])[rank]


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a given threshold. Using fewer ``bits`` can only add candidates."""

    threshold: Fraction
    bits: int = 63

    def _most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def sign(self, elements: np.ndarray, bounds: np.ndarray) -> Signatures:
        """Compute signatures for sets of uniformly hashed 64-bit elements. Empty sets have none."""
        numerator, denominator = self.threshold.as_integer_ratio()
        sizes = np.diff(bounds)
        max_band = np.frexp(sizes)[1]
        min_band = np.frexp(-(-sizes * numerator // denominator))[1]
        band_counts = np.where(sizes > 0, max_band - min_band + 1, 0)
        entry_set = bounds_to_run_ids(sizes_to_bounds(band_counts))
        band = concat_ranges(min_band, band_counts)

        size = sizes[entry_set]
        band_limit = (1 << band) - 1
        max_match_size = np.where(
            size <= band_limit, size * denominator // numerator, band_limit
        )
        n_groups = (
            self._most_differences(band_limit, band_limit * denominator // numerator)
            * 2
            // 3
            + SPARE_GROUPS
        )
        group_bounds = sizes_to_bounds(n_groups)

        entry_elements = elements[concat_ranges(bounds[entry_set], size)]
        high_bits = (entry_elements >> np.uint64(33)).astype(np.int64)
        cell_idx = (high_bits * np.repeat(CELLS * n_groups, size)) >> 31
        cell_sums = np.zeros((group_bounds[-1], CELLS), np.uint64)
        np.add.at(
            cell_sums.ravel(),
            cell_idx + np.repeat(CELLS * group_bounds[:-1], size),
            entry_elements,
        )
        pair_sums = sum(cell_sums.T)[:, None] - cell_sums
        salts = (
            concat_ranges(band << 40, CELLS * n_groups)
            .astype(np.uint64)
            .reshape(cell_sums.shape)
        )
        values = (mix64(pair_sums + salts) >> np.uint64(64 - self.bits)).astype(
            np.int64
        )
        max_differences = self._most_differences(size, max_match_size)
        return Signatures(
            values, pair_sums == 0, group_bounds, entry_set, max_differences
        )
