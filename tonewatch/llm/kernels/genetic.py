"""A grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing assigns each item to a bin, with bins numbered consecutively from 0. Genes are whole bins, not single items.
"""

from __future__ import annotations

import bisect
from collections.abc import Sequence

import numpy as np

UNPLACED = -1
POPULATION = 4
INJECTED_BINS = 12
DISSOLVED_BINS = 12
# Maximum scale of the relative noise applied to lengths, so that each initial packing uses a different item order.
INITIAL_POPULATION_NOISE = 0.05


class Island:
    """Evolves packings of one set of items. Results are deterministic for a given seed."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]) -> None:
        self._lengths, self._capacity = lengths, capacity
        self._random = np.random.default_rng(seed)
        self._fewest_bins = max(
            -(-int(lengths.sum()) // capacity), np.count_nonzero(2 * lengths > capacity)
        )

    def founders(self) -> list[np.ndarray]:
        """Build the initial population using best-fit decreasing, with increasing noise in the item order."""
        unplaced = np.full(len(self._lengths), UNPLACED, np.int32)
        return [
            self.best_fit(unplaced, noise)
            for noise in np.linspace(0, INITIAL_POPULATION_NOISE, POPULATION)
        ]

    def evolve(
        self, population: Sequence[np.ndarray], num_children: int
    ) -> list[np.ndarray]:
        """Generate children, each replacing the worst member if it is fitter. Return the population, best first."""
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population),
            key=lambda member: member[0],
        )
        for _ in range(num_children):
            if ranked[0][0][0] == self._fewest_bins:
                break
            recipient, donor = np.sort(
                self._random.choice(len(ranked), 2, replace=False)
            )
            child = self.best_fit(
                self.mutate(self.cross(ranked[recipient][1], ranked[donor][1]))
            )
            cost = self.cost(child)
            if all(cost != other_cost for other_cost, _ in ranked):
                bisect.insort(ranked, (cost, child), key=lambda member: member[0])
                del ranked[POPULATION:]
        return [packing for _, packing in ranked[:POPULATION]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and the negated sum of squared loads. Lower is better.

        The tie-breaker favours uneven loads, which are closer to eliminating a bin.
        """
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject some well-filled donor bins and remove the recipient bins that share their items."""
        loads = self._loads(donor)
        well_filled = np.flatnonzero(
            (loads >= np.median(loads)) & (np.bincount(donor) > 1)
        )
        is_injected = _in_bins(
            donor, self._random.permutation(well_filled)[:INJECTED_BINS]
        )
        child = np.where(
            _in_bins(recipient, recipient[is_injected]), UNPLACED, recipient
        )
        child[is_injected] = donor[is_injected] + recipient.max() + 1
        return child

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Unassign the items of a few bins, sampled with probability proportional to their free space."""
        loads = self._loads(packing)
        free_space = np.where(loads > 0, self._capacity - loads, 0)
        if not free_space.any():
            return packing
        removed_bins = self._random.choice(
            len(free_space), DISSOLVED_BINS, p=free_space / free_space.sum()
        )
        return np.where(_in_bins(packing, removed_bins), UNPLACED, packing)

    def best_fit(self, partial_packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Assign each unplaced item, longest first, to the fullest bin it fits in, or to a new bin."""
        items = np.flatnonzero(partial_packing == UNPLACED)
        noisy_lengths = self._lengths[items] * (
            1 + noise * self._random.standard_normal(len(items))
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]
        loads = self._loads(partial_packing)
        min_length = self._lengths[items].min(initial=self._capacity)
        usable_bins = np.flatnonzero(
            (loads > 0) & (loads + min_length <= self._capacity)
        )
        open_bins = sorted(
            zip((self._capacity - loads[usable_bins]).tolist(), usable_bins.tolist())
        )
        assignments, next_bin_id = [], len(loads)
        for length in self._lengths[items].tolist():
            best_index = bisect.bisect_left(open_bins, (length, 0))
            if best_index < len(open_bins):
                free_space, bin_id = open_bins.pop(best_index)
            else:
                free_space = self._capacity
                bin_id = next_bin_id
                next_bin_id = next_bin_id + 1
            if free_space > length:
                bisect.insort(open_bins, (free_space - length, bin_id))
            assignments.append(bin_id)
        packing = partial_packing.copy()
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)


def _in_bins(packing: np.ndarray, bins: np.ndarray) -> np.ndarray:
    return np.isin(packing, bins, kind="table")
