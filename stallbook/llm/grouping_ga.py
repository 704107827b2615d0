"""Bin packing with a grouping genetic algorithm, based on Falkenauer (Journal of Heuristics, 1996).

A *packing* is an array of each item's bin id; bin ids are contiguous from 0. Each gene is a whole bin.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1
_MAX_INJECTED_BINS = 12
_MAX_REMOVED_BINS = 3


@dataclass(frozen=True)
class BinPacking:
    """A bin packing problem and its genetic operators. Item lengths must be positive and at most the capacity."""

    lengths: np.ndarray
    capacity: int
    rng: np.random.Generator

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, plus perturbed orderings unless it is already optimal."""
        empty_packing = np.full(len(self.lengths), _UNASSIGNED, np.int32)
        population = [
            self._best_fit(empty_packing, np.argsort(-self.lengths, kind="stable"))
        ]
        while len(population) < population_size and not self.is_optimal(population[0]):
            jittered_lengths = self.lengths * self.rng.uniform(
                1, 1 + 0.02 * len(population), len(self.lengths)
            )
            population.append(
                self._best_fit(empty_packing, np.argsort(-jittered_lengths))
            )
        return population

    def evolve(
        self, population: list[np.ndarray], population_size: int, n_children: int
    ) -> list[np.ndarray]:
        """Generate ``n_children`` by tournament selection; return the top ``population_size`` packings, best first."""
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(n_children):
            costs = sorted(by_cost)[:population_size]
            by_cost = {cost: by_cost[cost] for cost in costs}
            if self.is_optimal(by_cost[costs[0]]):
                break
            recipient, donor = (
                by_cost[costs[rank]]
                for rank in self.rng.integers(len(costs), size=(2, 2)).min(axis=1)
            )
            child = self.crossover(recipient, donor)
            by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove recipient bins sharing an item with them, and reinsert displaced items.

        As a mutation, the recipient's emptiest bins are also removed.
        """
        is_injected = np.isin(
            donor, self._draw_bins(-self.loads(donor), _MAX_INJECTED_BINS)
        )
        removed_bins = np.union1d(
            recipient[is_injected],
            self._draw_bins(self.loads(recipient), _MAX_REMOVED_BINS),
        )
        child = np.where(np.isin(recipient, removed_bins), _UNASSIGNED, recipient)
        child[is_injected] = donor[is_injected] + recipient.max() + 1
        self._swap_in_longer_items(child)
        displaced = np.flatnonzero(child == _UNASSIGNED)
        return self._best_fit(
            child, displaced[np.argsort(-self.lengths[displaced], kind="stable")]
        )

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost favoring fewer bins, then uneven loads, since a nearly empty bin is easiest to eliminate."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Return whether the bin count meets the lower bound from total length or items that cannot share a bin."""
        length_bound = -(-self.lengths.sum() // self.capacity)
        return packing.max() < max(
            length_bound, np.count_nonzero(2 * self.lengths > self.capacity)
        )

    def _draw_bins(self, keys: np.ndarray, max_bins: int) -> np.ndarray:
        """Randomly sample between one and ``max_bins`` bins from those with low keys."""
        jittered_keys = keys + self.rng.uniform(0, self.capacity / 100, len(keys))
        count = self.rng.integers(1, min(max_bins, len(keys)) + 1)
        return np.argpartition(jittered_keys, count - 1)[:count]

    def _swap_in_longer_items(self, packing: np.ndarray) -> None:
        """Swap displaced items with shorter packed ones in place, so bins get fuller and the rest is easier to fit."""
        free_space = np.append(self.capacity - self.loads(packing), 0)
        candidates = np.flatnonzero(free_space[packing] > 0)
        for item in np.flatnonzero(packing == _UNASSIGNED) if len(candidates) else ():
            gains = self.lengths[item] - self.lengths[candidates]
            gains[gains > free_space[packing[candidates]]] = 0
            best = gains.argmax()
            if gains[best] > 0:
                packing[[item, candidates[best]]] = (
                    packing[candidates[best]],
                    _UNASSIGNED,
                )
                free_space[packing[item]] -= gains[best]
                candidates[best] = item

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the fullest bin it fits in, or a new bin, then renumber bins contiguously."""
        free_space = self.capacity - self.loads(packing)
        open_bins = np.flatnonzero((free_space > 0) & (free_space < self.capacity))
        bins_by_space = sorted(zip(free_space[open_bins].tolist(), open_bins.tolist()))
        n_bins = len(free_space)
        assignments = []
        for length in self.lengths[items].tolist():
            index = bisect_left(bins_by_space, (length,))
            space, bin_id = (
                bins_by_space.pop(index)
                if index < len(bins_by_space)
                else (self.capacity, n_bins)
            )
            n_bins += bin_id == n_bins
            assignments.append(bin_id)
            if space > length:
                insort(bins_by_space, (space - length, bin_id))
        packing = packing.copy()
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]
