"""A grouping genetic algorithm for bin packing (Falkenauer, 1996), run on a single island.

A *packing* is an array that maps each item to its bin, with bins numbered consecutively from 0.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_MUTATED_BINS = 2


@dataclass
class Island:
    """The item lengths, bin capacity and random number generator for one island."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population by best-fit decreasing, with sort noise rising from zero."""
        empty_packing = np.full(len(self.lengths), _UNPLACED)
        return [
            self._best_fit(empty_packing, disorder=index / count)
            for index in range(count)
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Add one child per generation and return the fittest ``size`` packings, best first.

        Stops early once a packing reaches the lower bound on the number of bins.
        """
        ranked = sorted(population, key=self.cost)[:size]
        for _ in range(generations):
            if self.is_optimal(ranked[0]):
                break
            donor = ranked[self.random.integers(len(ranked), size=2).min()]
            recipient = ranked[self.random.integers(len(ranked))]
            insort(ranked, self.crossover(recipient, donor), key=self.cost)
            del ranked[size:]
        return ranked

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting some of the donor's well-filled bins into the recipient.

        Recipient bins that hold an injected item are removed. As a mutation, so are its emptiest
        bin and a few random ones. The displaced items are reinserted by best fit.
        """
        loads = self.loads(donor)
        sampled = self.random.random(len(loads)) < self.random.random()
        injected = (sampled & (loads >= np.median(loads)))[donor]

        loads = self.loads(recipient)
        removed = np.zeros(len(loads), bool)
        removed[recipient[injected]] = True
        removed[
            [loads.argmin(), *self.random.integers(len(loads), size=_MUTATED_BINS)]
        ] = True

        child = np.where(removed[recipient], _UNPLACED, recipient)
        child[injected] = len(loads) + donor[injected]
        return self._best_fit(child, disorder=self.random.random() ** 2)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the cost to minimize: the bin count, then the negated sum of squared loads."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Check if the bin count meets the bound set by volume or by items over half capacity."""
        volume_bound = -(-self.lengths.sum() // self.capacity)
        return packing.max() + 1 <= max(
            volume_bound, (2 * self.lengths > self.capacity).sum()
        )

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        placed = packing != _UNPLACED
        return np.bincount(packing[placed], self.lengths[placed]).astype(np.int64)

    def _best_fit(self, partial_packing: np.ndarray, disorder: float) -> np.ndarray:
        """Assign unplaced items by best-fit decreasing, with sort noise scaled by ``disorder``."""
        packing = partial_packing.copy()
        placed = packing != _UNPLACED
        packing[placed] = np.unique(packing[placed], return_inverse=True)[1]
        loads = self.loads(packing).tolist()
        gaps = sorted((self.capacity - load, index) for index, load in enumerate(loads))

        items = np.flatnonzero(~placed)
        noisy_lengths = self.lengths[items] * self.random.lognormal(
            0, disorder, len(items)
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]
        assigned_bins = []
        for length in self.lengths[items].tolist():
            best_pos = bisect_left(gaps, (length, 0))
            gap, index = (
                gaps.pop(best_pos)
                if best_pos < len(gaps)
                else (self.capacity, len(gaps))
            )
            insort(gaps, (gap - length, index))
            assigned_bins.append(index)
        packing[items] = assigned_bins
        return packing
