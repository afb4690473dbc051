"""Difference covers: residue sets that any two positions can be moved into by a common shift."""

from __future__ import annotations

from functools import cache

import numpy as np

# Minimum difference covers by period (Colbourn and Ling, 2000).
RESIDUES = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    8: (0, 1, 2, 4),
    13: (0, 1, 3, 9),
    16: (0, 1, 2, 5, 8),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    32: (0, 1, 2, 3, 7, 11, 19),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    64: (0, 1, 2, 5, 14, 16, 34, 42, 59),
}


class DifferenceCover:
    """A difference cover for one period, with lookup tables indexed by residue."""

    def __init__(self, period: int) -> None:
        self.period = period
        self.size = len(RESIDUES[period])
        residues = np.arange(period)
        self._is_covered = np.isin(residues, RESIDUES[period])
        self._slot = np.cumsum(self._is_covered) - 1
        covered_after_shift = self._is_covered[(residues[:, None] + residues) % period]
        self._shifts = (covered_after_shift[:, None, :] & covered_after_shift).argmax(
            axis=2
        )

    def covers(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask of the positions that are in the cover."""
        return self._is_covered[positions % self.period]

    def index(self, positions: np.ndarray) -> np.ndarray:
        """Return each covered position's zero-based rank among all covered positions."""
        periods = positions // self.period
        return periods * self.size + self._slot[positions - periods * self.period]

    def shift(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each position pair, return a shift below the period that puts both in the cover."""
        return self._shifts[left % self.period, right % self.period]


@cache
def sparsest_cover(max_period: int, multiple_of: int = 1) -> DifferenceCover:
    """Return the lowest-density cover among the allowed periods."""
    periods = [
        period
        for period in RESIDUES
        if period <= max_period and period % multiple_of == 0
    ]
    return DifferenceCover(
        min(periods, key=lambda period: len(RESIDUES[period]) / period)
    )
