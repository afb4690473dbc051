"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), to a fixed depth.

Suffixes at covered positions are ranked first. The requested suffixes are then sorted one bucket
at a time: by their bytes for one period, then by rank, since any two suffixes reach covered
positions at a common shift within one period. Besides the text, only the ranks and one bucket are
held in memory, and the cost of breaking a tie does not grow with the common prefix length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from pulsemart.llm.arrays import sliding_byte_view, duplicate_run_mask
from pulsemart.llm.difference_covers import sparsest_cover

MIN_DEPTH = 16
BUCKET_SUFFIXES = 1 << 16


class SuffixSorter:
    """Sorts the suffixes of a text by their first ``depth`` bytes."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self._cover = sparsest_cover(depth // 2, multiple_of=8)
        period = self._cover.period
        self._ranked_depth = (depth - period + 1) // period * period
        self._pairs = sliding_byte_view(text, ">u2")
        self._eights = sliding_byte_view(text, "<u8", spare=period)
        self._tails = sliding_byte_view(text, f"S{depth - self._ranked_depth}")
        self._ranks = self._rank_sample(len(text))

    def buckets(self, suffixes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array in blocks. Each suffix must be at least ``depth`` bytes long.

        Yields:
            The next sorted positions, and a mask of those that differ from their predecessor
            within ``depth`` bytes. Suffixes equal up to that depth are always in the same block.
        """
        prefixes = self._pairs[suffixes].astype(np.uint16)
        bucket_by_prefix = np.cumsum(np.bincount(prefixes)) // BUCKET_SUFFIXES
        bucket_ids = bucket_by_prefix.astype(np.uint16)[prefixes]
        for bucket in np.unique(bucket_by_prefix):
            positions = suffixes[bucket_ids == bucket]
            is_run_start = self._sort_by_one_period(positions)
            self._resolve_ties(positions, is_run_start)
            yield positions, is_run_start

    def _rank_sample(self, size: int) -> np.ndarray:
        """Rank the covered suffixes by prefix doubling. Whole-period shifts preserve coverage."""
        cover = self._cover
        positions = np.flatnonzero(
            np.resize(cover.covers(np.arange(cover.period)), size)
        )
        is_run_start = self._sort_by_one_period(positions)
        ranks = np.zeros(
            ((size + self._ranked_depth) // cover.period + 1) * cover.size, np.int32
        )
        depth = cover.period
        while True:
            ranks[cover.index(positions)] = np.cumsum(is_run_start)
            step = min(depth, self._ranked_depth - depth)
            if not step:
                return ranks
            _refine_runs(positions, is_run_start, ranks[cover.index(positions + step)])
            depth += step

    def _sort_by_one_period(self, positions: np.ndarray) -> np.ndarray:
        """Sort in place, eight bytes at a time. Return a mask of where each run of ties starts."""
        is_run_start = np.arange(len(positions)) == 0
        for depth in range(0, self._cover.period, 8):
            _refine_runs(
                positions, is_run_start, self._eights[positions + depth].byteswap()
            )
        return is_run_start

    def _resolve_ties(self, positions: np.ndarray, is_run_start: np.ndarray) -> None:
        """Apply three-way quicksort to all runs at once. Entries equal to their pivot are final."""
        unresolved = np.flatnonzero(duplicate_run_mask(is_run_start))
        while len(unresolved):
            tied = positions[unresolved]
            is_tie_start = is_run_start[unresolved]
            run_starts = np.flatnonzero(is_tie_start)
            run_sizes = np.diff(run_starts, append=len(tied))
            signs = self._compare(
                tied, np.repeat(tied[run_starts + run_sizes // 2], run_sizes)
            )
            _refine_runs(tied, is_tie_start, signs)
            positions[unresolved], is_run_start[unresolved] = tied, is_tie_start
            unresolved = unresolved[(signs != 0) & duplicate_run_mask(is_tie_start)]

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs tied on their first period by rank, then tail bytes. Return -1, 0 or 1."""
        shift = self._cover.shift(left, right)
        left_keys, right_keys = (
            self._ranks[self._cover.index(side + shift)] for side in (left, right)
        )
        signs = np.sign(left_keys - right_keys)
        ties = np.flatnonzero((signs == 0) & (left != right))
        left_keys, right_keys = (
            self._tails[side[ties] + self._ranked_depth] for side in (left, right)
        )
        unequal = np.flatnonzero(left_keys != right_keys)
        signs[ties[unequal]] = np.where(left_keys[unequal] < right_keys[unequal], -1, 1)
        return signs


def _refine_runs(
    positions: np.ndarray, is_run_start: np.ndarray, keys: np.ndarray
) -> None:
    """Sort each run by key and split it where the key changes, updating all three arrays in place.

    Runs whose keys are all equal, the common case in repeated text, are skipped.
    """
    splits = np.flatnonzero((keys[1:] != keys[:-1]) & ~is_run_start[1:])
    if not len(splits):
        return
    run_ids = np.cumsum(is_run_start)
    needs_sort = np.zeros(run_ids[-1] + 1, bool)
    needs_sort[run_ids[splits]] = True
    indices = np.flatnonzero(needs_sort[run_ids])
    by_key = indices[np.argsort(keys[indices])]
    order = by_key[
        np.sort(run_ids[by_key] << 32 | np.arange(len(indices))) & 0xFFFFFFFF
    ]
    positions[indices], keys[indices] = positions[order], keys[order]
    is_run_start[1:] |= keys[1:] != keys[:-1]
