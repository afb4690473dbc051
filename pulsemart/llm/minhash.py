"""b-bit MinHash (Li and König, 2010) over word shingles, computed within a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulsemart.llm import arrays

_SHINGLE_BATCH_SIZE = 1024
_SAFETY_DEVIATIONS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings and operations for near-duplicate detection.

    With the defaults, the probability that two documents share no band is 1 in 50,000 at the
    similarity threshold, and 1 in 8 million at a similarity of 0.8.

    Attributes:
        shingle_words: number of words per shingle.
        min_percent: minimum Jaccard similarity of near duplicates, as a percentage.
        bands: number of LSH bands. Documents that match in any band are candidates.
        band_size: number of MinHash values per band.
        bits: number of low bits of each MinHash value stored in the signature.
        seed: seed for the hash functions.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 40
    band_size: int = 5
    bits: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        sizes_valid = min(self.shingle_words, self.bands, self.band_size) >= 1
        if not (sizes_valid and 1 <= self.bits <= 32 and 0 < self.min_percent <= 100):
            raise ValueError(
                f"Sizes start at 1, with up to 32 bits and 100 percent: {self}"
            )

    @property
    def n_minima(self) -> int:
        return self.bands * self.band_size

    @property
    def min_estimate(self) -> float:
        """The cutoff for estimated similarity, low enough that no false negatives are expected."""
        p_collision = 0.5**self.bits
        similarity = self.min_percent / 100
        p_match = p_collision + (1 - p_collision) * similarity
        std_dev = math.sqrt(p_match * (1 - p_match) / self.n_minima) / (1 - p_collision)
        return similarity - _SAFETY_DEVIATIONS * std_dev

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text shorter than ``shingle_words`` yields one shingle. A text without words yields none.
        """
        words, bounds = arrays.split_words(pc.ascii_lower(texts))
        n_words = np.diff(bounds)
        sizes = np.minimum(n_words, self.shingle_words)
        counts = np.where(n_words, n_words - sizes + 1, 0)
        rows, positions = arrays.enumerate_rows(counts)
        hashes, _ = arrays.word_hashes(words)
        shingles = arrays.window_hashes(hashes, bounds[rows] + positions, sizes[rows])
        sorted_shingles = map(np.sort, np.split(shingles, np.cumsum(counts)[:-1]))
        return [values[arrays.run_start_mask(values)] for values in sorted_shingles]

    def sketch(self, sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Compute the band keys and bit-packed signatures, with one row per shingle set.

        A signature has ``bits`` bit planes, each holding one bit of every MinHash value.
        """
        hash_ids = np.arange(1, self.n_minima + 1, dtype=np.uint64)
        salts = arrays.mix64(hash_ids + (self.seed << 32))
        multipliers = salts.astype(np.uint32) | 1
        minima = np.full((len(sets), self.n_minima), 0xFFFFFFFF, np.uint32)
        for doc_minima, shingles in zip(minima, sets, strict=True):
            values = shingles.astype(np.uint32)[:, None] | 1
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
                hashed = values[start : start + _SHINGLE_BATCH_SIZE] * multipliers
                np.minimum(doc_minima, hashed.min(axis=0), out=doc_minima)

        mixed = arrays.mix64(minima + salts)
        bands = mixed.reshape(len(sets), self.bands, self.band_size).sum(axis=2)
        planes = np.zeros(
            (len(sets), self.bits, -(-self.n_minima // 64) * 64), np.uint8
        )
        for bit in range(self.bits):
            planes[:, bit, : self.n_minima] = mixed >> bit & 1
        return bands.view(np.int64), np.packbits(planes).view(np.int64).reshape(
            len(sets), -1
        )

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity to each candidate, corrected for b-bit collisions."""
        planes = (
            (candidates ^ signature)
            .view(np.uint64)
            .reshape(len(candidates), self.bits, -1)
        )
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(
            axis=1
        )
        p_collision = 0.5**self.bits
        return (1 - n_mismatches / self.n_minima - p_collision) / (1 - p_collision)

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        n_common = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * n_common >= self.min_percent * (len(merged) - n_common)

    def connect(
        self,
        sets: Sequence[np.ndarray],
        bands: np.ndarray,
        signatures: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Return the lowest index in each document's connected component.

        Documents with equal labels are already connected. A pair is compared exactly only if it is
        not yet connected, shares a band, and has an estimate of at least ``min_estimate``.
        """
        _, first_indices, inverse = np.unique(
            labels, return_index=True, return_inverse=True
        )
        roots = first_indices[inverse]
        for i in range(1, len(sets)):
            candidates = np.flatnonzero(roots[:i] != roots[i])
            candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
            if not len(candidates):
                continue
            estimates = self.estimate(signatures[i], signatures[candidates])
            ranked = np.argsort(-estimates)[
                : np.count_nonzero(estimates >= self.min_estimate)
            ]
            for j in candidates[ranked].tolist():
                if roots[j] != roots[i] and self.are_linked(sets[i], sets[j]):
                    low, high = sorted(roots[[i, j]])
                    roots[roots == high] = low
        return roots
