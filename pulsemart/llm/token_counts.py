"""Count tokens for a SentencePiece BPE model without producing token ids.

Each word starts as a linked list of characters, with adjacent pairs in a heap ordered by rank. The
best pair is merged until none remain. The token count is the initial symbol count minus the merges.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from pulsemart.llm.arrays import sizes_to_offsets, to_byte_buffer
from pulsemart.llm.corpus import select_id_and_text
from pulsemart.llm.tokenizing import WordCache, split_and_index_words
from pulsemart.llm.workers import Columns, map_slices

SPACE_MARK = "▁"

_PROBE_PIECES = 500


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (excluding special tokens) per row.

    Texts are never truncated; null and empty texts have zero tokens. Rows are counted
    independently, including duplicates and rows with a null id. Empty input returns no rows.
    Runs as a single scan with no shuffle.

    Args:
        docs: the corpus.
        model_path: a SentencePiece model file readable from the driver.

    Raises:
        ValueError: if the model is not byte-pair encoding with byte fallback.
    """
    model = Path(model_path).read_bytes()
    _get_cached_counter(model)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        _, offsets = to_byte_buffer(batch["text"])
        return (
            batch["doc_id"],
            np.diff(offsets),
            _get_cached_counter(model).count(batch["text"]),
        )

    return map_slices(
        select_id_and_text(docs),
        count_batch,
        "doc_id long, n_bytes long, n_tokens long",
    )


def count_merges(word: str, ranks: Mapping[str, float]) -> int:
    """Count the BPE merges in a word, applying the lowest rank first and the leftmost on ties.

    A symbol is identified by its start index. A heap entry is stale if its left symbol has been
    merged into another, or if the end of its right symbol has changed.
    """
    size = len(word)
    get_rank = ranks.get
    heap = [
        (rank, left, left + 2)
        for left in range(size - 1)
        if (rank := get_rank(word[left : left + 2])) is not None
    ]
    heapify(heap)
    next_symbol = list(range(1, size + 2))
    prev_symbol = list(range(-1, size))
    n_merges = 0
    while heap:
        _, left, end = heappop(heap)
        right = next_symbol[left]
        if next_symbol[right] != end:
            continue
        next_symbol[left], next_symbol[right], prev_symbol[end] = end, size, left
        n_merges += 1
        prev_start = prev_symbol[left]
        next_end = next_symbol[end]
        if prev_start >= 0 and (rank := get_rank(word[prev_start:end])) is not None:
            heappush(heap, (rank, prev_start, end))
        if end < size and (rank := get_rank(word[left:next_end])) is not None:
            heappush(heap, (rank, left, next_end))
    return n_merges


class TokenCounter:
    """Reproduces SentencePiece token counts using only its vocabulary and normalization."""

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        self._ranks = {
            processor.id_to_piece(piece_id): -processor.get_score(piece_id)
            for piece_id in range(len(processor))
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        self._by_word = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self._ranks
        )
        self._cache = WordCache(lambda words: map(self._count_word, words))

        pieces = list(self._ranks)
        probe = "".join(pieces[:: max(1, len(pieces) // _PROBE_PIECES)]) + "\U0010fffd"
        if self.count(pa.array([probe]))[0] != len(processor.encode(probe)):
            raise ValueError("The model must be byte-pair encoding with byte fallback.")

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalized = [self._library.normalize(text) for text in texts.to_pylist()]
        data, offsets = to_byte_buffer(pa.array(normalized, pa.large_string()))
        split_points = _word_starts(data) if self._by_word else offsets
        words, word_indices, word_offsets = split_and_index_words(
            data, offsets, split_points
        )
        counts = np.array(self._cache.values(words), np.int64)[word_indices]
        return np.diff(sizes_to_offsets(counts)[word_offsets])

    def _count_word(self, word: str) -> int:
        """Count a word's tokens. Out-of-vocabulary characters become bytes that never merge."""
        n_symbols = sum(
            1 if char in self._ranks else len(char.encode()) for char in word
        )
        return n_symbols - count_merges(word, self._ranks)


@lru_cache(maxsize=1)
def _get_cached_counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each run of ``SPACE_MARK`` characters."""
    first, second, third = SPACE_MARK.encode()
    positions = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return positions[np.diff(positions, prepend=-4) > 3]
