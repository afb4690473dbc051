"""Encode texts with a ``tokenizers`` vocabulary, caching the result for each distinct word.

Most words in a corpus are repeats. When a tokenizer is known never to merge across word
boundaries, texts are split there and only words missing from the worker's cache are tokenized.
"""

from __future__ import annotations

import json
import os
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pulsemart.llm.arrays import to_binary_array, to_byte_buffer

Value = TypeVar("Value")

CACHE_BYTES = 160 * 1024 * 1024
"""Memory budget for the word cache in each Python worker."""

_DICT_ENTRY_BYTES = 48
_WORDS_PER_CALL = 1024

# A split pattern whose matches contain no whitespace and never span a letter-to-punctuation boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PUNCTUATION = ".,:;!?"


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class WordCache(Generic[Value]):
    """Memoizes the per-word results of a function.

    When full, it evicts the newest half, since the words seen first tend to be the most frequent.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[Value]]) -> None:
        self._compute = compute
        self._known: dict[str, Value] = {}
        self._bytes = 0

    def values(self, words: list[str]) -> list[Value]:
        """Return the result for each word, computing cache misses. Words must be distinct."""
        misses = [word for word in words if word not in self._known]
        for word, value in zip(misses, self._compute(misses), strict=True):
            self._known[word] = value
            self._bytes += self._size(word, value)
        results = [self._known[word] for word in words]
        if self._bytes > CACHE_BYTES:
            while self._known and self._bytes > CACHE_BYTES // 2:
                self._bytes -= self._size(*self._known.popitem())
        return results

    @staticmethod
    def _size(word: str, value: Value) -> int:
        return sys.getsizeof(word) + sys.getsizeof(value) + _DICT_ENTRY_BYTES


def split_and_index_words(
    data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Split UTF-8 texts at the given byte positions and dictionary-encode the words.

    Returns:
        The distinct words, each occurrence's index into that list, and the text offsets in words.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, boundaries).dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.large_string()).to_numpy(False).tolist()
    return (
        distinct_words,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


class Encoder:
    """Reproduces ``tokenizers`` ids for full texts, without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _respects_word_boundaries(json.loads(tokenizer_json))
        self._cache = WordCache(self._encode_each)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the uint32 token ids, with ``end_id`` after each text, and the text offsets."""
        data, offsets = to_byte_buffer(texts)
        split_points = _word_ends(data) if self._by_word else offsets
        words, word_indices, word_offsets = split_and_index_words(
            data, offsets, split_points
        )
        encoded, byte_offsets = to_byte_buffer(
            pa.array(self._cache.values(words), pa.binary()).take(word_indices)
        )
        offsets = byte_offsets[word_offsets] // 4
        token_ids = np.insert(encoded.view(np.uint32), offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        return token_ids, offsets + np.arange(len(offsets))

    def _encode_each(self, words: list[str]) -> Iterator[bytes]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: bytes) -> Encoder:
    """Return the encoder for a serialized tokenizer, cached per process and reused across tasks."""
    return Encoder(tokenizer_json)


def _respects_word_boundaries(config: dict) -> bool:
    """Return whether every tokenizer step is known to respect the ``_word_ends`` boundaries."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        step = config.get(stage)
        return step.get(sequence_key, [step]) if step else []

    def is_safe_normalizer(step: dict) -> bool:
        collapses_whitespace = (
            step.get("pattern") == {"Regex": r"\s+"} and step.get("content") == " "
        )
        return collapses_whitespace or step["type"] in ("NFC", "Lowercase")

    def splits_words(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return step.get("use_regex", True) and not step["add_prefix_space"]
        keeps_matches = step.get("invert") and step.get("behavior") == "Removed"
        return bool(keeps_matches) and step["pattern"] == {"Regex": _WORD_PATTERN}

    def is_safe_added_token(token: dict) -> bool:
        content = np.frombuffer(f"a{token['content']}".encode(), np.uint8)
        is_context_sensitive = (
            token["single_word"] or token["lstrip"] or token["rstrip"]
        )
        return not (is_context_sensitive or len(_word_ends(content)))

    return (
        all(map(is_safe_normalizer, get_steps("normalizer", "normalizers")))
        and any(map(splits_words, get_steps("pre_tokenizer", "pretokenizers")[:1]))
        and all(map(is_safe_added_token, config.get("added_tokens", [])))
        and not config["model"].get("dropout")
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Find spaces and line feeds after non-whitespace, and punctuation after ASCII letters."""
    positions = np.flatnonzero(data[1:] < ord("A")) + 1
    curr_byte = data[positions]
    prev_byte = data[positions - 1]
    prev_pair = data[positions - 2].astype(np.uint16) << 8 | prev_byte
    ends_word = (
        (curr_byte == ord(" ")) | (curr_byte == ord("\n"))
    ) & ~_whitespace_suffix_table()[prev_pair]
    after_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
    return positions[
        ends_word | (after_letter & np.isin(curr_byte, list(_PUNCTUATION.encode())))
    ]


@lru_cache(maxsize=1)
def _whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table that flags byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    whitespace_chars = filter(str.isspace, map(chr, range(0x10000)))
    for char in (*whitespace_chars, "\N{MONGOLIAN VOWEL SEPARATOR}"):
        *leading, last = char.encode()
        table[leading[-1] if leading else slice(None), last] = True
    return table.ravel()
