"""Utilities for ragged arrays, stored as flat ``values`` plus row ``offsets``.

Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd 64-bit multipliers from SplitMix64: the golden ratio and the two finalizer constants.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_rows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's row index and position within its row, given the row sizes."""
    row_ids = np.repeat(np.arange(len(sizes)), sizes)
    return row_ids, np.arange(len(row_ids)) - sizes_to_offsets(sizes)[row_ids]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: entries that differ from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def duplicate_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the entries in runs of length two or more."""
    return ~(is_run_start & np.append(is_run_start[1:], True))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the half-open spans."""
    edges = np.column_stack(merge_spans(starts, ends)).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=size)
    )


def remove_spans(
    offsets: np.ndarray, row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Remove spans, each given by a row index and a row-relative start and end.

    Returns:
        A mask of the values to keep, their row offsets, and each row's merged removed spans.
    """
    # Pad each row by one position so that spans in adjacent rows are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = merge_spans(
        padded_offsets[row_ids] + starts, padded_offsets[row_ids] + ends
    )
    span_offsets = np.searchsorted(starts, padded_offsets)
    row_ids, _ = enumerate_rows(np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[row_ids], ends - padded_offsets[row_ids]],
        ["start", "end"],
    )
    keep_mask = ~span_mask(offsets[-1], starts - row_ids, ends - row_ids)
    new_offsets = offsets - sizes_to_offsets(ends - starts)[span_offsets]
    return keep_mask, new_offsets, pa.ListArray.from_arrays(span_offsets, spans)


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow array with each row's bytes as one binary value."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliding_byte_view(data: np.ndarray, dtype: str, spare: int = 0) -> np.ndarray:
    """Return the ``dtype`` value at each byte offset, including ``spare`` trailing zero bytes."""
    padded = np.concatenate(
        [data, np.zeros(spare + np.dtype(dtype).itemsize, np.uint8)]
    )
    return np.ndarray(len(data) + spare, dtype, padded, strides=(1,))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and their row offsets."""
    parts = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(non_empty),
        sizes_to_offsets(non_empty)[parts.offsets.to_numpy()],
    )


def word_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the two 64-bit halves of each word's 128-bit hash."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    digests = b"".join(map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(False)))
    halves = np.frombuffer(digests, "<u8")
    indices = encoded.indices.to_numpy()
    return halves[0::2][indices], halves[1::2][indices]


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, size: np.ndarray | int
) -> np.ndarray:
    """Compute a rolling hash of ``size`` values from each start, in time independent of ``size``."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64, np.uint64))
    inverses = np.cumprod(
        np.full(len(hashes), pow(GOLDEN_RATIO_64, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64((prefix_sums[starts + size] - prefix_sums[starts]) * inverses[starts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective avalanche mix of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)
