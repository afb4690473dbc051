"""Remove repeated word sequences using difference-cover anchors.

An *anchor* is a shorter n-gram that starts at a covered word position. For any two copies of a
window, the cover gives a shift that moves both starts to covered positions, so they share an anchor
at the same offset. For 35-word windows, 15-word anchors are hashed at 5 of every 21 positions.

1. Find the anchors that occur more than once.
2. Extend each in both directions to the full windows that contain it, and find the windows that
   also occur more than once. Grouping handles all copies at once instead of extending them
   pairwise. Windows are identified by 128-bit fingerprints.
3. Remove the words in those windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, count, sort_array

from pulsemart.llm import arrays
from pulsemart.llm.corpus import select_texts_by_id
from pulsemart.llm.difference_covers import DifferenceCover, sparsest_cover
from pulsemart.llm.sieve import prefiltered_join
from pulsemart.llm.workers import Columns, map_slices
from pulsemart.runtime.scratch import materialize, release, short_lived_shuffles

_OCCURRENCE_DDL = "doc_id long, position int, repeated boolean, key long"
_RESULT_DDL = (
    "doc_id long, n_words long, n_removed long, spans array<struct<start long, end long>>, "
    "text string"
)


def remove_repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that is part of a repeated sequence of ``window`` words.

    All occurrences are removed, including the first and repeats within a document. Sequences are
    matched on the original input, never cross documents, and are searched for in full texts of any
    length. A null text has no words. Rows with a null id are dropped, and rows that share an id
    count as one document. Empty input returns no rows.

    Returns:
        ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as half-open word ranges,
        and ``text``, the remaining words joined by single spaces.
    """
    if window < 1:
        raise ValueError("A window must hold at least one word.")
    texts = select_texts_by_id(docs)
    params = {"window": window, "cover": sparsest_cover(max(1, 2 * window // 3))}

    anchors = map_slices(texts, partial(_extract_anchors, **params), _OCCURRENCE_DDL)
    shared_anchors = _find_repeated_positions(anchors, ["key"])

    candidates = prefiltered_join(texts, shared_anchors, "doc_id")
    windows = map_slices(
        candidates, partial(_extend_anchors, **params), f"{_OCCURRENCE_DDL}, proof long"
    )
    repeats = _find_repeated_positions(windows, ["key", "proof"])
    release(shared_anchors)

    texts_with_positions = prefiltered_join(texts, repeats, "doc_id", "left")
    return map_slices(
        texts_with_positions, partial(_remove_windows, window=window), _RESULT_DDL
    )


def _find_repeated_positions(
    occurrences: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Collect the ``positions`` of duplicate keys per document, omitting documents with none."""
    is_duplicate = count("*").over(Window.partitionBy(*key_cols)) > 1
    positions = (
        occurrences.withColumn("repeated", col("repeated") | is_duplicate)
        .where("repeated")
        .groupBy("doc_id")
        .agg(sort_array(collect_list("position")).alias("positions"))
    )
    with short_lived_shuffles(positions.sparkSession):
        return materialize(positions, "positions")


def _extract_anchors(
    batch: pa.RecordBatch, window: int, cover: DifferenceCover
) -> Columns:
    words, offsets = arrays.split_words(batch["text"])
    n_words = np.diff(offsets)
    anchor_size = window - cover.period + 1
    rows, positions = arrays.enumerate_rows(
        np.where(n_words >= window, n_words - anchor_size + 1, 0)
    )
    is_anchor = cover.covers(positions)
    rows = rows[is_anchor]
    positions = positions[is_anchor]
    hashes, _ = arrays.word_hashes(words)
    keys = arrays.window_hashes(hashes, offsets[rows] + positions, anchor_size)
    return batch["doc_id"].take(rows), positions, *_combine_local_duplicates(keys)


def _extend_anchors(
    batch: pa.RecordBatch, window: int, cover: DifferenceCover
) -> Columns:
    """Emit one row for each window that contains at least one shared anchor."""
    words, offsets = arrays.split_words(batch["text"])
    rows, positions = _listed(batch["positions"])
    anchors = offsets[rows] + positions
    leftmost = np.maximum(anchors - (cover.period - 1), offsets[rows])
    rightmost = np.minimum(anchors, offsets[rows + 1] - window)
    starts = np.flatnonzero(arrays.span_mask(len(words), leftmost, rightmost + 1))
    rows = np.searchsorted(offsets, starts, "right") - 1
    keys = [
        arrays.window_hashes(hashes, starts, window)
        for hashes in arrays.word_hashes(words)
    ]
    return (
        batch["doc_id"].take(rows),
        starts - offsets[rows],
        *_combine_local_duplicates(*keys),
    )


def _combine_local_duplicates(key: np.ndarray, *secondary_keys: np.ndarray) -> Columns:
    """Flag duplicates within one slice and salt the key of all but the first occurrence.

    Salting limits skew: even a passage shared by a third of all documents sends at most one row
    per slice to the task that handles its original key.
    """
    order = np.lexsort([*secondary_keys, key])
    is_run_start = arrays.run_start_mask(
        *(column[order] for column in (key, *secondary_keys))
    )
    is_repeated = np.empty(len(key), bool)
    is_repeated[order] = arrays.duplicate_run_mask(is_run_start)
    duplicate_idx = order[~is_run_start]
    key[duplicate_idx] = arrays.mix64(
        key[duplicate_idx] + key.sum() + duplicate_idx.astype(np.uint64)
    )
    return is_repeated, *(column.view(np.int64) for column in (key, *secondary_keys))


def _remove_windows(batch: pa.RecordBatch, window: int) -> Columns:
    words, offsets = arrays.split_words(batch["text"])
    rows, starts = _listed(batch["positions"])
    keep_mask, output_offsets, spans = arrays.remove_spans(
        offsets, rows, starts, starts + window
    )
    remaining_words = pa.ListArray.from_arrays(output_offsets, words.filter(keep_mask))
    text = pc.binary_join(remaining_words, pa.scalar(" ", words.type))
    return (
        batch["doc_id"],
        np.diff(offsets),
        np.diff(offsets - output_offsets),
        spans,
        text,
    )


def _listed(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into parent row indices and element values."""
    return pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()
