"""Remove repeated byte substrings by comparing adjacent suffix array entries.

A corpus-wide suffix array does not fit in one task, so the corpus is partitioned such that equal
substrings land in the same shard. Each substring of the target length has a *minimizer*, its
position with the lowest hash, and a *key*, a hash of the bytes starting there. Equal substrings
have equal keys, and adjacent substrings usually do too, so a document splits into a few
overlapping *segments* with one key each. Segments whose key occurs only once contain no repeats.
The rest are shuffled by key, and each shard builds its suffix array with ``SuffixSorter``.

A hot key, whose text exceeds the shard size, is split losslessly: its identical segments are
deduplicated, and the rest are repartitioned by longer keys, until a key covers the whole substring.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substr,
    transform,
    unhex,
)

from pulsemart.llm import arrays
from pulsemart.llm.corpus import bind_once, select_texts_by_id
from pulsemart.llm.sieve import prefilter_by_keys, prefiltered_join
from pulsemart.llm.suffix_sort import MIN_DEPTH, SuffixSorter
from pulsemart.llm.workers import Columns, map_groups, map_slices
from pulsemart.operators.lookup import Lookup, join_lookups
from pulsemart.runtime.frames import union_all
from pulsemart.runtime.scratch import (
    materialize,
    materialize_with_cleanup,
    release,
    short_lived_shuffles,
)

_SEGMENT_DDL = "doc_id long, start long, size int, key long, n_minimizers int"
_SPAN_DDL = "doc_id long, start long, end long"
_RESULT_DDL = (
    "doc_id long, n_bytes long, n_removed long, spans array<struct<start long, end long>>, "
    "kept binary"
)

PIECE_BYTES = 1 << 20
"""Longer documents are processed in overlapping chunks to bound the size of working arrays."""

_NARROWING_FACTOR = 6
"""Factor by which the minimizer search window shrinks each time a hot key is split."""


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every byte that is part of a repeated substring of ``length`` bytes.

    All occurrences are removed, including the first and overlapping copies within a document.
    Substrings are matched on the original UTF-8 input, never cross documents, and are searched for
    in full texts of any length. A null text is treated as empty. Rows with a null id are dropped,
    and rows that share an id count as one document. Empty input returns no rows.

    Args:
        docs: the corpus.
        length: the minimum repeat length to remove, at least 16.
        shard_bytes: text bytes per suffix array. Bounds task memory without affecting the result.

    Returns:
        ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` as half-open byte ranges,
        and ``kept``, the remaining bytes. A span may end inside a multibyte character.
    """
    if length < MIN_DEPTH:
        raise ValueError(f"Repeats must be at least {MIN_DEPTH} bytes long.")
    texts = select_texts_by_id(docs).select(
        "doc_id", col("text").cast("binary").alias("data")
    )

    def group_spans_by_document() -> DataFrame:
        spans_agg = collect_list(struct("start", "end")).alias("spans")
        return (
            _find_repeated_spans(texts, length, shard_bytes)
            .groupBy("doc_id")
            .agg(spans_agg)
        )

    with short_lived_shuffles(docs.sparkSession):
        spans = materialize_with_cleanup(
            docs.sparkSession, group_spans_by_document, "spans"
        )
    return map_slices(
        prefiltered_join(texts, spans, "doc_id", "left"),
        _remove_batch_spans,
        _RESULT_DDL,
    )


def _find_repeated_spans(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return the spans to remove, which may overlap."""
    reach = length - max(8, length // 4) + 1
    segments = _split_into_segments(
        _split_into_chunks(texts, length), length, reach, with_data=False
    )
    span_dfs = []
    while True:
        shared = _filter_shared_keys(segments)
        is_hot = (col("volume") > shard_bytes) & lit(reach > 1)
        bytes_by_hot_flag = dict(shared.groupBy(is_hot).sum("size").collect())

        shard = pmod(
            col("key"), math.ceil(bytes_by_hot_flag.get(False, 1) / shard_bytes)
        )
        shards = _attach_segment_data(shared.where(~is_hot), texts).withColumn(
            "key", shard
        )
        repeats = map_groups(
            shards, ["key"], partial(_find_shard_repeats, length=length), _SPAN_DDL
        )
        span_dfs.append(materialize(repeats, "repeats"))
        if True not in bytes_by_hot_flag:
            return union_all(span_dfs)

        duplicate_spans, distinct = _deduplicate_segments(
            _attach_segment_data(shared.where(is_hot), texts)
        )
        span_dfs.append(duplicate_spans)
        reach = max(1, reach // _NARROWING_FACTOR)
        segments = _split_into_segments(distinct, length, reach, with_data=True)


def _split_into_chunks(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping chunks so each ``length``-byte window is in exactly one."""
    last_start = F.length("data") - length
    starts = sequence(lit(0), last_start, lit(PIECE_BYTES))
    return (
        texts.where(last_start >= 0)
        .withColumn("start", explode(starts))
        .withColumn(
            "data", substr("data", col("start") + 1, lit(PIECE_BYTES + length - 1))
        )
    )


def _split_into_segments(
    chunks: DataFrame, length: int, reach: int, with_data: bool
) -> DataFrame:
    """Split chunks into segments. Minimizers lie in a substring's first ``reach`` bytes."""
    segment_fn = partial(
        _segment_batch, length=length, reach=reach, with_data=with_data
    )
    return map_slices(
        chunks,
        segment_fn,
        f"{_SEGMENT_DDL}, data binary" if with_data else _SEGMENT_DDL,
    )


def _filter_shared_keys(segments: DataFrame) -> DataFrame:
    """Keep segments whose key occurs more than once, adding the key's total bytes as ``volume``."""
    segments = materialize(segments, "stretches")
    keys = segments.groupBy("key").agg(
        F.sum("size").alias("volume"), F.sum("n_minimizers").alias("occurrences")
    )
    keys = materialize(keys.where("occurrences > 1").drop("occurrences"), "keys")
    candidates, _ = prefilter_by_keys(segments, keys, ["key"])
    shared = join_lookups(
        candidates, Lookup(keys, ["key"]), spread_by=["doc_id", "start"]
    )
    shared = materialize(shared.where("volume IS NOT NULL"), "shared")
    release(segments, keys)
    return shared


def _attach_segment_data(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``start``, ``key`` and ``data`` (sliced from ``texts`` if missing)."""
    if "data" in segments.columns:
        return segments.select("doc_id", "start", "key", "data")

    def extract_segments(data: Column) -> Column:
        def attach_data(location: Column) -> Column:
            segment_data = substr(
                data, (location["start"] + 1).cast("int"), location["size"]
            )
            return location.dropFields("size").withField("data", segment_data)

        return transform("places", attach_data)

    locations_agg = collect_list(struct("start", "key", "size")).alias("places")
    locations = materialize(segments.groupBy("doc_id").agg(locations_agg), "places")
    return prefiltered_join(texts, locations, "doc_id").select(
        "doc_id", inline(bind_once(col("data"), extract_segments))
    )


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of all duplicated segments, and the segments deduplicated by content."""
    location = struct("doc_id", "start")
    segments = materialize(
        segments.withColumn("digest", unhex(sha2("data", 256))), "hot"
    )
    digest_stats = segments.groupBy("digest").agg(
        F.min(location).alias("first"), count("*").alias("n")
    )
    duplicate_lookup = Lookup(
        materialize(digest_stats.where("n > 1"), "twins"), ["digest"]
    )
    joined = join_lookups(segments, duplicate_lookup, spread_by=["doc_id", "start"])
    duplicate_spans = joined.where("n > 1").selectExpr(
        "doc_id", "start", "start + length(data) AS end"
    )
    distinct = joined.where(coalesce("first", location) == location)
    return duplicate_spans, distinct.select("doc_id", "start", "data")


def _string_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the positions with at least ``length`` bytes remaining in their row."""
    is_long_enough = np.diff(offsets) >= length
    first_starts = offsets[:-1][is_long_enough]
    last_starts = offsets[1:][is_long_enough] - length
    return np.flatnonzero(arrays.span_mask(offsets[-1], first_starts, last_starts + 1))


def _segment_batch(
    batch: pa.RecordBatch, length: int, reach: int, with_data: bool
) -> Columns:
    data, offsets = arrays.to_byte_buffer(batch["data"])
    uint64_view = arrays.sliding_byte_view(data, "<u8")
    starts = _string_starts(offsets, length)
    minimizers = _find_minimizers(uint64_view, reach)[starts]
    run_starts = np.flatnonzero(arrays.run_start_mask(minimizers))
    minimizers = minimizers[run_starts].astype(np.int64)

    key_bytes = length - reach + 1
    keys = np.zeros(len(run_starts), np.uint64)
    for key_offset in range(0, key_bytes, 8):
        keys = arrays.mix64(
            keys + uint64_view[minimizers + min(key_offset, key_bytes - 8)]
        )

    # Merge consecutive runs with the same key so that periodic text yields a single segment.
    rows = np.searchsorted(offsets, starts[run_starts], "right") - 1
    first_runs = np.flatnonzero(arrays.run_start_mask(rows, keys))
    rows = rows[first_runs]
    segment_starts = starts[run_starts[first_runs]]
    sizes = np.diff(run_starts[first_runs], append=len(starts)) + length - 1
    columns = [
        batch["doc_id"].take(rows),
        batch["start"].to_numpy()[rows] + segment_starts - offsets[rows],
        sizes,
        keys[first_runs].view(np.int64),
        np.diff(first_runs, append=len(run_starts)),
    ]
    if with_data:
        columns.append(
            [
                data[pos : pos + n].tobytes()
                for pos, n in zip(segment_starts, sizes, strict=True)
            ]
        )
    return columns


def _find_minimizers(uint64_view: np.ndarray, reach: int) -> np.ndarray:
    """Return the leftmost position with the lowest 8-byte hash in each window of size ``reach``."""
    minima = (uint64_view + np.uint64(1)) * np.uint64(arrays.GOLDEN_RATIO_64)
    minima &= np.uint64(0xFFFFFFFF00000000)
    minima |= np.arange(len(minima), dtype=np.uint32)
    window_size = 1
    while window_size < reach:
        step = min(window_size, reach - window_size)
        minima = np.minimum(minima[:-step], minima[step:], out=minima[:-step])
        window_size += step
    return minima.astype(np.uint32)


def _find_shard_repeats(shard: pa.Table, length: int) -> Columns:
    """Return the spans where adjacent suffix array entries share a ``length``-byte prefix."""
    text, offsets = arrays.to_byte_buffer(shard["data"])
    is_repeated = np.zeros(len(text), bool)
    for positions, is_run_start in SuffixSorter(text, length).buckets(
        _string_starts(offsets, length)
    ):
        is_repeated[positions[arrays.duplicate_run_mask(is_run_start)]] = True
    boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False))
    first_starts = boundaries[0::2]
    last_starts = boundaries[1::2] - 1
    rows = np.searchsorted(offsets, first_starts, "right") - 1
    doc_shift = shard["start"].to_numpy()[rows] - offsets[rows]
    return (
        shard["doc_id"].take(rows),
        first_starts + doc_shift,
        last_starts + length + doc_shift,
    )


def _remove_batch_spans(batch: pa.RecordBatch) -> Columns:
    data, offsets = arrays.to_byte_buffer(batch["data"])
    rows = pc.list_parent_indices(batch["spans"]).to_numpy()
    starts, ends = (field.to_numpy() for field in batch["spans"].flatten().flatten())
    keep_mask, output_offsets, spans = arrays.remove_spans(offsets, rows, starts, ends)
    remaining_bytes = arrays.to_binary_array(data[keep_mask], output_offsets)
    return (
        batch["doc_id"],
        np.diff(offsets),
        np.diff(offsets - output_offsets),
        spans,
        remaining_bytes,
    )
