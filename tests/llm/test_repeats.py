"""Test word-level and byte-level substring deduplication against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsemart.llm import suffix_sort
from pulsemart.llm.difference_covers import RESIDUES, DifferenceCover
from pulsemart.llm.substring_dedup import remove_repeated_windows
from pulsemart.llm.suffix_dedup import remove_repeated_bytes
from pulsemart.llm.suffix_sort import SuffixSorter
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    create_corpus_df,
    generate_words,
    text_of,
    split_words,
)


def brute_force_remove_repeats(sequences, size):
    """Yield (index, length, removed count, removed spans, remaining items) for each sequence."""
    counts = Counter(
        s[i : i + size] for s in sequences for i in range(len(s) - size + 1)
    )
    for index, sequence in enumerate(sequences):
        removed_mask = np.zeros(len(sequence), bool)
        for i in range(len(sequence) - size + 1):
            if counts[sequence[i : i + size]] > 1:
                removed_mask[i : i + size] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(removed_mask)), removed_mask.item)
            if is_removed
        ]
        remaining = [
            item
            for item, is_removed in zip(sequence, removed_mask, strict=True)
            if not is_removed
        ]
        yield index, len(sequence), removed_mask.sum(), [
            (run[0], run[-1] + 1) for run in runs
        ], remaining


def without_windows(texts, window):
    sequences = [tuple(split_words(text)) for text in texts]
    return [
        (*row, " ".join(remaining))
        for *row, remaining in brute_force_remove_repeats(sequences, window)
    ]


def remove_repeated_substrings(texts, length):
    sequences = [(text or "").encode() for text in texts]
    return [
        (*row, bytes(remaining))
        for *row, remaining in brute_force_remove_repeats(sequences, length)
    ]


def generate_overlapping_texts(count, seed):
    """Generate texts containing overlapping excerpts of a few shared passages at random offsets."""
    rng = random.Random(seed)
    passages = [generate_words(("passage", i), 160) for i in range(3)] + [
        ["é", "b"] * 80
    ]

    def sample_excerpt():
        start = rng.randrange(80)
        return rng.choice(passages)[start : start + rng.randrange(20, 80)]

    return [
        text_of(
            generate_words(i, rng.randrange(40)),
            sample_excerpt(),
            ["und"],
            sample_excerpt(),
        )
        for i in range(count)
    ]


@pytest.mark.parametrize("period", RESIDUES)
def test_difference_cover_has_common_shift_for_every_position_pair(period):
    cover = DifferenceCover(period)
    first, second = np.indices((2 * period, 2 * period)).reshape(2, -1)
    shift = cover.shift(first, second)
    assert shift.max() < period
    assert cover.covers(first + shift).all() and cover.covers(second + shift).all()
    covered = np.flatnonzero(cover.covers(np.arange(3 * period)))
    assert cover.index(covered).tolist() == list(range(len(covered)))


def test_detects_full_windows_at_every_alignment_and_ignores_shorter_repeats(spark):
    texts = [
        text_of(
            generate_words((size, a, b, side), prefix_length),
            generate_words((size, a, b), size, 10**9),
        )
        for size in (34, 35)
        for a in range(21)
        for b in range(21)
        for side, prefix_length in enumerate((a, b))
    ]
    assert collect_sorted_rows(
        remove_repeated_windows(corpus(spark, texts))
    ) == without_windows(texts, 35)


@pytest.mark.parametrize("window", [1, 5, 35, 50])
def test_repeated_windows_match_brute_force(spark, window):
    shared_words = generate_words("shared", 60)
    shared_variants = [
        text_of(shared_words[:30]),
        text_of(shared_words[30:]),
        "\t\n".join(shared_words),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *shared_variants,
        *generate_overlapping_texts(60, window),
        text_of(generate_words("long", 40_000), shared_words),
    ]
    actual_df = remove_repeated_windows(corpus(spark, texts), window)
    assert collect_sorted_rows(actual_df) == without_windows(texts, window)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"\0", b"a", b"ab", b"\xff\0a"]), st.integers(1, 200)
        )
    ),
    st.sampled_from([16, 23, 64, 127, 128, 400]),
)
def test_blockwise_sort_produces_suffix_array(runs, depth):
    text = b"".join(pattern * count for pattern, count in runs[:12]) + bytes(depth)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_sort, "BUCKET_SUFFIXES", 50)
        sorter = SuffixSorter(np.frombuffer(text, np.uint8), depth)
        blocks = list(sorter.buckets(np.arange(len(text) - depth + 1)))
    positions, is_group_start = (
        np.concatenate(part).tolist() for part in zip(*blocks, strict=True)
    )
    prefixes = [text[start : start + depth] for start in positions]
    assert sorted(positions) == list(range(len(text) - depth + 1))
    assert prefixes == sorted(prefixes)
    assert is_group_start == [
        current != previous
        for previous, current in zip([None, *prefixes], prefixes, strict=False)
    ]


@pytest.mark.parametrize("length", [16, 400])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, length):
    monkeypatch.setattr("pulsemart.llm.suffix_dedup.PIECE_BYTES", 700)
    shared_text = text_of(generate_words("shared", 200))
    at_threshold = shared_text[:length]
    below_threshold = shared_text[500:][: length - 1]
    boundary_texts = [
        f"1{at_threshold}2",
        at_threshold,
        f"3{below_threshold}4",
        f"55{below_threshold}66",
    ]
    split_utf8_texts = ["à" + shared_text[-length:], "Ġ" + shared_text[-length:]]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *split_utf8_texts,
        *generate_overlapping_texts(60, length),
        text_of(generate_words(1, 30_000)),
    ]
    actual_df = remove_repeated_bytes(corpus(spark, texts), length)
    assert collect_sorted_rows(actual_df) == remove_repeated_substrings(texts, length)


def test_skewed_passages_are_split_across_shards_without_losing_matches(
    spark, no_broadcast
):
    texts = [
        *generate_overlapping_texts(150, "hot"),
        *[text_of(generate_words("copy", 100))] * 60,
        "a" * 5000,
        "a" * 399,
    ]
    actual_df = remove_repeated_bytes(corpus(spark, texts), shard_bytes=2000)
    assert collect_sorted_rows(actual_df) == remove_repeated_substrings(texts, 400)


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
def test_ignores_duplicate_rows_and_handles_texts_spanning_multiple_slices(
    spark, remove
):
    text = text_of(generate_words(0, 100))
    long_text = text_of(generate_words("long", 350_000))
    docs_df = create_corpus_df(
        spark,
        [(1, text), (1, text), (None, text), (2, long_text), (3, long_text[-2000:])],
    )
    removed_counts = dict(remove(docs_df).select("doc_id", "n_removed").collect())
    assert removed_counts.keys() == {1, 2, 3}
    assert removed_counts[1] == 0
    assert removed_counts[2] == removed_counts[3] > 200
