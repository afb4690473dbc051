from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pulsemart.llm import near_dedup
from pulsemart.llm.minhash import MinHash
from pulsemart.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    create_corpus_df,
    generate_words,
    text_of,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_near_dedup(texts):
    shingle_sets = list(map(shingles, texts))
    roots = list(range(len(shingle_sets)))
    for a, b in combinations(range(len(shingle_sets)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 75 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = [min_root if root == max_root else root for root in roots]
    return [(i, len(shingle_sets[i]), root, root == i) for i, root in enumerate(roots)]


def apply_random_edits(words, seed, n_edits):
    rng, words = random.Random(str(seed)), list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return words


def test_minhash_is_unbiased_and_detects_pairs_at_threshold():
    minhash = MinHash()
    texts = [
        text_of(generate_words(i, 104, 10**9)[:size])
        for i in range(1000)
        for size in (104, 79, 14)
    ]
    bands, signatures = minhash.sketch(minhash.shingle_sets(pa.array(texts)))
    estimates = np.array(
        [minhash.estimate(s[0], s[1:]) for s in np.split(signatures, 1000)]
    )
    assert signatures[0].nbytes == 64
    assert estimates.mean(axis=0) == pytest.approx([0.75, 0.10], abs=0.005)
    assert estimates[:, 0].min() > minhash.min_estimate > estimates[:, 1].max()
    assert (bands[0::3] == bands[1::3]).mean() == pytest.approx(0.75**5, abs=0.01)
    assert (bands[0::3] == bands[1::3]).any(axis=1).all()


def test_connected_components_match_brute_force(spark):
    base_words = generate_words("base", 104, 10**9)
    other_words = generate_words("other", 104, 10**9)
    chain_words = generate_words("road", 500)
    long_words = generate_words("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É b",
        "é B",
        *map(
            text_of,
            (
                base_words,
                base_words[:79],
                other_words,
                other_words[:78],
                long_words,
                apply_random_edits(long_words, 0, 500),
            ),
        ),
        *(text_of(chain_words[start : start + 100]) for start in range(0, 400, 10)),
    ]
    random.Random(0).shuffle(texts)
    assert collect_sorted_rows(
        find_near_duplicates(corpus(spark, texts))
    ) == brute_force_near_dedup(texts)


def test_large_clusters_and_shared_passage_match_brute_force(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 16)
    monkeypatch.setattr(near_dedup, "CROWD_BLOCKS", 2)
    base_words = generate_words("base", 150)
    passage = generate_words("passage", 90)
    docs_with_passage = [passage + generate_words(i, 12 + i % 40) for i in range(150)]
    texts = [
        *(text_of(apply_random_edits(base_words, i, 1 + i % 5)) for i in range(150)),
        *[text_of(generate_words("copy", 30))] * 100,
        *map(text_of, docs_with_passage),
        *(
            text_of(apply_random_edits(words, i, 3))
            for i, words in enumerate(docs_with_passage[::4])
        ),
    ]
    random.Random(0).shuffle(texts)
    assert collect_sorted_rows(
        find_near_duplicates(corpus(spark, texts))
    ) == brute_force_near_dedup(texts)


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    text = text_of(generate_words(0, 50))
    rows = [
        (5, text),
        (5, text),
        (7, text + " more"),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs_df = create_corpus_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        docs_df.where("doc_id != 7").distinct()
    )


@pytest.mark.parametrize(
    "settings", [{"bits": 0}, {"shingle_words": 0}, {"min_percent": 101}]
)
def test_minhash_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="Sizes start at 1"):
        MinHash(**settings)
