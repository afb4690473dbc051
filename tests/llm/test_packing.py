from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from pulsemart.llm.genetic_packing import Island
from pulsemart.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from pulsemart.llm.tokenizing import vocabulary_path
from pulsemart.runtime.frames import create_small_dataframe
from tests.comparison import collect_sorted_rows, sort_key
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus_df, generate_words, text_of


def generate_triplet_lengths(n_bins):
    """Generate lengths that exactly fill ``n_bins`` bins of 1000, a hard case for best-fit packing."""
    rng = random.Random(0)
    lengths = []
    for _ in range(n_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    return lengths


def count_sequences(packed_df, capacity):
    """Return the number of sequences, asserting that each is contiguous and within ``capacity``."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_crossover_produces_complete_valid_packings():
    island = Island(
        np.array(generate_triplet_lengths(30) + [1000, 1, 1]),
        1000,
        np.random.default_rng(0),
    )
    previous, current = island.founders(2)
    for _ in range(200):
        previous, current = current, island.crossover(previous, current)
        assert current.min() == 0
        assert 0 < island.loads(current).min() <= island.loads(current).max() <= 1000


def test_genetic_packing_beats_best_fit_and_is_deterministic(spark):
    lengths = generate_triplet_lengths(60)
    pieces_df = create_small_dataframe(
        spark, enumerate(lengths), "id int, length bigint"
    )
    config = EvolutionConfig(generations=150)
    (best_fit,) = Island(np.array(lengths), 1000, np.random.default_rng(0)).founders(1)
    packed_df = pack_pieces(pieces_df, 1000, config)
    assert best_fit.max() + 1 >= 68
    assert count_sequences(packed_df, 1000) <= 64
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_pieces(pieces_df, 1000, config)
    )


def test_sharded_packing_preserves_duplicate_rows(spark):
    rows = [(7, "mine", "old", "old")] * 300 + [(3, None, "old", "old")] * 300
    pieces_df = create_small_dataframe(
        spark, rows, "length int, key string, offset string, Sequence_ID string"
    )
    packed_df = pack_pieces(pieces_df, 10, EvolutionConfig(shard_pieces=100))
    assert packed_df.columns == ["length", "key", "sequence_id", "offset"]
    assert collect_sorted_rows(
        packed_df.select("length", "key")
    ) == collect_sorted_rows(pieces_df.select("length", "key"))
    assert 300 <= count_sequences(packed_df, 10) <= 320


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(PySparkException, match="length from 1 to 10"):
        pack_pieces(create_small_dataframe(spark, [(length,)], "length int"), 10)


def test_assembled_sequences_preserve_document_tokens(spark):
    path = vocabulary_path("word_bpe_49k.json")
    reference_tokenizer = Tokenizer.from_file(path)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 62,
        "a " * 63,
        "a " * 64,
        text_of(generate_words(0, 20_000)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            create_corpus_df(spark, rows), path, end_id=1, capacity=64
        ),
        64,
    )

    expected = []
    for doc_id, text in rows:
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    actual = []
    for row in packed_df.collect():
        sequence = sequences[row.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
        ids = np.frombuffer(sequence.ids, "<u4")[row.offset :][: row.length].tolist()
        actual.append((row.doc_id, row.piece, row.start, ids))
    assert sorted(actual, key=sort_key) == sorted(expected, key=sort_key)
    assert (
        count_sequences(packed_df, 64)
        <= sum(len(ids) for *_, ids in expected) // 64 + 3
    )
