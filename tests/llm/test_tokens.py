from __future__ import annotations

import io
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pulsemart.llm import tokenizing
from pulsemart.llm.arrays import sizes_to_offsets
from pulsemart.llm.bit_packing import (
    TokenFile,
    TokenFileWriter,
    id_width,
    pack_bits,
    unpack_bits,
)
from pulsemart.llm.token_counts import TokenCounter, count_merges, count_tokens
from pulsemart.llm.token_files import (
    fetch_document,
    read_token_files,
    write_token_files,
)
from pulsemart.llm.tokenizing import Encoder, WordCache, vocabulary_path
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus_df, generate_words, text_of

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2009\u2028\u3000.,:;!?'#19sStΣéà\u0301▁漢😀",
    *("  ", "the", "'ll", "<|endoftext|>", "<s>"),
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)
TEXT_LIST_STRATEGY = st.lists(TEXT_STRATEGY, min_size=1)
LONG_TEXT = text_of(generate_words("long", 300_000))


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts), end_id=7)
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    path = vocabulary_path(name)
    encoder = Encoder(Path(path).read_bytes())
    reference_tokenizer = Tokenizer.from_file(path)

    @settings(max_examples=1000, deadline=None)
    @given(TEXT_LIST_STRATEGY)
    def assert_matches_reference(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids + [7]
            for text in texts
        ]
        assert encode_texts(encoder, texts) == expected

    assert_matches_reference()


def test_unrecognized_tokenizer_config_falls_back_to_full_text_encoding():
    config = json.loads(Path(vocabulary_path("byte_bpe_50k.json")).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    text = "one, two.\nthree"
    assert encode_texts(Encoder(config_json.encode()), [text]) == [
        Tokenizer.from_str(config_json).encode(text).ids + [7]
    ]


def test_full_cache_evicts_newest_entries(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    cache_misses = []
    cache = WordCache(lambda words: cache_misses.extend(words) or map(int, words))
    assert cache.values(list(map(str, range(100)))) == list(range(100))
    assert cache.values(["0", "99"]) == [0, 99]
    assert cache_misses[100:] == ["99"]


def test_bpe_merges_apply_by_rank_then_left_to_right():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 1}) == 1
    assert count_merges("abcd", {"bc": 2, "ab": 1, "cd": 1, "abcd": 9}) == 3
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2
    assert count_merges("", {}) == 0


def test_token_counts_match_sentencepiece():
    path = vocabulary_path("piece_bpe_32k.model")
    counter = TokenCounter(Path(path).read_bytes())
    reference_tokenizer = SentencePieceProcessor(path)

    @settings(max_examples=1000, deadline=None)
    @given(TEXT_LIST_STRATEGY)
    def assert_matches_reference(texts):
        assert counter.count(pa.array(texts)).tolist() == [
            len(reference_tokenizer.encode(t)) for t in texts
        ]

    assert_matches_reference()


def test_counts_tokens_for_every_row(spark):
    path = vocabulary_path("piece_bpe_32k.model")
    reference_tokenizer = SentencePieceProcessor(path)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " " * 99, LONG_TEXT]),
        (50, "twice"),
        (50, "twice"),
        (None, "x"),
    ]
    assert collect_sorted_rows(count_tokens(create_corpus_df(spark, rows), path)) == [
        (i, len((text or "").encode()), len(reference_tokenizer.encode(text or "")))
        for i, text in rows
    ]


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_is_lsb_first_and_round_trips(width):
    ids = np.append(
        np.random.default_rng(width).integers(1 << width, size=20), (1 << width) - 1
    )
    packed = pack_bits(ids.astype(np.uint32), width)
    expected_int = sum(int(value) << width * index for index, value in enumerate(ids))
    assert packed == expected_int.to_bytes(3 * width, "little")
    assert unpack_bits(packed, width).tolist() == [*ids, 0, 0, 0]


def test_id_width_is_minimal_and_overflow_is_rejected():
    assert [id_width(max_id) for max_id in (0, 1, 31_999, 65_535, 65_536)] == [
        1,
        1,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


def test_token_file_supports_random_access():
    ids = np.arange(1000, 1040, dtype=np.uint32)
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, 11)
    writer.add_block(np.array([-5, 2]), ids[:13], sizes_to_offsets([1, 12]))
    writer.add_block(np.array([3, 9]), ids[13:], sizes_to_offsets([20, 7]))
    writer.finish()
    token_file = TokenFile(stream)
    for start in range(41):
        for end in range(start, 41):
            assert token_file.read(start, end).tolist() == ids[start:end].tolist()
    assert token_file.document(9).tolist() == ids[33:].tolist()
    with pytest.raises(KeyError):
        token_file.document(4)
    with pytest.raises(ValueError, match="cut short"):
        TokenFile(io.BytesIO(stream.getvalue()[:-1]))


def test_token_files_contain_all_documents_in_order(spark, tmp_path):
    path = vocabulary_path("byte_bpe_50k.json")
    output_dir = tmp_path / "some tokens"
    reference_tokenizer = Tokenizer.from_file(path)
    texts = {
        (i * 7919) % 101 - 50: text
        for i, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT, *EDGE_CASE_TEXTS])
    }
    docs_df = create_corpus_df(
        spark, [*texts.items(), *list(texts.items())[:4], (None, "no id")]
    )
    write_token_files(docs_df, str(output_dir), path, end_id=2, file_bytes=1)
    (output_dir / "left by a lost executor.tokens").write_bytes(b"half a file")

    expected, start = [], 0
    for doc_id, text in sorted(texts.items()):
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert collect_sorted_rows(read_token_files(spark, str(output_dir))) == expected
    assert (
        fetch_document(spark, str(output_dir), expected[5][0]).tobytes()
        == expected[5][3]
    )

    file_sizes = [file.stat().st_size for file in output_dir.glob("*.tokens")]
    assert len(file_sizes) > 2
    assert sum(file_sizes) == pytest.approx(2 * start, rel=0.01)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), path, end_id=2)
