"""End-to-end tests for the predefined queries and the pipeline on complete datasets."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from pulsemart.llm import queries, queries_sql
from pulsemart.llm.tokenizing import vocabulary_path
from pulsemart.runtime.scratch import materialize
from tests.comparison import assert_matches_sql, collect_sorted_rows, fetch_sql_rows
from tests.llm.corpora import create_corpus_df, generate_words, text_of


@pytest.fixture(scope="module")
def no_rows_dir(small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_rows")
    for name in ("documents", "labels", "pages"):
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_document_texts(data_dir):
    return fetch_sql_rows(
        data_dir, "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1"
    )


def encode_with_reference_tokenizer(data_dir, vocabulary_name, end_id):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary_name))
    for doc_id, text in read_document_texts(data_dir):
        yield doc_id, np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, end_id], "<u4"
        )


@pytest.mark.parametrize("name", ["exact_dedup", "substring_dedup", "minhash_dedup"])
def test_query_matches_reference_sql(spark, medium_dir, name):
    actual_df = getattr(queries, name)(spark, medium_dir)
    assert_matches_sql(actual_df, medium_dir, getattr(queries_sql, name.upper()))


def test_packing_uses_minimum_number_of_sequences(spark, medium_dir):
    packed_df = queries.best_fit_packing(spark, medium_dir)
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start:][:4096]),
            zlib.crc32(ids[start:][:4096]),
        )
        for doc_id, ids in encode_with_reference_tokenizer(
            medium_dir, "word_bpe_49k.json", 1
        )
        for start in range(0, len(ids), 4096)
    ]
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == expected
    n_tokens = sum(length for *_, length, _ in expected)
    assert packed_df.select("sequence_id").distinct().count() == -(-n_tokens // 4096)


def test_token_files(spark, small_dir):
    expected, start = [], 0
    for doc_id, ids in encode_with_reference_tokenizer(
        small_dir, "byte_bpe_50k.json", 2
    ):
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(queries.token_id_files(spark, small_dir)) == expected


def test_token_counts(spark, medium_dir):
    reference_tokenizer = SentencePieceProcessor(vocabulary_path("piece_bpe_32k.model"))
    counts = [
        (i, len(t.encode()), len(reference_tokenizer.encode(t)))
        for i, t in read_document_texts(medium_dir)
    ]
    assert collect_sorted_rows(queries.token_counts(spark, medium_dir)) == [
        (*c, c[2] > 4096) for c in counts
    ]


def test_suffix_array_dedup(spark, small_dir):
    texts = {doc_id: text.encode() for doc_id, text in read_document_texts(small_dir)}
    counts = Counter(
        data[i : i + 400] for data in texts.values() for i in range(len(data) - 399)
    )
    expected = []
    for doc_id, data in texts.items():
        removed_mask = np.zeros(len(data), int)
        for i in range(len(data) - 399):
            removed_mask[i : i + 400] |= counts[data[i : i + 400]] > 1
        remaining_digest = hashlib.sha256(
            np.frombuffer(data, np.uint8)[removed_mask == 0]
        ).hexdigest()
        n_spans = (np.diff(removed_mask, prepend=0) == 1).sum()
        expected.append(
            (doc_id, len(data), removed_mask.sum(), n_spans, remaining_digest)
        )
    assert collect_sorted_rows(queries.suffix_array_dedup(spark, small_dir)) == expected


def test_warc_round_trip(spark, small_dir):
    pages = fetch_sql_rows(small_dir, "SELECT page_id, encode(html) FROM pages")
    assert collect_sorted_rows(queries.warc_round_trip(spark, small_dir)) == [
        (
            i,
            len(data),
            base64.b32encode(hashlib.sha1(data).digest()).decode(),
            "response",
            None,
        )
        for i, data in sorted(pages)
    ]


def test_warc_round_trip_reports_full_payload_for_revisit_records(
    spark, tmp_path, join_strategy
):
    # Synthetic pages, most of which share the same payload.
    html = [None, "<p>alone</p>", "", *["<p>é</p>"] * 60]
    pages = {
        "page_id": range(len(html)),
        "url": pa.nulls(len(html), pa.string()),
        "html": html,
    }
    pq.write_table(pa.table(pages), tmp_path / "pages.parquet")
    payloads = [(text or "").encode() for text in html]
    expected = []
    for page_id, data in enumerate(payloads):
        first_page_id = payloads.index(data)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        record_fields = (
            ("response", None)
            if first_page_id == page_id
            else ("revisit", first_page_id)
        )
        expected.append((page_id, len(data), digest, *record_fields))
    assert (
        collect_sorted_rows(queries.warc_round_trip(spark, str(tmp_path))) == expected
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_dedup,
        queries.best_fit_packing,
        queries.substring_dedup,
        queries.token_id_files,
        queries.suffix_array_dedup,
        queries.source_mixing,
        queries.quality_rules,
        queries.minhash_dedup,
        queries.warc_round_trip,
        queries.token_counts,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []


def test_each_stage_removes_expected_documents(spark, medium_dir):
    clean_texts = [
        text for (text,) in fetch_sql_rows(medium_dir, _FILTERED_DEDUPED_TEXTS_SQL)
    ]
    # Inject synthetic low-quality texts, plus exact duplicates and a near-duplicate of clean texts.
    injected_texts = {
        20: None,
        21: "too short",
        22: text_of(f"{word}###" for word in generate_words(0, 80)),
        23: clean_texts[0],
        24: clean_texts[0],
        25: clean_texts[1] + " and a few words more",
    }
    rows = [
        *enumerate(clean_texts),
        *injected_texts.items(),
        (2, clean_texts[2]),
        (None, clean_texts[3] + " no id"),
    ]
    docs_df = create_corpus_df(spark, rows).withColumn(
        "source", when(col("doc_id") != 5, "web")
    )

    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], medium_dir)))
    _, filtered, exact_deduped, near_deduped, mixed, packed = (
        Counter(doc_id for (doc_id,) in df.select("doc_id").collect())
        for df in (*stage_dfs[:-1], stage_dfs[-1].where("piece = 0"))
    )
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    assert filtered == Counter([*range(12), 2, None, 23, 24, 25])
    assert exact_deduped == Counter([*range(1, 12), 24, 25])
    assert near_deduped == Counter([*range(1, 12), 24])
    assert mixed[5] == 3 and set(mixed) < set(near_deduped)
    assert packed == mixed


def test_pipeline_packs_only_documents_passing_all_filters(spark, small_dir):
    packed_ids_df = corpus_pipeline.run(spark, small_dir).select("doc_id").distinct()
    for filter_query in (queries.quality_rules, queries.exact_dedup):
        joined_df = filter_query(spark, small_dir).join(packed_ids_df, "doc_id")
        assert collect_sorted_rows(joined_df.groupBy("kept").count()) == [
            (True, packed_ids_df.count())
        ]


_FILTERED_DEDUPED_TEXTS_SQL = f"""
SELECT text
FROM documents JOIN labels USING (doc_id) JOIN ({queries_sql.MINHASH_DEDUP}) USING (doc_id)
WHERE quality = 1 AND kept AND n_shingles BETWEEN 200 AND 300
ORDER BY doc_id
LIMIT 12
"""
