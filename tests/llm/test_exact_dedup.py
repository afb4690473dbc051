from __future__ import annotations

import pytest

from pulsemart.llm import sieve
from pulsemart.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparison import get_query_plan, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, create_corpus_df

LONG_TEXT = "x" * 1_000_000
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS[3:6],
    "two",
    LONG_TEXT + "a",
    LONG_TEXT + "b",
    LONG_TEXT + "a",
    *["hot"] * 200,
]


def brute_force_exact_dedup(texts):
    texts = [text or "" for text in texts]
    last_id = {text: index for index, text in enumerate(texts)}
    return [
        (i, last_id[text], texts.count(text), last_id[text] == i)
        for i, text in enumerate(texts)
    ]


def test_distinguishes_texts_by_length_prefix_or_last_character(spark, join_strategy):
    assert collect_sorted_rows(
        find_exact_duplicates(corpus(spark, TEXTS))
    ) == brute_force_exact_dedup(TEXTS)


@pytest.mark.parametrize("n_lengths", [30, 60])
def test_prefilter_saturation_does_not_affect_results(spark, monkeypatch, n_lengths):
    monkeypatch.setattr(sieve, "MAX_WORDS", 1)
    texts = ["z" * n for n in [*range(200), *range(n_lengths)]]
    assert collect_sorted_rows(
        find_exact_duplicates(corpus(spark, texts))
    ) == brute_force_exact_dedup(texts)


def test_drop_duplicates_keeps_one_full_row_per_text_without_python_udfs(spark):
    docs_df = create_corpus_df(
        spark, [(1, "a"), (2, "a"), (2, "a"), (None, "b"), (3, None), (-4, "")]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        docs_df.where("doc_id IN (2, 3)").distinct()
    )
    assert not any(
        keyword in get_query_plan(deduped_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_counts_rows_with_same_doc_id_once(spark):
    docs_df = create_corpus_df(
        spark, [(1, "b"), (1, "a"), (1, "b"), (2, "b"), (None, "b")]
    )
    assert collect_sorted_rows(find_exact_duplicates(docs_df)) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
    ]


def test_supports_doc_id_type_narrower_than_bigint(spark):
    docs_df = corpus(spark, ["copy"] * 50).selectExpr(
        "text", "INT(doc_id)", "map(1, 2) AS `a.b`"
    )
    deduped_df = drop_exact_duplicates(docs_df.union(docs_df))
    assert deduped_df.dtypes == docs_df.dtypes
    assert deduped_df.collect() == [("copy", 49, {1: 2})]
