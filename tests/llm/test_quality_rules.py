from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from pulsemart.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from pulsemart.llm.quality_rules import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from pulsemart.llm.queries import read_documents
from pulsemart.runtime.frames import create_small_dataframe
from tests.comparison import get_query_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    create_corpus_df,
    generate_words,
    text_of,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
UPPERCASE_RULE = Rule((Condition("capital_share", True, 0.5),))
SYMBOL_RULE = Rule(
    (Condition("symbols_per_word", True, 0.5), Condition("digit_share", False, 0.1))
)


def compute_expected_quality(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    repeated_words = generate_words("twice", 15)
    texts = [
        *EDGE_CASE_TEXTS,
        text_of(generate_words(1, 19)),
        text_of(generate_words(1, 20)),
        text_of(repeated_words, generate_words(2, 70), repeated_words),
        text_of(repeated_words, generate_words(2, 69), repeated_words),
        "a #b\n\na #b\n \n \na #b \na #b\r\n<$%&|*>",
        text_of(repeated_words, generate_words(3, 150_000), repeated_words),
        *(text_of(rng.choices(["a", "b", "a\n"], k=n)) for n in range(6, 90)),
    ]
    quality_df = evaluate_quality(corpus(spark, texts), DecisionList()).select(
        *BASE_COLUMNS, "base_failed"
    )
    assert collect_sorted_rows(quality_df) == [
        (i, *compute_expected_quality(text)) for i, text in enumerate(texts)
    ]


def test_first_matching_rule_sets_rejection_reason(spark):
    clean_words = generate_words(0, 40)
    symbol_words = [f"{word}#" for word in clean_words]
    texts = [
        text_of(clean_words),
        text_of(symbol_words).upper(),
        text_of(symbol_words),
        "SHORT",
    ]
    docs_df = create_corpus_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    )
    rules = DecisionList((UPPERCASE_RULE, SYMBOL_RULE))
    assert collect_sorted_rows(
        evaluate_quality(docs_df, rules).select("doc_id", "kept", "reason")
    ) == [
        (0, True, None),
        (0, True, None),
        (1, False, "capital_share > 0.5"),
        (2, False, "symbols_per_word > 0.5 and digit_share <= 0.1"),
        (3, False, "too short or repetitive"),
        (None, True, None),
    ]
    assert collect_sorted_rows(drop_low_quality(docs_df, rules)) == collect_sorted_rows(
        docs_df.where(col("text") == texts[0])
    )


def test_evaluate_quality_uses_no_python_udfs_or_shuffles(spark, small_dir):
    plan = get_query_plan(
        evaluate_quality(
            read_documents(spark, small_dir), DecisionList((UPPERCASE_RULE,))
        )
    )
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_learns_conjunction_and_single_threshold_from_noisy_labels():
    rng = np.random.default_rng(0)

    def generate_examples(n):
        features = {name: rng.random(n) for name in "abcd"}
        return features, (features["a"] > 0.7) & (features["b"] <= 0.4) | (
            features["c"] > 0.9
        )

    features, labels = generate_examples(4000)
    model = learn_decision_list(features, labels ^ (rng.random(4000) < 0.02))
    features, labels = generate_examples(4000)
    predictions = np.any([rule.holds(features) for rule in model.rules], axis=0)
    assert np.mean(predictions == labels) > 0.99


@pytest.mark.parametrize("flags", [[], [True] * 9, [False] * 9, [True, False] * 9])
def test_learns_no_rules_from_constant_feature(flags):
    assert (
        learn_decision_list({"a": np.ones(len(flags))}, np.array(flags, bool)).rules
        == ()
    )


def test_learned_rules_generalize_to_unseen_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs_df = read_documents(spark, data_dir)
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    rules = learn_quality_rules(
        docs_df, labels_df.where("doc_id % 2 = 0"), max_examples=1500
    )
    holdout_df = evaluate_quality(docs_df, rules).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates_df = (
        holdout_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(expr("AVG(INT(kept))"))
    )
    (_, low_quality_pass_rate), (_, high_quality_pass_rate) = collect_sorted_rows(
        pass_rates_df
    )
    assert low_quality_pass_rate < 0.05
    assert high_quality_pass_rate > 0.995

    long_text = "\n".join(text_of(generate_words(line, 50)) for line in range(2000))
    assert evaluate_quality(corpus(spark, [long_text]), rules).first().kept


def test_ignores_null_conflicting_and_unmatched_labels(spark):
    texts = [
        (
            text_of(generate_words(i, 30)).upper()
            if i % 2
            else text_of(generate_words(i, 30))
        )
        for i in range(30)
    ]
    docs_df = create_corpus_df(spark, [*enumerate(texts), (1, texts[1]), (40, None)])
    labels = [(i, 1 - i % 2) for i in range(30)] + [
        (None, 0),
        (2, None),
        (2, 0),
        (40, 0),
        (99, 0),
    ]
    labels = create_small_dataframe(spark, labels, "doc_id bigint, quality int")
    assert learn_quality_rules(docs_df, labels) == DecisionList((UPPERCASE_RULE,))
    assert learn_quality_rules(docs_df, labels.limit(0)) == DecisionList()
