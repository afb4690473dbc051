"""Quality filtering with two base rules and a learned decision list, using built-in expressions.

Evaluating a corpus takes one scan and no shuffle. Every statistic covers the full text and costs at
most ``O(n log n)`` in the number of words.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pulsemart.llm.corpus import WORD_PATTERN, bind_once, null_to_empty, extract_words
from pulsemart.llm.decision_lists import DecisionList, learn_decision_list

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"


def text_statistics(text: Column | str) -> Column:
    """Compute text statistics as a struct of bigint counts, all 0 for a null or empty text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts lines that contain a word,
    and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a repeated 8-gram, and ``n_doubled_words`` counts words equal to the previous word.
    """
    text = null_to_empty(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - _n_distinct(lines),
            "n_repeat_words": _n_repeat_words(words),
            "n_lines": size(lines),
            "n_doubled_words": size(
                F.filter(words, lambda w, i: w == get(words, i - 1))
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind_once(
        struct(extract_words(text).alias("words"), lines.alias("lines")), compute_counts
    )


def compute_quality_features(statistics: Column) -> dict[str, Column]:
    """Compute the ratio features used by the learned rules. A zero denominator yields 0.

    Unlike a distinct-word ratio, these features do not drift with text length. Labeled examples are
    mostly short, so a threshold on a length-dependent feature would reject good long documents.
    """

    def ratio(numerator: str, denominator: str) -> Column:
        return statistics[numerator] / greatest(statistics[denominator], lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "doubled_word_share": ratio("n_doubled_words", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
    }


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> DecisionList:
    """Learn rejection rules from the labeled documents that pass the base rules.

    Labels with a null id, a null quality or no matching document are ignored. A document with
    conflicting labels counts as good, and duplicates count once. If there are no usable labels, the
    decision list is empty and rejects nothing.

    Args:
        docs: the corpus that the labels describe.
        labels: ``doc_id`` and ``quality``, where 0 marks a document to reject.
        max_examples: maximum number of labels to train on, sampled by a hash of the id. Bounds both
            the label broadcast and the feature rows collected to the driver.
        seed: seed for the sample and the learner's splits.
    """
    sample = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.max(col("quality").cast("int")) == 0).alias("bad"))
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(max_examples)
    )
    statistics = col("statistics")
    features = compute_quality_features(statistics)
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("doc_id", "bad", _generate_statistics_column())
        .where(~_fails_base_rules(statistics))
        .groupBy("doc_id")
        .agg(F.max(array(col("bad").cast("double"), *features.values())))
        .collect()
    )
    matrix = np.array([values for _, values in sorted(examples)]).reshape(
        -1, 1 + len(features)
    )
    is_bad, *columns = matrix.T
    return learn_decision_list(
        dict(zip(features, columns, strict=True)), is_bad == 1, seed=seed
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, ``text_statistics`` fields, ``base_failed``, ``kept`` and ``reason``.

    ``base_failed`` is true for texts with fewer than 20 words or more than 30% repeated words,
    including null and empty texts. ``reason`` is the first rule that rejects the text. Rows are
    evaluated independently, including duplicates and null ids. Empty input returns no rows.
    """
    statistics = col("statistics")
    reason = _rejection_reason(statistics, rules)
    return docs.select("doc_id", _generate_statistics_column()).select(
        "doc_id",
        "statistics.*",
        _fails_base_rules(statistics).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, preserving all columns."""
    return docs.where(
        bind_once(
            text_statistics("text"),
            lambda counts: _rejection_reason(counts, rules).isNull(),
        )
    )


def _generate_statistics_column() -> Column:
    """Wrap the statistics in ``explode`` so that downstream filters do not recompute them."""
    return explode(array(text_statistics("text"))).alias("statistics")


def _fails_base_rules(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    n_repeated = statistics["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)


def _rejection_reason(statistics: Column, rules: DecisionList) -> Column:
    rule_match = rules.first_match(compute_quality_features(statistics))
    return when(_fails_base_rules(statistics), "too short or repetitive").otherwise(
        rule_match
    )


def _n_distinct(values: Column) -> Column:
    return size(array_distinct(values))


def _n_repeat_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A hash check rules out most texts. For the rest, n-grams are sorted to make duplicates adjacent.
    """
    n_ngrams = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(1), n_ngrams)

    def build_ngram(start: Column) -> Column:
        text = array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return struct(text.alias("text"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = get(ngrams, index - 1)
            next_ngram = get(ngrams, index + 1)
            return (ngram["text"] == prev_ngram["text"]) | (
                ngram["text"] == next_ngram["text"]
            )

        repeats = F.filter(ngrams, is_duplicate)["start"]
        positions = transform(
            repeats, lambda start: sequence(start, start + REPEAT_WINDOW - 1)
        )
        return _n_distinct(flatten(positions))

    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    return (
        when(n_ngrams < 2, 0)
        .when(_n_distinct(hashes) == n_ngrams, 0)
        .otherwise(
            bind_once(sort_array(transform(starts, build_ngram)), count_covered_words)
        )
    )
