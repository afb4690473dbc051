"""Data profiling queries that identify and count the responses and answers behind failed rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnull, lit, struct, when

from pulsemart.functions.keys import fingerprint
from pulsemart.functions.matching import first_match
from pulsemart.functions.scores import is_skipped
from pulsemart.operators.conform import INDEX_SCORES, SCORE_QUESTIONS, answer_columns
from pulsemart.quality.rules import AGE, HOURS, Range
from pulsemart.surveys import ROW_IDX

FINGERPRINT = "fingerprint"


def with_fingerprint(responses: DataFrame) -> DataFrame:
    """Add a hash of the answer columns for duplicate detection."""
    return responses.withColumn(FINGERPRINT, fingerprint(*answer_columns(responses)))


def duplicate_groups(responses: DataFrame) -> DataFrame:
    """Return one row per group of two or more responses with identical answers, including nulls."""
    return (
        with_fingerprint(responses)
        .groupBy(FINGERPRINT)
        .agg(
            F.min(ROW_IDX).alias("first_row_idx"),
            F.max(ROW_IDX).alias("last_row_idx"),
            count(lit(1)).alias("copies"),
        )
        .where("copies > 1")
    )


def fill_rates(responses: DataFrame) -> DataFrame:
    """Return the non-null count and maximum value length for each answer column."""
    column_stats = ", ".join(
        f"struct('{name}' AS column_name, COUNT(*) AS n, COUNT(`{name}`) AS non_null, "
        f"COUNT(`{name}`) > 0 AS has_values, MAX(length(`{name}`)) AS max_length)"
        for name in answer_columns(responses)
    )
    return responses.selectExpr(f"inline(array({column_stats}))")


def range_violations(
    responses: DataFrame, ranges: Sequence[Range] = (AGE, HOURS)
) -> DataFrame:
    """Return one row per out-of-range answer, skipping questions missing from ``responses``."""
    available_columns = {name.lower() for name in responses.columns}
    range_checks = [
        struct(
            lit(valid_range.question).alias("column_name"),
            col(valid_range.question).cast("string").alias("answer"),
            valid_range.violation().alias("reason"),
        )
        for valid_range in ranges
        if valid_range.question in available_columns
    ]
    if not range_checks:
        raise ValueError("The responses have none of the questions to be checked.")
    return responses.select(ROW_IDX, inline(array(*range_checks))).where(
        "reason IS NOT NULL"
    )


def count_defaulted_answers(responses: DataFrame) -> DataFrame:
    """Return the frequency of each wellbeing index answer that silently defaults to a score of 3.

    The condition is inside the aggregate to prevent predicate pushdown, so the scales are
    evaluated only once per distinct answer.
    """
    answer = col("answer")
    default_conditions = {}
    for scale, question, fallback in (SCORE_QUESTIONS[name] for name in INDEX_SCORES):
        unrecognized = isnull(scale.recognize(answer))
        default_conditions[question] = (
            unrecognized | is_skipped(answer) if fallback else unrecognized
        )
    is_defaulted = first_match(
        (col("column_name") == q, condition)
        for q, condition in default_conditions.items()
    )
    total = responses.agg(count(lit(1))).scalar()
    return (
        responses.unpivot([], list(default_conditions), "column_name", "answer")
        .groupBy("column_name", "answer")
        .agg(when(is_defaulted, count(lit(1))).alias("n"))
        .where("n IS NOT NULL")
        .withColumn("pct", col("n") * 100.0 / total)
    )
