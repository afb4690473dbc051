"""Helpers for rule tables: keyword matching and CASE WHEN chains.

A word list compiles to one case-insensitive pattern, so an answer is matched in a single pass
without first creating a trimmed or lowercased copy.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit, regexp_replace, rlike, when

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def anchor_pattern(pattern: str, *, padded: bool = True) -> str:
    """Anchor a pattern to the whole text, allowing surrounding Unicode whitespace if ``padded``."""
    padding = f"{_WHITESPACE_PATTERN}*+" if padded else ""
    return rf"\A{padding}(?:{pattern}){padding}\z"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches anywhere in the text."""
    return rlike(text, lit(pattern))


def equals_any(text: Column, words: Sequence[str], *, padded: bool = True) -> Column:
    """Check whether the whole text equals any of the words, ignoring case."""
    return matches(
        text, anchor_pattern(_build_alternation_pattern(words), padded=padded)
    )


def contains_any(text: Column, words: Sequence[str]) -> Column:
    """Check whether the text contains any of the words as a substring, ignoring case."""
    return matches(text, _build_alternation_pattern(words))


def strip(text: Column) -> Column:
    """Trim Unicode whitespace from both ends. Spark's ``trim`` leaves tabs and no-break spaces."""
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first rule whose condition is true, otherwise ``default``."""
    (condition, value), *remaining_rules = rules
    case_expr = when(condition, value)
    for condition, value in remaining_rules:
        case_expr = case_expr.when(condition, value)
    return case_expr if default is None else case_expr.otherwise(default)


def assign_band(
    number: Column, bands: Mapping[str, int | None], missing: str | None = None
) -> Column:
    """Bucket a number into a band by its integer part.

    Args:
        number: the value to bucket.
        bands: labels mapped to ascending, inclusive integer upper bounds; ``None`` is unbounded.
        missing: label for null.
    """
    return first_match(
        (
            (
                isnotnull(number) if upper_bound is None else number < upper_bound + 1,
                label,
            )
            for label, upper_bound in bands.items()
        ),
        missing,
    )


def _build_alternation_pattern(words: Sequence[str]) -> str:
    # Unicode case folding would also match look-alikes of ASCII letters, such as the dotless i.
    flags = "i" if all(word.isascii() for word in words) else "iu"
    return f"(?{flags}:{'|'.join(re.escape(word) for word in words)})"
