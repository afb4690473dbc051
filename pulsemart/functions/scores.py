"""Map numeric, label and free-text answers to 1-5 scores and compute the wellbeing index."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnull, lit, rint, when

from pulsemart.functions import vocabulary
from pulsemart.functions.matching import contains_any, equals_any, first_match
from pulsemart.functions.parsing import to_number

LOWEST_SCORE = 1
NEUTRAL_SCORE = 3
HIGHEST_SCORE = 5

HIGH_SCORE = 4
"""Minimum score at which a respondent is classified as highly stressed or productive."""


@dataclass(frozen=True)
class Scale:
    """Maps answers to scores. Numeric answers are clamped to the scale and truncated to an int.

    Attributes:
        words: the keywords for each score, used for non-numeric answers. The first match wins.
        match: the predicate that compares an answer with a score's keywords.
    """

    words: Mapping[int, Sequence[str]]
    match: Callable[[Column, Sequence[str]], Column]

    def recognize(self, answer: Column) -> Column:
        """Return the score, or null if the answer is not recognized."""
        numeric_score = _clamp(to_number(answer), LOWEST_SCORE, HIGHEST_SCORE).cast(
            "int"
        )
        keyword_score = first_match(
            (self.match(answer, keywords), score)
            for score, keywords in self.words.items()
        )
        return coalesce(numeric_score, keyword_score)

    def score(self, answer: Column) -> Column:
        """Return the score, defaulting to ``NEUTRAL_SCORE`` for null and unrecognized answers."""
        return coalesce(self.recognize(answer), lit(NEUTRAL_SCORE))


STRESS = Scale(vocabulary.STRESS_LABELS, equals_any)
BALANCE = Scale(vocabulary.BALANCE_KEYWORDS, contains_any)
PRODUCTIVITY = Scale(vocabulary.PRODUCTIVITY_KEYWORDS, contains_any)


def is_skipped(answer: Column) -> Column:
    """Return true only if the answer marks a skipped question: numeric zero or ``false``."""
    number = to_number(answer)
    return when(isnull(number), equals_any(answer, ["false"])).when(number == 0, True)


def wellbeing_index(stress: Column, balance: Column, productivity: Column) -> Column:
    """Return twice the mean of inverted stress, balance and productivity (1-10, two decimals)."""
    total_score = (HIGHEST_SCORE + LOWEST_SCORE - stress) + balance + productivity
    # Thirds never produce a rounding tie, so rint is exact and avoids round's decimal arithmetic.
    return _clamp(rint(total_score * (200 / 3)) / 100, 1.0, 10.0)


def _clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return first_match([(value < lower, lower), (value > upper, upper)], value)
