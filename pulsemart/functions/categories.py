"""Column expressions that normalize free-text answers to standard categories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from pulsemart.functions import vocabulary
from pulsemart.functions.matching import (
    assign_band,
    contains_any,
    equals_any,
    first_match,
    matches,
    anchor_pattern,
)
from pulsemart.functions.parsing import to_number
from pulsemart.functions.vocabulary import UNKNOWN

KeywordMapping = Mapping[str, Sequence[str]]

# Accepted answers to a yes/no question. Only true and false are case-insensitive.
_YES_PATTERN = anchor_pattern(r"Yes|1|1\.0|(?i:true)", padded=False)
_NO_PATTERN = anchor_pattern(r"No|0|0\.0|(?i:false)", padded=False)


def fill_unknown(answer: Column) -> Column:
    """Replace null with ``Unknown``, leaving other answers unchanged."""
    return coalesce(answer, lit(UNKNOWN))


def normalize_gender(
    answer: Column, synonyms: KeywordMapping = vocabulary.GENDER_SYNONYMS
) -> Column:
    """Map known synonyms to ``Male`` or ``Female`` and the rest, including null, to ``Other``."""
    return first_match(
        ((equals_any(answer, words), gender) for gender, words in synonyms.items()),
        vocabulary.OTHER_GENDER,
    )


def age_band(
    answer: Column, bands: Mapping[str, int | None] = vocabulary.AGE_BANDS
) -> Column:
    """Bucket an age string into a band without range validation; ``Unknown`` if not numeric."""
    return assign_band(to_number(answer), bands, UNKNOWN)


def hours_band(
    hours: Column,
    bands: Mapping[str, int | None] = vocabulary.HOURS_BANDS,
    missing: str | None = vocabulary.NO_HOURS_BAND,
) -> Column:
    """Bucket weekly hours into a reporting band. The labels sort in band order."""
    return assign_band(hours, bands, missing)


def company_size_band(
    answer: Column, keywords: KeywordMapping = vocabulary.COMPANY_SIZE_KEYWORDS
) -> Column:
    """Return the first band with a keyword substring match, so ``11-50`` matches ``1-5``."""
    return first_match(
        ((contains_any(answer, words), size) for size, words in keywords.items()),
        UNKNOWN,
    )


def recode_yes_no(answer: Column, yes_label: str, no_label: str) -> Column:
    """Map yes/no answers to the given labels and any other answer to ``Unknown``."""
    return first_match(
        [
            (matches(answer, _YES_PATTERN), yes_label),
            (matches(answer, _NO_PATTERN), no_label),
        ],
        UNKNOWN,
    )


def affirms(
    *answers: Column, words: Sequence[str] = vocabulary.AFFIRMATIVE_ANSWERS
) -> Column:
    """Check whether any answer is an affirmative word (case-insensitive, untrimmed). Never null."""
    if not answers:
        return lit(False)
    return first_match(
        ((equals_any(answer, words, padded=False), True) for answer in answers), False
    )
