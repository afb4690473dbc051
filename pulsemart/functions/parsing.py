"""Parse numbers and dates from free text. Invalid input returns null instead of failing the job."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    nanvl,
    regexp_extract,
    regexp_replace,
    when,
)

from pulsemart.functions.matching import first_match, matches, anchor_pattern

# Stricter than Spark's cast, which also accepts "4d", "0x1p3" and "inf" (not valid survey numbers).
_NUMBER_PATTERN = anchor_pattern(
    r"([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)"
)

# 1678 to 2261: the full years within the nanosecond timestamp range, which keeps exports portable.
_YEAR_PATTERN = (
    r"(?:167[89]|16[89][0-9]|1[7-9][0-9]{2}|2[01][0-9]{2}|22[0-5][0-9]|226[01])"
)
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

DATE_PATTERNS = {
    rf"({_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}})(?:[ T]{_TIME_PATTERN})?": "$1",
    rf"([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR_PATTERN})": "$3-$1-$2",
}
"""Supported date regexes, each mapped to a replacement that normalizes it to year-month-day."""


def to_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, or null. Surrounding whitespace is ignored."""
    trimmed = regexp_extract(text, _NUMBER_PATTERN, 1)
    # The cast already trims ASCII whitespace, so the regex extraction is rarely evaluated.
    value = coalesce(text.try_cast("double"), trimmed.try_cast("double"))
    # Modulo infinity keeps finite values and turns an overflow into NaN, without a second parse.
    return nanvl(when(matches(text, _NUMBER_PATTERN), value) % math.inf, lit(None))


def to_whole_number(text: Column) -> Column:
    """Parse a number and round it half away from zero to an int; null if invalid or on overflow."""
    return F.round(to_number(text)).try_cast("int")


def to_date(text: Column, forms: dict[str, str] = DATE_PATTERNS) -> Column:
    """Parse a date without time zone conversion; null for invalid dates and unsupported formats."""
    anchored = {
        anchor_pattern(pattern): replacement for pattern, replacement in forms.items()
    }
    return first_match(
        (matches(text, pattern), regexp_replace(text, pattern, replacement))
        for pattern, replacement in anchored.items()
    ).try_cast("date")
