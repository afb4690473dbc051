"""Keys derived directly from a response, without a join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    lit,
    sha2,
    substring,
    unhex,
    when,
)

from pulsemart.functions.vocabulary import SUPPORTED_ID, UNSUPPORTED_ID

PSEUDONYM_LENGTH = 16

EPOCH_YEAR = 2020
"""January of this year has time id 1."""

DEFAULT_YEAR = 2024
"""The reporting year used when a job does not specify one."""


def pseudonym(text: Column, salt: str = "") -> Column:
    """Pseudonymize text as a truncated SHA-256 hex digest.

    Without a secret ``salt``, anyone who can guess the text can recompute its pseudonym.
    """
    salted = concat(lit(salt), text) if salt else text
    return substring(sha2(salted, 256), 1, PSEUDONYM_LENGTH)


def fingerprint(*columns: str) -> Column:
    """Hash the columns' values into a SHA-256 digest for row comparison.

    Nulls compare equal to each other and differ from empty strings. Grouping by the digest
    shuffles 32 bytes per row, regardless of answer length.
    """
    casts_sql = ", ".join(f"STRING(`{name}`)" for name in columns)
    return array_fingerprint(expr(f"array({casts_sql})"))


def array_fingerprint(values: Column) -> Column:
    """Compute the ``fingerprint`` of the values in an array column."""
    # Bytes FF and FE never occur in UTF-8, so they are safe as the separator and null sentinel.
    separator = expr("STRING(X'FF')")
    null_sentinel = expr("STRING(X'FE')")
    return unhex(
        sha2(call_function("array_join", values, separator, null_sentinel), 256)
    )


def month_id(year: int, month: Column) -> Column:
    """Return the time id for the given year and month."""
    return (month + (year - EPOCH_YEAR) * 12).cast("bigint")


def time_key(record_date: Column, year: int = DEFAULT_YEAR) -> Column:
    """Return the time id of the date's month, or January's if it is null or outside ``year``."""
    return month_id(
        year, when(F.year(record_date) == year, F.month(record_date)).otherwise(1)
    )


def support_key(has_support: Column) -> Column:
    """Return a respondent's support id. Neither survey records the type of support."""
    return when(has_support, SUPPORTED_ID).otherwise(UNSUPPORTED_ID).cast("bigint")
