"""Join a small, narrow table to a table of long texts without shuffling all of the texts.

The prefilter is a hashed bitmap of the join keys, broadcast as a table of at most ``MAX_WORDS``
pairs of bigints. It has no false negatives and a few false positives. Only the rows that pass
the prefilter take part in the exact match that follows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pulsemart.operators.bitmaps import split_by_keys
from pulsemart.runtime.frames import union_all

MAX_WORDS = 1 << 20


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and non-matches against the materialized ``keys_df``."""
    return split_by_keys(df, keys_df, on, MAX_WORDS)


def prefiltered_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a materialized table with one row per key (``inner``, ``left`` or ``left_anti``).

    Rows rejected by the prefilter skip the shuffle.
    """
    candidates, unmatched = prefilter_by_keys(df, lookup_df, [key])
    joined = candidates.join(lookup_df.hint("merge"), key, how)
    return joined if how == "inner" else union_all([unmatched, joined])
