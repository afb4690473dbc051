"""Quarantine checks that flag invalid responses before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pulsemart.functions.matching import first_match
from pulsemart.operators.bitmaps import split_by_keys
from pulsemart.operators.lookup import Lookup, is_small, join_lookups
from pulsemart.quality.profiles import FINGERPRINT, duplicate_groups, with_fingerprint
from pulsemart.quality.rules import AGE, HOURS
from pulsemart.runtime.frames import union_all
from pulsemart.runtime.scratch import materialize
from pulsemart.schema import DIM_DEMOGRAPHICS, DIM_WORK
from pulsemart.surveys import ROW_IDX

PASSTHROUGH_COLUMNS = {
    "work_location": "work_mode",
    "industry": "industry",
    "employment_status": "role",
    "region": "region",
}
"""Maps remote-work answer columns loaded without truncation to their dimension attributes."""


def with_quarantine_reason(responses: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each remote-work response's first failed check, or null if valid.

    Checks apply in order: ``duplicate`` of an earlier response, invalid ``age``, invalid ``hours``,
    or an answer ``too_long`` for its dimension. Missing answers do not trigger quarantine.
    """
    max_lengths = {
        f.name: f.max_length for f in (*DIM_WORK.fields, *DIM_DEMOGRAPHICS.fields)
    }
    too_long = " OR ".join(
        f"length({q}) > {max_lengths[name]}" for q, name in PASSTHROUGH_COLUMNS.items()
    )
    reason = first_match(
        [
            (expr(f"first_row_idx < {ROW_IDX}"), "duplicate"),
            (AGE.is_violated(), "age"),
            (HOURS.is_violated(), "hours"),
            (expr(too_long), "too_long"),
        ]
    )
    return _with_first_row_idx(responses).select(
        *responses.columns, reason.alias("reason")
    )


def _with_first_row_idx(responses: DataFrame) -> DataFrame:
    """Add the ``first_row_idx`` of each response's duplicate group, or null if it is unique.

    If the groups table is too large to broadcast, only candidate duplicates are shuffled.
    """
    groups_df = materialize(
        duplicate_groups(responses).drop("last_row_idx"), "duplicates"
    )
    key_counts = groups_df.withColumnRenamed("copies", "count")
    first_row_lookup = Lookup(groups_df.drop("copies"), [FINGERPRINT], key_counts)
    fingerprinted_df = with_fingerprint(responses)
    if is_small(first_row_lookup.table):
        return join_lookups(fingerprinted_df, first_row_lookup, spread_by=[ROW_IDX])
    candidates_df, unique_df = split_by_keys(fingerprinted_df, groups_df, [FINGERPRINT])
    return union_all(
        [unique_df, join_lookups(candidates_df, first_row_lookup, spread_by=[ROW_IDX])]
    )
