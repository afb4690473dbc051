"""Incremental loading of the star schema from a stream of responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from pulsemart.functions.keys import DEFAULT_YEAR
from pulsemart.operators.dimensions import (
    get_distinct_profiles,
    find_existing_members,
    build_new_members,
    next_surrogate_key,
    build_support_dimension,
    build_time_dimension,
)
from pulsemart.operators.lookup import is_small
from pulsemart.plans.star import (
    PROFILE_DIMENSIONS,
    StarSettings,
    attach_keys,
    exact_lookups,
    unkeyed_facts,
)
from pulsemart.runtime.scratch import materialize
from pulsemart.runtime.threads import map_concurrently
from pulsemart.schema import DIM_SUPPORT, DIM_TIME, FACT, TABLE_NAMES, Dimension, Star
from pulsemart.streaming.job import StreamJob
from pulsemart.streaming.tables import (
    BATCH_ID,
    BatchHistory,
    PartitionedTable,
    StreamTable,
)
from pulsemart.surveys import ROW_IDX

_MAX_RANGES = 64


class StarLoader(StreamJob):
    """Inserts new dimension members, then appends each response's fact row exactly once.

    Each batch writes its own partition of each table and reads only the partitions of earlier
    batches. Replaying a batch therefore produces the same surrogate keys and the same rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, year: int = DEFAULT_YEAR, salt: str = ""
    ) -> None:
        super().__init__(spark, root)
        self.settings = StarSettings(year=year, salt=salt)
        tables = [
            *(StreamTable(self.store, d.name, d.ddl) for d in (DIM_TIME, DIM_SUPPORT)),
            *(PartitionedTable(self.store, d.name, d.ddl) for d in PROFILE_DIMENSIONS),
            PartitionedTable(self.store, FACT.name, f"{ROW_IDX} bigint, {FACT.ddl}"),
        ]
        self._tables = {table.name: table for table in tables}
        history_cols = {
            FACT.name: [ROW_IDX],
            **{d.name: d.columns for d in PROFILE_DIMENSIONS},
        }
        self._history = {
            n: BatchHistory(self._tables[n], cols) for n, cols in history_cols.items()
        }

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            self.store.replace(
                DIM_TIME.name, build_time_dimension(self.spark, self.settings.year)
            )
            self.store.replace(DIM_SUPPORT.name, build_support_dimension(self.spark))
        responses_df = self._not_yet_loaded(batch_df, batch_id)
        members = map_concurrently(
            self.spark,
            lambda d: (d.name, self._extend(d, responses_df, batch_id)),
            PROFILE_DIMENSIONS,
        )
        unkeyed_df = unkeyed_facts(responses_df, self.settings)
        facts_df = attach_keys(unkeyed_df, exact_lookups(dict(members)), self.settings)
        self._tables[FACT.name].replace_partition(batch_id, facts_df)

    def star(self) -> Star:
        """Return the current star schema tables.

        The fact table's files are listed first, so every dimension row it references is present.
        """
        snapshots = {name: self._tables[name].read() for name in reversed(TABLE_NAMES)}
        return {name: snapshots[name].drop(BATCH_ID) for name in TABLE_NAMES}

    def _extend(
        self, dimension: Dimension, responses_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Insert the batch's new dimension members and return all members the batch references.

        The stored dimension quickly grows much larger than a batch, so it is scanned only to match
        the batch's profiles. All subsequent joins use the small set of matched rows.
        """
        dim_df = self._history[dimension.name].before(batch_id)
        profiles_df = materialize(
            get_distinct_profiles(responses_df, dimension), "profiles"
        )
        existing_df = materialize(
            find_existing_members(profiles_df, dim_df, dimension), "members"
        )
        new_df = build_new_members(
            profiles_df, existing_df, dimension, next_surrogate_key(dim_df, dimension)
        )
        self._tables[dimension.name].replace_partition(batch_id, new_df)
        return existing_df.unionByName(new_df)

    def _not_yet_loaded(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate responses on ``row_idx``, within the batch and against earlier batches.

        Pushing down the batch's ``row_idx`` ranges lets Parquet skip nearly all stored rows, even
        if a few rows arrive very late. For a small batch, a broadcast semi join filters the rest.
        The answer columns are shuffled only if a check on ``row_idx`` alone finds a duplicate.
        """
        row_ids_df = materialize(batch_df.select(ROW_IDX), "positions")
        loaded_df = (
            self._history[FACT.name]
            .before(batch_id)
            .where(_build_range_predicate(row_ids_df))
        )
        if is_small(row_ids_df):
            loaded_df = loaded_df.join(broadcast(row_ids_df), ROW_IDX, "left_semi")
        if (
            row_ids_df.union(loaded_df)
            .groupBy(ROW_IDX)
            .count()
            .where("count > 1")
            .isEmpty()
        ):
            return batch_df
        new_df = batch_df.dropDuplicates([ROW_IDX]).join(
            loaded_df, ROW_IDX, "left_anti"
        )
        return materialize(new_df, "responses")


def _build_range_predicate(row_ids_df: DataFrame) -> str:
    """Build a predicate covering every ``row_idx`` with at most ``_MAX_RANGES`` tight ranges."""
    bounds = [F.min(ROW_IDX), F.max(ROW_IDX)]
    min_idx, max_idx = row_ids_df.agg(*bounds).first()
    if min_idx is None:
        return "FALSE"
    bucket_col = expr(f"{ROW_IDX} DIV {(max_idx - min_idx) // (_MAX_RANGES - 1) + 1}")
    ranges = row_ids_df.groupBy(bucket_col).agg(*bounds).collect()
    return " OR ".join(
        f"({ROW_IDX} >= {low} AND {ROW_IDX} <= {high})" for _, low, high in ranges
    )
