"""Repair a manually edited star schema so that it satisfies the warehouse constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from pulsemart.functions.matching import first_match
from pulsemart.jobs.load import write_star
from pulsemart.operators.lookup import Lookup, join_lookups
from pulsemart.quality.constraints import violates_row_constraint
from pulsemart.runtime.scratch import materialize, scratch_scope
from pulsemart.runtime.threads import map_concurrently
from pulsemart.schema import DIMENSIONS, FACT, Dimension, Star
from pulsemart.sources.stores import TableStore

KEPT = "kept"


def repair_star(
    star: Star, target_store: TableStore, quarantine_store: TableStore
) -> None:
    """Split a star schema into valid and quarantined rows, overwriting both stores.

    Each quarantined row has an ``outcome``:

    - ``invalid``: it violates a null, range or length constraint.
    - ``merged``: a valid dimension row with a smaller id has the same natural key. As in SQL, keys
      containing a null are never duplicates.
    - ``orphan``: a valid fact that references a missing or invalid dimension row.

    Facts that reference a merged row are remapped to the surviving row and marked ``rekeyed``.
    Surrogate keys are assumed to be unique.
    """
    with scratch_scope(target_store.spark):
        validated = dict(
            map_concurrently(
                target_store.spark,
                lambda d: (d.name, _validate_dimension(star[d.name], d)),
                DIMENSIONS,
            )
        )
        validated[FACT.name] = _validate_facts(star[FACT.name], validated)
        is_valid = col("outcome") == KEPT
        valid = {
            name: df.where(is_valid).drop("outcome") for name, df in validated.items()
        }
        quarantined = {name: df.where(~is_valid) for name, df in validated.items()}
        for tables, store in ((valid, target_store), (quarantined, quarantine_store)):
            write_star(
                {name: df.drop("survivor") for name, df in tables.items()}, store
            )


def _validate_dimension(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Add ``outcome`` and, for valid rows, ``survivor``: the id retained after deduplication."""
    key = col(dimension.key)
    is_invalid = violates_row_constraint(dimension)
    duplicate_keys = (
        df.where(~is_invalid)
        .dropna(subset=list(dimension.natural_key))
        .groupBy(*dimension.natural_key)
        .agg(when(count("*") > 1, F.min(key)).alias("survivor"))
        .where("survivor IS NOT NULL")
    )
    survivor_lookup = Lookup(
        materialize(duplicate_keys, "clashes"), dimension.natural_key
    )
    outcome = first_match(
        [(is_invalid, "invalid"), (col("survivor") < key, "merged")], KEPT
    )
    survivor_id = when(~is_invalid, coalesce("survivor", key))
    joined = join_lookups(df, survivor_lookup, spread_by=[dimension.key])
    return materialize(
        joined.withColumns({"outcome": outcome, "survivor": survivor_id}), "judged"
    )


def _validate_facts(facts: DataFrame, dim_tables: Star) -> DataFrame:
    survivor_lookups = (
        Lookup(
            dim_tables[d.name].select(d.key, col("survivor").alias(f"new_{d.key}")),
            [d.key],
        )
        for d in DIMENSIONS
    )
    foreign_keys = [dimension.key for dimension in DIMENSIONS]
    is_orphan = expr(" OR ".join(f"new_{key} IS NULL" for key in foreign_keys))
    key_changed_sql = " OR ".join(f"new_{key} != {key}" for key in foreign_keys)
    outcome = first_match(
        [(violates_row_constraint(FACT), "invalid"), (is_orphan, "orphan")], KEPT
    )
    return materialize(
        join_lookups(facts, *survivor_lookups, spread_by=["employee_id"])
        .withColumn("outcome", outcome)
        .withColumn("rekeyed", expr(f"outcome = '{KEPT}' AND ({key_changed_sql})"))
        .withColumns(
            {key: expr(f"IF(rekeyed, new_{key}, {key})") for key in foreign_keys}
        )
        .drop(*(f"new_{key}" for key in foreign_keys)),
        "judged",
    )
