"""Lookup joins that handle data skew by salting hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from pulsemart.runtime.frames import fits_broadcast

MAX_BROADCAST_BYTES = 128 * 1024 * 1024
"""Maximum uncompressed size of a table that can be broadcast."""

_BUCKETS_PER_PARTITION = 32
_MAX_HASHED_ROWS_PER_TASK = 1_000_000


class Lookup(NamedTuple):
    """A lookup table with at most one row per join key (the ``on`` columns).

    ``demand`` optionally provides a precomputed ``count`` of left-side rows per key.
    ``complete`` means the table contains every left-side key, e.g. when derived from that side.
    """

    table: DataFrame
    on: Sequence[str]
    demand: DataFrame | None = None
    complete: bool = False


def join_lookups(
    df: DataFrame, *lookups: Lookup, spread_by: Sequence[str]
) -> DataFrame:
    """Left join each lookup table to ``df`` using null-safe equality on its join key.

    Small tables are broadcast. Larger tables use a shuffle join in which hot keys are salted
    and the matching lookup rows are replicated for each salt value. Broadcast joins run first so
    their keys need not be shuffled, and a complete table's key is shuffled as a single hash.

    Args:
        df: the left side of the joins. It is scanned again to detect skew for each table that is
            too large to broadcast and has no ``demand``.
        lookups: the lookup tables and their join keys.
        spread_by: columns that distinguish rows with the same key. Their hash determines the
            salt, which keeps partitioning deterministic across task retries.
    """
    joined_df, large_lookups = df, []
    for lookup in lookups:
        if is_small(lookup.table):
            joined_df = _null_safe_left_join(
                joined_df, lookup.table, lookup.on, "broadcast"
            )
        else:
            large_lookups.append(lookup)
    for table, on, demand, complete in large_lookups:
        join_keys, strategy = list(on), "merge"
        if (
            complete
            and (key_count := _count_keys_if_collision_free(table, on)) is not None
        ):
            # A shuffle hash join avoids a sort, but each task holds its lookup partition in memory.
            is_narrow = all(
                data_type in ("int", "bigint")
                for _, data_type in table.drop(*on).dtypes
            )
            if (
                is_narrow
                and key_count <= _MAX_HASHED_ROWS_PER_TASK * _get_shuffle_partitions(df)
            ):
                strategy = "shuffle_hash"
            joined_df, table = (
                side.withColumn("_code", _code(on)) for side in (joined_df, table)
            )
            join_keys = ["_code"]
        if (hot_buckets := _find_hot_buckets(df, on, demand)) is not None:
            salt = pmod(xxhash64(*spread_by), "_ways").cast("int")
            joined_df = (
                _with_salt_factor(joined_df, on, hot_buckets)
                .withColumn("_salt", salt)
                .drop("_ways")
            )
            all_salts = explode(expr("sequence(0, _ways - 1)"))
            table = (
                _with_salt_factor(table, on, hot_buckets)
                .withColumn("_salt", all_salts)
                .drop("_ways")
            )
            join_keys.append("_salt")
        table = table.drop(*(name for name in on if name not in join_keys))
        joined_df = _null_safe_left_join(joined_df, table, join_keys, strategy).drop(
            "_code", "_salt"
        )
    if list(lookups[len(lookups) - len(large_lookups) :]) == large_lookups:
        return joined_df
    added_columns = (
        name for table, on, *_ in lookups for name in table.columns if name not in on
    )
    return joined_df.select(*(f"`{name}`" for name in (*df.columns, *added_columns)))


def is_small(table: DataFrame) -> bool:
    """Return whether the table is small enough to broadcast.

    Checks both file size and uncompressed size, since text can have any compression ratio.
    """
    if not fits_broadcast(table):
        return False
    text_columns = [
        name for name, data_type in table.dtypes if data_type in ("string", "binary")
    ]
    if not text_columns:
        return True
    row_bytes = " + ".join(
        f"zeroifnull(octet_length(`{name}`))" for name in text_columns
    )
    (total_bytes,) = (
        table.coalesce(1)
        .selectExpr(f"SUM({8 * len(table.columns)}L + {row_bytes})")
        .first()
    )
    return (total_bytes or 0) <= MAX_BROADCAST_BYTES


def _null_safe_left_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], strategy: str
) -> DataFrame:
    nullable_keys = [
        name for name in on if name != "_salt" and df.schema[name].nullable
    ]
    join_conditions = [
        f"{c} {'<=>' if c in nullable_keys else '='} _table_{c}" for c in on
    ]
    renames = {name: f"_table_{name}" for name in on}
    table = table.withColumnsRenamed(renames).hint(strategy)
    return df.join(table, expr(" AND ".join(join_conditions)), "left").drop(
        *renames.values()
    )


def _code(on: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so also hash a null flag for each column.
    return xxhash64(*(col(name).cast("string") for name in on), *map(isnull, on))


def _count_keys_if_collision_free(table: DataFrame, on: Sequence[str]) -> int | None:
    """Return the key count, or ``None`` if a collision makes joining on the key hash unsafe."""
    key_count, hash_count = table.agg(F.count("*"), count_distinct(_code(on))).first()
    return key_count if key_count == hash_count else None


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _bucket(df: DataFrame, on: Sequence[str]) -> Column:
    # Cast to string so that equal int and bigint keys hash to the same bucket.
    key_columns = [col(name).cast("string") for name in on]
    return pmod(
        xxhash64(*key_columns),
        lit(_BUCKETS_PER_PARTITION * _get_shuffle_partitions(df)),
    )


def _find_hot_buckets(
    df: DataFrame, on: Sequence[str], demand: DataFrame | None
) -> DataFrame | None:
    """Return the hash buckets larger than half an average partition, with their salt factors.

    Counting hash buckets instead of keys bounds both the shuffle and its result by the number of
    partitions, regardless of key cardinality.
    """
    key_counts = df.select(*on, lit(1).alias("count")) if demand is None else demand
    bucket_counts = key_counts.groupBy(_bucket(df, on)).sum("count").collect()
    threshold = max(
        1.0,
        sum(count for _, count in bucket_counts) / (2 * _get_shuffle_partitions(df)),
    )
    hot_buckets = [
        f"({bucket}L, {math.ceil(count / threshold)})"
        for bucket, count in bucket_counts
        if count > threshold
    ]
    return (
        df.sparkSession.sql(f"VALUES {', '.join(hot_buckets)} AS hot(_bucket, _ways)")
        if hot_buckets
        else None
    )


def _with_salt_factor(
    df: DataFrame, on: Sequence[str], hot_buckets: DataFrame
) -> DataFrame:
    return (
        df.withColumn("_bucket", _bucket(df, on))
        .join(broadcast(hot_buckets), "_bucket", "left")
        .withColumn("_ways", coalesce("_ways", lit(1)))
        .drop("_bucket")
    )
