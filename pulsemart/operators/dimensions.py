"""Build, extend and look up the dimension tables of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from pulsemart.functions.keys import DEFAULT_YEAR, month_id
from pulsemart.functions.vocabulary import SUPPORT_KINDS
from pulsemart.operators.conform import conform
from pulsemart.operators.lookup import Lookup, is_small
from pulsemart.operators.numbering import number_rows
from pulsemart.runtime.frames import union_all
from pulsemart.schema import DIM_SUPPORT, DIM_TIME, Dimension
from pulsemart.surveys import ROW_IDX


def build_time_dimension(spark: SparkSession, year: int = DEFAULT_YEAR) -> DataFrame:
    """Build the time dimension, with one row per month of the reporting year."""
    months = spark.range(1, 13, numPartitions=1).selectExpr(
        f"{year:d} AS year",
        "INT(id) AS month",
        "INT((id + 2) DIV 3) AS quarter",
        "INT((id + 5) DIV 6) AS half",
    )
    return months.select(month_id(year, col("month")).alias(DIM_TIME.key), "*")


def build_support_dimension(spark: SparkSession) -> DataFrame:
    """Build the static dimension of the five support types."""
    kinds_sql = f"CAST(array{SUPPORT_KINDS} AS array<struct<{DIM_SUPPORT.ddl}>>)"
    return spark.range(1, numPartitions=1).selectExpr(f"inline({kinds_sql})")


def get_distinct_profiles(responses: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each distinct profile with its minimum ``row_idx``, treating nulls as equal."""
    profiles = conform(responses, *dimension.attributes)
    return profiles.groupBy(*dimension.attributes).agg(F.min(ROW_IDX).alias(ROW_IDX))


def build_dimension(responses: DataFrame, dimension: Dimension) -> DataFrame:
    """Build the work or demographics dimension, with surrogate keys from 1 in first-seen order."""
    return assign_surrogate_keys(get_distinct_profiles(responses, dimension), dimension)


def next_surrogate_key(dim_df: DataFrame, dimension: Dimension) -> int:
    """Return the maximum surrogate key plus one, or 1 if the dimension is empty."""
    (max_key,) = dim_df.agg(F.max(dimension.key)).first()
    return 1 if max_key is None else max_key + 1


def find_existing_members(
    profiles: DataFrame, dim_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the existing dimension rows that match a profile from ``get_distinct_profiles``."""
    keys_df = profiles.selectExpr(
        *(f"{name} AS _sought_{name}" for name in dimension.attributes)
    )
    join_condition = " AND ".join(
        f"{name} <=> _sought_{name}" for name in dimension.attributes
    )
    keys_df = keys_df.hint("broadcast" if is_small(keys_df) else "merge")
    return dim_df.join(keys_df, expr(join_condition), "left_semi").select(
        *dimension.columns
    )


def build_new_members(
    profiles: DataFrame, dim_df: DataFrame, dimension: Dimension, first_id: int
) -> DataFrame:
    """Build rows for the profiles missing from the dimension, keyed in first-seen order.

    Aggregating the union of both inputs takes one shuffle, with duplicates combined map-side.
    The result no longer depends on ``dim_df``, so it can be appended to the same table.

    Args:
        profiles: ``row_idx`` and the dimension's attributes. Duplicates are allowed.
        dim_df: the existing dimension table.
        dimension: the dimension definition.
        first_id: the surrogate key for the first new row.
    """
    existing_profiles = dim_df.selectExpr(*dimension.attributes, "TRUE AS _listed")
    new_profiles = (
        union_all([profiles, existing_profiles])
        .groupBy(*dimension.attributes)
        .agg(F.min(ROW_IDX).alias(ROW_IDX), count("_listed").alias("_listed"))
        .where("_listed = 0")
    )
    return assign_surrogate_keys(new_profiles, dimension, first_id)


def build_natural_key_lookup(dim_df: DataFrame, dimension: Dimension) -> Lookup:
    """Map each full natural key to its surrogate key, using the minimum if there are duplicates."""
    ids = dim_df.groupBy(*dimension.natural_key).agg(
        F.min(dimension.key).alias(dimension.key)
    )
    return Lookup(ids, dimension.natural_key)


def assign_surrogate_keys(
    profiles: DataFrame, dimension: Dimension, first_id: int = 1
) -> DataFrame:
    """Assign sequential surrogate keys to distinct profiles in ``row_idx`` order."""
    return number_rows(profiles, [ROW_IDX], dimension.key, first_id).select(
        *dimension.columns
    )
