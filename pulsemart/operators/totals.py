"""Fact table aggregation by dimension attributes."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from pulsemart.functions.categories import hours_band
from pulsemart.functions.measures import alias_expressions, sum_parts
from pulsemart.functions.vocabulary import KNOWN_HOURS_BANDS
from pulsemart.operators.lookup import is_small
from pulsemart.runtime.threads import map_concurrently
from pulsemart.schema import DIM_WORK, DIMENSIONS, FACT, Dimension, Star

DERIVED_ATTRIBUTES: dict[str, tuple[Dimension, Callable[[], Column]]] = {
    "hours_band": (DIM_WORK, lambda: hours_band(col("weekly_hours"))),
    "known_hours_band": (
        DIM_WORK,
        lambda: hours_band(col("weekly_hours"), KNOWN_HOURS_BANDS, missing=None),
    ),
}
"""Derived attributes, computed once per dimension row before any join."""

Conditions = Mapping[str, str]
"""Maps each attribute to the SQL predicate fragment that follows it, such as ``"= 'Remote'"``."""


def get_attribute_dimension(attribute: str) -> Dimension | None:
    """Return the dimension an attribute belongs to, or ``None`` for a fact table column."""
    if attribute in DERIVED_ATTRIBUTES:
        return DERIVED_ATTRIBUTES[attribute][0]
    return next(
        (dimension for dimension in DIMENSIONS if attribute in dimension.attributes),
        None,
    )


def get_required_dimensions(attributes: Collection[str]) -> list[Dimension]:
    """Return the dimensions that must be joined to get the attributes."""
    required = {get_attribute_dimension(attribute) for attribute in attributes}
    return [dimension for dimension in DIMENSIONS if dimension in required]


def match_flag_columns(attributes: Collection[str]) -> list[str]:
    """Return the ``join_dimension_attributes`` columns that flag a match in each dimension."""
    return [f"in_{dimension.name}" for dimension in get_required_dimensions(attributes)]


def join_dimension_attributes(
    star: Star, attributes: Sequence[str], parts: Mapping[str, str]
) -> DataFrame:
    """Left join dimension attributes to the fact table, preserving the totals of ``parts``.

    Small dimensions are broadcast. Before a shuffle join with a larger dimension, the facts are
    pre-aggregated by key, mostly map-side. This avoids skew: the join sees only a few rows per
    key, even for a key that accounts for a third of all facts.

    Unmatched facts are kept; see ``match_flag_columns`` and ``filter_facts``.
    """
    attributes = list(dict.fromkeys(attributes))
    dim_dfs = {
        d: _select_dimension_attributes(star, d, attributes)
        for d in get_required_dimensions(attributes)
    }
    broadcast_flags = map_concurrently(
        star[FACT.name].sparkSession, is_small, dim_dfs.values()
    )
    small_dims = list(compress(dim_dfs, broadcast_flags))
    large_dims = [dimension for dimension in dim_dfs if dimension not in small_dims]

    grain = [d.key for d in dim_dfs] + [
        name for name in attributes if get_attribute_dimension(name) is None
    ]
    fact_df = star[FACT.name].selectExpr(*grain, *alias_expressions(parts))
    for dimension in small_dims + large_dims:
        if dimension in large_dims:
            fact_df = fact_df.groupBy(
                *(c for c in fact_df.columns if c not in parts)
            ).agg(*sum_parts(parts))
        dim_df = dim_dfs[dimension].hint(
            "merge" if dimension in large_dims else "broadcast"
        )
        fact_df = fact_df.join(dim_df, dimension.key, "left").drop(dimension.key)
    return fact_df


def filter_facts(
    joined_df: DataFrame, by: Sequence[str], where: Conditions
) -> DataFrame:
    """Keep the facts that meet the conditions and have a match in every required dimension."""
    conditions = [
        *match_flag_columns([*by, *where]),
        *(f"{a} {predicate}" for a, predicate in where.items()),
    ]
    return joined_df.where(" AND ".join(conditions)) if conditions else joined_df


def aggregate_facts(
    star: Star,
    by: Sequence[str],
    parts: Mapping[str, str],
    where: Conditions | None = None,
) -> DataFrame:
    """Sum SQL expressions over the facts in each group. Nulls form their own group.

    Only dimensions referenced by ``by`` or ``where`` are joined, so a missing dimension row
    excludes a fact only if that dimension is referenced.
    """
    where = where or {}
    joined_df = join_dimension_attributes(star, [*by, *where], parts)
    return filter_facts(joined_df, by, where).groupBy(*by).agg(*sum_parts(parts))


def _select_dimension_attributes(
    star: Star, dimension: Dimension, attributes: Sequence[str]
) -> DataFrame:
    dim_attributes = [
        name for name in attributes if get_attribute_dimension(name) is dimension
    ]
    columns = [
        (
            DERIVED_ATTRIBUTES[name][1]().alias(name)
            if name in DERIVED_ATTRIBUTES
            else name
        )
        for name in dim_attributes
    ]
    (match_flag,) = match_flag_columns(dim_attributes)
    return star[dimension.name].select(
        dimension.key, *columns, lit(True).alias(match_flag)
    )
