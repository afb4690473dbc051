"""Declarative aggregate reports over the star schema, run individually or in a shared scan."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first, row_number

from pulsemart.functions.measures import (
    get_measure_formulas,
    get_measure_parts,
    sum_parts,
)
from pulsemart.operators.numbering import number_rows
from pulsemart.operators.totals import (
    Conditions,
    get_attribute_dimension,
    join_dimension_attributes,
    match_flag_columns,
    filter_facts,
)
from pulsemart.runtime.frames import fits_broadcast
from pulsemart.runtime.scratch import materialize
from pulsemart.schema import FACT, Star

ROW_NO = "row_no"


@dataclass(frozen=True)
class Report:
    """An aggregate report definition. Use ``dataclasses.replace`` to vary a threshold or filter.

    Attributes:
        by: grouping attributes, from the fact table or any dimension.
        measures: names from ``pulsemart.functions.measures.MEASURES``.
        where: filter conditions on a fact's attributes.
        min_n: minimum group size. Groups with fewer facts are excluded.
        order: columns to sort by, with a leading ``-`` for descending. Null sorts as the largest
            value and measures sort by rounded value. An ordered report gets a ``row_no`` column.
        limit: maximum number of rows to return. Requires ``order``.
        rename: mapping of column names to output names.
    """

    by: tuple[str, ...]
    measures: tuple[str, ...]
    where: Conditions = field(default_factory=dict)
    min_n: int = 0
    order: tuple[str, ...] = ()
    limit: int | None = None
    rename: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.limit is not None and not self.order:
            raise ValueError("A report with a limit needs an order.")

    @property
    def attributes(self) -> list[str]:
        """Every attribute that the report groups or filters by."""
        return list(dict.fromkeys([*self.by, *self.where]))

    @property
    def parts(self) -> dict[str, str]:
        """The additive components needed for the measures and the ``min_n`` threshold."""
        return get_measure_parts(["n", *self.measures])

    def run(self, star: Star) -> DataFrame:
        """Run the report against the star schema."""
        return self.from_labelled(
            star, join_dimension_attributes(star, self.attributes, self.parts)
        )

    def from_labelled(self, star: Star, joined_df: DataFrame) -> DataFrame:
        """Build the report from facts or partial aggregates already joined to its attributes."""
        grouped_df = (
            filter_facts(joined_df, self.by, self.where)
            .groupBy(*self.by)
            .agg(*sum_parts(self.parts))
        )
        if self.min_n:
            grouped_df = grouped_df.where(f"n >= {self.min_n:d}")
        report_df = grouped_df.selectExpr(
            *self.by, *get_measure_formulas(self.measures)
        )
        if self.order:
            report_df = self._numbered(star, report_df).orderBy(ROW_NO)
        return (
            report_df.withColumnsRenamed(dict(self.rename))
            if self.rename
            else report_df
        )

    def _numbered(self, star: Star, df: DataFrame) -> DataFrame:
        sort_keys = [_sort_key(name) for name in dict.fromkeys([*self.order, *self.by])]
        source_tables = {
            get_attribute_dimension(attribute) or FACT for attribute in self.by
        }
        # An unpartitioned window is safe only if a limit or small sources bound the row count.
        if self.limit is not None:
            df = df.orderBy(*sort_keys).limit(self.limit)
        elif not all(fits_broadcast(star[table.name]) for table in source_tables):
            return number_rows(df, sort_keys, ROW_NO)
        return df.withColumn(
            ROW_NO, row_number().over(Window.orderBy(*sort_keys)).cast("bigint")
        )


def run_reports_single_scan(
    star: Star, reports: Mapping[str, Report]
) -> dict[str, DataFrame]:
    """Run several reports with one fact table scan and one join per dimension.

    Each report becomes a grouping set in one aggregation, which is materialized to scratch storage.
    """
    attributes = [name for report in reports.values() for name in report.attributes]
    parts = {
        name: sql for report in reports.values() for name, sql in report.parts.items()
    }
    grains = {
        name: tuple(
            sorted([*report.attributes, *match_flag_columns(report.attributes)])
        )
        for name, report in reports.items()
    }
    columns = sorted({column for grain in grains.values() for column in grain})
    if not columns:
        return {name: report.run(star) for name, report in reports.items()}

    aggregated_df = materialize(
        join_dimension_attributes(star, attributes, parts)
        .groupingSets(
            [list(grain) for grain in dict.fromkeys(grains.values())], *columns
        )
        .agg(F.grouping_id().alias("_grain"), *sum_parts(parts)),
        "cells",
    )

    def filter_to_grain(grain: tuple[str, ...]) -> DataFrame:
        grouping_id = sum(
            1 << bit for bit, c in enumerate(reversed(columns)) if c not in grain
        )
        return aggregated_df.where(f"_grain = {grouping_id}")

    return {
        name: report.from_labelled(star, filter_to_grain(grains[name]))
        for name, report in reports.items()
    }


def _sort_key(name: str) -> Column:
    return desc_nulls_first(name[1:]) if name.startswith("-") else asc_nulls_last(name)
