"""KPI reports as named SQL views, for ad-hoc queries and dashboard tools.

A view created from a DataFrame would pin its tables' file listings at creation time. These views
are defined in SQL so they stay current when the tables are reloaded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pulsemart.functions.measures import MEASURES, get_measure_formulas
from pulsemart.operators.totals import get_attribute_dimension, get_required_dimensions
from pulsemart.plans.report import Report
from pulsemart.plans.standard_reports import (
    KPI_BY_WORK_MODE,
    KPI_GENDER_GAP,
    KPI_GLOBAL,
)
from pulsemart.runtime.frames import union_all
from pulsemart.schema import FACT, Dimension

KPI_VIEWS = {
    "v_kpi_global": KPI_GLOBAL,
    "v_kpi_by_work_mode": KPI_BY_WORK_MODE,
    "v_kpi_gender_gap": KPI_GENDER_GAP,
}


def publish_views(
    spark: SparkSession,
    resolve_table: Callable[[str], str],
    database: str | None = None,
) -> None:
    """Create or replace the three KPI views.

    Args:
        spark: the session in which to create the views.
        resolve_table: returns a star schema table's SQL name, e.g. a store's ``relation`` method.
        database: database for permanent views. If omitted, temporary views are created.
    """
    for name, report in KPI_VIEWS.items():
        view = f"VIEW {database}.{name}" if database else f"TEMPORARY VIEW {name}"
        spark.sql(f"CREATE OR REPLACE {view} AS {_select(report, resolve_table)}")


def read_views(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Union the three views, adding a ``view_name`` column and filling missing columns with null."""
    prefix = f"{database}." if database else ""
    queries = (
        f"SELECT '{name}' AS view_name, * FROM {prefix}{name}" for name in KPI_VIEWS
    )
    return union_all(map(spark.sql, queries)).select(
        "view_name", "work_mode", "gender", *MEASURES
    )


def _select(report: Report, resolve_table: Callable[[str], str]) -> str:
    """Build a view's SELECT statement. Tables may grow, so the plan must be safe at any size.

    Dimensions whose attributes are filtered to a few listed values have narrow rows, whose size
    Spark estimates well, so they are joined first. Dimensions that provide free text are never
    broadcast, and the facts are pre-aggregated by key before joining them.
    """
    wide_dims = get_required_dimensions(
        [name for name in report.by if name not in report.where]
    )
    narrow_dims = [
        dimension
        for dimension in get_required_dimensions(report.attributes)
        if dimension not in wide_dims
    ]

    def build_aggregate_query(
        columns: list[str], source: str, dimensions: list[Dimension], hint: str = ""
    ) -> str:
        joins = " ".join(
            f"JOIN {resolve_table(d.name)} {d.name} USING ({d.key})" for d in dimensions
        )
        conditions = [
            f"{a} {predicate}"
            for a, predicate in report.where.items()
            if get_attribute_dimension(a) in dimensions
        ]
        select_list = ", ".join(columns)
        where = " AND ".join(conditions) or "TRUE"
        return f"SELECT {hint} {select_list} FROM {source} {joins} WHERE {where} GROUP BY ALL"

    grain = [d.key for d in wide_dims] + [
        name for name in report.by if get_attribute_dimension(name) not in wide_dims
    ]
    partial_sums = [f"SUM({sql}) AS {name}" for name, sql in report.parts.items()]
    query = build_aggregate_query(
        grain + partial_sums, resolve_table(FACT.name), narrow_dims
    )
    if wide_dims:
        final_sums = [f"SUM({name}) AS {name}" for name in report.parts]
        merge_hint = (
            f"/*+ MERGE({', '.join(dimension.name for dimension in wide_dims)}) */"
        )
        query = build_aggregate_query(
            [*report.by, *final_sums], f"({query})", wide_dims, merge_hint
        )
    return f"SELECT {', '.join([*report.by, *get_measure_formulas(report.measures)])} FROM ({query})"
