"""The datasets behind the dashboard's cards, charts and filters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first

from pulsemart.functions.measures import (
    get_measure_formulas,
    get_measure_parts,
    sum_parts,
)
from pulsemart.functions.vocabulary import GENDERS
from pulsemart.operators.totals import aggregate_facts
from pulsemart.plans.report import Report, run_reports_single_scan
from pulsemart.plans.standard_reports import (
    HEADLINE_MEASURES,
    KPI_BY_WORK_MODE,
    KPI_GLOBAL,
    MIN_SEGMENT_SAMPLE,
    WORST_INDUSTRIES,
)
from pulsemart.schema import Star

# Target for each headline KPI, as (comparison operator, threshold).
TARGETS = {
    "avg_wellbeing": (">=", 7.0),
    "high_stress_pct": ("<", 20.0),
    "support_pct": (">=", 80.0),
    "productive_pct": (">=", 60.0),
}

WELLBEING_BY_AGE = Report(by=("age_band",), measures=("n", "avg_wellbeing"))

STRESS_BY_INDUSTRY_AND_GENDER = Report(
    by=("industry", "gender"),
    measures=("n", "avg_stress"),
    where={"gender": f"IN {GENDERS}"},
)

HOURS_VS_WELLBEING = Report(
    by=("weekly_hours", "wellbeing"),
    measures=("n",),
    where={"weekly_hours": "IS NOT NULL", "wellbeing": "IS NOT NULL"},
)

SEGMENT_ATTRIBUTES = ("work_mode", "industry", "gender", "age_band")


def build_dashboard_datasets(star: Star) -> dict[str, DataFrame]:
    """Build the dataset for each visual, keyed by name, from a single fact table scan."""
    results = run_reports_single_scan(
        star,
        {
            "kpi_scorecard": KPI_GLOBAL,
            "kpi_by_work_mode": KPI_BY_WORK_MODE,
            "wellbeing_by_age": WELLBEING_BY_AGE,
            "stress_matrix": STRESS_BY_INDUSTRY_AND_GENDER,
            "hours_vs_wellbeing": HOURS_VS_WELLBEING,
            "worst_industries": WORST_INDUSTRIES,
        },
    )
    return {
        **results,
        "kpi_scorecard": build_scorecard(results["kpi_scorecard"]),
        "stress_matrix": stress_matrix(results["stress_matrix"]),
    }


def build_scorecard(
    kpi_df: DataFrame, targets: Mapping[str, tuple[str, float]] = TARGETS
) -> DataFrame:
    """Unpivot the ``KPI_GLOBAL`` result to one row per KPI and compare each with its target."""
    stack_args = ", ".join(
        f"'{kpi}', {kpi}, '{comparator}', {target}D, {kpi} {comparator} {target}D"
        for kpi, (comparator, target) in targets.items()
    )
    return kpi_df.selectExpr(
        f"stack({len(targets)}, {stack_args}) AS (kpi, value, comparator, target, met)"
    )


def stress_matrix(stress_df: DataFrame) -> DataFrame:
    """Pivot the ``STRESS_BY_INDUSTRY_AND_GENDER`` result to one mean stress column per gender."""
    means = [
        expr(f"MAX(IF(gender = '{g}', avg_stress, NULL)) AS {g.lower()}")
        for g in GENDERS
    ]
    return stress_df.groupBy("industry").agg(*sum_parts(["n"]), *means)


def calendar_rollup(star: Star) -> DataFrame:
    """Roll up headline KPIs by month, quarter, half and year, with the YoY change in wellbeing."""
    measures = ["n", *HEADLINE_MEASURES]
    parts = get_measure_parts(measures)
    periods = "stack(4, 'month', month, 'quarter', quarter, 'half', half, 'year', 1)"
    prior_year_window = (
        Window.partitionBy("grain", "period").orderBy("year").rangeBetween(-1, -1)
    )
    yoy_change = col("avg_wellbeing") - first("avg_wellbeing").over(prior_year_window)
    return (
        aggregate_facts(star, ["year", "half", "quarter", "month"], parts)
        .selectExpr("year", f"{periods} AS (grain, period)", *parts)
        .groupBy("grain", "year", "period")
        .agg(*sum_parts(parts))
        .selectExpr("grain", "year", "period", *get_measure_formulas(measures))
        .withColumn("wellbeing_change", F.round(yoy_change, 2))
    )


def segment_cube(star: Star, min_n: int = MIN_SEGMENT_SAMPLE) -> DataFrame:
    """Compute KPIs for every combination of dashboard filters, excluding groups below ``min_n``.

    ``grouped_by`` lists a row's grouping columns, which distinguishes "all industries" from
    "industry is null". Facts are pre-aggregated so the cube's 16x expansion applies only to totals.
    """
    measures = ["n", "avg_wellbeing", "high_stress_pct"]
    parts = get_measure_parts(measures)
    grouping_sql = ", ".join(
        f"IF(grouping({name}) = 0, '{name}', NULL)" for name in SEGMENT_ATTRIBUTES
    )
    return (
        aggregate_facts(star, SEGMENT_ATTRIBUTES, parts)
        .cube(*SEGMENT_ATTRIBUTES)
        .agg(expr(f"concat_ws(',', {grouping_sql}) AS grouped_by"), *sum_parts(parts))
        .where(f"n >= {min_n:d}")
        .selectExpr(
            "IF(grouped_by = '', 'all', grouped_by) AS grouped_by",
            *SEGMENT_ATTRIBUTES,
            *get_measure_formulas(measures),
        )
    )
