"""Measure definitions, each split into additive parts and a final formula over their sums.

Because the parts are integers, they can be summed in any order and in any number of stages
(before a join, per micro-batch, per cell of a cube) and still give the same rounded result.
They are SQL strings so that DataFrame reports, streams and SQL views share one definition.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from pulsemart.functions.scores import HIGH_SCORE

WELLBEING_CENTS = "CAST(rint(wellbeing * 100) AS BIGINT)"
"""The wellbeing index in hundredths. It is stored with two decimal places, so this is exact."""


@dataclass(frozen=True)
class Measure:
    """A metric computed from additive parts.

    Attributes:
        parts: each part's name mapped to its SQL expression for one fact row.
        formula: the SQL expression that computes the measure from the summed parts.
        type: the SQL type of the formula's result.
    """

    parts: Mapping[str, str]
    formula: str
    type: str = "double"


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Build SQL for a ratio of integers, rounded half away from zero; null if the divisor is 0.

    Using a double would round ties such as 41 / 40 incorrectly, as they are inexact in binary.
    """
    scale = 10**decimals
    scaled_numerator = f"{2 * scale} * CAST({numerator} AS DECIMAL(28, 0))"
    rounding_offset = f"IF({numerator} < 0, -1, 1) * ({denominator})"
    return f"(({scaled_numerator} + {rounding_offset}) DIV NULLIF(2 * ({denominator}), 0)) / {scale}D"


def percentage(count: str, total: str) -> str:
    """Build SQL for a percentage rounded exactly to one decimal place."""
    return rounded_ratio(f"100 * {count}", total, 1)


def _mean_measure(
    column: str, integer_sql: str | None = None, unit: int = 1
) -> Measure:
    sum_col = f"{column}_sum"
    count_col = f"{column}_n"
    return Measure(
        {sum_col: integer_sql or column, count_col: f"IF({column} IS NULL, 0, 1)"},
        rounded_ratio(sum_col, f"{unit} * {count_col}", 2),
    )


def _percentage_measure(count_col: str, condition: str) -> Measure:
    return Measure(
        {count_col: f"IF({condition}, 1, 0)", "n": "1"}, percentage(count_col, "n")
    )


MEASURES = {
    "n": Measure({"n": "1"}, "COALESCE(n, 0)", "bigint"),
    "avg_wellbeing": _mean_measure("wellbeing", WELLBEING_CENTS, unit=100),
    "avg_stress": _mean_measure("stress"),
    "avg_balance": _mean_measure("balance"),
    "avg_productivity": _mean_measure("productivity"),
    "high_stress_pct": _percentage_measure("high_stress_n", f"stress >= {HIGH_SCORE}"),
    "support_pct": _percentage_measure("support_n", "has_support"),
    "productive_pct": _percentage_measure(
        "productive_n", f"productivity >= {HIGH_SCORE}"
    ),
}
"""Means ignore nulls and have two decimals. Percentages are of all facts and have one decimal."""


def get_measure_parts(measures: Iterable[str]) -> dict[str, str]:
    """Return the deduplicated parts required by the named measures."""
    return {
        name: sql
        for measure in measures
        for name, sql in MEASURES[measure].parts.items()
    }


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Format named SQL expressions as aliased select list items."""
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def sum_parts(parts: Iterable[str]) -> list[Column]:
    """Build a SUM aggregate for each part column, preserving its name."""
    return [expr(f"SUM({name}) AS {name}") for name in parts]


def get_measure_formulas(measures: Iterable[str]) -> list[str]:
    """Return the select list that computes the named measures from summed parts."""
    return alias_expressions({name: MEASURES[name].formula for name in measures})


def get_measures_ddl(measures: Iterable[str]) -> str:
    """Return the DDL schema string for the named measures."""
    return ", ".join(f"{name} {MEASURES[name].type}" for name in measures)
