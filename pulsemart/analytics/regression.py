"""Correlation and regression of wellbeing on weekly hours and other predictors.

A least-squares fit needs only a few sufficient statistics, so each fit here is one aggregation
over the star schema followed by a closed-form solution.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from pulsemart.functions.measures import WELLBEING_CENTS, alias_expressions, sum_parts
from pulsemart.functions.moments import co_moment, cast_to_decimal
from pulsemart.operators.totals import aggregate_facts
from pulsemart.plans.dashboard import HOURS_VS_WELLBEING
from pulsemart.runtime.frames import create_small_dataframe
from pulsemart.schema import FACT, Star

MAX_HOURS = 80
MIN_TREND_SAMPLE = 30

PLAUSIBLE_FACTS = {
    "wellbeing": "IS NOT NULL",
    "weekly_hours": f"BETWEEN 1 AND {MAX_HOURS}",
}

WELLBEING_TERMS = {
    "intercept": "1",
    "remote": "INT(work_mode <=> 'Remote')",
    "hybrid": "INT(work_mode <=> 'Hybrid')",
    "female": "INT(gender <=> 'Female')",
    "support": "INT(has_support <=> TRUE)",
    "over_45": "IF(age_band IN ('46-55', '56-65', '65+'), 1, 0)",
    "hours": "weekly_hours - 40",
}

_TIE_TOLERANCE = 1e-11


def compute_hours_correlation(star: Star) -> DataFrame:
    """Compute the Pearson correlation of weekly hours and wellbeing; null if either is constant."""
    moments = _sums_of_products(x="weekly_hours", y=WELLBEING_CENTS)
    ss_xy, ss_xx, ss_yy = (_co_moment_sql(a, b) for a, b in ("xy", "xx", "yy"))
    return (
        HOURS_VS_WELLBEING.run(star)
        .selectExpr(*alias_expressions(moments))
        .agg(*sum_parts(moments))
        .selectExpr(
            "COALESCE(n, 0) AS n",
            f"try_divide({ss_xy}, sqrt({ss_xx} * {ss_yy})) AS correlation",
        )
    )


def find_hours_breakpoint(star: Star, min_n: int = MIN_TREND_SAMPLE) -> DataFrame:
    """Find the best breakpoint per work mode for a piecewise linear fit of wellbeing on hours.

    Every integer with at least two distinct observed values on each side is a candidate. Facts are
    pre-aggregated to at most ``MAX_HOURS`` rows per work mode, which bounds all later group sizes.
    """
    parts = {"n": "1", "cents": WELLBEING_CENTS}
    totals_df = aggregate_facts(
        star, ["work_mode", "weekly_hours"], parts, PLAUSIBLE_FACTS
    )
    # x is weekly hours, z is the hinge term (hours above the breakpoint), and y is wellbeing.
    hinge_sql = "greatest(weekly_hours - bend, 0)"
    moments = {
        **_sums_of_products(x="weekly_hours", z=hinge_sql),
        "y": "cents",
        "xy": f"{cast_to_decimal('cents')} * weekly_hours",
        "zy": f"{cast_to_decimal('cents')} * {hinge_sql}",
        "values_below": "INT(weekly_hours < bend)",
        "values_above": "INT(weekly_hours > bend)",
    }
    fits = (
        totals_df.withColumn("bend", expr(f"explode(sequence(1, {MAX_HOURS}))"))
        .selectExpr("work_mode", "bend", *alias_expressions(moments))
        .groupBy("work_mode", "bend")
        .agg(*sum_parts(moments))
        .where(f"n >= {min_n:d} AND values_below >= 2 AND values_above >= 2")
        .selectExpr(
            "work_mode",
            "n",
            "bend",
            *alias_expressions(
                {a + b: _co_moment_sql(a, b) for a, b in ("xx", "xz", "zz", "xy", "zy")}
            ),
        )
        .withColumn("slope", expr("(zz * xy - xz * zy) / (xx * zz - xz * xz)"))
        .withColumn("slope_change", expr("(xx * zy - xz * xy) / (xx * zz - xz * xz)"))
        .withColumn(
            "gain_from_bend", expr("pow(slope_change, 2) * (zz - xz * xz / xx)")
        )
        .withColumn("explained", expr("xy * xy / xx + gain_from_bend"))
    )
    mode_window = Window.partitionBy("work_mode")
    is_best_fit = col("explained") >= F.max("explained").over(mode_window) * (
        1 - _TIE_TOLERANCE
    )
    return (
        fits.withColumn("candidate", when(is_best_fit, col("bend")))
        .withColumn("threshold_hours", F.min("candidate").over(mode_window))
        .where("bend = threshold_hours")
        .selectExpr(
            "work_mode",
            "n",
            "threshold_hours",
            "slope / 100 AS slope_below",
            "(slope + slope_change) / 100 AS slope_above",
        )
    )


def fit_wellbeing_regression(star: Star) -> DataFrame:
    """Fit an OLS regression of wellbeing on ``WELLBEING_TERMS``, with classical standard errors.

    The terms take at most 1,920 combinations of values, and the fit needs only each combination's
    count, sum and sum of squares. Without enough facts for a unique fit the estimates are null.
    """
    parts = {
        "n": "1",
        "cents": WELLBEING_CENTS,
        "squares": f"pow({WELLBEING_CENTS}, 2)",
    }
    attributes = ["work_mode", "weekly_hours", "gender", "age_band", "has_support"]
    group_rows = (
        aggregate_facts(star, attributes, parts, PLAUSIBLE_FACTS)
        .selectExpr(*alias_expressions(WELLBEING_TERMS), *parts)
        .groupBy(*WELLBEING_TERMS)
        .agg(*sum_parts(parts))
        .collect()
    )
    n = sum(row["n"] for row in group_rows)
    matrix = np.array(sorted(group_rows), dtype=float).reshape(
        -1, len(WELLBEING_TERMS) + len(parts)
    )
    design, group_sums = np.hsplit(matrix, [len(WELLBEING_TERMS)])
    estimates = _fit_least_squares(design, *group_sums.T)
    return create_small_dataframe(
        star[FACT.name].sparkSession,
        (
            (term, *estimate, n)
            for term, estimate in zip(WELLBEING_TERMS, estimates, strict=True)
        ),
        "term string, coefficient double, std_error double, n bigint",
    )


def _fit_least_squares(
    design: np.ndarray, counts: np.ndarray, sum_y: np.ndarray, sum_yy: np.ndarray
) -> list[tuple[float | None, float | None]]:
    """Return each term's coefficient and standard error from the sums for each design matrix row.

    The target y is in hundredths; the results are scaled back to the original units.
    """
    n_terms = design.shape[1]
    if counts.sum() <= n_terms or np.linalg.matrix_rank(design) < n_terms:
        return [(None, None)] * n_terms
    gram_inverse = np.linalg.inv(design.T @ (design * counts[:, None]))
    coefficients = gram_inverse @ (design.T @ sum_y)
    means = sum_y / counts
    residual_ss = (
        np.sum(sum_yy - sum_y * means) + counts @ (means - design @ coefficients) ** 2
    )
    variance = max(residual_ss, 0.0) / (counts.sum() - n_terms)
    std_errors = np.sqrt(variance * np.diag(gram_inverse))
    return list(
        zip((coefficients / 100).tolist(), (std_errors / 100).tolist(), strict=True)
    )


def _sums_of_products(**values: str) -> dict[str, str]:
    """Build SQL for the fact count ``n`` and for each value and pairwise product weighted by it."""
    parts = {
        "n": "n",
        **{name: f"{cast_to_decimal('n')} * {value}" for name, value in values.items()},
    }
    for first, second in combinations_with_replacement(values, 2):
        parts[first + second] = f"{parts[first]} * {values[second]}"
    return parts


def _co_moment_sql(first: str, second: str) -> str:
    return co_moment("n", first + second, first, second)
