"""Comparisons between respondent groups, between the two surveys, and between the two key modes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, try_divide

from pulsemart.functions.keys import DEFAULT_YEAR, month_id, time_key
from pulsemart.functions.measures import percentage, sum_parts
from pulsemart.functions.moments import co_moment
from pulsemart.operators.conform import Answers, conform
from pulsemart.operators.lookup import Lookup, join_lookups
from pulsemart.operators.totals import aggregate_facts
from pulsemart.plans.standard_reports import MEN_AND_WOMEN, MIN_INDUSTRY_SAMPLE
from pulsemart.plans.star import (
    PROFILE_ATTRIBUTES,
    PROFILE_DIMENSIONS,
    Census,
    KeyMode,
    raw_probes,
)
from pulsemart.runtime.frames import union_all
from pulsemart.runtime.scratch import materialize
from pulsemart.runtime.threads import map_concurrently
from pulsemart.schema import DIM_DEMOGRAPHICS, DIM_WORK, Dimension, Star
from pulsemart.surveys import ROW_IDX


def gender_stress_gap(star: Star, min_n: int = MIN_INDUSTRY_SAMPLE) -> DataFrame:
    """Compute female minus male mean stress per work mode and industry, with Welch's standard error."""
    group_cols = ["work_mode", "industry"]
    parts = {"n": "1", "total": "stress", "squares": "DOUBLE(stress) * stress"}
    variance_of_mean = (
        f"try_divide({co_moment('n', 'squares', 'total', 'total')}, n * (n - 1D))"
    )
    return (
        aggregate_facts(
            star,
            [*group_cols, "gender"],
            parts,
            {**MEN_AND_WOMEN, "stress": "IS NOT NULL"},
        )
        .where(f"n >= {min_n:d}")
        .groupBy(*group_cols)
        .agg(
            expr("SUM(IF(gender = 'Female', n, NULL)) AS n_female"),
            expr("SUM(IF(gender = 'Male', n, NULL)) AS n_male"),
            expr("SUM(IF(gender = 'Female', total, -total) / n) AS stress_gap"),
            expr(f"sqrt(SUM(greatest({variance_of_mean}, 0))) AS std_error"),
        )
        .where("n_female IS NOT NULL AND n_male IS NOT NULL")
        .withColumn("t_value", try_divide("stress_gap", "std_error"))
    )


def support_effect(star: Star) -> DataFrame:
    """Compute the productivity gap between supported and unsupported staff per work mode.

    ``raw_gap`` is the unadjusted difference in means. ``adjusted_gap`` stratifies by industry and
    company size, uses only strata that contain both groups, and weights the strata by size.
    """
    parts = {
        "n_with": "INT(has_support)",
        "n_without": "INT(NOT has_support)",
        "sum_with": "IF(has_support, productivity, 0)",
        "sum_without": "IF(has_support, 0, productivity)",
    }
    not_null_filters = {"has_support": "IS NOT NULL", "productivity": "IS NOT NULL"}
    gap_sql = "try_divide(sum_with, n_with) - try_divide(sum_without, n_without)"
    return (
        aggregate_facts(
            star, ["work_mode", "industry", "company_size"], parts, not_null_filters
        )
        .withColumn("gap", expr(gap_sql))
        .withColumn("n", expr("IF(gap IS NULL, 0, n_with + n_without)"))
        .groupBy("work_mode")
        .agg(
            expr("COUNT(gap) AS strata"),
            expr("SUM(gap * n) AS gaps"),
            *sum_parts(["n", *parts]),
        )
        .where("strata > 0")
        .selectExpr(
            "work_mode",
            "strata",
            "n",
            f"{gap_sql} AS raw_gap",
            "gaps / n AS adjusted_gap",
        )
    )


def compare_support(remote_df: DataFrame, tech_df: DataFrame) -> DataFrame:
    """Compare the two surveys' support coverage per work mode, company size and gender."""
    group_cols = ["work_mode", "company_size", "gender"]

    def select_support_indicators(responses: DataFrame, survey: str) -> DataFrame:
        flags = conform(responses, *group_cols, "has_support")
        return flags.selectExpr(
            *group_cols, f"1 AS n_{survey}", f"INT(has_support) AS supported_{survey}"
        )

    return (
        union_all(
            [
                select_support_indicators(remote_df, "remote"),
                select_support_indicators(tech_df, "tech"),
            ]
        )
        .groupBy(*group_cols)
        .agg(*sum_parts(["n_remote", "n_tech", "supported_remote", "supported_tech"]))
        .fillna(0)
        .selectExpr(
            *group_cols,
            "n_remote",
            "n_tech",
            f"{percentage('supported_remote', 'n_remote')} AS support_pct_remote",
            f"{percentage('supported_tech', 'n_tech')} AS support_pct_tech",
        )
        .withColumn(
            "support_gap", expr("round(support_pct_remote - support_pct_tech, 1)")
        )
    )


def compare_key_modes(responses: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Count responses per work mode whose best-match and exact keys resolve to different rows.

    An exact key always resolves to the response's own attributes, so it needs no lookup: the keys
    differ if and only if the best match's attributes differ from the response's.
    """
    census = Census(responses, KeyMode.BEST_MATCH)

    def build_best_match_lookup(dimension: Dimension) -> Lookup:
        dimension_df, (ids, join_keys, demand, complete) = census.dimension(dimension)
        members = dimension_df.withColumnsRenamed(
            {name: f"best_{name}" for name in dimension.attributes}
        )
        best_matches = join_lookups(
            ids, Lookup(members, [dimension.key]), spread_by=join_keys
        )
        return Lookup(materialize(best_matches, "winners"), join_keys, demand, complete)

    def build_mismatch_sql(*attributes: str) -> str:
        return " OR ".join(
            f"{name} IS DISTINCT FROM best_{name}" for name in attributes
        )

    answers = Answers(responses)
    time_key_differs = time_key(answers.record_date(), year) != month_id(year, lit(1))
    response_attributes = responses.select(
        ROW_IDX,
        *answers.attributes(*PROFILE_ATTRIBUTES),
        *raw_probes(answers),
        time_key_differs.alias("other_month"),
    )
    conditions = {
        "n": "TRUE",
        "work_differs": build_mismatch_sql(*DIM_WORK.attributes),
        "hours_differ": build_mismatch_sql("weekly_hours"),
        "demo_differs": build_mismatch_sql(*DIM_DEMOGRAPHICS.attributes),
        "age_band_differs": build_mismatch_sql("age_band"),
        "time_differs": "other_month",
    }
    lookups = map_concurrently(
        responses.sparkSession, build_best_match_lookup, PROFILE_DIMENSIONS
    )
    return (
        join_lookups(response_attributes, *lookups, spread_by=[ROW_IDX])
        .groupBy("work_mode")
        .agg(
            *(
                expr(f"COUNT_IF({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
