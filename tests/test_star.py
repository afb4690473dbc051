"""Tests for conforming survey responses and building the star schema."""

from __future__ import annotations

import datetime

from pulsemart.operators.conform import conform, score_responses
from pulsemart.operators.dimensions import build_time_dimension
from pulsemart.quality.constraints import (
    count_duplicate_keys,
    find_missing_foreign_keys,
)
from pulsemart.runtime.frames import create_small_dataframe
from tests.comparison import collect_sorted_rows

THREE_PROFILES = [
    {
        "work_location": "Remote",
        "industry": "Tech",
        "hours_worked_per_week": "30",
        "gender": "Female",
    },
    {
        "work_location": "Hybrid",
        "industry": "Health",
        "gender": "M",
        "submitted_at": "2019-03-15",
    },
    {
        "work_location": "Remote",
        "industry": "Tech",
        "hours_worked_per_week": "55",
        "gender": "male",
        "submitted_at": "2024-03-15",
        "access_to_mental_health_resources": "Yes",
    },
]


def test_conform_ignores_region_when_country_column_exists(spark):
    responses_df = create_small_dataframe(
        spark, [(0, "North", "Chile")], "row_idx bigint, Region string, Country string"
    )
    assert collect_sorted_rows(conform(responses_df, "region", "country")) == [
        (0, "Unknown", "Chile")
    ]


def test_conform_accepts_typed_columns_with_source_header_names(spark):
    responses_df = create_small_dataframe(
        spark,
        [(0, 32, datetime.date(2024, 5, 6))],
        "row_idx bigint, Age bigint, Date date",
    )
    assert collect_sorted_rows(
        conform(responses_df, "age_band", "employee_id", "record_date")
    ) == [(0, "26-35", "3998b224ba0821f8", datetime.date(2024, 5, 6))]


def test_scoring_uses_fallback_column_for_zero_or_missing_column_but_not_null(spark):
    responses_df = create_small_dataframe(
        spark,
        [(0, None, "High"), (1, "0", "High"), (2, "Low", "High")],
        "row_idx bigint, stress_level string, work_interfere string",
    )

    def collect_stress_scores(df):
        return [
            row.stress
            for row in score_responses(df, "row_idx").orderBy("row_idx").collect()
        ]

    assert collect_stress_scores(responses_df) == [3, 5, 1]
    assert collect_stress_scores(responses_df.drop("stress_level")) == [5, 5, 5]
    assert collect_stress_scores(responses_df.drop("work_interfere")) == [3, 3, 1]


def test_builds_time_dimension_for_given_year(spark):
    months = collect_sorted_rows(build_time_dimension(spark, 2025))
    assert len(months) == 12
    assert [months[i] for i in (0, 3, 5, 6, 11)] == [
        (61, 2025, 1, 1, 1),
        (64, 2025, 4, 2, 1),
        (66, 2025, 6, 2, 1),
        (67, 2025, 7, 3, 2),
        (72, 2025, 12, 4, 2),
    ]
