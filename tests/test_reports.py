"""Tests for report rounding, thresholds, row ordering and derived views."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pulsemart.plans import dashboard, standard_reports
from pulsemart.plans.report import Report, run_reports_single_scan
from pulsemart.sources.tables import read_archive
from tests import sample_data
from tests.comparison import collect_sorted_rows


def create_star_schema_by_industry(spark, row_counts):
    """Create a star schema of remote workers with identical wellbeing scores.

    ``row_counts`` maps each industry to its number of fact rows.
    """
    work_rows = [
        {"work_id": i, "work_mode": "Remote", "industry": name}
        for i, name in enumerate(row_counts)
    ]
    facts = [
        {"work_id": i, "wellbeing": 6.0}
        for i, n in enumerate(row_counts.values())
        for _ in range(n)
    ]
    return sample_data.star(spark, dim_work=work_rows, fact_wellbeing=facts)


def test_averages_round_half_up(spark):
    star = sample_data.star(
        spark, fact_wellbeing=[{"stress": 1}] * 39 + [{"stress": 2}, {}]
    )
    report = Report(by=(), measures=("n", "avg_stress", "avg_balance"))
    assert collect_sorted_rows(report.run(star)) == [(41, 1.03, None)]


def test_scorecard_compares_rounded_values_to_targets(spark):
    facts = [{"wellbeing": 6.99, "stress": 4, "has_support": False}]
    facts += [{"wellbeing": 7.0, "has_support": True}] * 4
    global_kpis_df = standard_reports.KPI_GLOBAL.run(
        sample_data.star(spark, fact_wellbeing=facts)
    )
    assert collect_sorted_rows(
        dashboard.build_scorecard(global_kpis_df).select("kpi", "value", "met")
    ) == [
        ("avg_wellbeing", 7.0, True),
        ("high_stress_pct", 20.0, False),
        ("productive_pct", 0.0, False),
        ("support_pct", 80.0, True),
    ]


def test_min_sample_size_is_inclusive(spark):
    ranking_df = standard_reports.WORST_REMOTE_INDUSTRIES.run(
        create_star_schema_by_industry(spark, {"a": 29, "b": 30})
    )
    assert [row.industry for row in ranking_df.collect()] == ["b"]


def test_limit_breaks_ties_by_name_with_nulls_last(spark):
    star = create_star_schema_by_industry(
        spark, dict.fromkeys([None, "b", "Z", "a"], 30)
    )
    ranking_df = replace(standard_reports.WORST_INDUSTRIES, limit=3).run(star)
    assert [row.industry for row in ranking_df.collect()] == ["Z", "a", "b"]


def test_limit_requires_sort_order():
    with pytest.raises(ValueError, match="order"):
        Report(by=("industry",), measures=("n",), limit=3)


def test_rows_are_sorted_by_row_number(spark, awkward_dir, join_strategy):
    rows = standard_reports.GENDER_BY_WORK_MODE.run(
        read_archive(spark, awkward_dir)
    ).collect()
    assert [row.row_no for row in rows] == list(range(1, len(rows) + 1))


def test_single_scan_reports_match_individual_runs(spark, awkward_dir, join_strategy):
    star = read_archive(spark, awkward_dir)
    reports = {
        "all": standard_reports.KPI_GLOBAL,
        "age": dashboard.WELLBEING_BY_AGE,
        "points": dashboard.HOURS_VS_WELLBEING,
        "kinds": Report(
            ("year", "support_type"), ("n", "support_pct"), {"country": "IS NULL"}
        ),
    }
    for name, result_df in run_reports_single_scan(star, reports).items():
        assert collect_sorted_rows(result_df) == collect_sorted_rows(
            reports[name].run(star)
        )
