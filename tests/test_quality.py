"""Tests for data quality rules, covering both passing and failing inputs."""

from __future__ import annotations

import random

import pytest

from pulsemart.jobs.validate import SCREENED_TABLE, run_validation_checks, quarantine
from pulsemart.quality.constraints import summarize_constraint_violations
from pulsemart.quality.suites import check_files_together, check_tables
from pulsemart.sources.deliveries import parse_deliveries
from pulsemart.sources.stores import ParquetStore
from pulsemart.sources.tables import DELIVERIES_DDL
from tests import sample_data
from tests.comparison import collect_sorted_rows
from tests.event_log import recorded

VALID_RESPONSE = {
    "work_location": "Remote",
    "mental_health_condition": "None",
    "age": "18",
    "gender": "f",
    "hours_worked_per_week": "80",
}


def collect_failed_rules(checks_df):
    return {row.rule for row in checks_df.collect() if row.status == "FAIL"}


@pytest.mark.parametrize(
    ("rows", "failures"),
    [
        ([VALID_RESPONSE, {}], set()),
        ([VALID_RESPONSE, {}, {}], {"no_duplicates"}),
        ([{**VALID_RESPONSE, "age": None}], {"has_age"}),
        ([{**VALID_RESPONSE, "age": "80.5"}], {"age_in_range"}),
        ([{**VALID_RESPONSE, "age": "thirty"}], {"age_in_range"}),
        ([{**VALID_RESPONSE, "hours_worked_per_week": "0"}], {"hours_in_range"}),
        (
            [],
            {
                "has_rows",
                "has_work_location",
                "has_mental_health_condition",
                "has_age",
                "has_gender",
            },
        ),
    ],
)
def test_remote_work_suite_reports_expected_failures(spark, rows, failures):
    checks_df = check_tables({"remote_work": sample_data.responses(spark, rows)})
    assert collect_failed_rules(checks_df) == failures


def test_skips_rules_for_missing_columns(spark):
    gender_only_df = sample_data.responses(spark, [VALID_RESPONSE]).select(
        "row_idx", "gender"
    )
    assert collect_sorted_rows(
        check_tables({"remote_work": gender_only_df}).drop("dataset")
    ) == [
        ("has_gender", "PASS", 3, 4),
        ("has_rows", "PASS", 3, 4),
        ("min_columns", "FAIL", 3, 4),
        ("no_duplicates", "PASS", 3, 4),
    ]


def test_detects_duplicates_across_files_with_different_schemas(spark):
    files = [
        {"file_id": 1, "dataset": "tech_survey", "content": "Age,Gender\n30,f\n"},
        {
            "file_id": 2,
            "dataset": "tech_survey",
            "content": "Gender,state,Age\nf,NA,30\n",
        },
    ]
    parsed = parse_deliveries(sample_data.create_df(spark, DELIVERIES_DDL, files))
    assert collect_failed_rules(
        check_files_together(parsed).where("dataset = 'tech_survey'")
    ) == {
        "no_duplicates",
        "min_columns",
    }


def test_survey_without_files_fails_validation(spark):
    parsed = parse_deliveries(sample_data.create_df(spark, DELIVERIES_DDL, []))
    failed_checks_df = check_files_together(parsed).where("status = 'FAIL'")
    assert collect_sorted_rows(failed_checks_df.select("dataset", "rule")) == [
        ("remote_work", "has_rows"),
        ("remote_work", "min_columns"),
        ("tech_survey", "has_rows"),
        ("tech_survey", "min_columns"),
    ]


@pytest.mark.parametrize(
    ("rows", "passed"),
    [([VALID_RESPONSE], True), ([VALID_RESPONSE, VALID_RESPONSE], False)],
)
def test_failed_validation_logs_warning_without_raising(spark, caplog, rows, passed):
    result_df = run_validation_checks(
        check_tables({"remote_work": sample_data.responses(spark, rows)})
    )
    assert {row.all_passed for row in result_df.collect()} == {passed}
    assert ("no_duplicates" in caplog.text) != passed


def test_quarantine_writes_both_partitions_and_overwrites_on_rerun(spark, tmp_path):
    store = ParquetStore(spark, tmp_path)
    responses_df = sample_data.responses(
        spark, [VALID_RESPONSE, VALID_RESPONSE, {"age": "9"}, {"region": "é" * 51}, {}]
    )
    screened_df = quarantine(responses_df, store)
    assert collect_sorted_rows(
        screened_df.select(responses_df.columns)
    ) == collect_sorted_rows(responses_df)
    quarantined_df = spark.read.parquet(
        f"{store.path(SCREENED_TABLE)}/status=quarantined"
    )
    assert collect_sorted_rows(quarantined_df.select("row_idx", "reason")) == [
        (1, "duplicate"),
        (2, "age"),
        (3, "too_long"),
    ]

    assert collect_sorted_rows(
        quarantine(responses_df.limit(1), store).select("status")
    ) == [("accepted",)]


def test_quarantine_does_not_shuffle_or_sort_unique_responses(
    spark, tmp_path, no_broadcast
):
    rng = random.Random(0)
    unique_rows = [{"job_title": rng.randbytes(500).hex()} for _ in range(2000)]
    responses_df = sample_data.responses(
        spark, [*unique_rows, *unique_rows[:20], {"age": "9"}]
    )
    with recorded(spark, tmp_path / "log") as event_log:
        screened_df = quarantine(responses_df, ParquetStore(spark, tmp_path / "store"))
    assert screened_df.count() == 2021
    assert collect_sorted_rows(
        screened_df.where("status = 'quarantined'").select("row_idx", "reason")
    ) == [*((row_idx, "duplicate") for row_idx in range(2000, 2020)), (2020, "age")]
    assert event_log.bytes_shuffled() < 250 * len(unique_rows)
    assert not any(
        "Sort [status" in str(event.get("sparkPlanInfo")) for event in event_log
    )


def test_reports_row_level_unique_and_foreign_key_violations(spark):
    support_rows = [
        {"support_id": i, "support_type": "Coach", "available": True} for i in (1, 2)
    ]
    fact = dict.fromkeys(
        ["work_id", "demo_id", "time_id", "stress", "balance", "productivity"], 1
    )
    fact |= {"employee_id": "e", "support_id": 3, "wellbeing": 2.0, "satisfaction": 6}
    star = sample_data.star(
        spark, dim_support=support_rows, fact_wellbeing=[fact, fact]
    )
    partial_star = {name: star[name] for name in ("dim_support", "fact_wellbeing")}
    assert collect_sorted_rows(summarize_constraint_violations(partial_star)) == [
        ("dim_support", "natural key", "unique", 1),
        ("fact_wellbeing", "has_support", "not_null", 2),
        ("fact_wellbeing", "satisfaction", "range", 2),
        ("fact_wellbeing", "support_id", "foreign_key", 2),
    ]
