"""Tests for queries against hand-computed results, covering nulls, ties and boundary values."""

from __future__ import annotations

import pytest

from pulsemart.queries import analytics, files, quality, reports, star
from pulsemart.sources.stores import ParquetStore
from tests import sample_data
from tests.comparison import collect_sorted_rows


@pytest.fixture
def folder_of(tmp_path):
    """Return a helper that writes the given tables to a data directory.

    Responses and deliveries are assigned sequential IDs in input order.
    """

    def write_tables(**tables):
        for name in {"remote_survey", "tech_survey", "survey_files"} & set(tables):
            tables[name] = [
                {"row_idx": i, "file_id": i, **row}
                for i, row in enumerate(tables[name])
            ]
        return sample_data.write_data_folder(tmp_path, tables)

    return write_tables


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def test_calendar_rollup(spark, folder_of):
    months = [(1, 2021, 1, 1, 1), (2, 2022, 1, 1, 1), (3, 2022, 4, 2, 1)]
    data_dir = folder_of(
        archive_time=rows("time_id year month quarter half", *months),
        archive_fact=rows(
            "time_id wellbeing stress has_support productivity",
            (1, 4.0, 4, True, 3),
            (1, 4.01, 3, None, 4),
            (2, 6.0, None, False, 5),
            (3, None, 5, True, None),
            (9, 9.0, 5, True, 5),
            (None, 9.0, 5, True, 5),
        ),
    )
    assert collect_sorted_rows(reports.kpi_calendar_rollup(spark, data_dir)) == [
        ("half", 2021, 1, 2, 4.01, 50, 50, 50, None),
        ("half", 2022, 1, 2, 6, 50, 50, 50, 1.99),
        ("month", 2021, 1, 2, 4.01, 50, 50, 50, None),
        ("month", 2022, 1, 1, 6, 0, 0, 100, 1.99),
        ("month", 2022, 4, 1, None, 100, 100, 0, None),
        ("quarter", 2021, 1, 2, 4.01, 50, 50, 50, None),
        ("quarter", 2022, 1, 1, 6, 0, 0, 100, 1.99),
        ("quarter", 2022, 2, 1, None, 100, 100, 0, None),
        ("year", 2021, 1, 2, 4.01, 50, 50, 50, None),
        ("year", 2022, 1, 2, 6, 50, 50, 50, 1.99),
    ]


def test_segment_cube_suppresses_groups_under_ten_but_includes_them_in_totals(
    spark, folder_of
):
    fact_columns = "work_id demo_id wellbeing stress"
    data_dir = folder_of(
        archive_work=rows("work_id work_mode industry", (1, "Remote", None)),
        archive_demographics=rows(
            "demo_id gender age_band", (1, "Male", "65+"), (2, "male", None)
        ),
        archive_fact=rows(
            fact_columns, *[(1, 1, 2.0, 4)] * 10, *[(1, 2, None, 3)] * 9, (1, 3, 9.0, 5)
        ),
    )
    cells = {
        row[0]: row[1:]
        for row in collect_sorted_rows(reports.kpi_segment_cube(spark, data_dir))
    }
    assert len(cells) == 16
    assert cells["all"] == cells["industry"] == (None, None, None, None, 19, 2, 52.6)
    assert cells["age_band"] == (None, None, None, "65+", 10, 2, 100)
    assert cells["work_mode,industry,gender"] == (
        "Remote",
        None,
        "Male",
        None,
        10,
        2,
        100,
    )


def test_stress_matrix(spark, folder_of):
    genders = enumerate(["Male", "Female", "Other", "female", None])
    facts = [
        *[(1, 0, 1)] * 7,
        (1, 0, 2),
        (1, 1, None),
        (2, 2, 9),
        (2, 3, 1),
        (3, 4, 1),
        (4, 0, 1),
    ]
    data_dir = folder_of(
        archive_work=rows("work_id industry", (1, "Mining"), (2, None), (3, "Retail")),
        archive_demographics=rows("demo_id gender", *genders),
        archive_fact=rows("work_id demo_id stress", *facts),
    )
    assert collect_sorted_rows(reports.stress_matrix(spark, data_dir)) == [
        ("Mining", 9, 1.13, None, None),
        (None, 1, None, None, 9),
    ]


def test_known_hours_bands(spark, folder_of):
    hours = [-5, 35, 36, 40, 41, 45, 46, 50, 51]
    work_rows = [*((h, "Remote", h) for h in hours), (1, "Remote", None), (2, None, 35)]
    data_dir = folder_of(
        archive_work=rows("work_id work_mode weekly_hours", *work_rows),
        archive_fact=rows(
            "work_id stress wellbeing", *((i, i % 5, 5.0) for i, *_ in work_rows)
        ),
    )
    assert list(map(tuple, reports.hours_band_known(spark, data_dir).collect())) == [
        ("Remote", "1. <=35h (Part-time)", 2, 5, 0, None, 1),
        ("Remote", "2. 36-40h (Full-time normal)", 2, 5, 0.5, None, 2),
        ("Remote", "3. 41-45h (Full-time más)", 2, 5, 0.5, None, 3),
        ("Remote", "4. 46-50h (Sobre tiempo)", 2, 5, 0.5, None, 4),
        ("Remote", "5. >50h (Exceso)", 1, 5, 1, None, 5),
        (None, "1. <=35h (Part-time)", 1, 5, 2, None, 6),
    ]


def test_support_effect_reverses_after_stratification(spark, folder_of):
    work_rows = [
        (1, "Remote", "Art"),
        (2, "Remote", None),
        (3, "Remote", "Law"),
        (4, "Hybrid", "Law"),
    ]
    facts = (
        [(1, True, 2)] * 3
        + [(1, False, 1), (2, True, 9), (2, False, 5)]
        + [(3, False, 5)] * 2
    )
    data_dir = folder_of(
        archive_work=rows("work_id work_mode industry", *work_rows),
        archive_fact=rows(
            "work_id has_support productivity",
            *facts,
            (3, True, None),
            (3, None, 1),
            (4, True, 1),
        ),
    )
    assert collect_sorted_rows(analytics.support_effect_adjusted(spark, data_dir)) == [
        ("Remote", 2, 6, -0.25, 2)
    ]


def test_survey_comparison(spark, folder_of):
    remote_rows = [
        ("Remote", "f", "YES"),
        *[("Remote", " Woman", "no")] * 15,
        (None, None, None),
    ]
    tech_rows = [
        ("Yes", "female", "Yes"),
        ("1", "F", "Yes"),
        ("Yes", "F", None),
        ("No", "m", "Yes"),
    ]
    data_dir = folder_of(
        remote_survey=rows(
            "work_location gender access_to_mental_health_resources", *remote_rows
        ),
        tech_survey=rows("remote_work gender benefits", *tech_rows),
    )
    assert collect_sorted_rows(analytics.survey_comparison(spark, data_dir)) == [
        ("In-Person", "Unknown", "Male", 0, 1, None, 100, None),
        ("Remote", "Unknown", "Female", 16, 3, 6.3, 66.7, -60.4),
        ("Unknown", "Unknown", "Other", 1, 0, 0, None, None),
    ]


def test_key_mode_disagreement(spark, folder_of):
    responses = rows(
        "work_location industry hours_worked_per_week gender region age submitted_at",
        ("Remote", "Law", None, "Male", "Asia", "30", "2024-01-31"),
        ("Remote", "Law", "40", "Male", "Asia", "60", "2024-02-01"),
        ("Remote", "LAW", None, "f", "Asia", "30", "2023-05-01"),
        (None, "Mining", "40", "Female", "Europe", "60", None),
    )
    assert collect_sorted_rows(
        analytics.key_mode_disagreement(spark, folder_of(remote_survey=responses))
    ) == [
        ("Remote", 3, 2, 1, 2, 1, 1),
        ("Unknown", 1, 0, 0, 0, 0, 0),
    ]


def test_exact_key_join(spark, folder_of):
    attributes = "work_mode industry role company_size age_band region country"
    defaults = dict.fromkeys(attributes.split(), "Unknown")
    work_rows = [{"work_id": 9}, {"work_id": 4}, {"work_id": 1, "role": None}]
    data_dir = folder_of(
        archive_work=[
            defaults | row for row in [*work_rows, {"work_id": 7, "weekly_hours": 40}]
        ],
        archive_demographics=[defaults | {"demo_id": 3, "gender": "Other"}],
        remote_survey=[
            {},
            {"hours_worked_per_week": "39.5", "gender": "m"},
            {"industry": "unknown"},
        ],
    )
    assert collect_sorted_rows(star.exact_key_join(spark, data_dir)) == [
        (0, 4, 3),
        (1, 7, None),
        (2, None, 3),
    ]


def test_duplicates(spark, folder_of):
    ages = [None, "", "30", "30 ", "é", "e\N{COMBINING ACUTE ACCENT}", None, "30", None]
    data_dir = folder_of(
        remote_survey=[{"age": age} for age in ages],
        tech_survey=[{"age": "30"}, {"gender": "30"}],
    )
    assert collect_sorted_rows(quality.dq_duplicates(spark, data_dir)) == [
        ("remote_work", 0, 8, 3),
        ("remote_work", 2, 7, 2),
    ]


def test_fill_rates(spark, folder_of):
    data_dir = folder_of(
        remote_survey=[{"age": "", "gender": " 😕é "}, {"gender": "N/A"}, {}]
    )
    profile = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(quality.dq_has_values(spark, data_dir))
    }
    assert len(profile) == 16 + 26
    assert profile["remote_work", "age"] == (3, 1, True, 0)
    assert profile["remote_work", "gender"] == (3, 2, True, 4)
    assert profile["remote_work", "region"] == (3, 0, False, None)
    assert profile["tech_survey", "age"] == (0, 0, False, None)


def test_range_violations(spark, folder_of):
    answers = [("18", "80"), (" 80 ", "0.5"), (None, None), ("80.5", "0"), ("17.9", "")]
    data_dir = folder_of(
        remote_survey=rows("age hours_worked_per_week", *answers),
        tech_survey=[{"age": "old"}],
    )
    assert collect_sorted_rows(quality.dq_ranges(spark, data_dir)) == [
        ("remote_work", 3, "age", "80.5", "too_high"),
        ("remote_work", 3, "hours_worked_per_week", "0", "too_low"),
        ("remote_work", 4, "age", "17.9", "too_low"),
        ("remote_work", 4, "hours_worked_per_week", "", "not_a_number"),
        ("tech_survey", 0, "age", "old", "not_a_number"),
    ]


def test_defaulted_answers(spark, folder_of):
    answers = [
        ("Medium", "0", "0"),
        ("meh", "3", None),
        ("meh", "good", "9"),
        ("Meh", "1", "low"),
    ]
    data_dir = folder_of(
        remote_survey=rows("stress_level work_life_balance productivity", *answers)
    )
    assert collect_sorted_rows(quality.dq_defaulted_answers(spark, data_dir)) == [
        ("productivity", None, 1, 25),
        ("stress_level", "Meh", 1, 25),
        ("stress_level", "meh", 2, 50),
        ("work_life_balance", "0", 1, 25),
    ]


def test_suite_per_file(spark, folder_of):
    deliveries = [
        ("remote_work", "Age,gender,a,b,c,d,e,f,g,h\n"),
        ("tech_survey", "Gender,Age,x\nNA,81,1\n,81,1\nf,30,1,surplus\n"),
    ]
    data_dir = folder_of(survey_files=rows("dataset content", *deliveries))
    assert collect_sorted_rows(
        quality.dq_suite_per_file(spark, data_dir).drop("dataset")
    ) == [
        (0, "age_in_range", "PASS", 3, 5),
        (0, "has_age", "FAIL", 3, 5),
        (0, "has_rows", "FAIL", 3, 5),
        (0, "min_columns", "PASS", 3, 5),
        (0, "no_duplicates", "PASS", 3, 5),
        (1, "age_in_range", "FAIL", 1, 5),
        (1, "has_gender", "FAIL", 1, 5),
        (1, "has_rows", "PASS", 1, 5),
        (1, "min_columns", "FAIL", 1, 5),
        (1, "no_duplicates", "FAIL", 1, 5),
    ]


def test_validate_files_together(spark, folder_of):
    contents = [
        "Age,x,y\n30,1,\n30,,1\nold\n",
        "y,Age,Age,x\nNA,30,99,1\n",
        "Age,timestamp\n30,d\n",
        "Age,Date\n30,d\nold,\n",
        "age,a,b,c,d\n",
    ]
    data_dir = folder_of(
        survey_files=[{"dataset": "remote_work", "content": c} for c in contents]
    )
    assert collect_sorted_rows(quality.validate_files_together(spark, data_dir)) == [
        ("remote_work", "age_in_range", 2, "FAIL", 3, 5, False),
        ("remote_work", "has_age", 7, "PASS", 3, 5, False),
        ("remote_work", "has_rows", 7, "PASS", 3, 5, False),
        ("remote_work", "min_columns", 10, "PASS", 3, 5, False),
        ("remote_work", "no_duplicates", 2, "FAIL", 3, 5, False),
        ("tech_survey", "has_rows", 0, "FAIL", 1, 3, False),
        ("tech_survey", "min_columns", 0, "FAIL", 1, 3, False),
        ("tech_survey", "no_duplicates", 0, "PASS", 1, 3, False),
    ]


def test_csv_scan_parses_null_markers_and_quarantines_malformed_records(
    spark, folder_of
):
    null_markers = (
        '""|#N/A|#N/A N/A|#NA|-1.#IND|-1.#QNAN|-NaN|-nan|1.#IND|1.#QNAN|<NA>|N/A|NA|NULL|NaN|None|'
        "n/a|nan|null"
    ).split("|")
    content = "\n".join(["Years_of_Experience", *null_markers, "none", " NA", "1,2"])
    data_dir = folder_of(survey_files=[{"dataset": "remote_work", "content": content}])
    records_df = files.csv_scan_remote(spark, data_dir, f"{data_dir}/aside")
    assert collect_sorted_rows(
        records_df.select("record_no", "years_of_experience")
    ) == list(enumerate([None] * 19 + ["none", " NA"]))
    quarantined_df = ParquetStore(spark, f"{data_dir}/aside").read(
        "remote_work_set_aside"
    )
    assert collect_sorted_rows(quarantined_df) == [(0, "remote_work", 0, "1,2")]
