"""Test column expressions with known examples and the boundary values of each band."""

from __future__ import annotations

import datetime
import hashlib
import itertools
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnotnull, lit

from pulsemart.functions import categories, keys, parsing, scores
from pulsemart.functions.matching import contains_any, strip
from pulsemart.functions.measures import rounded_ratio
from pulsemart.functions.moments import co_moment
from pulsemart.runtime.frames import create_small_dataframe
from tests.comparison import setting


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against an ``{expected: [inputs]}`` mapping."""

    def assert_results(column_fn, inputs_by_result, data_type="string"):
        expected = [
            (value, result)
            for result, values in inputs_by_result.items()
            for value in values
        ]
        input_df = create_small_dataframe(
            spark, [(value,) for value, _ in expected], f"value {data_type}"
        )
        actual = input_df.select("value", column_fn(col("value"))).collect()
        assert list(map(tuple, actual)) == expected

    return assert_results


def test_number_parsing(check):
    invalid_values = [
        None,
        "",
        ".",
        "e5",
        "37,5",
        "40h",
        "4d",
        "1_0",
        "0x10",
        "inf",
        "NaN",
        "３",
        "1e999",
        "4 0",
    ]
    check(
        parsing.to_number,
        {
            32: ["032", "+32", "32.", "3.2e1", "\t32\n", "\xa032\N{IDEOGRAPHIC SPACE}"],
            -0.5: ["-.5", "-5E-1"],
            1.7e308: ["1.7e308"],
            None: [*invalid_values, "9" * 5000, "-1e999"],
        },
    )


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    numbers=st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=20),
    days=st.lists(
        st.dates(datetime.date(1678, 1, 1), datetime.date(2261, 12, 31)), min_size=20
    ),
)
def test_numbers_and_dates_round_trip_through_strings(check, numbers, days):
    check(
        parsing.to_number,
        {number: [repr(number), f" {number:+.17e}"] for number in numbers},
    )
    check(
        parsing.to_date,
        {day: [str(day), f"{day.month}/{day.day}/{day.year}"] for day in days},
    )


def test_date_parsing_accepts_only_supported_years(spark):
    dates_df = spark.range(10_000).selectExpr(
        "id", "lpad(id, 4, '0') || '-06-15' AS text"
    )
    valid_rows = dates_df.where(isnotnull(parsing.to_date(col("text")))).collect()
    assert sorted(row.id for row in valid_rows) == list(range(1678, 2262))


def test_integer_parsing_rounds_half_away_from_zero(check):
    check(
        parsing.to_whole_number,
        {
            38: ["37.5", "38.49"],
            -3: ["-2.5"],
            0: ["0.49999999999999994"],
            2**31 - 1: ["2147483647.4"],
            None: ["2147483647.5", "1e300", "many", None],
        },
    )


def test_date_parsing(check):
    check(
        parsing.to_date,
        {
            datetime.date(2024, 3, 4): [
                "2024-03-04",
                "2024-03-04T23:59:59",
                "\xa003/04/2024\n",
                "3/4/2024",
            ],
            datetime.date(1678, 1, 1): ["1678-01-01 00:00:00"],
            datetime.date(2261, 12, 31): ["12/31/2261"],
            None: [
                *(None, "", "2024-02-30", "25/12/2024", "2024-3-4", "3/4/24"),
                "2024-03-04 24:00:00",
                *(
                    "2024-03-04 10:00",
                    "2024-03-04T10:00:00Z",
                    "1677-12-31",
                    "2262-01-01",
                ),
            ],
        },
    )


def test_date_parsing_supports_custom_formats(check):
    dotted_format = {r"(\d\d)\.(\d\d)\.(\d{4})": "$3-$2-$1"}
    check(
        lambda text: parsing.to_date(text, dotted_format),
        {datetime.date(2024, 12, 25): ["25.12.2024"]},
    )


def test_date_parsing_ignores_session_time_zone(spark, check):
    with setting(spark, "spark.sql.session.timeZone", "Pacific/Apia"):
        check(parsing.to_date, {datetime.date(2011, 12, 30): ["2011-12-30 12:00:00"]})


def test_strip_removes_only_leading_and_trailing_whitespace(check):
    trimmed = "a" + " " * 50_000 + "b"
    check(
        strip,
        {"a b": ["\xa0\ta b\r\n", "a b"], "": [" \n "], trimmed: [f" {trimmed} "]},
    )


def test_gender_normalization(check):
    check(
        categories.normalize_gender,
        {
            "Male": ["Male", "male", "M", "Man", "Masculino", "\tm\n"],
            "Female": ["Female", "FEMALE", "F", "\xa0Woman ", "Femenino"],
            "Other": [
                "Non-binary",
                "",
                "Prefer not to say",
                None,
                "Cis Male",
                "femenıno",
            ],
        },
    )


def test_age_bands(check):
    check(
        categories.age_band,
        {
            "Under 18": ["-29", "17", "17.99"],
            "18-25": ["18", "20", "25", "25.9"],
            "26-35": ["26", "30", "35"],
            "36-45": ["36", "40", "45"],
            "46-55": ["46", "50", "55"],
            "56-65": ["56", "60", "65.5"],
            "65+": ["66", "70", "100", "99999999999"],
            "Unknown": [None, "", "abc", "inf"],
        },
    )


def test_company_size_band_uses_first_matching_keyword(check):
    check(
        categories.company_size_band,
        {
            "Micro (1-5)": ["1-5", "11-50", "1001-5000", "MICRO"],
            "Small (6-25)": ["6-25", " Small "],
            "Medium (26-100)": ["26-100", "medium-sized"],
            "Large (100-500)": ["100-500"],
            "Enterprise (500-1000)": ["500-1000"],
            "Corporate (1000+)": ["1000+", "1000-5000", "corporate group"],
            "Unknown": [None, "Large", "More than 1000", "10000", "6–25"],
        },
    )


def test_hours_bands(check):
    bands = {
        "1. <=35h (Part-time)": [-5, 35],
        "2. 36-40h (Normal)": [36, 40],
        "3. 41-45h (Extendido)": [41, 45],
        "4. 46-50h (Sobre tiempo)": [46, 50],
        "5. >50h (Exceso)": [51, 2**31 - 1],
        "5. Sin datos": [None],
    }
    check(categories.hours_band, bands, "int")


def test_yes_no_recoding(check):
    check(
        lambda answer: categories.recode_yes_no(answer, "Remote", "In-Person"),
        {
            "Remote": ["Yes", "1", "1.0", "tRuE"],
            "In-Person": ["No", "0", "0.0", "FALSE"],
            "Unknown": [None, "yes", "NO", "Yes ", "Yes\n", "100"],
        },
    )


def test_support_answers_are_not_trimmed(check):
    check(
        categories.affirms,
        {True: ["YES", "offered", "1"], False: [" yes", "yes\n", "1.0", "Y", None]},
    )
    check(lambda answer: categories.affirms(answer, lit("true")), {True: [None, "No"]})
    check(lambda _: categories.affirms(), {False: ["Yes"]})


def test_stress_score_matches_whole_labels(check):
    check(
        scores.STRESS.score,
        {
            1: ["1", "Low", "none", "0", "-2"],
            3: ["3", "Medium", "Unknown", None, "very high", "Often", "4d"],
            4: ["4.9"],
            5: ["5", " HIGH\n", "9", "1e300"],
        },
    )


def test_productivity_score_uses_first_matching_keyword(check):
    check(
        scores.PRODUCTIVITY.score,
        {
            1: ["1", "0", "Very Low", "level 15", "1e999"],
            2: ["below average"],
            3: ["Average", None, "fine"],
            4: ["Very High", "very good"],
            5: ["5", "15", "Excellent", "z" * 20_000 + " excellent"],
        },
    )


def test_balance_score_uses_first_matching_keyword(check):
    check(
        scores.BALANCE.score,
        {
            1: ["26-100", "very bad"],
            2: ["6-25", "Poor"],
            3: ["Very Low"],
            4: ["very well", "unwell"],
        },
    )


def test_scale_supports_custom_keywords(check):
    scale = scores.Scale({1: ["pésimo"], 5: ["a+"]}, contains_any)
    check(scale.recognize, {1: ["PÉSIMO"], 5: ["grade A+"], None: ["aa"]})


def test_skipped_answers(check):
    check(
        lambda answer: scores.is_skipped(answer).eqNullSafe(True),
        {True: ["0", " -0.0 ", "0e5", "False\n"], False: [None, "", ".5", "no", "0x0"]},
    )


def test_wellbeing_index_for_all_score_combinations(spark):
    scores_df = create_small_dataframe(
        spark, itertools.product(range(1, 6), repeat=3), "s int, b int, p int"
    )
    for s, b, p, index in scores_df.select(
        "*", scores.wellbeing_index(*map(col, "sbp"))
    ).collect():
        assert index == round((6 - s + b + p) / 3 * 2, 2)


def test_wellbeing_index_is_clamped_and_propagates_nulls(check):
    expected = {1.0: [30], 10.0: [-30], None: [None]}
    check(
        lambda stress: scores.wellbeing_index(stress, lit(3), lit(3)), expected, "int"
    )


def test_pseudonyms(check):
    check(keys.pseudonym, {"9f86d081884c7d65": ["test"], "3998b224ba0821f8": ["0_32"]})
    salted_hash = hashlib.sha256("pepperñ".encode()).hexdigest()[:16]
    check(lambda text: keys.pseudonym(text, salt="pepper"), {salted_hash: ["ñ"]})


def test_time_keys(check):
    dates_by_key = {
        51: [datetime.date(2024, 3, 15)],
        49: [None, datetime.date(2019, 3, 15)],
    }
    check(keys.time_key, dates_by_key, "date")
    check(
        lambda day: keys.time_key(day, 2025),
        {72: [datetime.date(2025, 12, 1)], 61: [None]},
        "date",
    )


def test_distinct_rows_have_distinct_fingerprints(spark):
    values = [
        None,
        "",
        ",",
        "a",
        "a,",
        "null",
        "\0",
        "\xff",
        "\xfe",
        "\N{REPLACEMENT CHARACTER}",
    ]
    pairs = list(itertools.product(values, repeat=2))
    df = create_small_dataframe(spark, pairs * 2, "a string, b string").repartition(2)
    assert df.select(keys.fingerprint("a", "b")).distinct().count() == len(pairs)


def test_rounded_ratio_matches_decimal_half_up_rounding(spark):
    cases = [
        *itertools.product(range(-60, 61), (1, 3, 8, 40, 200)),
        (5 * 10**15 - 1, 10**18),
    ]
    ratios_df = create_small_dataframe(spark, cases, "a bigint, b bigint").selectExpr(
        "*", rounded_ratio("a", "b", 2)
    )
    for a, b, ratio in ratios_df.collect():
        assert ratio == float((Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert spark.sql(f"SELECT {rounded_ratio('1', '0', 2)}").first()[0] is None


def test_co_moment_avoids_catastrophic_cancellation(spark):
    values = [2_000_000_000, 2_000_000_001]
    sum_of_squares = sum(value**2 for value in values)
    total = sum(values)
    co_moment_sql = co_moment("2", str(sum_of_squares), str(total), str(total))
    assert spark.sql(f"SELECT {co_moment_sql}").first()[0] == 0.5
