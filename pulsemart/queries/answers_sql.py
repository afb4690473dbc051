"""DuckDB reference SQL for ``answers``, plus expressions shared with the other SQL modules.

The rules are duplicated here intentionally: reusing the library's lookup tables would let errors
in those tables go undetected.
"""

from __future__ import annotations

_SPACE = r"[\t-\r\x{85}\p{Z}]"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def number(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST({strip_whitespace(text)} AS DOUBLE)"
    is_numeric = f"regexp_full_match({strip_whitespace(text)}, '{pattern}')"
    return f"(CASE WHEN {is_numeric} AND isfinite({value}) THEN {value} END)"


def day(text: str) -> str:
    iso_pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    us_pattern = r"\d\d?/\d\d?/\d{4}"
    parsed = f"""CAST(CASE
        WHEN regexp_full_match({strip_whitespace(text)}, '{iso_pattern}')
            THEN try_strptime(left({strip_whitespace(text)}, 10), '%Y-%m-%d')
        WHEN regexp_full_match({strip_whitespace(text)}, '{us_pattern}')
            THEN try_strptime({strip_whitespace(text)}, '%m/%d/%Y') END AS DATE)"""
    return f"(CASE WHEN year({parsed}) BETWEEN 1678 AND 2261 THEN {parsed} END)"


def gender(text: str) -> str:
    return f"""CASE
        WHEN lower({strip_whitespace(text)}) IN ('male', 'm', 'man', 'masculino') THEN 'Male'
        WHEN lower({strip_whitespace(text)}) IN ('female', 'f', 'woman', 'femenino') THEN 'Female'
        ELSE 'Other' END"""


def age_band(text: str) -> str:
    age = f"trunc({number(text)})"
    return f"""CASE WHEN {age} IS NULL THEN 'Unknown' WHEN {age} < 18 THEN 'Under 18'
        WHEN {age} <= 25 THEN '18-25' WHEN {age} <= 35 THEN '26-35' WHEN {age} <= 45 THEN '36-45'
        WHEN {age} <= 55 THEN '46-55' WHEN {age} <= 65 THEN '56-65' ELSE '65+' END"""


def size_band(text: str) -> str:
    return f"""CASE
        WHEN regexp_matches(lower({text}), '1-5|micro') THEN 'Micro (1-5)'
        WHEN regexp_matches(lower({text}), '6-25|small') THEN 'Small (6-25)'
        WHEN regexp_matches(lower({text}), '26-100|medium') THEN 'Medium (26-100)'
        WHEN regexp_matches(lower({text}), '100-500') THEN 'Large (100-500)'
        WHEN regexp_matches(lower({text}), '500-1000') THEN 'Enterprise (500-1000)'
        WHEN regexp_matches(lower({text}), '1000[+-]|corporate') THEN 'Corporate (1000+)'
        ELSE 'Unknown' END"""


def rounded_hours(text: str) -> str:
    return f"TRY_CAST(round({number(text)}) AS INTEGER)"


def hours_label(
    hours: str, normal_label: str = "Normal", extended_label: str = "Extendido"
) -> str:
    labels = [
        "1. <=35h (Part-time)",
        f"2. 36-40h ({normal_label})",
        f"3. 41-45h ({extended_label})",
        "4. 46-50h (Sobre tiempo)",
        "5. >50h (Exceso)",
    ]
    band_index = " + ".join(f"({hours} > {bound})::INT" for bound in (35, 40, 45, 50))
    return f"COALESCE(({labels})[1 + {band_index}], '5. Sin datos')"


def recognized_stress(text: str) -> str:
    return f"""CASE WHEN {number(text)} IS NOT NULL THEN {_clamp_score(text)}
        WHEN lower({strip_whitespace(text)}) IN ('lowest', 'none', 'no', 'low') THEN 1
        WHEN lower({strip_whitespace(text)}) IN ('medium', 'moderate', 'mid') THEN 3
        WHEN lower({strip_whitespace(text)}) IN ('high', 'highest', 'extreme') THEN 5 END"""


def recognized_productivity(text: str) -> str:
    return _score_by_keyword(
        text,
        "very low|poor|1",
        "low|2",
        "medium|moderate|average|3",
        "high|good|4",
        "excellent|5",
    )


def recognized_balance(text: str) -> str:
    return _score_by_keyword(
        text,
        "very poor|very bad|1",
        "poor|bad|2",
        "neutral|average|3",
        "good|well|4",
        "excellent|5",
    )


def stress(text: str) -> str:
    return f"COALESCE({recognized_stress(text)}, 3)"


def productivity(text: str) -> str:
    return f"COALESCE({recognized_productivity(text)}, 3)"


def balance(text: str) -> str:
    return f"COALESCE({recognized_balance(text)}, 3)"


def any_affirmative(*texts: str) -> str:
    conditions = (
        f"lower({text}) IN ('yes', 'true', '1', 'available', 'offered')"
        for text in texts
    )
    return f"COALESCE({' OR '.join(conditions)}, FALSE)"


def yes_no(text: str, yes_label: str, no_label: str) -> str:
    return f"""CASE WHEN {text} IN ('Yes', '1', '1.0') OR lower({text}) = 'true' THEN '{yes_label}'
        WHEN {text} IN ('No', '0', '0.0') OR lower({text}) = 'false' THEN '{no_label}'
        ELSE 'Unknown' END"""


def pseudonym(age: str = "COALESCE(age, 'nan')") -> str:
    return f"left(sha256(row_idx || '_' || {age}), 16)"


def _clamp_score(text: str) -> str:
    return f"CAST(least(5, greatest(1, trunc({number(text)}))) AS INTEGER)"


def _score_by_keyword(text: str, *patterns: str) -> str:
    when_clauses = " ".join(
        f"WHEN regexp_matches(lower({text}), '{pattern}') THEN {score}"
        for score, pattern in enumerate(patterns, start=1)
    )
    return f"CASE WHEN {number(text)} IS NOT NULL THEN {_clamp_score(text)} {when_clauses} END"


def _default_if_zero(text: str, score: str) -> str:
    return f"CASE WHEN {number(text)} = 0 THEN 3 ELSE {score} END"


def _with_derived_columns(responses_sql: str) -> str:
    return f"""(SELECT *,
        round((6 - stress + balance + productivity) / 3 * 2, 2) AS wellbeing,
        CAST(IF(year(record_date) = 2024, 48 + month(record_date), 49) AS BIGINT) AS time_id,
        CAST(IF(has_support, 1, 5) AS BIGINT) AS support_id
    FROM ({responses_sql}))"""


CONFORMED_REMOTE = _with_derived_columns(f"""
    SELECT row_idx, {pseudonym()} AS employee_id,
        COALESCE(work_location, 'Unknown') AS work_mode,
        COALESCE(r.industry, 'Unknown') AS industry,
        COALESCE(employment_status, 'Unknown') AS role,
        {size_band("r.company_size")} AS company_size,
        {rounded_hours("hours_worked_per_week")} AS weekly_hours,
        {gender("r.gender")} AS gender,
        {age_band("age")} AS age_band,
        COALESCE(r.region, 'Unknown') AS region,
        'Unknown' AS country,
        {_default_if_zero("stress_level", stress("stress_level"))} AS stress,
        {_default_if_zero("work_life_balance", balance("work_life_balance"))} AS balance,
        {productivity("r.productivity")} AS productivity,
        {_default_if_zero("mental_health_condition", productivity("mental_health_condition"))}
            AS satisfaction,
        {any_affirmative("access_to_mental_health_resources")} AS has_support,
        {day("submitted_at")} AS record_date
    FROM remote_survey r""")

CONFORMED_TECH = _with_derived_columns(f"""
    SELECT row_idx, {pseudonym()} AS employee_id,
        {yes_no("remote_work", "Remote", "In-Person")} AS work_mode,
        {yes_no("tech_company", "Tech", "Non-Tech")} AS industry,
        'Unknown' AS role,
        {size_band("no_employees")} AS company_size,
        CAST(NULL AS INTEGER) AS weekly_hours,
        {gender("t.gender")} AS gender,
        {age_band("age")} AS age_band,
        COALESCE(state, 'Unknown') AS region,
        COALESCE(t.country, 'Unknown') AS country,
        {stress("work_interfere")} AS stress,
        {balance("no_employees")} AS balance,
        3 AS productivity,
        {productivity("treatment")} AS satisfaction,
        {any_affirmative("benefits", "care_options", "wellness_program", "seek_help")} AS has_support,
        CAST(NULL AS DATE) AS record_date
    FROM tech_survey t""")

CONFORMED_BOTH = f"""(
    SELECT 'remote_work' AS dataset, * FROM {CONFORMED_REMOTE}
    UNION ALL SELECT 'tech_survey', * FROM {CONFORMED_TECH})"""


def _recode_query(input_col: str, expr: str, output_col: str) -> str:
    return f"SELECT row_idx, r.{input_col} AS answer, {expr} AS {output_col} FROM remote_survey r"


COERCE_NUMERIC = f"""
    SELECT row_idx, {number("r.age")} AS age, {number("hours_worked_per_week")} AS hours,
        {number("years_of_experience")} AS experience
    FROM remote_survey r"""

COERCE_DATE = f"""
    SELECT row_idx, submitted_at, {day("submitted_at")} AS record_date FROM remote_survey"""

NORMALIZE_GENDER = _recode_query("gender", gender("r.gender"), "gender")

AGE_BAND = _recode_query("age", age_band("age"), "age_band")

COMPANY_SIZE_BAND = _recode_query(
    "company_size", size_band("company_size"), "size_band"
)

HOURS_BAND = _recode_query(
    "hours_worked_per_week",
    hours_label(rounded_hours("hours_worked_per_week")),
    "hours_band",
)

STRESS_SCORE = _recode_query("stress_level", stress("stress_level"), "score")

PRODUCTIVITY_SCORE = _recode_query(
    "productivity", productivity("productivity"), "score"
)

BALANCE_SCORE = _recode_query(
    "work_life_balance", balance("work_life_balance"), "score"
)

SATISFACTION_SCORE = f"SELECT dataset, row_idx, satisfaction FROM {CONFORMED_BOTH}"

WELLBEING_INDEX = f"""
    SELECT row_idx, stress, balance, productivity, satisfaction, wellbeing
    FROM {CONFORMED_REMOTE}"""

PSEUDONYMIZE = f"SELECT row_idx, employee_id FROM {CONFORMED_REMOTE}"

FILL_UNKNOWN = (
    f"SELECT row_idx, work_mode, industry, role, region FROM {CONFORMED_REMOTE}"
)

SUPPORT_FLAG = f"SELECT dataset, row_idx, has_support, support_id FROM {CONFORMED_BOTH}"

TIME_KEY = f"SELECT row_idx, record_date, time_id FROM {CONFORMED_REMOTE}"

RECODE_YES_NO = f"SELECT row_idx, work_mode, industry FROM {CONFORMED_TECH}"
