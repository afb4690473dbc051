"""DuckDB SQL equivalents of the ``quality`` queries."""

from __future__ import annotations

from pulsemart.queries import answers_sql as rules
from pulsemart.queries.files_sql import PARSED_FILES, cell, has
from pulsemart.surveys import REMOTE_WORK, SURVEYS, TECH_SURVEY, Survey


def answers(survey: Survey) -> str:
    return ", ".join(f'"{column}"' for column in survey.answers)


def bad_age(column: str = "age") -> str:
    return f"({column} IS NOT NULL AND ({rules.number(column)} BETWEEN 18 AND 80) IS NOT TRUE)"


def bad_hours(column: str = "hours_worked_per_week") -> str:
    value = rules.number(column)
    return f"({column} IS NOT NULL AND ({value} > 0 AND {value} <= 80) IS NOT TRUE)"


def _no_rows_match(condition: str) -> str:
    return f"count(*) FILTER ({condition}) = 0"


def _suite(survey: Survey, min_columns: int, **extra_checks: str) -> str:
    checks = {
        "has_rows": "count(*) > 0",
        "min_columns": f"{len(survey.answers)} >= {min_columns}",
        "no_duplicates": f"count(DISTINCT ({answers(survey)})) = count(*)",
        "has_gender": "count(gender) > 0",
        "age_in_range": _no_rows_match(bad_age()),
        **extra_checks,
    }
    return f"""SELECT '{survey.dataset}' AS dataset, unnest({list(checks)}) AS rule,
        unnest([{", ".join(checks.values())}]) AS passed FROM {survey.table}"""


def _rule_summary_columns(partition_by: str) -> str:
    return f"""rule, IF(passed, 'PASS', 'FAIL') AS status,
        count(*) FILTER (passed) OVER (PARTITION BY {partition_by}) AS rules_passed,
        count(*) OVER (PARTITION BY {partition_by}) AS rules_total"""


_REMOTE_SUITE = _suite(
    REMOTE_WORK,
    10,
    has_work_location="count(work_location) > 0",
    has_mental_health_condition="count(mental_health_condition) > 0",
    has_age="count(age) > 0",
    hours_in_range=_no_rows_match(bad_hours()),
)

VALIDATE_SURVEYS = f"""
    SELECT dataset, {_rule_summary_columns("dataset")}, bool_and(passed) OVER () AS all_passed
    FROM ({_REMOTE_SUITE} UNION ALL {_suite(TECH_SURVEY, 15)})"""

DQ_MISSING_COLUMNS = f"{PARSED_FILES} SELECT * FROM lacking"


def _if_present(column: str, check: str, remote_only: bool = True) -> str:
    dataset_filter = "dataset = 'remote_work'" if remote_only else "TRUE"
    return f"IF({has(column)} AND {dataset_filter}, {check}, NULL)"


def _has_values(column: str, remote_only: bool = True) -> str:
    return _if_present(column, f"count({cell(column)}) > 0", remote_only)


_FILE_RULES = {
    "has_rows": "count(cells) > 0",
    "min_columns": "len(header) >= IF(dataset = 'remote_work', 10, 15)",
    "no_duplicates": "count(DISTINCT cells) = count(cells)",
    "has_work_location": _has_values("Work_Location"),
    "has_mental_health_condition": _has_values("Mental_Health_Condition"),
    "has_age": _has_values("Age"),
    "has_gender": _has_values("Gender", remote_only=False),
    "age_in_range": _if_present(
        "Age", _no_rows_match(bad_age(cell("Age"))), remote_only=False
    ),
    "hours_in_range": _if_present(
        "Hours_Worked_Per_Week",
        _no_rows_match(bad_hours(cell("Hours_Worked_Per_Week"))),
    ),
}

DQ_SUITE_PER_FILE = f"""{PARSED_FILES}
    SELECT file_id, dataset, {_rule_summary_columns("file_id")} FROM (
        SELECT file_id, dataset, unnest({list(_FILE_RULES)}) AS rule,
            unnest([{", ".join(_FILE_RULES.values())}]) AS passed
        FROM files LEFT JOIN (SELECT file_id, cells FROM records) USING (file_id)
        GROUP BY file_id, dataset, header)
    WHERE passed IS NOT NULL"""


def _dataset_rule(
    rule: str, column: str, condition: str, comparison: str, remote_only: bool = True
) -> str:
    return f"""
        SELECT dataset, '{rule}', observed, observed {comparison} FROM (
            SELECT dataset,
                (SELECT count(*) FROM records WHERE dataset = n.dataset AND {condition}) AS observed
            FROM names n
            WHERE name = '{column}' AND (dataset = 'remote_work' OR NOT {remote_only}))"""


def _dataset_has_values_rule(column: str, remote_only: bool = True) -> str:
    return _dataset_rule(
        f"has_{column.lower()}",
        column,
        f"{cell(column)} IS NOT NULL",
        "> 0",
        remote_only,
    )


_HOURS_COLUMN = "Hours_Worked_Per_Week"
_DATASET_RULES = (
    _dataset_has_values_rule("Work_Location"),
    _dataset_has_values_rule("Mental_Health_Condition"),
    _dataset_has_values_rule("Age"),
    _dataset_has_values_rule("Gender", remote_only=False),
    _dataset_rule(
        "age_in_range", "Age", bad_age(cell("Age")), "= 0", remote_only=False
    ),
    _dataset_rule(
        "hours_in_range", _HOURS_COLUMN, bad_hours(cell(_HOURS_COLUMN)), "= 0"
    ),
)

VALIDATE_FILES_TOGETHER = f"""{PARSED_FILES},
    names AS (SELECT DISTINCT dataset, unnest(header) AS name FROM files),
    aligned AS (
        SELECT dataset, list(cells[list_position(header, name)] ORDER BY name) AS record
        FROM records JOIN names USING (dataset) GROUP BY dataset, row_idx
    ), sizes AS (
        SELECT dataset,
            (SELECT count(*) FROM aligned WHERE dataset = d.dataset) AS n,
            (SELECT count(*) FROM names WHERE dataset = d.dataset) AS width,
            (SELECT count(DISTINCT record) FROM aligned WHERE dataset = d.dataset) AS unlike
        FROM (VALUES ('remote_work'), ('tech_survey')) d(dataset)
    ), outcomes AS (
        SELECT dataset, unnest(['has_rows', 'min_columns', 'no_duplicates']) AS rule,
            unnest([n, width, n - unlike]) AS observed,
            unnest([n > 0, width >= IF(dataset = 'remote_work', 10, 15), n = unlike]) AS passed
        FROM sizes UNION ALL {" UNION ALL ".join(_DATASET_RULES)})
    SELECT dataset, rule, observed, status, rules_passed, rules_total, all_passed FROM (
        SELECT dataset, observed, {_rule_summary_columns("dataset")}, bool_and(passed) OVER () AS all_passed
        FROM outcomes)"""

DQ_DUPLICATES = " UNION ALL ".join(
    f"""SELECT '{survey.dataset}' AS dataset, min(row_idx) AS first_row_idx,
        max(row_idx) AS last_row_idx, count(*) AS copies
    FROM {survey.table} GROUP BY {answers(survey)} HAVING count(*) > 1"""
    for survey in SURVEYS
)

DQ_HAS_VALUES = " UNION ALL ".join(
    f"""SELECT '{survey.dataset}' AS dataset, '{column}' AS column_name, count(*) AS n,
        count("{column}") AS non_null, non_null > 0 AS has_values,
        max(length("{column}"))::INTEGER AS max_length
    FROM {survey.table}""" for survey in SURVEYS for column in survey.answers
)

DQ_RANGES = " UNION ALL ".join(
    f"""SELECT '{survey.dataset}' AS dataset, row_idx, '{column}' AS column_name, {column} AS answer,
        CASE WHEN {rules.number(column)} IS NULL THEN 'not_a_number'
            WHEN {rules.number(column)} > 80 THEN 'too_high' ELSE 'too_low' END AS reason
    FROM {survey.table} WHERE {is_invalid}"""
    for survey, column, is_invalid in [
        (REMOTE_WORK, "age", bad_age()),
        (REMOTE_WORK, "hours_worked_per_week", bad_hours()),
        (TECH_SURVEY, "age", bad_age()),
    ]
)

DQ_DEFAULTED_ANSWERS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column} AS answer, count(*) AS n,
        100 * count(*) / (SELECT count(*) FROM remote_survey) AS pct
    FROM remote_survey
    WHERE {parse_answer(column)} IS NULL OR ({zero_is_missing} AND {rules.number(column)} = 0)
    GROUP BY {column}"""
    for column, parse_answer, zero_is_missing in [
        ("stress_level", rules.recognized_stress, True),
        ("work_life_balance", rules.recognized_balance, True),
        ("productivity", rules.recognized_productivity, False),
    ]
)

QUARANTINE_RESPONSES = f"""
    SELECT row_idx, IF(reason IS NULL, 'accepted', 'quarantined') AS status, reason FROM (
        SELECT row_idx, CASE
            WHEN row_idx > min(row_idx) OVER (PARTITION BY {answers(REMOTE_WORK)}) THEN 'duplicate'
            WHEN {bad_age()} THEN 'age'
            WHEN {bad_hours()} THEN 'hours'
            WHEN length(work_location) > 20 OR length(region) > 50 OR length(industry) > 100
                OR length(employment_status) > 100 THEN 'too_long' END AS reason
        FROM remote_survey)"""

_REQUIRED_COLUMNS = {
    "archive_time": "time_id year month quarter half",
    "archive_work": "work_id work_mode",
    "archive_demographics": "demo_id gender age_band",
    "archive_support": "support_id support_type available",
    "archive_fact": "employee_id work_id demo_id time_id support_id "
    "stress balance productivity wellbeing has_support",
}
_MAX_VALUES = {
    "archive_time": {"month": 12, "quarter": 4, "half": 2},
    "archive_fact": {"stress": 5, "balance": 5, "productivity": 5, "satisfaction": 5},
}
_MAX_LENGTHS = {
    "archive_work": {"work_mode": 20, "industry": 100, "role": 100, "company_size": 32},
    "archive_demographics": {"gender": 20, "age_band": 20, "region": 50, "country": 50},
    "archive_support": {"support_type": 50},
    "archive_fact": {"employee_id": 64},
}


def _violations(table: str, column: str, rule: str, is_invalid: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
        count(*) AS violations FROM {table} WHERE {is_invalid}"""


DQ_ROW_CONSTRAINTS = " UNION ALL ".join(
    [
        *(
            _violations(table, column, "not_null", f"{column} IS NULL")
            for table, columns in _REQUIRED_COLUMNS.items()
            for column in columns.split()
        ),
        *(
            _violations(
                table, column, "range", f"{column} < 1 OR {column} > {max_value}"
            )
            for table, limits in _MAX_VALUES.items()
            for column, max_value in limits.items()
        ),
        *(
            _violations(table, column, "max_length", f"length({column}) > {max_length}")
            for table, limits in _MAX_LENGTHS.items()
            for column, max_length in limits.items()
        ),
    ]
)

_KEYS = {
    "archive_time": ("time_id", "year, month"),
    "archive_work": (
        "work_id",
        "work_mode, industry, role, company_size, weekly_hours",
    ),
    "archive_demographics": ("demo_id", "gender, age_band, region, country"),
    "archive_support": ("support_id", "support_type, available"),
}


def _duplicate_keys(table: str, kind: str, key: str) -> str:
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key.split(", "))
    return f"""
        SELECT '{table}' AS table_name, '{kind}' AS key_kind,
            count(*) FILTER (n > 1) AS repeated_keys,
            COALESCE(sum(n - 1), 0)::BIGINT AS surplus_rows,
            (SELECT count(*) FROM {table} WHERE NOT ({key_not_null})) AS exempt_rows
        FROM (SELECT count(*) AS n FROM {table} WHERE {key_not_null} GROUP BY {key})"""


DQ_UNIQUE_KEYS = " UNION ALL ".join(
    _duplicate_keys(table, kind, key)
    for table, keys in _KEYS.items()
    for kind, key in zip(("surrogate", "natural"), keys, strict=True)
)

DQ_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT '{key}' AS key_column, {key} AS missing_id, count(*) AS n
    FROM archive_fact ANTI JOIN {table} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for table, (key, _) in _KEYS.items()
)


def _valid_row_condition(table: str) -> str:
    conditions = [
        *(f"{column} IS NOT NULL" for column in _REQUIRED_COLUMNS[table].split()),
        *(
            f"COALESCE({c}, 1) BETWEEN 1 AND {limit}"
            for c, limit in _MAX_VALUES.get(table, {}).items()
        ),
        *(
            f"length(COALESCE({c}, '')) <= {limit}"
            for c, limit in _MAX_LENGTHS.get(table, {}).items()
        ),
    ]
    return " AND ".join(conditions)


def _canonical_key_join(table: str, key: str, natural_key: str) -> str:
    natural_key_not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in natural_key.split(", ")
    )
    return f"""LEFT JOIN (
        SELECT {key},
            IF({natural_key_not_null}, min({key}) OVER (PARTITION BY {natural_key}), {key}) AS new_{key}
        FROM {table} WHERE {_valid_row_condition(table)}) USING ({key})"""


_IDS = ("work_id", "demo_id", "time_id", "support_id")

REPAIR_STAR = f"""
    SELECT employee_id, {", ".join(f"IF(outcome = 'kept', new_{key}, {key}) AS {key}" for key in _IDS)},
        stress, balance, productivity, wellbeing, has_support, satisfaction, record_date, outcome,
        outcome = 'kept' AND ({" OR ".join(f"new_{key} != f.{key}" for key in _IDS)}) AS rekeyed
    FROM (
        SELECT *, CASE WHEN NOT ({_valid_row_condition("archive_fact")}) THEN 'invalid'
            WHEN {" OR ".join(f"new_{key} IS NULL" for key in _IDS)} THEN 'orphan'
            ELSE 'kept' END AS outcome
        FROM archive_fact
        {" ".join(_canonical_key_join(table, *keys) for table, keys in _KEYS.items())}) f"""

LOAD_COUNTS = """
    SELECT 'dim_time' AS table_name, count(*) AS n FROM archive_time
    UNION ALL SELECT 'dim_work', count(*) FROM archive_work
    UNION ALL SELECT 'dim_demographics', count(*) FROM archive_demographics
    UNION ALL SELECT 'dim_support', count(*) FROM archive_support
    UNION ALL SELECT 'fact_wellbeing', count(*) FROM archive_fact"""
