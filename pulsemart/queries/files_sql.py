"""DuckDB reference SQL for ``files``. Assumes well-formed CSV quoting."""

from __future__ import annotations

from pulsemart.queries import answers_sql as rules
from pulsemart.sources.csv_text import NULL_VALUES
from pulsemart.surveys import REMOTE_WORK, SURVEYS, TECH_SURVEY

_RECORD = r'(?:"[^"]*"|[^"\r\n])+'
_FIELD = r'("(?:[^"]|"")*"|[^,]*),'

_EXPECTED = " UNION ALL ".join(
    f"SELECT '{survey.dataset}' AS dataset, unnest({list(survey.expected_header)}) AS column_name"
    for survey in SURVEYS
)

PARSED_FILES = f"""
    WITH file_lines AS (
        SELECT file_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT file_id, regexp_replace(content, '^' || chr(65279), '') AS unmarked,
                regexp_extract_all(unmarked, '{_RECORD}') AS lines
            FROM survey_files)
    ), split_lines AS MATERIALIZED (
        SELECT *, list_transform(
            regexp_extract_all(text || ',', '{_FIELD}', 1),
            lambda f: IF(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) AS fields
        FROM file_lines
    ), files AS MATERIALIZED (
        SELECT f.* EXCLUDE (content), COALESCE(s.fields, []) AS header
        FROM survey_files f LEFT JOIN split_lines s ON s.file_id = f.file_id AND s.line_no = 1
    ), body AS (
        SELECT file_id, dataset, header, text, len(fields) <= len(header) AS kept,
            row_number() OVER (PARTITION BY file_id, kept ORDER BY line_no) - 1 AS record_no,
            list_resize(
                list_transform(fields, lambda f: IF(f IN {NULL_VALUES}, NULL, f)), len(header)
            ) AS cells
        FROM split_lines JOIN files USING (file_id) WHERE line_no > 1
    ), records AS MATERIALIZED (
        SELECT *,
            row_number() OVER (PARTITION BY dataset ORDER BY file_id, record_no) - 1 AS row_idx
        FROM body WHERE kept
    ), lacking AS (
        SELECT file_id, dataset, column_name FROM files JOIN ({_EXPECTED}) USING (dataset)
        WHERE NOT list_contains(header, column_name)
    )"""


def has(name: str) -> str:
    return f"list_contains(header, '{name}')"


def cell(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


def _first_present_cell(name: str, fallback: str) -> str:
    return f"IF({has(name)}, {cell(name)}, {cell(fallback)})"


def _cell_with_fallback(name: str, fallback: str) -> str:
    is_skipped = f"{rules.number(cell(name))} = 0 OR lower({rules.strip_whitespace(cell(name))}) = 'false'"
    return f"IF(NOT {has(name)} OR {is_skipped}, {cell(fallback)}, {cell(name)})"


def _cells(*names: str) -> str:
    return ", ".join(f'{cell(name)} AS "{name.lower()}"' for name in names)


CSV_SCAN_REMOTE = f"""{PARSED_FILES}
    SELECT file_id, record_no, {", ".join(REMOTE_WORK.answers)} FROM (
        SELECT file_id, record_no, {_cells(*REMOTE_WORK.expected_header, "Region", "job_title")},
            {_first_present_cell("timestamp", "Date")} AS submitted_at
        FROM records WHERE dataset = 'remote_work')"""

CSV_SCAN_TECH = f"""{PARSED_FILES}
    SELECT file_id, record_no, {_cells(*TECH_SURVEY.expected_header)}
    FROM records WHERE dataset = 'tech_survey'"""

SET_ASIDE_RECORDS = f"""{PARSED_FILES}
    SELECT file_id, dataset, record_no, text FROM body WHERE NOT kept"""

_AGE_OR_POSITION = f"IF({has('Age')}, COALESCE({cell('Age')}, 'nan'), row_idx::VARCHAR)"

ROW_ORDINAL = f"""{PARSED_FILES}
    SELECT file_id, record_no, dataset, row_idx, {rules.pseudonym(_AGE_OR_POSITION)} AS employee_id
    FROM records"""

_PROFILES = f"""
    IF({has("Work_Location")}, COALESCE({cell("Work_Location")}, 'Unknown'),
        {rules.yes_no(cell("remote_work"), "Remote", "In-Person")}) AS work_mode,
    IF({has("Industry")}, COALESCE({cell("Industry")}, 'Unknown'),
        {rules.yes_no(cell("tech_company"), "Tech", "Non-Tech")}) AS industry,
    COALESCE({_first_present_cell("Employment_Status", "job_title")}, 'Unknown') AS role,
    {rules.size_band(_first_present_cell("Company_Size", "no_employees"))} AS company_size,
    {rules.rounded_hours(cell("Hours_Worked_Per_Week"))} AS weekly_hours,
    {rules.gender(cell("Gender"))} AS gender,
    {rules.age_band(cell("Age"))} AS age_band,
    COALESCE(IF({has("Country")}, {cell("state")}, {cell("Region")}), 'Unknown') AS region,
    COALESCE({cell("Country")}, 'Unknown') AS country"""

CONFORM_COLUMNS = f"{PARSED_FILES} SELECT file_id, record_no, {_PROFILES} FROM records"

_SUPPORT_HEADER = (
    "Access_to_Mental_Health_Resources",
    "benefits",
    "care_options",
    "wellness_program",
    "seek_help",
)

ANSWER_FALLBACK = f"""{PARSED_FILES}, chosen AS MATERIALIZED (
        SELECT file_id, record_no,
            {_cell_with_fallback("Stress_Level", "work_interfere")} AS stress_answer,
            {_cell_with_fallback("Work_Life_Balance", "no_employees")} AS balance_answer,
            {cell("Productivity")} AS productivity_answer,
            {_cell_with_fallback("Mental_Health_Condition", "treatment")} AS health_answer,
            {rules.any_affirmative(*map(cell, _SUPPORT_HEADER))} AS has_support,
            {_first_present_cell("timestamp", "Date")} AS submitted_at
        FROM records)
    SELECT file_id, record_no, {rules.stress("stress_answer")} AS stress,
        {rules.balance("balance_answer")} AS balance,
        {rules.productivity("productivity_answer")} AS productivity,
        {rules.productivity("health_answer")} AS satisfaction,
        has_support, {rules.day("submitted_at")} AS record_date
    FROM chosen"""

EXTRACT_SURVEYS = f"""{PARSED_FILES}
    SELECT dataset,
        (SELECT count(*) FROM files WHERE dataset = d.dataset) AS files,
        (SELECT count(*) FROM records WHERE dataset = d.dataset) AS records,
        (SELECT count(*) FROM body WHERE dataset = d.dataset AND NOT kept) AS set_aside,
        (SELECT count(DISTINCT file_id) FROM lacking WHERE dataset = d.dataset) AS incomplete_files,
        (SELECT count(*) FROM records) AS total_records
    FROM (VALUES ('remote_work'), ('tech_survey')) d(dataset)"""

ETL_FULL_RUN = f"""{PARSED_FILES}, profiles AS MATERIALIZED (
        SELECT {_PROFILES} FROM records WHERE dataset = 'remote_work')
    SELECT unnest(['dim_time', 'dim_work', 'dim_demographics', 'dim_support', 'fact_wellbeing'])
            AS table_name,
        unnest([
            12,
            count(DISTINCT (work_mode, industry, role, company_size, weekly_hours)),
            count(DISTINCT (gender, age_band, region, country)),
            5,
            count(*)]) AS n,
        'primary' AS sink
    FROM profiles HAVING count(*) > 0"""
