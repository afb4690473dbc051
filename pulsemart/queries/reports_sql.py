"""DuckDB SQL equivalents of the ``reports`` queries."""

from __future__ import annotations

from pulsemart.queries.answers_sql import CONFORMED_REMOTE, hours_label

WITH_WORK = "archive_fact JOIN archive_work USING (work_id)"
WITH_WORK_AND_DEMOGRAPHICS = f"{WITH_WORK} JOIN archive_demographics USING (demo_id)"


def mean(value: str) -> str:
    """Return SQL for a two-decimal mean, using integer hundredths and rounding half away from zero."""
    total = f"sum(CAST(round({value}::DOUBLE * 100) AS BIGINT))"
    count = f"nullif(count({value}), 0)"
    return f"(sign({total}) * ((2 * abs({total}) + {count}) // (2 * {count})))::DOUBLE / 100"


def percent(condition: str, base_filter: str = "TRUE") -> str:
    total_count = f"nullif(count(*) FILTER ({base_filter}), 0)"
    match_count = f"count(*) FILTER ({base_filter} AND {condition})"
    return (
        f"((2000 * {match_count} + {total_count}) // (2 * {total_count}))::DOUBLE / 10"
    )


_MEASURES = {
    "n": "count(*)",
    "avg_wellbeing": mean("wellbeing"),
    "avg_stress": mean("stress"),
    "avg_balance": mean("balance"),
    "avg_productivity": mean("productivity"),
    "high_stress_pct": percent("stress >= 4"),
    "support_pct": percent("has_support"),
    "productive_pct": percent("productivity >= 4"),
}


def measures(names: str) -> str:
    return ", ".join(f"{_MEASURES[name]} AS {name}" for name in names.split())


def _numbered(query: str, order_by: str, limit: int | None = None) -> str:
    qualify_clause = f"QUALIFY row_no <= {limit}" if limit else ""
    return f"SELECT *, row_number() OVER (ORDER BY {order_by}) AS row_no FROM ({query}) {qualify_clause}"


HEADLINE = measures("avg_wellbeing high_stress_pct support_pct productive_pct")


def work_mode_indicators(facts: str) -> str:
    names = "n avg_wellbeing avg_stress avg_balance avg_productivity high_stress_pct productive_pct"
    return f"SELECT work_mode, {measures(names)} FROM {facts} GROUP BY work_mode"


def _scorecard(facts: str) -> str:
    return f"""
        SELECT *, IF(comparator = '<', value < target, value >= target) AS met FROM (
            SELECT unnest(['avg_wellbeing', 'high_stress_pct', 'support_pct', 'productive_pct'])
                    AS kpi,
                unnest([avg_wellbeing, high_stress_pct, support_pct, productive_pct]) AS value,
                unnest(['>=', '<', '>=', '>=']) AS comparator,
                unnest([7, 20, 80, 60]::DOUBLE[]) AS target
            FROM (SELECT {HEADLINE} FROM {facts}))"""


def _worst_industries(condition: str) -> str:
    return _numbered(
        f"""SELECT industry, {measures("n avg_wellbeing avg_stress high_stress_pct")}
        FROM {WITH_WORK} WHERE {condition} GROUP BY industry HAVING n >= 30""",
        "avg_wellbeing, industry",
        limit=10,
    )


KPI_GLOBAL = f"SELECT {HEADLINE}, count(*) AS n FROM archive_fact"

KPI_BY_WORK_MODE = work_mode_indicators(WITH_WORK)

_BY_GENDER = f"""
    SELECT work_mode, gender, {measures("n avg_wellbeing avg_stress avg_productivity")}
    FROM {WITH_WORK_AND_DEMOGRAPHICS} WHERE gender IN ('Male', 'Female') GROUP BY ALL"""

KPI_GENDER_GAP = f"SELECT * EXCLUDE (avg_productivity) FROM ({_BY_GENDER})"

PUBLISH_KPI_VIEWS = f"""
    SELECT view_name, work_mode, gender, {", ".join(_MEASURES)} FROM (
        SELECT 'v_kpi_global' AS view_name, * FROM ({KPI_GLOBAL})
        UNION ALL BY NAME SELECT 'v_kpi_by_work_mode' AS view_name, * FROM ({KPI_BY_WORK_MODE})
        UNION ALL BY NAME SELECT 'v_kpi_gender_gap' AS view_name, * FROM ({KPI_GENDER_GAP}))"""

WORK_MODE_IMPACT = _numbered(
    f"""SELECT work_mode, {measures("n avg_wellbeing avg_stress avg_balance high_stress_pct")}
    FROM {WITH_WORK} GROUP BY ALL""",
    "avg_wellbeing, work_mode",
)

WORST_REMOTE_INDUSTRIES = _worst_industries("work_mode = 'Remote'")

WORST_INDUSTRIES = _worst_industries("TRUE")

GENDER_BY_WORK_MODE = _numbered(
    _BY_GENDER, "work_mode, avg_stress DESC NULLS FIRST, gender"
)

SUPPORT_VS_PRODUCTIVITY = _numbered(
    f"""SELECT work_mode, has_support, {measures("n avg_wellbeing avg_productivity productive_pct")}
    FROM {WITH_WORK} GROUP BY ALL""",
    "work_mode, has_support",
)

HOURS_BAND_IMPACT = _numbered(
    f"""SELECT work_mode, {hours_label("weekly_hours")} AS hours_band,
        {measures("n avg_wellbeing avg_stress")}
    FROM {WITH_WORK} GROUP BY ALL""",
    "work_mode, hours_band",
)

HOURS_BAND_KNOWN = _numbered(
    f"""SELECT work_mode,
        {hours_label("weekly_hours", "Full-time normal", "Full-time más")} AS hours_band,
        {measures("n avg_wellbeing avg_stress avg_productivity")}
    FROM {WITH_WORK} WHERE weekly_hours IS NOT NULL GROUP BY ALL""",
    "work_mode, hours_band",
)

AGE_BAND_IMPACT = _numbered(
    f"""SELECT work_mode, age_band, {measures("n avg_wellbeing avg_balance avg_stress")}
    FROM {WITH_WORK_AND_DEMOGRAPHICS} GROUP BY ALL HAVING n >= 10""",
    "work_mode, age_band",
)

ANALYTICAL_REPORT = " UNION ALL ".join(
    f"""SELECT '{question}' AS question, row_no, {first_group_key}::VARCHAR AS group_1,
        {second_group_key}::VARCHAR AS group_2, n, avg_wellbeing FROM ({query})"""
    for question, query, first_group_key, second_group_key in [
        ("work_mode_impact", WORK_MODE_IMPACT, "work_mode", "NULL"),
        ("worst_remote_industries", WORST_REMOTE_INDUSTRIES, "industry", "NULL"),
        ("gender_by_work_mode", GENDER_BY_WORK_MODE, "work_mode", "gender"),
        (
            "support_vs_productivity",
            SUPPORT_VS_PRODUCTIVITY,
            "work_mode",
            "has_support",
        ),
        ("hours_band_impact", HOURS_BAND_IMPACT, "work_mode", "hours_band"),
        ("age_band_impact", AGE_BAND_IMPACT, "work_mode", "age_band"),
    ]
)

KPI_SCORECARD = _scorecard("archive_fact")

DASHBOARD_REFRESH = _scorecard(CONFORMED_REMOTE)

WELLBEING_BY_AGE = f"""
    SELECT age_band, {measures("n avg_wellbeing")}
    FROM archive_fact JOIN archive_demographics USING (demo_id) GROUP BY ALL"""

STRESS_MATRIX = f"""
    SELECT industry, count(*) AS n,
        {mean("IF(gender = 'Male', stress, NULL)")} AS male,
        {mean("IF(gender = 'Female', stress, NULL)")} AS female,
        {mean("IF(gender = 'Other', stress, NULL)")} AS other
    FROM {WITH_WORK_AND_DEMOGRAPHICS} WHERE gender IN ('Male', 'Female', 'Other')
    GROUP BY industry"""

HOURS_VS_WELLBEING = f"""
    SELECT weekly_hours, wellbeing, count(*) AS n FROM {WITH_WORK}
    WHERE weekly_hours IS NOT NULL AND wellbeing IS NOT NULL GROUP BY ALL"""

KPI_CALENDAR_ROLLUP = f"""
    WITH periods AS (
        SELECT grain, year, period, count(*) AS n, {HEADLINE} FROM (
            SELECT *, unnest(['month', 'quarter', 'half', 'year']) AS grain,
                unnest([month, quarter, half, 1]) AS period
            FROM archive_fact JOIN archive_time USING (time_id))
        GROUP BY ALL)
    SELECT now.*, round(now.avg_wellbeing - earlier.avg_wellbeing, 2) AS wellbeing_change
    FROM periods now LEFT JOIN periods earlier
        ON (earlier.grain, earlier.period, earlier.year + 1) = (now.grain, now.period, now.year)"""

_SEGMENTS = "work_mode, industry, gender, age_band"
_SEGMENTS_IN_USE = ", ".join(
    f"IF(grouping({s}) = 0, '{s}', NULL)" for s in _SEGMENTS.split(", ")
)

KPI_SEGMENT_CUBE = f"""
    SELECT COALESCE(nullif(concat_ws(',', {_SEGMENTS_IN_USE}), ''), 'all') AS grouped_by,
        {_SEGMENTS}, {measures("n avg_wellbeing high_stress_pct")}
    FROM {WITH_WORK_AND_DEMOGRAPHICS} GROUP BY CUBE ({_SEGMENTS}) HAVING n >= 10"""
