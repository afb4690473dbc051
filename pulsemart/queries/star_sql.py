"""DuckDB SQL equivalents of the ``star`` queries. Best-match lookups score every candidate."""

from __future__ import annotations

from pulsemart.queries.answers_sql import CONFORMED_REMOTE, CONFORMED_TECH, size_band

WORK_PROFILE = "work_mode, industry, role, company_size, weekly_hours"
DEMOGRAPHIC_PROFILE = "gender, age_band, region, country"


def same(join_keys: str, left: str, right: str) -> str:
    columns = join_keys.split(", ")
    return " AND ".join(
        f"{left}.{column} IS NOT DISTINCT FROM {right}.{column}" for column in columns
    )


def _dimension(surrogate_key: str, natural_key: str) -> str:
    return f"""SELECT row_number() OVER (ORDER BY min(row_idx)) AS {surrogate_key}, {natural_key}
        FROM responses GROUP BY {natural_key}"""


def _star(conformed_query: str) -> str:
    return f"""
        WITH responses AS MATERIALIZED {conformed_query},
        dim_work AS MATERIALIZED ({_dimension("work_id", WORK_PROFILE)}),
        dim_demographics AS MATERIALIZED ({_dimension("demo_id", DEMOGRAPHIC_PROFILE)}),
        keyed AS (
            SELECT r.*, work_id, demo_id FROM responses r
            JOIN dim_work w ON {same(WORK_PROFILE, "r", "w")}
            JOIN dim_demographics d ON {same(DEMOGRAPHIC_PROFILE, "r", "d")}),
        fact AS (
            SELECT row_idx, employee_id, work_id, demo_id, time_id, support_id, stress, balance,
                productivity, wellbeing, has_support, satisfaction, record_date
            FROM keyed)"""


def _best_match(dimension: str, key: str, **match_columns: str) -> str:
    """Return SQL for the best match of the row aliased ``r``, as ``{'minus': -score, 'id': key}``."""
    score = " + ".join(
        f"COALESCE(lower(d.{dim_column}) = lower(r.{source_column}), FALSE)::INTEGER"
        for dim_column, source_column in match_columns.items()
    )
    return f"(SELECT min({{'minus': -({score}), 'id': d.{key}}}) FROM {dimension} d)"


REMOTE_STAR = _star(CONFORMED_REMOTE)
TECH_STAR = _star(CONFORMED_TECH)

_BEST_WORK = _best_match(
    "dim_work", "work_id", work_mode="work_location", industry="industry"
)
_BEST_DEMOGRAPHICS = _best_match(
    "dim_demographics", "demo_id", gender="gender", region="region"
)

BEST_MATCH_KEYS = f"""(
    SELECT row_idx, {_BEST_WORK}.id AS work_id, {_BEST_DEMOGRAPHICS}.id AS demo_id
    FROM remote_survey r)"""

DIM_TIME = f"""
    SELECT time_id, 2024 AS year, (time_id - 48)::INTEGER AS month,
        ceil(month / 3)::INTEGER AS quarter, IF(month <= 6, 1, 2) AS half, count(row_idx) AS n
    FROM range(49, 61) calendar(time_id) LEFT JOIN {CONFORMED_REMOTE} USING (time_id)
    GROUP BY time_id"""

DIM_SUPPORT = f"""
    SELECT support_id,
        ['Employee Assistance Program', 'Counseling Services', 'Mental Health Days',
            'Wellness Workshops', 'No Support Available'][support_id] AS support_type,
        support_id < 5 AS available, count(row_idx) AS n
    FROM range(1, 6) kinds(support_id) LEFT JOIN {CONFORMED_REMOTE} USING (support_id)
    GROUP BY support_id"""

DIM_WORK = f"{REMOTE_STAR} SELECT * FROM dim_work"

DIM_DEMOGRAPHICS = f"{REMOTE_STAR} SELECT * FROM dim_demographics"

DIM_WORK_TECH = f"{TECH_STAR} SELECT * FROM dim_work"

DIM_DEMOGRAPHICS_TECH = f"{TECH_STAR} SELECT * FROM dim_demographics"

BUILD_STAR = f"{REMOTE_STAR} SELECT * FROM fact"

BUILD_STAR_TECH = f"{TECH_STAR} SELECT * FROM fact"

BUILD_STAR_BEST_MATCH = f"""{REMOTE_STAR}
    SELECT fact.* REPLACE (best.work_id AS work_id, best.demo_id AS demo_id, 49::BIGINT AS time_id)
    FROM fact JOIN {BEST_MATCH_KEYS} best USING (row_idx)"""

_CLOSEST_PROFILE = _best_match(
    "archive_work",
    "work_id",
    work_mode="work_location",
    industry="industry",
    role="employment_status",
    company_size="size_band",
)

BEST_MATCH_JOIN = f"""
    SELECT row_idx, best.id AS work_id, -best.minus AS score FROM (
        SELECT row_idx, {_CLOSEST_PROFILE} AS best
        FROM (SELECT *, {size_band("company_size")} AS size_band FROM remote_survey) r)"""

EXACT_KEY_JOIN = f"""
    WITH responses AS MATERIALIZED {CONFORMED_REMOTE}
    SELECT row_idx, min(work_id) AS work_id, min(demo_id) AS demo_id
    FROM responses r
    LEFT JOIN archive_work w ON {same(WORK_PROFILE, "r", "w")}
    LEFT JOIN archive_demographics d ON {same(DEMOGRAPHIC_PROFILE, "r", "d")}
    GROUP BY row_idx"""
