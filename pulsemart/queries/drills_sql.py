"""DuckDB reference SQL for the expected results of ``drills``."""

from __future__ import annotations

from pulsemart.queries.answers_sql import CONFORMED_REMOTE
from pulsemart.queries.star_sql import WORK_PROFILE

CSV_EXPORT = "SELECT row_idx, nullif(COLUMNS(* EXCLUDE (row_idx)), '') FROM tech_survey"

LOAD_STAR_DATABASE = """
    SELECT f.*, month, work_mode, industry, gender, support_type FROM archive_fact f
    LEFT JOIN archive_time USING (time_id) LEFT JOIN archive_work USING (work_id)
    LEFT JOIN archive_demographics USING (demo_id) LEFT JOIN archive_support USING (support_id)"""

ETL_RESTART_AFTER_STOP = f"""
    SELECT row_idx, {WORK_PROFILE}, gender, age_band, region, (time_id - 48)::INTEGER AS month,
        IF(has_support, 'Employee Assistance Program', 'No Support Available') AS support_type,
        wellbeing
    FROM {CONFORMED_REMOTE}"""
