"""DuckDB reference SQL for the ``analytics`` queries that can be expressed in SQL."""

from __future__ import annotations

from pulsemart.queries.answers_sql import CONFORMED_BOTH
from pulsemart.queries.reports_sql import WITH_WORK, WITH_WORK_AND_DEMOGRAPHICS, percent
from pulsemart.queries.star_sql import BEST_MATCH_KEYS, REMOTE_STAR

HOURS_WELLBEING_CORR = f"""
    SELECT count(*) AS n,
        IF(min(weekly_hours) < max(weekly_hours) AND min(wellbeing) < max(wellbeing),
            corr(weekly_hours, wellbeing), NULL) AS correlation
    FROM {WITH_WORK} WHERE weekly_hours IS NOT NULL AND wellbeing IS NOT NULL"""

GENDER_GAP_TEST = f"""
    SELECT work_mode, industry, count(women) AS n_female, count(men) AS n_male,
        avg(women) - avg(men) AS stress_gap,
        sqrt(var_samp(women) / n_female + var_samp(men) / n_male) AS std_error,
        stress_gap / nullif(std_error, 0) AS t_value
    FROM (
        SELECT *, IF(gender = 'Female', stress, NULL) AS women,
            IF(gender = 'Male', stress, NULL) AS men
        FROM {WITH_WORK_AND_DEMOGRAPHICS})
    GROUP BY work_mode, industry HAVING n_female >= 30 AND n_male >= 30"""

_GAP = "avg(productivity) FILTER (has_support) - avg(productivity) FILTER (NOT has_support)"

SUPPORT_EFFECT_ADJUSTED = f"""
    WITH facts AS (FROM {WITH_WORK} WHERE has_support IS NOT NULL AND productivity IS NOT NULL),
    modes AS (SELECT work_mode, {_GAP} AS raw_gap FROM facts GROUP BY work_mode),
    usable AS (
        SELECT work_mode, count(*) AS size, {_GAP} AS gap
        FROM facts GROUP BY work_mode, industry, company_size HAVING gap IS NOT NULL)
    SELECT m.work_mode, count(*) AS strata, sum(size)::BIGINT AS n, raw_gap,
        sum(gap * size) / sum(size) AS adjusted_gap
    FROM usable u JOIN modes m ON u.work_mode IS NOT DISTINCT FROM m.work_mode
    GROUP BY m.work_mode, raw_gap"""

SURVEY_COMPARISON = f"""
    SELECT work_mode, company_size, gender,
        count(*) FILTER (dataset = 'remote_work') AS n_remote,
        count(*) FILTER (dataset = 'tech_survey') AS n_tech,
        {percent("has_support", "dataset = 'remote_work'")} AS support_pct_remote,
        {percent("has_support", "dataset = 'tech_survey'")} AS support_pct_tech,
        round(support_pct_remote - support_pct_tech, 1) AS support_gap
    FROM {CONFORMED_BOTH} GROUP BY work_mode, company_size, gender"""

KEY_MODE_DISAGREEMENT = f"""{REMOTE_STAR}
    SELECT own.work_mode, count(*) AS n,
        count(*) FILTER (own.work_id != best.work_id) AS work_differs,
        count(*) FILTER (own.weekly_hours IS DISTINCT FROM w.weekly_hours) AS hours_differ,
        count(*) FILTER (own.demo_id != best.demo_id) AS demo_differs,
        count(*) FILTER (own.age_band != d.age_band) AS age_band_differs,
        count(*) FILTER (own.time_id != 49) AS time_differs
    FROM keyed own JOIN {BEST_MATCH_KEYS} best USING (row_idx)
    JOIN dim_work w ON w.work_id = best.work_id
    JOIN dim_demographics d ON d.demo_id = best.demo_id
    GROUP BY own.work_mode"""
