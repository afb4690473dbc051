"""Standard report definitions: three KPI reports and the analytical questions."""

from __future__ import annotations

from dataclasses import replace

from pulsemart.plans.report import Report

MIN_INDUSTRY_SAMPLE = 30
"""Minimum sample size, in fact rows, to reliably rank or test an industry."""

MIN_SEGMENT_SAMPLE = 10
"""Minimum sample size, in fact rows, for a segment to be reported."""

MEN_AND_WOMEN = {"gender": "IN ('Male', 'Female')"}

HEADLINE_MEASURES = (
    "avg_wellbeing",
    "high_stress_pct",
    "support_pct",
    "productive_pct",
)

KPI_GLOBAL = Report(by=(), measures=(*HEADLINE_MEASURES, "n"))

KPI_BY_WORK_MODE = Report(
    by=("work_mode",),
    measures=(
        "n",
        "avg_wellbeing",
        "avg_stress",
        "avg_balance",
        "avg_productivity",
        "high_stress_pct",
        "productive_pct",
    ),
)

KPI_GENDER_GAP = Report(
    by=("work_mode", "gender"),
    measures=("n", "avg_wellbeing", "avg_stress"),
    where=MEN_AND_WOMEN,
)

WORK_MODE_IMPACT = Report(
    by=("work_mode",),
    measures=("n", "avg_wellbeing", "avg_stress", "avg_balance", "high_stress_pct"),
    order=("avg_wellbeing",),
)

WORST_INDUSTRIES = Report(
    by=("industry",),
    measures=("n", "avg_wellbeing", "avg_stress", "high_stress_pct"),
    min_n=MIN_INDUSTRY_SAMPLE,
    order=("avg_wellbeing",),
    limit=10,
)

WORST_REMOTE_INDUSTRIES = replace(WORST_INDUSTRIES, where={"work_mode": "= 'Remote'"})

GENDER_BY_WORK_MODE = Report(
    by=("work_mode", "gender"),
    measures=("n", "avg_wellbeing", "avg_stress", "avg_productivity"),
    where=MEN_AND_WOMEN,
    order=("work_mode", "-avg_stress"),
)

SUPPORT_VS_PRODUCTIVITY = Report(
    by=("work_mode", "has_support"),
    measures=("n", "avg_wellbeing", "avg_productivity", "productive_pct"),
    order=("work_mode", "has_support"),
)

HOURS_BAND_IMPACT = Report(
    by=("work_mode", "hours_band"),
    measures=("n", "avg_wellbeing", "avg_stress"),
    order=("work_mode", "hours_band"),
)

HOURS_BAND_KNOWN = Report(
    by=("work_mode", "known_hours_band"),
    measures=("n", "avg_wellbeing", "avg_stress", "avg_productivity"),
    where={"known_hours_band": "IS NOT NULL"},
    order=("work_mode", "known_hours_band"),
    rename={"known_hours_band": "hours_band"},
)

AGE_BAND_IMPACT = Report(
    by=("work_mode", "age_band"),
    measures=("n", "avg_wellbeing", "avg_balance", "avg_stress"),
    min_n=MIN_SEGMENT_SAMPLE,
    order=("work_mode", "age_band"),
)

ANALYTICAL_QUESTIONS = {
    "work_mode_impact": WORK_MODE_IMPACT,
    "worst_remote_industries": WORST_REMOTE_INDUSTRIES,
    "gender_by_work_mode": GENDER_BY_WORK_MODE,
    "support_vs_productivity": SUPPORT_VS_PRODUCTIVITY,
    "hours_band_impact": HOURS_BAND_IMPACT,
    "age_band_impact": AGE_BAND_IMPACT,
}
