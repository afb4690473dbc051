"""Definitions of the two surveys: their source file headers and response table columns."""

from __future__ import annotations

from dataclasses import dataclass

ROW_IDX = "row_idx"
"""Row index of a response in its source. Unique within a survey; not an answer column."""

ASKED = "asked"
"""Column on ingested rows listing the questions present in the source file, comma-separated."""


@dataclass(frozen=True)
class Survey:
    """The source file layout and table schema of a survey.

    Attributes:
        dataset: dataset name used for file deliveries and in reports.
        table: name of the response table.
        expected_header: header names that every delivered file should have.
        answers: answer columns of the response table, in order. All are raw strings.
    """

    dataset: str
    table: str
    expected_header: tuple[str, ...]
    answers: tuple[str, ...]

    @property
    def ddl(self) -> str:
        """Schema of the response table as a DDL string."""
        return ", ".join(
            [f"{ROW_IDX} bigint", *(f"`{name}` string" for name in self.answers)]
        )


REMOTE_WORK = Survey(
    dataset="remote_work",
    table="remote_survey",
    # Header names of the remote-work survey.
    expected_header=(
        "Work_Location",
        "Industry",
        "Employment_Status",
        "Company_Size",
        "Hours_Worked_Per_Week",
        "Years_of_Experience",
        "Age",
        "Gender",
        "Stress_Level",
        "Work_Life_Balance",
        "Productivity",
        "Mental_Health_Condition",
        "Access_to_Mental_Health_Resources",
    ),
    answers=(
        "work_location",
        "industry",
        "employment_status",
        "job_title",
        "company_size",
        "hours_worked_per_week",
        "years_of_experience",
        "age",
        "gender",
        "region",
        "stress_level",
        "work_life_balance",
        "productivity",
        "mental_health_condition",
        "access_to_mental_health_resources",
        "submitted_at",
    ),
)

# Header names of the tech-sector survey, in question order.
_TECH_HEADER = (
    "Age",
    "Gender",
    "Country",
    "state",
    "self_employed",
    "family_history",
    "treatment",
    "work_interfere",
    "no_employees",
    "remote_work",
    "tech_company",
    "benefits",
    "care_options",
    "wellness_program",
    "seek_help",
    "anonymity",
    "leave",
    "mental_health_consequence",
    "phys_health_consequence",
    "coworkers",
    "supervisor",
    "mental_health_interview",
    "phys_health_interview",
    "mental_vs_physical",
    "obs_consequence",
    "comments",
)

TECH_SURVEY = Survey(
    dataset="tech_survey",
    table="tech_survey",
    expected_header=_TECH_HEADER,
    answers=tuple(name.lower() for name in _TECH_HEADER),
)

SURVEYS = (REMOTE_WORK, TECH_SURVEY)

HEADER_NAMES: dict[str, tuple[str, ...]] = {
    **{name.lower(): (name,) for survey in SURVEYS for name in survey.expected_header},
    "region": ("Region",),
    "job_title": ("job_title",),
    "submitted_at": ("timestamp", "Date"),
}
"""Maps each known question to its accepted header names (exact match), in order of preference."""


def was_asked(question: str) -> str:
    """Return a SQL predicate testing whether a row's source file has a column for ``question``."""
    return f"find_in_set('{question}', {ASKED}) > 0"
