"""Conform responses from either survey to a common set of attributes and scores.

The two surveys use different column names for the same concepts, and input files may mix or omit
columns. Each attribute therefore comes from the first of its questions that was *asked*, even if
the respondent left it blank. For tables this is resolved once, when the plan is built. For rows
read from files it is resolved per row from the ``asked`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when

from pulsemart.functions import categories, scores
from pulsemart.functions.categories import fill_unknown, recode_yes_no
from pulsemart.functions.keys import pseudonym
from pulsemart.functions.parsing import to_date, to_whole_number
from pulsemart.functions.vocabulary import SUPPORT_QUESTIONS
from pulsemart.surveys import ASKED, ROW_IDX, was_asked

SCORE_QUESTIONS = {
    "stress": (scores.STRESS, "stress_level", "work_interfere"),
    "balance": (scores.BALANCE, "work_life_balance", "no_employees"),
    "productivity": (scores.PRODUCTIVITY, "productivity", None),
    "satisfaction": (scores.PRODUCTIVITY, "mental_health_condition", "treatment"),
}
"""Each score's scale, primary question, and fallback for when the primary is unasked or skipped.

The fallbacks let the tech survey load but are weak proxies: company size says little about balance,
and satisfaction is derived from a health answer, which usually maps to the neutral score of 3.
"""

INDEX_SCORES = ("stress", "balance", "productivity")
"""The scores that make up the wellbeing index."""

_MISSING_AGE = "nan"


class Answers:
    """Builds column expressions from the raw answers in a responses DataFrame."""

    def __init__(self, responses: DataFrame) -> None:
        self._types = {name.lower(): data_type for name, data_type in responses.dtypes}

    def __contains__(self, question: str) -> bool:
        """Return whether the responses have a column for the question."""
        return question in self._types

    def __getitem__(self, question: str) -> Column:
        """Return the raw answer as a string, or null if the question was not asked."""
        if question not in self:
            return expr("CAST(NULL AS STRING)")
        answer = col(question)
        return answer if self._types[question] == "string" else answer.cast("string")

    def if_asked(self, question: str, value: Column, otherwise: Column) -> Column:
        """Return ``value`` where the question was asked, else ``otherwise``."""
        if question not in self:
            return otherwise
        if ASKED not in self:
            return value
        return when(expr(was_asked(question)), value).otherwise(otherwise)

    def first_asked(self, question: str, *fallbacks: str) -> Column:
        """Return the raw answer to the first of the given questions that was asked."""
        if not fallbacks:
            return self[question]
        return self.if_asked(question, self[question], self.first_asked(*fallbacks))

    def work_mode(self) -> Column:
        """Return the raw work location, falling back to the recoded ``remote_work`` answer."""
        recoded = recode_yes_no(self["remote_work"], "Remote", "In-Person")
        return self.if_asked(
            "work_location", fill_unknown(self["work_location"]), recoded
        )

    def industry(self) -> Column:
        """Return the raw industry, falling back to the recoded ``tech_company`` answer."""
        recoded = recode_yes_no(self["tech_company"], "Tech", "Non-Tech")
        return self.if_asked("industry", fill_unknown(self["industry"]), recoded)

    def role(self) -> Column:
        """Return the raw employment status, falling back to the job title."""
        return fill_unknown(self.first_asked("employment_status", "job_title"))

    def company_size(self) -> Column:
        """Return the company size band from either headcount question."""
        return categories.company_size_band(
            self.first_asked("company_size", "no_employees")
        )

    def weekly_hours(self) -> Column:
        """Return weekly hours rounded to an integer, without range validation."""
        return to_whole_number(self["hours_worked_per_week"])

    def gender(self) -> Column:
        """Return gender normalized to Male, Female or Other."""
        return categories.normalize_gender(self["gender"])

    def age_band(self) -> Column:
        """Return the respondent's age band."""
        return categories.age_band(self["age"])

    def region(self) -> Column:
        """Return the state if the country question was asked, otherwise the region."""
        return fill_unknown(self.if_asked("country", self["state"], self["region"]))

    def country(self) -> Column:
        """Return the raw country."""
        return fill_unknown(self["country"])

    def has_support(self) -> Column:
        """Return whether any support question has an affirmative answer."""
        return categories.affirms(*(self[q] for q in SUPPORT_QUESTIONS if q in self))

    def record_date(self) -> Column:
        """Return the submission date, or null if it is missing or cannot be parsed."""
        return to_date(self.first_asked("submitted_at", "timestamp", "date"))

    def pseudonym_age(self) -> Column:
        """Return the raw age used in the pseudonym, or the row index if age was not asked."""
        return self.if_asked(
            "age", coalesce(self["age"], lit(_MISSING_AGE)), self[ROW_IDX]
        )

    def employee_id(self, salt: str = "") -> Column:
        """Return a pseudonymous id derived from the row index and raw age."""
        return pseudonym(concat(self[ROW_IDX], lit("_"), self.pseudonym_age()), salt)

    def attributes(self, *names: str) -> list[Column]:
        """Return the named attributes as aliased columns for ``select``."""
        return [getattr(self, name)().alias(name) for name in names]


def answer_columns(responses: DataFrame) -> list[str]:
    """Return all column names except the row index."""
    return [name for name in responses.columns if name != ROW_IDX]


def conform(
    responses: DataFrame, *attributes: str, keep: Sequence[str] = (ROW_IDX,)
) -> DataFrame:
    """Select the ``keep`` columns and the named ``Answers`` attributes for each response."""
    return responses.select(*keep, *Answers(responses).attributes(*attributes))


def score_responses(responses: DataFrame, *keep: Column | str) -> DataFrame:
    """Return the ``keep`` columns, the four scores and the wellbeing index for each response."""
    answers = Answers(responses)
    answer_cols = []
    for name, (_, question, fallback) in SCORE_QUESTIONS.items():
        answer = answers[question]
        if fallback:
            not_asked = answers.if_asked(question, lit(False), lit(True))
            use_fallback = scores.is_skipped(answer) | not_asked
            answer = when(use_fallback, answers[fallback]).otherwise(answer)
        answer_cols.append(answer.alias(name))
    score_cols = {
        name: scale.score(col(name)) for name, (scale, _, _) in SCORE_QUESTIONS.items()
    }
    # Computing the index in the same projection makes codegen emit a separate method per score.
    # Inlined together, the scores would exceed the JVM's method size limit for compilation.
    score_cols["wellbeing"] = scores.wellbeing_index(
        *(score_cols[name] for name in INDEX_SCORES)
    )
    return responses.select(*keep, *answer_cols).withColumns(score_cols)
