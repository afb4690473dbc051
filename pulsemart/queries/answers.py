"""Queries that convert raw survey answers to numbers, dates, categories and scores."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from pulsemart.functions import categories, keys, scores
from pulsemart.functions.parsing import to_number, to_whole_number
from pulsemart.operators.conform import conform, score_responses
from pulsemart.sources.tables import transform_surveys, read_survey
from pulsemart.surveys import REMOTE_WORK, ROW_IDX, TECH_SURVEY


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse age, weekly hours and years of experience as numbers, or null if non-numeric."""
    questions = {
        "age": "age",
        "hours": "hours_worked_per_week",
        "experience": "years_of_experience",
    }
    numeric_cols = (
        to_number(col(question)).alias(name) for name, question in questions.items()
    )
    return read_survey(spark, data_dir, REMOTE_WORK).select(ROW_IDX, *numeric_cols)


def coerce_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse submission dates from mixed-format strings. Invalid dates become null."""
    responses = read_survey(spark, data_dir, REMOTE_WORK)
    return conform(responses, "record_date", keep=(ROW_IDX, "submitted_at"))


def normalize_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each gender answer to Male, Female or Other."""
    return _recode(spark, data_dir, "gender", categories.normalize_gender, "gender")


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each age answer to an age band."""
    return _recode(spark, data_dir, "age", categories.age_band, "age_band")


def company_size_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company-size answer to a size band."""
    return _recode(
        spark, data_dir, "company_size", categories.company_size_band, "size_band"
    )


def hours_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map weekly hours to reporting bands, using the same rounding as the work dimension."""

    def to_hours_band(answer: Column) -> Column:
        return categories.hours_band(to_whole_number(answer))

    return _recode(
        spark, data_dir, "hours_worked_per_week", to_hours_band, "hours_band"
    )


def stress_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stress answer on a 1-5 scale."""
    return _recode(spark, data_dir, "stress_level", scores.STRESS.score, "score")


def productivity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each productivity answer on a 1-5 scale."""
    return _recode(spark, data_dir, "productivity", scores.PRODUCTIVITY.score, "score")


def balance_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each work-life balance answer on a 1-5 scale."""
    return _recode(spark, data_dir, "work_life_balance", scores.BALANCE.score, "score")


def satisfaction_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive respondent satisfaction scores from each survey's own health question."""
    return transform_surveys(
        spark,
        data_dir,
        lambda df: score_responses(df, ROW_IDX).select(ROW_IDX, "satisfaction"),
    )


def wellbeing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each response's four scores and composite index, as stored in the fact table."""
    return score_responses(read_survey(spark, data_dir, REMOTE_WORK), ROW_IDX)


def pseudonymize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an unsalted pseudonymous ID for each response."""
    return conform(read_survey(spark, data_dir, REMOTE_WORK), "employee_id")


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass-through attributes, filling missing values with Unknown."""
    responses = read_survey(spark, data_dir, REMOTE_WORK)
    return conform(responses, "work_mode", "industry", "role", "region")


def support_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the mental-health support flag and support key for respondents in both surveys."""
    flags = transform_surveys(
        spark, data_dir, lambda responses: conform(responses, "has_support")
    )
    return flags.withColumn("support_id", keys.support_key(col("has_support")))


def time_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each response's time key, using January if the date is missing or in another year."""
    dates = conform(read_survey(spark, data_dir, REMOTE_WORK), "record_date")
    return dates.withColumn("time_id", keys.time_key(col("record_date")))


def recode_yes_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each tech respondent's work mode and industry from two yes/no questions."""
    return conform(read_survey(spark, data_dir, TECH_SURVEY), "work_mode", "industry")


def _recode(
    spark: SparkSession,
    data_dir: str,
    input_col: str,
    transform: Callable[[Column], Column],
    output_col: str,
) -> DataFrame:
    answer = col(input_col)
    responses = read_survey(spark, data_dir, REMOTE_WORK)
    return responses.select(
        ROW_IDX, answer.alias("answer"), transform(answer).alias(output_col)
    )
