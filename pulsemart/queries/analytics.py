"""Statistics, weighting and modeling queries over the surveys and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsemart.analytics import (
    comparisons,
    estimates,
    regression,
    risk,
    segments,
    spellings,
    themes,
    weighting,
)
from pulsemart.sources.tables import transform_surveys, read_archive, read_survey
from pulsemart.surveys import REMOTE_WORK, TECH_SURVEY


def hours_wellbeing_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between weekly hours and wellbeing."""
    return regression.compute_hours_correlation(read_archive(spark, data_dir))


def hours_threshold_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weekly-hours breakpoint in the wellbeing trend for each work mode."""
    return regression.find_hours_breakpoint(read_archive(spark, data_dir))


def wellbeing_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple regression of wellbeing on work mode, gender, support, age and hours."""
    return regression.fit_wellbeing_regression(read_archive(spark, data_dir))


def gender_gap_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the female-male stress gap and its standard error per work mode and industry."""
    return comparisons.gender_stress_gap(read_archive(spark, data_dir))


def support_effect_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of support on productivity, stratified by industry and company size."""
    return comparisons.support_effect(read_archive(spark, data_dir))


def survey_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare support coverage between the surveys by work mode, company size and gender."""
    return comparisons.compare_support(
        read_survey(spark, data_dir, REMOTE_WORK),
        read_survey(spark, data_dir, TECH_SURVEY),
    )


def key_mode_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses whose best-match keys resolve to the wrong hours, age band or month."""
    return comparisons.compare_key_modes(read_survey(spark, data_dir, REMOTE_WORK))


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of dimension rows that loading each survey would produce."""
    return transform_surveys(spark, data_dir, estimates.dimension_sizes)


def approx_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly-hours quartiles and 90th percentile per industry to identify long hours."""
    return estimates.hours_quantiles(read_survey(spark, data_dir, REMOTE_WORK))


def stratified_response_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted sample of up to 30 responses per work mode and industry."""
    return weighting.stratified_sample(read_survey(spark, data_dir, REMOTE_WORK))


def raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute respondent raking weights that match the archive's gender and age distributions."""
    return weighting.rake(
        read_survey(spark, data_dir, REMOTE_WORK), read_archive(spark, data_dir)
    )


def industry_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each industry spelling variant to its canonical form."""
    return spellings.group_spelling_variants(
        read_survey(spark, data_dir, REMOTE_WORK), "industry"
    )


def respondent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster respondents into four segments by stress, balance and productivity."""
    return segments.segment_respondents(read_survey(spark, data_dir, REMOTE_WORK))


def high_stress_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each respondent's risk of high stress from their working conditions."""
    return risk.high_stress_risk(read_survey(spark, data_dir, REMOTE_WORK))


def treatment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each tech respondent's probability of seeking treatment and log holdout metrics."""
    return risk.treatment_model(read_survey(spark, data_dir, TECH_SURVEY)).scores


def treatment_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the treatment model on the holdout set."""
    return risk.treatment_model(read_survey(spark, data_dir, TECH_SURVEY)).quality()


def comment_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring themes from tech survey comments, with their shares per work mode."""
    return themes.themes_by_work_mode(read_survey(spark, data_dir, TECH_SURVEY))
