"""KPIs, analytical reports and dashboard datasets computed from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsemart.jobs.refresh import answer_questions, refresh_dashboard, store_star
from pulsemart.plans import dashboard, standard_reports
from pulsemart.plans.views import publish_views, read_views
from pulsemart.runtime.scratch import create_scratch_folder
from pulsemart.sources.stores import ParquetStore
from pulsemart.sources.tables import (
    archive_path,
    parquet_relation,
    read_archive,
    read_survey,
)
from pulsemart.surveys import REMOTE_WORK


def kpi_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four headline KPIs over the whole fact table."""
    return standard_reports.KPI_GLOBAL.run(read_archive(spark, data_dir))


def kpi_by_work_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wellbeing, stress, balance and productivity by work mode."""
    return standard_reports.KPI_BY_WORK_MODE.run(read_archive(spark, data_dir))


def kpi_gender_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare wellbeing and stress between men and women within each work mode."""
    return standard_reports.KPI_GENDER_GAP.run(read_archive(spark, data_dir))


def publish_kpi_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three KPI views in the session, query them by name and return all rows."""
    publish_views(spark, lambda name: parquet_relation(archive_path(data_dir, name)))
    return read_views(spark)


def work_mode_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mental health across work modes, ordered by ascending wellbeing."""
    return standard_reports.WORK_MODE_IMPACT.run(read_archive(spark, data_dir))


def worst_remote_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom ten industries by remote-worker wellbeing, excluding small samples."""
    return standard_reports.WORST_REMOTE_INDUSTRIES.run(read_archive(spark, data_dir))


def gender_by_work_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare men and women within each work mode, ordered by descending stress."""
    return standard_reports.GENDER_BY_WORK_MODE.run(read_archive(spark, data_dir))


def support_vs_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare productivity with and without support for each work mode."""
    return standard_reports.SUPPORT_VS_PRODUCTIVITY.run(read_archive(spark, data_dir))


def hours_band_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wellbeing and stress by work mode and hours band, including unknown hours."""
    return standard_reports.HOURS_BAND_IMPACT.run(read_archive(spark, data_dir))


def hours_band_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wellbeing, stress and productivity by work mode and hours band (known hours only)."""
    return standard_reports.HOURS_BAND_KNOWN.run(read_archive(spark, data_dir))


def age_band_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wellbeing, balance and stress by work mode and age band, excluding small samples."""
    return standard_reports.AGE_BAND_IMPACT.run(read_archive(spark, data_dir))


def analytical_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store all six analytical reports from one fact table scan; return a summary."""
    store = ParquetStore(spark, create_scratch_folder(spark, "answers"))
    return answer_questions(read_archive(spark, data_dir), store)


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each headline KPI with its target."""
    return dashboard.build_scorecard(kpi_global(spark, data_dir))


def wellbeing_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean wellbeing by age band for the line chart."""
    return dashboard.WELLBEING_BY_AGE.run(read_archive(spark, data_dir))


def stress_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean stress by industry, pivoted on gender, for the heat map."""
    stress_df = dashboard.STRESS_BY_INDUSTRY_AND_GENDER.run(
        read_archive(spark, data_dir)
    )
    return dashboard.stress_matrix(stress_df)


def hours_vs_wellbeing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows by weekly hours and wellbeing for the scatter plot."""
    return dashboard.HOURS_VS_WELLBEING.run(read_archive(spark, data_dir))


def worst_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom ten industries by wellbeing across work modes, excluding small samples."""
    return standard_reports.WORST_INDUSTRIES.run(read_archive(spark, data_dir))


def kpi_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the headline KPIs by month, quarter, half and year, with year-over-year change."""
    return dashboard.calendar_rollup(read_archive(spark, data_dir))


def kpi_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a KPI cube over work mode, industry, gender and age band."""
    return dashboard.segment_cube(read_archive(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current survey's star schema and dashboard datasets; return the KPI scorecard."""
    responses_df = read_survey(spark, data_dir, REMOTE_WORK)
    star = store_star(
        responses_df, ParquetStore(spark, create_scratch_folder(spark, "star"))
    )
    datasets = refresh_dashboard(
        star, ParquetStore(spark, create_scratch_folder(spark, "dashboard"))
    )
    return datasets["kpi_scorecard"]
