"""Queries that build star schema dimensions, keys and fact tables from survey responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from pulsemart.functions.keys import support_key, time_key
from pulsemart.jobs.refresh import store_star
from pulsemart.operators.best_match import best_matches
from pulsemart.operators.conform import Answers, conform
from pulsemart.operators.dimensions import (
    build_dimension,
    build_natural_key_lookup,
    build_support_dimension,
    build_time_dimension,
)
from pulsemart.operators.lookup import join_lookups
from pulsemart.plans.star import (
    DEFAULT_SETTINGS,
    PROFILE_ATTRIBUTES,
    PROFILE_DIMENSIONS,
    KeyMode,
    StarSettings,
)
from pulsemart.runtime.scratch import materialize, create_scratch_folder
from pulsemart.schema import DIM_DEMOGRAPHICS, DIM_WORK, FACT
from pulsemart.sources.stores import ParquetStore
from pulsemart.sources.tables import read_archive, read_survey
from pulsemart.surveys import REMOTE_WORK, ROW_IDX, TECH_SURVEY, Survey


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reporting year's time dimension, with a response count per month."""
    dates_df = conform(read_survey(spark, data_dir, REMOTE_WORK), "record_date")
    return _with_usage_count(
        build_time_dimension(spark), dates_df, time_key(col("record_date"))
    )


def dim_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the support dimension, with a response count per support type."""
    flags_df = conform(read_survey(spark, data_dir, REMOTE_WORK), "has_support")
    return _with_usage_count(
        build_support_dimension(spark), flags_df, support_key(col("has_support"))
    )


def dim_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the remote-work survey's work dimension, assigning keys in first-seen order."""
    return build_dimension(read_survey(spark, data_dir, REMOTE_WORK), DIM_WORK)


def dim_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the remote-work survey's demographics dimension, assigning keys in first-seen order."""
    return build_dimension(read_survey(spark, data_dir, REMOTE_WORK), DIM_DEMOGRAPHICS)


def dim_work_tech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the work dimension from the tech survey, which has no role or hours data."""
    return build_dimension(read_survey(spark, data_dir, TECH_SURVEY), DIM_WORK)


def dim_demographics_tech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tech survey's demographics dimension, including countries and states."""
    return build_dimension(read_survey(spark, data_dir, TECH_SURVEY), DIM_DEMOGRAPHICS)


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the remote-work star schema with exact keys; read back the fact table."""
    return _build_and_store_fact(spark, data_dir, REMOTE_WORK)


def build_star_tech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the tech survey star schema from proxy questions; read back the fact table."""
    return _build_and_store_fact(spark, data_dir, TECH_SURVEY)


def build_star_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the remote-work star schema with best-match keys; read back the fact table."""
    return _build_and_store_fact(
        spark, data_dir, REMOTE_WORK, StarSettings(key_mode=KeyMode.BEST_MATCH)
    )


def best_match_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's closest archived work profile and the count of matching attributes."""
    responses_df = read_survey(spark, data_dir, REMOTE_WORK)
    probe_df = responses_df.withColumn(
        "company_size", Answers(responses_df).company_size()
    )
    match_columns = {
        "work_mode": "work_location",
        "industry": "industry",
        "role": "employment_status",
        "company_size": "company_size",
    }
    profiles_df = read_archive(spark, data_dir)[DIM_WORK.name]
    key_counts_df = materialize(
        probe_df.groupBy(*match_columns.values()).count(), "probes"
    )
    lookup = best_matches(key_counts_df, profiles_df, DIM_WORK.key, match_columns)
    lookup = lookup._replace(demand=key_counts_df, complete=True)
    return join_lookups(probe_df, lookup, spread_by=[ROW_IDX]).select(
        ROW_IDX, DIM_WORK.key, "score"
    )


def exact_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each response's surrogate keys in the archive's dimensions; null if unmatched."""
    archive = read_archive(spark, data_dir)
    profiles_df = conform(
        read_survey(spark, data_dir, REMOTE_WORK), *PROFILE_ATTRIBUTES
    )
    lookups = [
        build_natural_key_lookup(archive[dim.name], dim) for dim in PROFILE_DIMENSIONS
    ]
    return join_lookups(profiles_df, *lookups, spread_by=[ROW_IDX]).drop(
        *PROFILE_ATTRIBUTES
    )


def _with_usage_count(
    dimension_df: DataFrame, responses_df: DataFrame, key: Column
) -> DataFrame:
    key_name = dimension_df.columns[0]
    counts_df = responses_df.groupBy(key.alias(key_name)).agg(count(lit(1)).alias("n"))
    return dimension_df.join(counts_df, key_name, "left").fillna({"n": 0})


def _build_and_store_fact(
    spark: SparkSession,
    data_dir: str,
    survey: Survey,
    settings: StarSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    store = ParquetStore(spark, create_scratch_folder(spark, "star"))
    return store_star(read_survey(spark, data_dir, survey), store, settings)[FACT.name]
