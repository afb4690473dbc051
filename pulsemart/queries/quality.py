"""Data quality queries for the responses, the delivered files and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsemart.jobs import repair
from pulsemart.jobs.catalog import row_counts
from pulsemart.jobs.extract import warn_missing_columns
from pulsemart.jobs.validate import run_validation_checks, quarantine
from pulsemart.quality import constraints, profiles, suites
from pulsemart.runtime.scratch import materialize, create_scratch_folder
from pulsemart.schema import FACT
from pulsemart.sources.deliveries import parse_deliveries, parse_headers
from pulsemart.sources.stores import ParquetStore
from pulsemart.sources.tables import (
    ARCHIVE_NAMES,
    transform_surveys,
    read_archive,
    read_deliveries,
    read_survey,
    read_surveys,
)
from pulsemart.surveys import REMOTE_WORK, ROW_IDX


def validate_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both surveys and report per-rule results, per-survey counts and overall status."""
    return run_validation_checks(suites.check_tables(read_surveys(spark, data_dir)))


def validate_files_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the batch job's validation report, treating each survey's files as one table."""
    parsed = parse_deliveries(read_deliveries(spark, data_dir), spread=True).staged()
    return run_validation_checks(suites.check_files_together(parsed))


def dq_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected columns missing from each delivered file and log them as warnings."""
    files = parse_headers(read_deliveries(spark, data_dir))
    missing = materialize(suites.missing_columns(files), "missing")
    warn_missing_columns(missing)
    return missing


def dq_suite_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every validation rule against each delivered file separately."""
    return suites.check_each_file(
        parse_deliveries(read_deliveries(spark, data_dir), spread=True)
    )


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate responses in each survey."""
    return transform_surveys(spark, data_dir, profiles.duplicate_groups).drop(
        profiles.FINGERPRINT
    )


def dq_has_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each answer column in both surveys."""
    return transform_surveys(spark, data_dir, profiles.fill_rates)


def dq_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return age and weekly-hours range violations in both surveys, with the reason for each."""
    return transform_surveys(spark, data_dir, profiles.range_violations)


def dq_defaulted_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unrecognized answers, whose default scores bias metrics toward the scale midpoint."""
    return profiles.count_defaulted_answers(read_survey(spark, data_dir, REMOTE_WORK))


def quarantine_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each remote-work response and return its status and reason."""
    store = ParquetStore(spark, create_scratch_folder(spark, "quarantine"))
    validated = quarantine(read_survey(spark, data_dir, REMOTE_WORK), store)
    return validated.select(ROW_IDX, "status", "reason")


def dq_row_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive rows that violate each null, range and length constraint."""
    return _with_archive_table_names(
        constraints.row_constraint_violations(read_archive(spark, data_dir))
    )


def dq_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate surrogate and natural keys in the archive's dimension tables."""
    return _with_archive_table_names(
        constraints.count_duplicate_keys(read_archive(spark, data_dir))
    )


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the archive's fact table that have no matching dimension row."""
    return constraints.find_missing_foreign_keys(read_archive(spark, data_dir))


def repair_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the archive and read back all fact rows from the repaired and quarantine stores."""
    repaired_store, quarantine_store = (
        ParquetStore(spark, create_scratch_folder(spark, "repair")) for _ in range(2)
    )
    repair.repair_star(read_archive(spark, data_dir), repaired_store, quarantine_store)
    valid_facts = repaired_store.read(FACT.name).selectExpr(
        "*", f"'{repair.KEPT}' AS outcome"
    )
    return quarantine_store.read(FACT.name).unionByName(valid_facts)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each archive table for reconciliation against the load's input."""
    return row_counts(read_archive(spark, data_dir))


def _with_archive_table_names(check_results: DataFrame) -> DataFrame:
    return check_results.replace(ARCHIVE_NAMES, subset=["table_name"])
