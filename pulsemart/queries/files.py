"""Queries that parse the delivered CSV files and run the batch ETL job on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulsemart.jobs.etl import run_etl
from pulsemart.jobs.extract import extract, scan_survey
from pulsemart.operators.conform import (
    SCORE_QUESTIONS,
    Answers,
    conform,
    score_responses,
)
from pulsemart.operators.ordinals import with_row_idx
from pulsemart.plans.star import PROFILE_ATTRIBUTES
from pulsemart.runtime.frames import union_all
from pulsemart.runtime.scratch import materialize, create_scratch_folder
from pulsemart.runtime.threads import map_concurrently
from pulsemart.sources.deliveries import parse_deliveries
from pulsemart.sources.stores import ParquetStore
from pulsemart.sources.tables import read_deliveries
from pulsemart.surveys import ASKED, REMOTE_WORK, ROW_IDX, SURVEYS, TECH_SURVEY, Survey

BAD_RECORDS_DIR_SETTING = "spark.pulsemart.setAside.dir"

_RECORD_KEY = ("file_id", "record_no")


def etl_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL job on the delivered files and report each table's row count and sink."""
    report = run_etl(
        spark, read_deliveries(spark, data_dir), create_scratch_folder(spark, "etl")
    )
    return report.select("table_name", "n", "sink")


def extract_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the extract step and count each survey's files and records."""
    return extract(spark, read_deliveries(spark, data_dir)).summary()


def csv_scan_remote(
    spark: SparkSession, data_dir: str, bad_records_dir: str = ""
) -> DataFrame:
    """Read all remote-work files into one DataFrame, regardless of each file's schema.

    Records with extra fields are written to ``remote_work_set_aside`` under ``bad_records_dir``,
    falling back to the ``spark.pulsemart.setAside.dir`` setting and then to a scratch directory.
    The output path is logged.
    """
    return _scan(spark, data_dir, REMOTE_WORK, bad_records_dir)


def csv_scan_tech(
    spark: SparkSession, data_dir: str, bad_records_dir: str = ""
) -> DataFrame:
    """Read all tech-survey files into one DataFrame, preserving multi-line comments.

    Records with extra fields are written to ``tech_survey_set_aside``; see ``csv_scan_remote``.
    """
    return _scan(spark, data_dir, TECH_SURVEY, bad_records_dir)


def set_aside_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text of records with more fields than their header, for upstream repair."""
    return parse_deliveries(read_deliveries(spark, data_dir)).set_aside


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record a row index across its survey's files and derive its pseudonymous ID."""
    ages = _records(spark, data_dir).select(*_RECORD_KEY, "dataset", ASKED, "age")
    staged = materialize(ages, "records")
    survey_dfs = [staged.where(col("dataset") == survey.dataset) for survey in SURVEYS]
    records = union_all(map_concurrently(spark, with_row_idx, survey_dfs))
    return conform(records, "employee_id", keep=(*_RECORD_KEY, "dataset", ROW_IDX))


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's work and demographic attributes from the columns in its source file."""
    return conform(_records(spark, data_dir), *PROFILE_ATTRIBUTES, keep=_RECORD_KEY)


def answer_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record, using a fallback column when a question is absent or skipped."""
    records = _records(spark, data_dir)
    extra_cols = ("has_support", "record_date")
    scored = score_responses(
        records, *_RECORD_KEY, *Answers(records).attributes(*extra_cols)
    )
    return scored.select(*_RECORD_KEY, *SCORE_QUESTIONS, *extra_cols)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_deliveries(read_deliveries(spark, data_dir)).records


def _scan(
    spark: SparkSession, data_dir: str, survey: Survey, bad_records_dir: str
) -> DataFrame:
    bad_records_dir = (
        bad_records_dir
        or spark.conf.get(BAD_RECORDS_DIR_SETTING, "")
        or create_scratch_folder(spark, "set-aside")
    )
    return scan_survey(
        read_deliveries(spark, data_dir), survey, ParquetStore(spark, bad_records_dir)
    )
