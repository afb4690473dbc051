"""End-to-end batch ETL from raw CSV files to a star schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pulsemart.jobs.extract import ExtractionResult, RawInput, extract
from pulsemart.jobs.load import LOAD_REPORT_DDL, load_star_or_csv
from pulsemart.jobs.validate import run_validation_checks
from pulsemart.operators.ordinals import with_row_idx
from pulsemart.plans.star import DEFAULT_SETTINGS, StarSettings, build_star
from pulsemart.quality.constraints import row_constraint_violations
from pulsemart.quality.suites import check_files_together
from pulsemart.runtime import filesystem
from pulsemart.runtime.frames import create_small_dataframe
from pulsemart.runtime.scratch import materialize, scratch_scope
from pulsemart.runtime.threads import run_concurrently
from pulsemart.schema import FACT, Star
from pulsemart.sources.stores import CsvStore, ParquetStore, TableStore
from pulsemart.surveys import REMOTE_WORK

log = logging.getLogger(__name__)


def run_etl(
    spark: SparkSession,
    source: RawInput,
    output_dir: str,
    store: TableStore | None = None,
    settings: StarSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Extract and validate both surveys, then build and load the remote-work star schema.

    Args:
        spark: the Spark session.
        source: the raw survey CSV files.
        output_dir: the output root. ``csv`` holds a copy of each table, ``audit`` holds the
            extraction summary, rejected records and validation report, and ``warehouse`` holds
            the star schema unless ``store`` is given.
        store: the target store. If it fails, the tables are only written as CSV copies.
        settings: the star schema build settings.

    Returns:
        The load report. If there are no remote-work records, it is empty and nothing is loaded.
    """
    store = store or ParquetStore(spark, filesystem.join(output_dir, "warehouse"))
    csv_store = CsvStore(spark, filesystem.join(output_dir, "csv"))
    audit_store = CsvStore(spark, filesystem.join(output_dir, "audit"))
    with scratch_scope(spark):
        extraction = extract(spark, source, stage=True)
        # Validation only logs warnings, so it can run concurrently with the build.
        _, star = run_concurrently(
            spark,
            lambda: _write_audit_tables(extraction, audit_store),
            lambda: _transform(extraction, settings),
        )
        if not star:
            log.error("There are no remote-work records, so nothing was loaded")
            return create_small_dataframe(spark, [], LOAD_REPORT_DDL)
        # The build guarantees key integrity, so only row-level constraints need checking.
        return load_star_or_csv(star, store, csv_store, check=row_constraint_violations)


def _write_audit_tables(extraction: ExtractionResult, audit_store: TableStore) -> None:
    parsed = extraction.parsed
    audit_store.replace("extraction_summary", extraction.summary())
    audit_store.replace(
        "validation_report", run_validation_checks(check_files_together(parsed))
    )
    audit_store.replace("set_aside_records", parsed.set_aside)


def _transform(extraction: ExtractionResult, settings: StarSettings) -> Star:
    files = extraction.inventory.where(
        f"dataset = '{REMOTE_WORK.dataset}' AND records > 0"
    )
    if files.isEmpty():
        return {}
    records = extraction.parsed.datasets[REMOTE_WORK.dataset]
    record_counts = files.selectExpr("file_id", "records AS count")
    star = build_star(with_row_idx(records, record_counts), settings)
    # Materialize the fact table so it is not recomputed for the checks, the load and the CSV copy.
    return {**star, FACT.name: materialize(star[FACT.name], "fact")}
