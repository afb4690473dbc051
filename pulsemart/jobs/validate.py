"""Validation phase: run data quality checks and quarantine invalid responses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from pulsemart.quality.quarantine import with_quarantine_reason
from pulsemart.runtime.frames import create_small_dataframe
from pulsemart.runtime.session import changed_setting
from pulsemart.sources.stores import ParquetStore

log = logging.getLogger(__name__)

SCREENED_TABLE = "screened_responses"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def run_validation_checks(checks: DataFrame) -> DataFrame:
    """Run dataset-level checks, log every failed rule and add an overall ``all_passed`` column.

    Failures only log warnings: survey data is never fully clean, and the star schema tolerates
    these issues. The result has one row per dataset and rule and no lineage to the input.
    """
    results = sorted(checks.collect())
    failed = [result for result in results if result.status != "PASS"]
    for result in failed:
        log.warning("%s fails the rule %s", result.dataset, result.rule)
    level = logging.WARNING if failed else logging.INFO
    log.log(
        level,
        "Validation: %d of %d rules pass",
        len(results) - len(failed),
        len(results),
    )
    report = create_small_dataframe(checks.sparkSession, results, checks.schema.toDDL())
    return report.withColumn("all_passed", lit(not failed))


def quarantine(responses: DataFrame, store: ParquetStore) -> DataFrame:
    """Split remote-work responses into accepted and quarantined rows, overwriting prior output.

    The outputs are the ``status=accepted`` and ``status=quarantined`` partitions of one table,
    so both are written in a single pass and no response can be lost.

    Returns:
        The table read back from the store: the original answers plus ``reason`` and ``status``.
    """
    status = expr("IF(reason IS NULL, 'accepted', 'quarantined')")
    validated = with_quarantine_reason(responses).withColumn("status", status)
    # Allow more concurrent writers than the two partitions; otherwise each task sorts by status.
    with changed_setting(responses.sparkSession, _OPEN_FILES_SETTING, "3"):
        store.replace(SCREENED_TABLE, validated, partition_by=["status"])
    return store.read(SCREENED_TABLE)
