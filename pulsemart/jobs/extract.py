"""Extraction phase: read both surveys, warn about missing columns and report what was read."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from pulsemart.quality.suites import missing_columns, missing_header_names
from pulsemart.runtime.scratch import materialize
from pulsemart.sources.deliveries import (
    FILE_COLUMNS,
    ParsedFiles,
    split_delivery_lines,
    parse_deliveries,
    parse_lines,
)
from pulsemart.sources.raw_folder import (
    RawFolder,
    list_raw_files,
    read_raw_files,
    survey_locations,
)
from pulsemart.sources.stores import FolderStore
from pulsemart.surveys import ASKED, SURVEYS, Survey

log = logging.getLogger(__name__)

RawInput = str | RawFolder | DataFrame
"""A raw folder path, a ``RawFolder``, or a DataFrame with one delivered file per row."""

_MAX_SKIPPED_NAMES_LOGGED = 20


@dataclass(frozen=True)
class ExtractionResult:
    """Output of the extraction phase.

    Attributes:
        parsed: the parsed rows; its ``datasets`` maps each survey's name to its records.
        inventory: one row per file, with accepted (``records``) and rejected (``set_aside``) counts.
        listing: all files in the raw folder, including skipped ones.
    """

    parsed: ParsedFiles
    inventory: DataFrame
    listing: DataFrame | None = None

    def per_file(self) -> DataFrame:
        """Return counts for every file in the raw folder. Counts are null for skipped files."""
        missing_count = size(missing_header_names()).cast("long")
        counts = self.inventory.withColumn("missing_columns", missing_count).drop(ASKED)
        files = self.listing.select(*FILE_COLUMNS, "file_name", "status")
        return files.join(counts, list(FILE_COLUMNS), "left").drop("file_id")

    def summary(self) -> DataFrame:
        """Count files, accepted and rejected records, and incomplete files per survey."""
        metrics = ("files", "records", "set_aside", "incomplete_files")

        def build_summary_expr(dataset: str) -> str:
            sums = (
                f"zeroifnull(SUM(IF(dataset = '{dataset}', {m}, 0))) AS {m}"
                for m in metrics
            )
            total = "zeroifnull(SUM(records)) AS total_records"
            return f"struct('{dataset}' AS dataset, {', '.join(sums)}, {total})"

        row_exprs = ", ".join(build_summary_expr(survey.dataset) for survey in SURVEYS)
        return (
            self.inventory.withColumn("files", lit(1))
            .withColumn(
                "incomplete_files", (size(missing_header_names()) > 0).cast("int")
            )
            .selectExpr(f"inline(array({row_exprs}))")
        )


def extract(
    spark: SparkSession,
    source: RawInput,
    *,
    stage: bool = False,
    count_answers: bool = False,
) -> ExtractionResult:
    """Parse the input files and build their inventory. Files with missing columns are still read.

    Args:
        spark: the Spark session.
        source: the raw survey CSV files.
        stage: materialize the parsed records to scratch. Useful when several steps read them.
        count_answers: add a per-file ``answers`` count to the inventory.

    Raises:
        FileNotFoundError: if either survey's location is missing.
    """
    if isinstance(source, DataFrame):
        listing = None
        parsed = parse_deliveries(source, spread=stage)
    else:
        folder = (
            source
            if isinstance(source, RawFolder)
            else RawFolder(survey_locations(source))
        )
        listing = list_raw_files(spark, folder)
        _warn_skipped_files(listing)
        parsed = read_raw_files(folder, listing)
    if stage:
        parsed = parsed.staged()
    inventory = materialize(parsed.inventory(count_answers), "inventory")
    warn_missing_columns(missing_columns(inventory))
    return ExtractionResult(parsed, inventory, listing)


def scan_survey(
    deliveries: DataFrame, survey: Survey, reject_store: FolderStore
) -> DataFrame:
    """Return a survey's accepted records and overwrite ``<dataset>_set_aside`` with the rejects.

    The files are split into lines once and materialized to scratch. Both outputs read that copy,
    so even a very large file is processed in parallel and unused answer columns are pruned.
    """
    survey_deliveries = deliveries.where(col("dataset") == survey.dataset)
    parsed = parse_lines(materialize(split_delivery_lines(survey_deliveries), "lines"))
    table_name = f"{survey.dataset}_set_aside"
    reject_store.replace(table_name, parsed.set_aside)
    log.info("Records with surplus fields are in %s", reject_store.path(table_name))
    return parsed.records.select("file_id", "record_no", *survey.answers)


def warn_missing_columns(missing_df: DataFrame) -> None:
    """Log one warning per dataset, listing each missing column and the number of affected files."""
    counts = sorted(missing_df.groupBy("dataset", "column_name").count().collect())
    for survey in SURVEYS:
        missing = [
            f"{name} ({n})" for dataset, name, n in counts if dataset == survey.dataset
        ]
        if missing:
            log.warning(
                "%s files lack expected columns: %s", survey.dataset, ", ".join(missing)
            )


def _warn_skipped_files(listing: DataFrame) -> None:
    skipped = listing.where("status = 'skipped'")
    if sample := skipped.orderBy("file_id").take(_MAX_SKIPPED_NAMES_LOGGED):
        names = ", ".join(f"{file.dataset}/{file.file_name}" for file in sample)
        log.warning(
            "Skipping %d hidden or otherwise named files: %s", skipped.count(), names
        )
