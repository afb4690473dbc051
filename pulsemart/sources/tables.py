"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``.

A data directory contains the two response tables, the delivered files, and the *archive*: a star
schema of historical data that may have been edited manually.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from pulsemart.runtime import filesystem
from pulsemart.runtime.frames import union_all
from pulsemart.schema import (
    DIM_DEMOGRAPHICS,
    DIM_SUPPORT,
    DIM_TIME,
    DIM_WORK,
    FACT,
    TABLE_NAMES,
    TABLES,
    Star,
)
from pulsemart.surveys import SURVEYS, Survey

DELIVERIES_TABLE = "survey_files"
DELIVERIES_DDL = "file_id bigint, dataset string, file_name string, delivered_at timestamp_ntz, content string"

ARCHIVE_NAMES = {
    DIM_TIME.name: "archive_time",
    DIM_WORK.name: "archive_work",
    DIM_DEMOGRAPHICS.name: "archive_demographics",
    DIM_SUPPORT.name: "archive_support",
    FACT.name: "archive_fact",
}


class LazyStar(Mapping[str, DataFrame]):
    """A star schema that loads tables on first access, avoiding file listing for unused tables."""

    def __init__(self, read_table: Callable[[str], DataFrame]) -> None:
        self._read = cache(read_table)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise KeyError(name)
        return self._read(name)

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return filesystem.join(data_dir, f"{table}.parquet")


def parquet_relation(path: str) -> str:
    """Return the SQL identifier for the Parquet files at ``path``."""
    return "parquet.`{}`".format(path.replace("`", "``"))


def read_survey(spark: SparkSession, data_dir: str, survey: Survey) -> DataFrame:
    """Read a survey's responses, inferring the answer columns from the stored schema."""
    return spark.read.parquet(table_path(data_dir, survey.table))


def read_surveys(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read both surveys' responses, keyed by dataset name."""
    return {survey.dataset: read_survey(spark, data_dir, survey) for survey in SURVEYS}


def transform_surveys(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to both surveys and union the results, adding a ``dataset`` column."""
    return union_all(
        transform(responses).selectExpr(f"'{dataset}' AS dataset", "*")
        for dataset, responses in read_surveys(spark, data_dir).items()
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deliveries table: one row per delivered CSV file, with its full text."""
    return spark.read.schema(DELIVERIES_DDL).parquet(
        table_path(data_dir, DELIVERIES_TABLE)
    )


def read_archive(spark: SparkSession, data_dir: str) -> Star:
    """Lazily read the archive tables, keyed by their star schema names."""
    schemas = {table.name: table.ddl for table in TABLES}
    return LazyStar(
        lambda name: spark.read.schema(schemas[name]).parquet(
            archive_path(data_dir, name)
        )
    )


def archive_path(data_dir: str, name: str) -> str:
    """Return the archive path of the given star schema table."""
    return table_path(data_dir, ARCHIVE_NAMES[name])
