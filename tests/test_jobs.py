"""Test the batch jobs and their failure handling using synthetic raw files."""

from __future__ import annotations

import csv

import pytest

from pulsemart.jobs.etl import run_etl
from pulsemart.jobs.extract import extract
from pulsemart.jobs.repair import repair_star
from pulsemart.schema import DIM_WORK
from pulsemart.sources.raw_folder import RawFolder, survey_locations
from pulsemart.sources.stores import JdbcStore, ParquetStore
from pulsemart.sources.tables import read_archive
from tests.comparison import collect_sorted_rows


class FailingStore(ParquetStore):
    """Parquet store that records write attempts in order and fails on a specified table."""

    def __init__(self, spark, root, failing_table=None):
        super().__init__(spark, root)
        self.failing = failing_table
        self.asked = []

    def replace(self, name, df, partition_by=None):
        self.asked.append(name)
        if name == self.failing:
            raise OSError("disk full")
        super().replace(name, df, partition_by)


@pytest.fixture
def archive(spark, awkward_dir):
    return dict(read_archive(spark, awkward_dir))


def test_extract_warns_on_missing_columns_and_returns_both_surveys(
    spark, raw_dir, caplog
):
    datasets = extract(spark, raw_dir).parsed.datasets
    assert {name: df.count() for name, df in datasets.items()} == {
        "remote_work": 3,
        "tech_survey": 1,
    }
    assert "Work_Location (1)" in caplog.text


def test_extract_reports_all_read_and_skipped_files(spark, raw_dir, tmp_path, caplog):
    for name, content in {
        "empty.csv": "",
        "_d.csv": "Age\n1\n",
        "readme.txt": "Age\n1\n",
    }.items():
        (tmp_path / "raw" / "remote_work" / name).write_text(content)
    extraction = extract(spark, raw_dir, count_answers=True)
    assert collect_sorted_rows(extraction.per_file()) == [
        ("remote_work", "_d.csv", "skipped", None, None, None, None),
        ("remote_work", "a.csv", "read", 2, 0, 8, 10),
        ("remote_work", "b.csv", "read", 1, 1, 2, 13),
        ("remote_work", "empty.csv", "read", 0, 0, 0, 13),
        ("remote_work", "readme.txt", "skipped", None, None, None, None),
        ("tech_survey", "c.csv", "read", 1, 0, 2, 24),
    ]
    assert collect_sorted_rows(extraction.summary())[0] == (
        "remote_work",
        3,
        3,
        1,
        3,
        4,
    )
    assert "remote_work/_d.csv, remote_work/readme.txt" in caplog.text

    txt_extraction = extract(spark, RawFolder(survey_locations(raw_dir), ("*.txt",)))
    assert collect_sorted_rows(txt_extraction.parsed.records.select("age")) == [("1",)]


def test_etl_falls_back_to_csv_when_jdbc_fails(spark, raw_dir, tmp_path):
    report_df = run_etl(
        spark, raw_dir, str(tmp_path / "out"), JdbcStore(spark, "jdbc:nowhere:star")
    )
    fact_report = report_df.where("table_name = 'fact_wellbeing'").first()
    assert (fact_report.n, fact_report.sink) == (3, "csv")


def test_etl_writes_no_tables_without_remote_work_records(spark, raw_dir, tmp_path):
    (tmp_path / "none").mkdir()
    locations = {
        "remote_work": str(tmp_path / "none"),
        "tech_survey": f"{raw_dir}/tech_survey",
    }
    assert run_etl(spark, RawFolder(locations), str(tmp_path / "out")).isEmpty()
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["audit"]
