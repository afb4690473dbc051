"""Tests that every store overwrites rather than appends and round-trips data unchanged."""

from __future__ import annotations

import datetime
import itertools
import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pulsemart.runtime.frames import create_small_dataframe
from pulsemart.sources.stores import (
    CatalogStore,
    CsvStore,
    JdbcStore,
    ParquetStore,
    in_memory_database,
)
from tests.comparison import collect_sorted_rows

ROWS = [
    (2**63 - 1, ' a, "b"\\\nc ', 0.1, True, datetime.date(2021, 3, 28)),
    (-(2**63), "😕" * 40_000, None, False, datetime.date(1700, 1, 1)),
    (7, "N/A", 9.33, None, None),
    (7, "N/A", 9.33, None, None),
    (None, None, None, None, None),
]


@pytest.fixture
def rows(spark):
    return create_small_dataframe(
        spark, ROWS, "id bigint, text string, value double, flag boolean, day date"
    )


@pytest.fixture
def catalog(spark, tmp_path):
    return CatalogStore(spark, f"test_{uuid.uuid4().hex}", tmp_path / "it's here")


@pytest.fixture
def database(spark):
    with in_memory_database(spark) as jdbc_url:
        yield JdbcStore(spark, jdbc_url, batch_size=2)


@pytest.fixture(params=[ParquetStore, CsvStore, "catalog", "database"])
def store(request, spark, tmp_path):
    if isinstance(request.param, str):
        return request.getfixturevalue(request.param)
    return request.param(spark, tmp_path / "not" / "there" / "yet")


def test_replace_overwrites_existing_rows(store, rows):
    assert (store.exists("things"), store.count("things")) == (False, 0)
    store.replace("things", rows.limit(2))
    store.replace("things", rows)
    assert store.count("things") == len(ROWS)
    assert store.read("things").dtypes == rows.dtypes
    assert collect_sorted_rows(store.read("things")) == collect_sorted_rows(rows)


def test_store_tracks_pending_tables(store):
    assert store.pending() == set()
    store.set_pending({"dim_time", "dim_work"})
    assert store.pending() == {"dim_time", "dim_work"}
    store.set_pending(set())
    assert store.pending() == set()


def test_csv_round_trips_special_characters(spark, tmp_path):
    texts = [
        "".join(chars) for chars in itertools.product("a ,\"\n\r\\#\t\0'", repeat=3)
    ]
    input_df = create_small_dataframe(
        spark, [(text, text) for text in texts], "first string, last string"
    )
    store = CsvStore(spark, tmp_path)
    store.replace("texts", input_df)
    assert collect_sorted_rows(store.read("texts")) == collect_sorted_rows(input_df)


def test_empty_csv_table_preserves_header(spark, tmp_path, rows):
    CsvStore(spark, tmp_path).replace("things", rows.limit(0))
    assert CsvStore(spark, tmp_path).read("things").columns == rows.columns


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_rejects_empty_or_path_like_table_names(spark, tmp_path, rows, name):
    with pytest.raises(ValueError, match="table name"):
        ParquetStore(spark, tmp_path).replace(name, rows)


def test_in_memory_database_is_dropped_on_exit(spark, rows):
    with in_memory_database(spark) as jdbc_url:
        JdbcStore(spark, jdbc_url).replace("things", rows)
    assert not JdbcStore(spark, jdbc_url).exists("things")


def test_jdbc_replace_preserves_existing_schema(database, rows):
    database.replace("things", rows.select("text", "id"))
    database.replace("things", rows)
    assert database.read("things").columns == ["text", "id"]


def test_jdbc_replace_reloads_when_task_retry_duplicates_rows(
    database, rows, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(writer, url, table, mode, properties):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database.replace("things", rows)
    assert collect_sorted_rows(database.read("things")) == collect_sorted_rows(rows)


def test_large_csv_table_is_split_into_multiple_files(spark, tmp_path):
    store = CsvStore(spark, tmp_path)
    store.replace("numbers", spark.range(600_000, numPartitions=1))
    assert len(store.read("numbers").inputFiles()) == 2
