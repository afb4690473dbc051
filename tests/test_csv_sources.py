"""Test CSV ingestion from deliveries and raw folders using synthetic valid and malformed files."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from pulsemart.operators.ordinals import with_row_idx
from pulsemart.sources.csv_text import NULL_VALUES
from pulsemart.sources.deliveries import parse_deliveries, parse_headers
from pulsemart.sources.raw_folder import (
    RawFolder,
    list_raw_files,
    read_raw_files,
    survey_locations,
)
from pulsemart.sources.tables import DELIVERIES_DDL
from tests import sample_data
from tests.comparison import collect_sorted_rows, setting
from tests.event_log import recorded


def deliveries(spark, *contents):
    rows = [
        {"file_id": file_id, "dataset": "remote_work", "content": content}
        for file_id, content in enumerate(contents, start=1)
    ]
    return sample_data.create_df(spark, DELIVERIES_DDL, rows)


def write_files(folder, contents):
    folder.mkdir(parents=True)
    for index, content in enumerate(contents):
        (folder / f"file {index:03}.csv").write_bytes(content.encode())
    return {"remote_work": str(folder)}


def read_files(spark, locations, **read_options):
    raw_folder = RawFolder(locations)
    return read_raw_files(raw_folder, list_raw_files(spark, raw_folder), **read_options)


def parse_expected_records(contents):
    """Yield the expected records using ``csv.reader``, skipping those with extra fields."""
    for file_id, content in enumerate(contents, start=1):
        reader = csv.reader(
            io.StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline="")
        )
        header, *data_rows = [row for row in reader if row] or [[]]
        for record_no, fields in enumerate(
            row for row in data_rows if len(row) <= len(header)
        ):
            cells = [None if field in NULL_VALUES else field for field in fields]
            yield file_id, record_no, cells + [None] * (len(header) - len(cells))


def collect_parsed_records(parsed):
    return sorted(
        map(tuple, parsed.records.select("file_id", "record_no", "cells").collect())
    )


@pytest.fixture(scope="module")
def awkward_contents():
    return [
        row["content"]
        for row in sample_data.generate_edge_case_deliveries(random.Random(3), 30)
    ]


@pytest.mark.parametrize("spread", [False, True])
def test_parsed_records_match_stdlib_csv_reader(spark, awkward_contents, spread):
    parsed = parse_deliveries(deliveries(spark, *awkward_contents), spread)
    assert collect_parsed_records(parsed) == list(
        parse_expected_records(awkward_contents)
    )


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.text('a ,"\n\r\\é😕'), min_size=1, max_size=4),
        min_size=20,
        max_size=40,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_parses_stdlib_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([["a", "b", "c"], *records])
    parsed = parse_deliveries(deliveries(spark, buffer.getvalue()))
    assert collect_parsed_records(parsed) == list(
        parse_expected_records([buffer.getvalue()])
    )


def test_columns_are_mapped_by_exact_header_name(spark):
    contents = [
        "Gender,age,Age,Age,Date\nf,1,2,3,d\n",
        "Date,timestamp\nd,\n",
        "Timestamp\nt\n",
    ]
    records_df = parse_deliveries(deliveries(spark, *contents)).records
    assert collect_sorted_rows(
        records_df.select("file_id", "age", "gender", "submitted_at", "asked")
    ) == [
        (1, "2", "f", "d", "age,gender,submitted_at"),
        (2, None, None, None, "submitted_at"),
        (3, None, None, None, ""),
    ]


def test_records_with_extra_fields_are_quarantined_and_not_indexed(spark):
    parsed = parse_deliveries(
        deliveries(spark, 'Age,Gender\n1,m,\n"2,2",f\n3,m,x\n4\n', "Age\n5")
    )
    assert collect_sorted_rows(parsed.set_aside.select("file_id", "text")) == [
        (1, "1,m,"),
        (1, "3,m,x"),
    ]
    assert collect_sorted_rows(
        with_row_idx(parsed.records).select("row_idx", "age")
    ) == [(0, "2,2"), (1, "4"), (2, "5")]


def test_unmatched_quote_does_not_consume_subsequent_records(spark):
    parsed = parse_deliveries(
        deliveries(spark, 'Age,Gender\n5" tall,m\n6" tall,f\n"7,m\n8,f\n')
    )
    assert [cells[0] for *_, cells in collect_parsed_records(parsed)] == [
        '5" tall',
        '6" tall',
        '"7',
        "8",
    ]


def test_large_multiline_quoted_field_is_preserved(spark):
    comment = 'line, "quoted"\n' * 50_000
    content = 'comments,Age\n"{}",30\n'.format(comment.replace('"', '""'))
    records_df = parse_deliveries(deliveries(spark, content)).records
    assert collect_sorted_rows(records_df.select("comments", "age")) == [
        (comment, "30")
    ]


def test_header_only_parse_matches_full_parse_metadata(spark, awkward_contents):
    deliveries_df = deliveries(spark, *awkward_contents)
    assert collect_sorted_rows(parse_headers(deliveries_df)) == collect_sorted_rows(
        parse_deliveries(deliveries_df).files
    )


def test_large_delivery_can_be_distributed_across_partitions(spark):
    records_df = parse_deliveries(
        deliveries(spark, "Age\n" + "30\n" * 40_000), spread=True
    ).records
    partition_counts_df = (
        records_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert max(count for _, count in partition_counts_df.collect()) < 12_000


def test_raw_folder_read_matches_parsed_deliveries(spark, tmp_path, awkward_contents):
    contents = [*awkward_contents, ""]
    parsed = read_files(spark, write_files(tmp_path / "raw é%", contents))
    expected = parse_deliveries(deliveries(spark, *contents))
    assert collect_sorted_rows(parsed.rows) == collect_sorted_rows(expected.rows)


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.text('a,"\n\r\N{BYTE ORDER MARK}', max_size=40), min_size=80, max_size=80
    )
)
@example(["Age,Gender\n30,M\r", "\r", "a\r\r", '"a\r'])
@example(["\ufeff", "\ufeff\ufeffAge\n1", "\n\ufeffAge\n1"])
def test_large_file_threshold_does_not_affect_parsed_rows(
    spark, tmp_path_factory, contents
):
    locations = write_files(tmp_path_factory.mktemp("any") / "raw", contents)
    chunked = read_files(spark, locations, large_file_bytes=0, lines_per_chunk=1)
    assert collect_sorted_rows(chunked.rows) == collect_sorted_rows(
        read_files(spark, locations).rows
    )


@pytest.mark.parametrize("lines_per_chunk", [1, 3])
def test_split_reads_match_whole_file_parse(
    spark, tmp_path, awkward_contents, lines_per_chunk
):
    rng = random.Random(lines_per_chunk)
    fuzzed_bodies = [
        "".join(rng.choices(['"', '""', ",", "\n", "\r\n", "é"], k=60))
        for _ in range(40)
    ]
    contents = [
        *filter(None, awkward_contents),
        *(f"Age,Gender,comments\n{text}" for text in fuzzed_bodies),
        'Age,comments\n1,"' + "long\n" * 300 + '"\n2,5" disk\n3,"never closed\n4,last',
        '\n\n\n\n"two\nlines",Age\n1,2\n',
    ]
    locations = write_files(tmp_path / "raw", contents)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "700"):
        parsed = read_files(
            spark, locations, large_file_bytes=2, lines_per_chunk=lines_per_chunk
        )
    assert collect_sorted_rows(parsed.rows) == collect_sorted_rows(
        parse_deliveries(deliveries(spark, *contents)).rows
    )


def test_large_chunk_reads_match_whole_file_parse(spark, tmp_path):
    rng = random.Random(0)
    contents = [
        "a,b,c\n"
        + "".join(
            rng.choices(['"', '""', ",", "\n", "é"], [quote_weight, 1, 9, 9, 9], k=900)
        )
        for quote_weight in (0.2, 1, 5) * 10
    ]
    locations = write_files(tmp_path / "raw", contents)
    parsed = read_files(spark, locations, large_file_bytes=0, lines_per_chunk=40)
    assert collect_sorted_rows(parsed.rows) == collect_sorted_rows(
        parse_deliveries(deliveries(spark, *contents)).rows
    )


def test_large_file_inventory_shuffles_content_once(spark, tmp_path):
    rng = random.Random(0)
    records = (f'"{n}","{rng.randbytes(200).hex()}\nmore"\n' for n in range(3000))
    content = "Age,comments\n" + "".join(records)
    locations = write_files(tmp_path / "raw", [content])
    with recorded(spark, tmp_path / "log") as metrics:
        parsed = read_files(spark, locations, large_file_bytes=0, lines_per_chunk=500)
        counts = collect_sorted_rows(
            parsed.inventory(True).select("records", "set_aside", "answers")
        )
    assert counts == [(3000, 0, 6000)]
    assert metrics.bytes_shuffled() < 1.5 * len(content)


def test_file_ids_are_ordered_by_dataset_and_path(spark, tmp_path):
    write_files(tmp_path / "remote_work" / "nested", ["Age\n", "Age\n"])
    (tmp_path / "tech.csv").write_text("Age\n")
    locations = {
        **survey_locations(str(tmp_path)),
        "tech_survey": str(tmp_path / "tech.csv"),
    }
    listing = list_raw_files(spark, RawFolder(locations)).orderBy("file_id").collect()
    assert [(row.dataset, row.path[-8:]) for row in listing] == [
        ("remote_work", "0000.csv"),
        ("remote_work", "0001.csv"),
        ("tech_survey", "tech.csv"),
    ]


def test_ignores_files_added_after_listing(spark, tmp_path):
    raw_folder = RawFolder(write_files(tmp_path / "raw", ["Age\n1\n"]))
    listing_df = list_raw_files(spark, raw_folder)
    (tmp_path / "raw" / "late.csv").write_text("Age\n2\n")
    assert collect_sorted_rows(
        read_raw_files(raw_folder, listing_df).records.select("age")
    ) == [("1",)]


def test_reads_gzip_compressed_files(spark, tmp_path):
    (tmp_path / "survey.csv.gz").write_bytes(
        gzip.compress(b'Age,comments\n1,"a\nb"\n2,c\n')
    )
    for threshold in (10, 10_000):
        parsed = read_files(
            spark, {"tech_survey": str(tmp_path)}, large_file_bytes=threshold
        )
        assert collect_sorted_rows(parsed.records.select("age", "comments")) == [
            ("1", "a\nb"),
            ("2", "c"),
        ]


def test_missing_location_raises_file_not_found(spark, tmp_path):
    write_files(tmp_path / "remote_work", ["Age\n"])
    with pytest.raises(FileNotFoundError, match="tech_survey"):
        read_files(spark, survey_locations(str(tmp_path)))
