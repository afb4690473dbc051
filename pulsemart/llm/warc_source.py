"""Python data source that provides the ``warc`` format for ``spark.read`` and ``DataFrame.write``.

The reader packs files into partitions by size. Predicates on ``HEADER_COLUMNS`` are pushed down
and evaluated against each record's headers. A block is decompressed only if its record matches
and the schema includes a block column. A corrupt file fails the job.

The writer expects the columns ``headers`` (a map of strings) and ``block`` (binary). Tasks write
hidden files that are renamed on job commit, so task retries do not produce duplicates.
"""

from __future__ import annotations

import io
import operator
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsemart.llm.warc_records import (
    Record,
    encode_record,
    read_header_fields,
    scan_records,
)

HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "content_type": "content-type",
    "content_length": "content-length",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
BLOCK_COLUMNS = {
    "http_status": "int",
    "http_headers": "map<string,string>",
    "payload": "binary",
}
COLUMN_TYPES = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "bigint",
    "headers": "map<string,string>",
    "file": "string",
    "offset": "bigint",
    **BLOCK_COLUMNS,
}

DEFAULT_BYTES = 128 << 20

_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1024
_BUFFER_BYTES = 1 << 20

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, options: value in options
    or (None if None in options else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


class WarcDataSource(api.DataSource):
    """WARC data source. Options: ``path`` (URI), ``partition_bytes`` (read), ``file_bytes`` (write)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return build_schema_ddl(COLUMN_TYPES)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are never overwritten. Append, or choose a new folder."
            )
        return WarcWriter(self.options)


def build_schema_ddl(columns: Iterable[str]) -> str:
    """Build a DDL schema string for the given columns of ``COLUMN_TYPES``."""
    return ", ".join(f"`{name}` {COLUMN_TYPES[name]}" for name in columns)


class WarcReader(api.DataSourceReader):
    """Reads one file, or all non-hidden ``.warc`` and ``.warc.gz`` files in a directory tree."""

    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self._uri = options["path"]
        self._partition_bytes = int(options.get("partition_bytes", DEFAULT_BYTES))
        self._schema = to_arrow_schema(schema)
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        self._filters += filter(_is_header_filter, filters)
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[api.InputPartition]:
        fs, root = FileSystem.from_uri(self._uri)
        if fs.get_file_info(root).is_file:
            return [api.InputPartition([root])]
        groups: list[list[str]] = [[]]
        group_bytes = 0
        listing = fs.get_file_info(FileSelector(root, recursive=True))
        for info in sorted(listing, key=lambda info: info.path):
            if info.is_file and re.fullmatch(r"[^._].*\.warc(\.gz)?", info.base_name):
                if groups[-1] and group_bytes + info.size > self._partition_bytes:
                    groups.append([])
                    group_bytes = 0
                groups[-1].append(info.path)
                group_bytes += info.size
        return list(map(api.InputPartition, groups))

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._wanted_rows, partition.value)):
            rows.append(row)
            batch_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _wanted_rows(self, path: str) -> Iterator[dict]:
        fs, _ = FileSystem.from_uri(self._uri)
        needs_block = any(name in BLOCK_COLUMNS for name in self._schema.names)
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
            for offset, record in scan_records(file):
                row = {
                    name: record.headers.get(field)
                    for name, field in HEADER_COLUMNS.items()
                }
                row["content_length"] = record.unread
                if all(_evaluate_filter(predicate, row) for predicate in self._filters):
                    row |= {"headers": record.headers, "file": path, "offset": offset}
                    yield row | _parse_block_columns(record) if needs_block else row


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Appends gzipped WARC files to a directory. Null blocks are written as empty blocks."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._uri = options["path"]
        self._file_bytes = int(options.get("file_bytes", DEFAULT_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        fs, root = FileSystem.from_uri(self._uri)
        fs.create_dir(root)
        members = (
            encode_record(headers.as_py(), block.as_py() or b"")
            for batch in iterator
            for headers, block in zip(batch["headers"], batch["block"], strict=True)
        )
        file_names = []
        for first_member in members:
            file_names.append(f"{uuid.uuid4().hex}.warc.gz")
            with fs.open_output_stream(
                f"{root}/.{file_names[-1]}", None, _BUFFER_BYTES
            ) as stream:
                for member in chain([first_member], members):
                    stream.write(member)
                    if stream.tell() >= self._file_bytes:
                        break
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        fs, root = FileSystem.from_uri(self._uri)
        fs.create_dir(root)
        for name in chain.from_iterable(message.names for message in messages):
            fs.move(f"{root}/.{name}", f"{root}/{name}")


def _parse_block_columns(record: Record) -> dict:
    """Parse a block, splitting an HTTP message into status, headers and undecoded payload."""
    block = io.BytesIO(record.read())
    if (
        not record.headers.get("content-type", "")
        .lower()
        .startswith("application/http")
    ):
        return {"payload": block.read()}
    status = re.match(rb"HTTP/\S+ +(\d{3})", block.readline())
    return {
        "http_status": int(status[1]) if status else None,
        "http_headers": read_header_fields(block),
        "payload": block.read(),
    }


def _is_header_filter(test: api.Filter) -> bool:
    if isinstance(test, api.Not):
        return _is_header_filter(test.child)
    is_supported = isinstance(
        test, (api.IsNull, api.IsNotNull, api.EqualNullSafe, *_COMPARISONS)
    )
    return is_supported and test.attribute[0] in HEADER_COLUMNS


def _evaluate_filter(test: api.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where ``None`` means unknown."""
    if isinstance(test, api.Not):
        child_result = _evaluate_filter(test.child, row)
        return None if child_result is None else not child_result
    value = row[test.attribute[0]]
    if isinstance(test, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(test, api.IsNull)
    if isinstance(test, api.EqualNullSafe):
        return value == test.value
    return None if value is None else _COMPARISONS[type(test)](value, test.value)
