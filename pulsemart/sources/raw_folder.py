"""Read survey CSV files from a file system, using the same parsing rules as for deliveries.

A small file is read whole by one task. A large file may hold most of a survey, so it is read in
parallel splits. A quoted line break cannot be distinguished from a record delimiter without the
preceding text, so lines are grouped into chunks, and each chunk's final quote state is computed for
both initial states (inside and outside quotes). These flags then determine the record boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fnmatch import fnmatchcase
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    expr,
    left,
    length,
    lit,
    sort_array,
    struct,
    substring_index,
    when,
)

from pulsemart.operators.lookup import Lookup, join_lookups
from pulsemart.operators.numbering import exclusive_running_sum
from pulsemart.runtime import filesystem
from pulsemart.runtime.frames import create_small_dataframe, union_all
from pulsemart.runtime.scratch import materialize
from pulsemart.sources import csv_text
from pulsemart.sources.deliveries import (
    FILE_COLUMNS,
    HEADER,
    RECORD,
    BAD_RECORD,
    ParsedFiles,
    parse_lines,
    split_lines,
)
from pulsemart.surveys import SURVEYS

CSV_PATTERNS = ("*.csv", "*.csv.gz", "*.csv.bz2")

LARGE_FILE_BYTES = 8 * 1024 * 1024
LINES_PER_CHUNK = 4096

_LISTING_DDL = "file_id bigint, dataset string, path string, file_name string, size bigint, status string"

_SMALL_FILE_BYTES_PER_TASK = 16 * 1024 * 1024
_EDGE_LINES = 16

_FILE_KEY = ["dataset", "path"]
_CHUNK_KEY = [*_FILE_KEY, "chunk"]

# Small scratch files limit reader memory and distribute the expensive parsing evenly across tasks.
_LINES_PER_SCRATCH_FILE = 50_000


@dataclass(frozen=True)
class RawFolder:
    """The input locations and file name patterns of raw survey files.

    Attributes:
        locations: for each dataset, a directory to search recursively or a single file.
        patterns: glob patterns that match survey file names in a directory.
    """

    locations: Mapping[str, str]
    patterns: tuple[str, ...] = CSV_PATTERNS


def survey_locations(raw_dir: str) -> dict[str, str]:
    """Map each dataset to the subdirectory of ``raw_dir`` with the same name."""
    return {
        survey.dataset: filesystem.join(raw_dir, survey.dataset) for survey in SURVEYS
    }


def list_raw_files(spark: SparkSession, raw_folder: RawFolder) -> DataFrame:
    """List each file's ``dataset``, ``path``, ``file_name`` and ``size``, numbered in sort order.

    A file's ``status`` is ``read``, or ``skipped`` if its name matches no pattern or it is hidden
    from Spark by a leading ``_`` or ``.`` in its own name or a subdirectory's.

    Raises:
        FileNotFoundError: if a location does not exist.
    """
    files = []
    for dataset, location in raw_folder.locations.items():
        if not filesystem.exists(spark, location):
            raise FileNotFoundError(f"No input for {dataset} at {location}")
        patterns = _patterns(spark, raw_folder, location)
        for path, name, size, is_hidden in _list_files_recursively(spark, location):
            should_read = not is_hidden and any(
                fnmatchcase(name, pattern) for pattern in patterns
            )
            files.append(
                (dataset, path, name, size, "read" if should_read else "skipped")
            )
    rows = ((file_id, *file) for file_id, file in enumerate(sorted(files), start=1))
    return materialize(create_small_dataframe(spark, rows, _LISTING_DDL), "listing")


def read_raw_files(
    raw_folder: RawFolder,
    listing: DataFrame,
    large_file_bytes: int = LARGE_FILE_BYTES,
    lines_per_chunk: int = LINES_PER_CHUNK,
) -> ParsedFiles:
    """Parse the files whose listing status is ``read``, including empty files.

    Files that arrived after the listing was taken are left for the next run. ``large_file_bytes``
    and ``lines_per_chunk`` only control how the work is split and do not affect the result.
    """
    spark = listing.sparkSession
    files_to_read = listing.where("status = 'read'")
    file_ids = Lookup(files_to_read.select(*_FILE_KEY, "file_id"), _FILE_KEY)
    size = col("_metadata.file_size")

    total_small_bytes, large_file_count = files_to_read.selectExpr(
        f"zeroifnull(SUM(IF(size <= {large_file_bytes:d}, size, 0)))",
        f"COUNT_IF(size > {large_file_bytes:d})",
    ).first()

    # Spark counts every file as at least 4 MB, so coalesce to avoid a task per few small files.
    num_partitions = (
        spark.sparkContext.defaultParallelism
        + total_small_bytes // _SMALL_FILE_BYTES_PER_TASK
    )
    is_small = size.between(1, large_file_bytes)
    small_files = _read_text(spark, raw_folder, is_small, wholetext="true").coalesce(
        num_partitions
    )
    small_files = small_files.withColumn(
        "content", csv_text.strip_byte_order_mark(col("content"))
    )
    line_dfs = [split_lines(join_lookups(small_files, file_ids, spread_by=["path"]))]
    empty_files = files_to_read.where("size = 0")
    if large_file_count:
        # The line reader strips the byte-order mark automatically.
        physical_lines = _read_text(
            spark, raw_folder, size > large_file_bytes, lineSep="\n"
        )
        chunks = _align_chunks_to_records(
            _group_lines_into_chunks(physical_lines, lines_per_chunk)
        )
        headers = _extract_headers(chunks)
        line_dfs.append(
            _split_chunks_into_lines(chunks, file_ids, Lookup(headers, _FILE_KEY))
        )
        large_files = files_to_read.where(col("size") > large_file_bytes)
        empty_files = empty_files.unionByName(
            large_files.join(headers, _FILE_KEY, "left_anti")
        )
    line_dfs.append(split_lines(empty_files.withColumn("content", lit(""))))
    return parse_lines(union_all(line_dfs).where("file_id IS NOT NULL"))


def _list_files_recursively(
    spark: SparkSession, location: str
) -> Iterator[tuple[str, str, int, bool]]:
    """Yield each file's URI, name and size, and whether it is hidden.

    Inspecting an entry takes several JVM calls, so it is only done for entries that Spark's scans
    omit: directories, and empty or hidden files.
    """
    scanned_files = _scanned_files(spark, location)
    fs, root = filesystem.resolve_path(spark, location)
    directories = [(root, False)]
    while directories:
        directory, is_parent_hidden = directories.pop()
        entries = fs.listStatus(directory)
        for index, path in enumerate(filesystem.get_listing_paths(spark, entries)):
            entry = None if path in scanned_files else entries[index]
            uri, size = scanned_files.get(path) or (
                entry.getPath().toUri().toString(),
                entry.getLen(),
            )
            name = unquote(uri.rpartition("/")[2])
            is_hidden = is_parent_hidden or name.startswith(("_", "."))
            if entry is not None and entry.isDirectory():
                directories.append((entry.getPath(), is_hidden))
            else:
                yield uri.replace(":///", ":/", 1), name, size, is_hidden


def _scanned_files(spark: SparkSession, location: str) -> dict[str, tuple[str, int]]:
    """Map each path found by a Spark scan to its URI and size, without opening any files."""
    files = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    metadata_rows = files.select("path", "_metadata.file_path", "length").collect()
    return {path: (uri, size) for path, uri, size in metadata_rows}


def _patterns(
    spark: SparkSession, raw_folder: RawFolder, location: str
) -> tuple[str, ...]:
    """Return a location's glob patterns. A single-file location is read regardless of its name."""
    fs, path = filesystem.resolve_path(spark, location)
    return raw_folder.patterns if fs.getFileStatus(path).isDirectory() else ("*",)


def _read_text(
    spark: SparkSession, raw_folder: RawFolder, file_filter: Column, **options: str
) -> DataFrame:
    def read_dataset(dataset: str, location: str) -> DataFrame:
        glob_filter = "{" + ",".join(_patterns(spark, raw_folder, location)) + "}"
        reader = spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=glob_filter, **options
        )
        return (
            reader.load(location, "text")
            .where(file_filter)
            .select(
                lit(dataset).alias("dataset"),
                expr("replace(_metadata.file_path, ':///', ':/') AS path"),
                col("_metadata.file_block_start").alias("split_start"),
                col("value").alias("content"),
            )
        )

    return union_all(read_dataset(*item) for item in raw_folder.locations.items())


def _group_lines_into_chunks(lines: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Concatenate consecutive lines into chunks, with a ``chunk`` key that sorts in file order.

    Each task reads its lines in order, so it can concatenate them locally without a shuffle.
    """
    split_key = [*_FILE_KEY, "split_start"]

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_chunk_start = np.arange(len(batch)) % lines_per_chunk == 0
            for name in split_key:
                is_chunk_start[1:] |= np.asarray(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                )
            starts = np.flatnonzero(is_chunk_start)
            texts = batch["content"]
            line_groups = pa.ListArray.from_arrays(np.append(starts, len(batch)), texts)
            chunk_texts = pc.binary_join(line_groups, pa.scalar(b"\n", texts.type))
            yield batch.drop_columns("content").take(starts).append_column(
                "content", chunk_texts
            )

    numbered_lines = lines.selectExpr(
        *split_key,
        "monotonically_increasing_id() AS line",
        "BINARY(content) AS content",
    )
    chunks = numbered_lines.mapInArrow(concat_lines, numbered_lines.schema).selectExpr(
        *_FILE_KEY,
        "struct(split_start, line) AS chunk",
        "STRING(content) || '\n' AS content",
    )
    chunks_per_file = 1 + _LINES_PER_SCRATCH_FILE // lines_per_chunk
    return materialize(chunks, "chunks", maxRecordsPerFile=str(chunks_per_file))


def _align_chunks_to_records(chunks: DataFrame) -> DataFrame:
    """Move each chunk prefix that continues a quoted value to the chunk where its record started.

    Only these prefixes are regrouped; the rest of the text stays in place.
    """
    continuations = Lookup(
        materialize(_find_chunk_continuations(chunks).where("carried > 0"), "cuts"),
        _CHUNK_KEY,
    )
    suffixes = (
        join_lookups(chunks, continuations, spread_by=["chunk"])
        .where("carried > 0")
        .selectExpr(
            *_FILE_KEY, "opened_in AS chunk", "chunk AS origin", "content", "carried"
        )
        .groupBy(*_CHUNK_KEY)
        .agg(_concat_in_order(left("content", "carried"), "origin").alias("ending"))
    )
    edits = materialize(
        continuations.table.drop("opened_in").join(suffixes, _CHUNK_KEY, "full"),
        "edits",
    )
    content = "IF(carried > 0, substr(content, carried + 1), content) || nvl(ending, '') AS content"
    return (
        join_lookups(chunks, Lookup(edits, _CHUNK_KEY), spread_by=["chunk"])
        .where("carried IS NULL OR carried < length(content) OR ending IS NOT NULL")
        .selectExpr(*_CHUNK_KEY, content)
    )


def _find_chunk_continuations(chunks: DataFrame) -> DataFrame:
    """Find how much of each chunk continues a record from an earlier chunk.

    ``carried`` is the number of leading characters that belong to the record started in the chunk
    ``opened_in``.
    """
    text = col("content")
    quote_prefixed = concat(lit('"'), text)
    # If the tail ends in the same quote state from both initial states, skip the text before it.
    tail = substring_index(text, "\n", -_EDGE_LINES - 1)
    tail_opens = csv_text.ends_inside_quotes(tail)
    tail_stays_open = csv_text.ends_inside_quotes(concat(lit('"'), tail))
    known_state = when(tail_opens == tail_stays_open, tail_opens)
    # Similarly, check the head first: a continued value usually ends within the first few lines.
    head = concat(substring_index(text, "\n", _EDGE_LINES), lit("\n"))
    end_in_head = csv_text.first_line_length(concat(lit('"'), head))
    record_end = when(end_in_head > 0, end_in_head).otherwise(
        csv_text.first_line_length(quote_prefixed)
    )
    flags = chunks.select(
        *_CHUNK_KEY,
        coalesce(known_state, csv_text.ends_inside_quotes(text))
        .cast("int")
        .alias("opens"),
        coalesce(known_state, csv_text.ends_inside_quotes(quote_prefixed))
        .cast("int")
        .alias("stays_open"),
        (csv_text.closes_quotes(head) | csv_text.closes_quotes(text)).alias("closes"),
        (record_end - 1).alias("rest_of_record"),
        when(end_in_head == 0, length(text)).alias("length"),
    )

    chunk_window = Window.partitionBy(*_FILE_KEY).orderBy("chunk")
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    reverse_window = Window.partitionBy(*_FILE_KEY).orderBy(desc("chunk"))
    # A chunk resets the quote state if both initial states agree; others toggle or preserve it.
    opens_at_reset = F.max(expr("IF(opens = stays_open, opens_before, 0)")).over(
        preceding_window
    )
    starts_in_quotes = (col("opens_before") - coalesce(opens_at_reset, lit(0))) % 2 == 1
    record_start_chunk = expr("IF(NOT continues OR rest_of_record >= 0, chunk, NULL)")
    return (
        flags.withColumn("opens_before", exclusive_running_sum("opens", chunk_window))
        .withColumn(
            "continues", starts_in_quotes & F.max("closes").over(reverse_window)
        )
        .withColumn("opened_in", F.max(record_start_chunk).over(preceding_window))
        .selectExpr(
            *_CHUNK_KEY,
            "opened_in",
            "IF(continues, IF(rest_of_record >= 0, rest_of_record, length), 0) AS carried",
        )
    )


def _extract_headers(chunks: DataFrame) -> DataFrame:
    """Return each file's ``header`` and the ``header_chunk`` that contains it."""
    headers = (
        chunks.withColumn("header", csv_text.first_record(col("content")))
        .groupBy(*_FILE_KEY)
        .agg(expr("MIN(struct(header = '' AS blank, chunk, header)) AS first"))
        .selectExpr(*_FILE_KEY, "first.chunk AS header_chunk", "first.header")
    )
    return materialize(headers, "headers")


def _split_chunks_into_lines(
    chunks: DataFrame, file_ids: Lookup, headers: Lookup
) -> DataFrame:
    """Split each chunk into records using its file's header, and number them across chunks.

    Numbering requires a separate pass. The offsets are outer-joined with one row per chunk, so the
    optimizer eliminates the join from any plan that does not use the record numbers.
    """
    chunks_with_header = join_lookups(
        chunks, file_ids, headers, spread_by=["chunk"]
    ).withColumn(
        "content",
        expr("IF(chunk > header_chunk, header || '\r\n' || content, content)"),
    )

    chunk_window = Window.partitionBy("file_id").orderBy("chunk")
    offsets = (
        split_lines(chunks_with_header, ["file_id", "chunk"])
        .groupBy("file_id", "chunk")
        .agg(
            *(
                count_if(col("kind") == kind).alias(kind)
                for kind in (RECORD, BAD_RECORD)
            )
        )
        .withColumns(
            {
                kind: exclusive_running_sum(kind, chunk_window)
                for kind in (RECORD, BAD_RECORD)
            }
        )
    )
    helper_columns = ["chunk", "header_chunk", RECORD, BAD_RECORD]
    offset = expr(f"IF(kind = '{RECORD}', {RECORD}, {BAD_RECORD})")
    return (
        split_lines(
            chunks_with_header.join(offsets, ["file_id", "chunk"], "left"),
            [*FILE_COLUMNS, *helper_columns],
        )
        .where(f"kind != '{HEADER}' OR chunk = header_chunk")
        .withColumn("record_no", col("record_no") + offset)
        .drop(*helper_columns)
    )


def _concat_in_order(text: Column, order_by: str) -> Column:
    sorted_parts = sort_array(collect_list(struct(order_by, text.alias("text"))))
    return array_join(sorted_parts["text"], "")
