"""Parse delivered CSV files, each with its own header, into one table of raw answers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    posexplode_outer,
    when,
)

from pulsemart.runtime.frames import repartition_across_cores
from pulsemart.runtime.scratch import materialize
from pulsemart.sources import csv_text
from pulsemart.surveys import ASKED, HEADER_NAMES, SURVEYS

RECORDS_PER_BATCH = 1024
"""The number of consecutive records that stay in the same partition when repartitioning."""

FILE_COLUMNS = ("file_id", "dataset")

SINGLE_HEADER_QUESTIONS = {
    question: name for question, (name, *aliases) in HEADER_NAMES.items() if not aliases
}
"""Questions with exactly one accepted header name, mapped to that name."""

HEADER = "header"
RECORD = "record"
BAD_RECORD = "set_aside"


@dataclass(frozen=True)
class ParsedFiles:
    """The headers, valid records and bad records parsed from a set of files.

    Attributes:
        rows: one row per file (``kind`` is ``header``, even for an empty file), per valid record
            (``record``) and per bad record, which has more fields than its header (``set_aside``).
            Each has its ``file_id`` and ``dataset``, the header's ``column_count``, the ``asked``
            questions and a zero-based ``record_no`` per file and kind. Header rows have the
            ``header`` names. Valid records have an answer column for every known question, all
            their ``cells``, and ``other_cells``: the names and values, sorted by name, of the
            non-null columns not in ``SINGLE_HEADER_QUESTIONS``. Bad records have their raw
            ``text``.
    """

    rows: DataFrame

    @property
    def files(self) -> DataFrame:
        """One row per file, with its column count and asked questions."""
        return self.rows.where(f"kind = '{HEADER}'").select(
            *FILE_COLUMNS, "column_count", ASKED
        )

    @property
    def records(self) -> DataFrame:
        """The valid records, with their answers."""
        return self.rows.where(f"kind = '{RECORD}'").drop("kind", "text")

    @property
    def set_aside(self) -> DataFrame:
        """The bad records (those with extra fields), as raw text."""
        return self.rows.where(f"kind = '{BAD_RECORD}'").select(
            *FILE_COLUMNS, "record_no", "text"
        )

    @property
    def datasets(self) -> dict[str, DataFrame]:
        """Each survey's valid records, keyed by dataset name."""
        return {survey.dataset: self.of(survey.dataset).records for survey in SURVEYS}

    def inventory(self, count_answers: bool = False) -> DataFrame:
        """Return each file's ``asked`` questions and its ``records`` and ``set_aside`` counts.

        ``count_answers`` adds ``answers``, the number of non-null values, which requires splitting
        every record into fields.
        """
        counts = self.rows.groupBy(*FILE_COLUMNS, ASKED).agg(
            expr(f"COUNT_IF(kind = '{RECORD}') AS records"),
            expr(f"COUNT_IF(kind = '{BAD_RECORD}') AS set_aside"),
            expr("zeroifnull(SUM(answer_count)) AS answers"),
        )
        return counts if count_answers else counts.drop("answers")

    def of(self, dataset: str) -> ParsedFiles:
        """Filter to the files of one dataset."""
        return ParsedFiles(self.rows.where(col("dataset") == dataset))

    def staged(self) -> ParsedFiles:
        """Drop ``cells`` and materialize to scratch storage so later steps avoid reparsing."""
        return ParsedFiles(materialize(self.rows.drop("cells"), "parsed"))


def parse_deliveries(deliveries: DataFrame, spread: bool = False) -> ParsedFiles:
    """Parse delivered CSV files in a single scan.

    Args:
        deliveries: one row per file, with its full text in ``content``.
        spread: repartition the records before splitting their fields, so that a very large file is
            not parsed by a single task. Intended for steps that write or shuffle all records anyway.
    """
    lines = split_delivery_lines(deliveries)
    if spread:
        lines = lines.repartition("file_id", expr(f"record_no DIV {RECORDS_PER_BATCH}"))
    return parse_lines(lines)


def parse_headers(deliveries: DataFrame) -> DataFrame:
    """Return the same result as ``parse_deliveries(...).files``, parsing only the headers."""
    header = csv_text.first_record(csv_text.strip_byte_order_mark(col("content")))
    header_line = concat(header, lit("\r\n"))
    return parse_lines(split_lines(deliveries.withColumn("content", header_line))).files


def split_delivery_lines(deliveries: DataFrame) -> DataFrame:
    """Apply ``split_lines`` to whole files after stripping any byte-order mark."""
    content = csv_text.strip_byte_order_mark(col("content"))
    return split_lines(
        repartition_across_cores(deliveries, "file_id").withColumn("content", content)
    )


def split_lines(
    files: DataFrame, passthrough_columns: Sequence[str] = FILE_COLUMNS
) -> DataFrame:
    """Split each file's ``content`` into numbered records with their header metadata.

    The header is resolved once per file. Valid records are moved ahead of bad ones before the array
    is exploded, so record numbers come from array positions and need no window function.
    """
    column_count = col("column_count")
    bad_records = F.filter(
        "_lines", lambda line: ~csv_text.has_at_most_fields(line, column_count)
    )
    ordered_lines = when(expr("size(_kept) = size(_lines)"), col("_kept")).otherwise(
        concat("_kept", bad_records)
    )
    resolved_names = ", ".join(
        _resolve_header_name(*names) for names in HEADER_NAMES.values()
    )
    positions = f"transform(array({resolved_names}), name -> INT(array_position(_header, name)) - 1)"
    asked = f"concat_ws(',', filter(array{tuple(HEADER_NAMES)}, (name, i) -> positions[i] >= 0))"
    other_columns = (
        f"transform(sort_array(array_except(_header, array{tuple(SINGLE_HEADER_QUESTIONS.values())})), "
        "name -> struct(name AS name, INT(array_position(_header, name)) - 1 AS position))"
    )
    return (
        files.select(
            *passthrough_columns, csv_text.records(col("content")).alias("_lines")
        )
        .withColumn("_header", coalesce(csv_text.fields(get("_lines", 0)), array()))
        .selectExpr("*", "size(_header) AS column_count", f"{positions} AS positions")
        .withColumn(
            "_kept",
            F.filter(
                "_lines", lambda line: csv_text.has_at_most_fields(line, column_count)
            ),
        )
        .selectExpr(
            "*",
            "size(_kept) AS _kept_count",
            f"{asked} AS {ASKED}",
            f"{other_columns} AS others",
        )
        .select("*", posexplode_outer(ordered_lines).alias("_place", "text"))
        .selectExpr(
            *passthrough_columns,
            f"CASE WHEN _place >= _kept_count THEN '{BAD_RECORD}' WHEN _place > 0 THEN '{RECORD}' "
            f"ELSE '{HEADER}' END AS kind",
            "BIGINT(CASE WHEN _place >= _kept_count THEN _place - _kept_count "
            "WHEN _place > 0 THEN _place - 1 ELSE 0 END) AS record_no",
            "column_count",
            ASKED,
            "positions",
            "others",
            "IF(_place > 0, NULL, _header) AS header",
            "text",
        )
    )


def parse_lines(lines: DataFrame) -> ParsedFiles:
    """Split the records from ``split_lines`` into fields and extract each answer by position."""
    values = (
        f"transform(_fields, field -> IF(field IN {csv_text.NULL_VALUES}, NULL, field))"
    )
    non_null_values = f"filter(_fields, field -> field NOT IN {csv_text.NULL_VALUES})"
    answer_columns = (
        f"get(_values, get(positions, {index})) AS `{question}`"
        for index, question in enumerate(HEADER_NAMES)
    )
    name_value_pairs = (
        "transform(others, other -> array(other.name, get(_values, other.position)))"
    )
    other_cells = f"flatten(filter({name_value_pairs}, cell -> cell[1] IS NOT NULL))"
    return ParsedFiles(
        lines.withColumn(
            "_fields", when(col("kind") == RECORD, csv_text.fields(col("text")))
        )
        .withColumn("_values", expr(values))
        .selectExpr(
            *FILE_COLUMNS,
            "kind",
            "record_no",
            "column_count",
            ASKED,
            "header",
            *answer_columns,
            f"array_size({non_null_values}) AS answer_count",
            f"{other_cells} AS other_cells",
            "concat(_values, array_repeat(STRING(NULL), column_count - size(_values))) AS cells",
            f"IF(kind = '{BAD_RECORD}', text, NULL) AS text",
        )
    )


def _resolve_header_name(name: str, *aliases: str) -> str:
    """Build SQL that selects the first given name found in the header, defaulting to the last."""
    if not aliases:
        return f"'{name}'"
    return f"IF(array_contains(_header, '{name}'), '{name}', {_resolve_header_name(*aliases)})"
