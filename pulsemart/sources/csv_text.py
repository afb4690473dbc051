"""Column expressions that split CSV text into records and fields.

Each delivery has its own header, but Spark's CSV reader applies one schema to all files and cannot
distinguish an extra field from a missing one. Standard CSV quoting applies: a field that starts
with a double quote may contain commas, line breaks and doubled quotes. Backslashes and all other
quotes are literal characters, so a stray quote does not consume the rest of the file.

Repeated groups are possessive, so the patterns never backtrack or recurse, however long a value is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    startswith,
    substr,
    substring,
    transform,
    when,
)

from pulsemart.functions.matching import matches

# Null markers written by spreadsheets and statistics tools. Matching is case-sensitive.
NULL_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_BYTE_ORDER_MARK = "\ufeff"

_UP_TO_CLOSING_QUOTE = r'[^"]*+(?:""[^"]*+)*+"'
_QUOTED_FIELD = rf'(?<![^,\n])"{_UP_TO_CLOSING_QUOTE}'
_QUOTED_FIELDS = rf'{_QUOTED_FIELD}(?:,"[^"]*+"(?!"))*+'
_QUOTE_WITHIN_FIELD = r'(?<=[^,\n])"'
_RECORD = rf'(?:{_QUOTED_FIELDS}|[^"\r\n]+|"|\r(?!\n|\z))++'
_FIELD_AND_COMMA = rf'((?:"{_UP_TO_CLOSING_QUOTE})?+[^,]*),'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte-order mark (BOM), if present."""
    has_bom = startswith(text, lit(_BYTE_ORDER_MARK))
    return when(has_bom, substr(text, lit(2))).otherwise(text)


def records(text: Column) -> Column:
    """Split CSV text into records without their line endings, skipping empty lines.

    The last line may lack its line feed, so a trailing carriage return counts as a line ending.
    """
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first record, or an empty string if there is none, without parsing the rest."""
    return regexp_extract(text, _RECORD, 0)


def fields(record: Column) -> Column:
    """Split a record into unquoted field values, preserving whitespace."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1)
    quote, separator = lit('"'), lit('","')
    inner = _strip_outer_bytes(record)
    # Fast path: many exports quote every value. Without embedded quotes, a simple split is enough.
    is_all_quoted = _is_quoted(record) & ~contains(replace(inner, separator), quote)
    return (
        when(~contains(record, quote), split(record, ","))
        .when(is_all_quoted, split(replace(inner, separator, quote), '"'))
        .otherwise(transform(raw_fields, _unquote))
    )


def has_at_most_fields(record: Column, field_count: Column) -> Column:
    """Check whether the record has at most ``field_count`` fields.

    Counting commas first avoids parsing most records.
    """
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
    return (comma_count < field_count) | (size(fields(record)) <= field_count)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text that starts at a record boundary ends inside a quoted value."""
    return matches(text, rf'\A(?:[^"]+|{_QUOTED_FIELD}|{_QUOTE_WITHIN_FIELD})*+"')


def closes_quotes(text: Column) -> Column:
    """Check whether text that starts inside a quoted value contains its closing quote."""
    return matches(text, rf"\A{_UP_TO_CLOSING_QUOTE}")


def first_line_length(text: Column) -> Column:
    """Count characters up to and including the first unquoted line feed; 0 if there is none."""
    line_pattern = rf'\A(?:[^"\n]+|{_QUOTED_FIELD}|{_QUOTE_WITHIN_FIELD})*+\n'
    return length(regexp_extract(text, line_pattern, 0))


def _unquote(field: Column) -> Column:
    inner = replace(_strip_outer_bytes(field), lit('""'), lit('"'))
    return when(_is_quoted(field), inner).otherwise(field)


def _is_quoted(text: Column) -> Column:
    return text.startswith('"') & text.endswith('"') & (octet_length(text) > 1)


def _strip_outer_bytes(text: Column) -> Column:
    """Remove the first and last byte. Slicing bytes avoids the cost of counting characters."""
    return substring(text.cast("binary"), 2, octet_length(text) - 2).cast("string")
