"""Global row indexes for the records in all files of a survey."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pulsemart.operators.lookup import Lookup, join_lookups
from pulsemart.operators.numbering import number_rows
from pulsemart.surveys import ROW_IDX


def with_row_idx(records: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Add a consecutive, zero-based row index ordered by ``file_id`` and then ``record_no``.

    Only one row per file is sorted: a record's index is its ``record_no`` plus the record count
    of all preceding files.

    Args:
        records: the records of one survey.
        sizes: the record ``count`` per ``file_id``. If omitted, it is computed with an extra scan.
    """
    sizes = records.groupBy("file_id").count() if sizes is None else sizes
    offsets = number_rows(sizes, ["file_id"], "_offset", start=0, size="count")
    return (
        join_lookups(
            records,
            Lookup(offsets.drop("count"), ["file_id"], offsets),
            spread_by=["record_no"],
        )
        .withColumn(ROW_IDX, expr("_offset + record_no"))
        .drop("_offset")
    )
