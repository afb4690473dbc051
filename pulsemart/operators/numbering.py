"""Consecutive row numbering in a global sort order, without shuffling to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from pulsemart.runtime.scratch import materialize


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    size: str | None = None,
) -> DataFrame:
    """Add a bigint column of consecutive row numbers.

    Rows are range-partitioned, numbered within each partition, and materialized to scratch
    storage to fix the sampled range boundaries. Each partition is then offset by the total of the
    preceding partitions. Only one summary row per partition is collected to the driver.

    Args:
        df: the rows to number.
        order_by: sort columns, which must not produce ties.
        output_col: name of the new column.
        start: the first row's number.
        size: optional column giving how many numbers each row reserves. Defaults to one per row.
    """
    partitioned_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    if size:
        partition_window = Window.partitionBy("_range").orderBy(output_col)
        partitioned_df = partitioned_df.withColumn(
            output_col, exclusive_running_sum(size, partition_window)
        )
    partitioned_df = materialize(partitioned_df, "ranges")

    partition_stats = sorted(
        partitioned_df.groupBy("_range")
        .agg(F.min(output_col), F.sum(size or lit(1)))
        .collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_number, total in partition_stats:
        offsets[partition_id] = start - first_number
        start += total
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    return partitioned_df.withColumn(output_col, col(output_col) + offset).drop(
        "_range"
    )


def exclusive_running_sum(value: Column | str, window: WindowSpec) -> Column:
    """Return the sum of all preceding rows in the window, or 0 for the first row."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding), lit(0))
