"""Run NumPy and Arrow code in Spark tasks on size-bounded inputs."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsemart.runtime import filesystem
from pulsemart.runtime.scratch import create_app_folder

SLICE_BYTES = 2 * 1024 * 1024
"""Maximum size of a batch slice passed to a task function, unless a single row is larger."""

Columns = Sequence[Any]
"""Output columns in schema order, as Arrow arrays, NumPy arrays or lists."""

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Stream each partition through a function, in slices of at most ``SLICE_BYTES``."""
    ship_package(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _iter_slices(batch)
        ):
            yield pa.RecordBatch.from_arrays(list(columns), schema=schema)

    return df.mapInArrow(process_partition, ddl)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply a function to each batch slice independently."""
    return map_partitions(df, lambda slices: map(func, slices), ddl)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Apply a function to each group. The caller must ensure that group sizes are bounded.

    The partition count is fixed because these groups need far more compute than their size implies.
    """
    ship_package(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_arrays(list(func(group)), schema=schema)

    return (
        df.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(process_group, ddl)
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per context, so it need not be installed.

    A package imported from an archive has already been distributed with ``--py-files``.
    """
    package = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    path = filesystem.join(
        create_app_folder(spark, "package"), f"{uuid.uuid4().hex}.zip"
    )
    filesystem.write_text_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))
    _contexts_with_package.add(spark.sparkContext)


def _iter_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
        midpoint = batch.num_rows // 2
        yield from _iter_slices(batch.slice(0, midpoint))
        yield from _iter_slices(batch.slice(midpoint))
    elif batch.num_rows:
        yield batch
