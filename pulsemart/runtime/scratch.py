"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates lineage, supports column pruning and gives
the optimizer accurate size statistics. Each scratch folder is newly created with a random name,
and only folders created by this module are ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from pulsemart.runtime import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)
_folder_by_dataframe: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_app_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is deleted when the application exits."""
    path = filesystem.join(_shared_root(spark), f"pulsemart-{label}-{uuid.uuid4().hex}")
    fs, hadoop_path = filesystem.resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is deleted when the enclosing scope or the application exits."""
    path = create_app_folder(spark, label)
    scoped_paths = _scoped_folders.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


def materialize(rows: DataFrame, label: str = "rows", **options: str) -> DataFrame:
    """Write the rows to a scratch table with the given Parquet options and read it back."""
    return _store(rows, create_scratch_folder(rows.sparkSession, label), **options)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate scratch folders it created."""
    path = create_scratch_folder(spark, label)
    with scratch_scope(spark):
        return _store(build(), path)


def release(*dfs: DataFrame) -> None:
    """Delete tables returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _remove(df.sparkSession, _folder_by_dataframe.pop(df))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each job's shuffle files on completion instead of at garbage collection.

    Use this for long pipelines that materialize each step, so only one step's shuffle files are on
    disk at a time. It does not affect query plans or results for any job in the session.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit.

    Use this when results are persisted elsewhere before exit, such as in a streaming micro-batch.
    """
    scoped_paths: list[str] = []
    token = _scoped_folders.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scoped_paths:
            _remove(spark, path)


def _store(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).mode("append").parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _folder_by_dataframe[materialized_df] = path
    return materialized_df


def _remove(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = filesystem.resolve_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pulsemart-"))
    return sc.getCheckpointDir()
